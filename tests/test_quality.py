"""Expectation suites and the Gold audit on small frames built here."""

import os

import pytest
from pyspark.sql import functions as F

from citylake.operators import quality as Q
from citylake.plans import jobs


@pytest.fixture
def fact(spark):
    return spark.createDataFrame(
        [(20251001, 1, 2, 10, 100.0, 10.0, 5.0), (20251002, None, 3, 20, 0.0, 500.0, None),
         (20251003, 265, 4, 5, 50.0, float("nan"), 1.0)],
        "date_key int, pickup_zone_id int, dropoff_zone_id int, total_trips long, total_fare double, "
        "avg_fare double, total_distance double",
    )


def _by_ordinal(df):
    return {r.ordinal: r for r in df.collect()}


def test_not_null_threshold(spark):
    df = spark.range(100).select(F.when(F.col("id") == 0, None).otherwise(F.col("id")).alias("c"))
    rows = _by_ordinal(Q.run_expectation_suite(df, [Q.not_null("c", 0.01), Q.not_null("c")]))
    assert rows[1].passed and rows[1].unexpected_count == 1 and rows[1].unexpected_pct == 1.0
    assert not rows[2].passed


def test_between_null_policies(spark):
    df = spark.createDataFrame([(1.0,), (None,), (500.0,)], "v double")
    rows = _by_ordinal(Q.run_expectation_suite(df, [Q.between("v", 1, 500, "fail"), Q.between("v", 1, 500, "ignore")]))
    assert not rows[1].passed and rows[1].unexpected_count == 1
    assert rows[2].passed and rows[2].observed_min == 1.0 and rows[2].observed_max == 500.0


def test_missing_column_and_unknown_kind_fail_alone(fact):
    rules = [Q.exists("date_key"), Q.exists("nope"), Q.Rule("median", "total_fare"), Q.positive("total_fare")]
    rows = _by_ordinal(Q.run_expectation_suite(fact, rules))
    assert rows[1].passed and rows[1].element_count == 3
    assert not rows[2].passed and rows[2].unexpected_count is None
    assert not rows[3].passed and rows[3].element_count is None
    assert not rows[4].passed and rows[4].unexpected_count == 1


def test_positive_and_greater_than_on_nulls(fact):
    rows = _by_ordinal(Q.run_expectation_suite(
        fact, [Q.positive("total_distance"), Q.greater_than("total_distance", 0), Q.not_null("avg_fare")]))
    assert rows[1].unexpected_count == 1 and not rows[1].passed  # a null fails positive
    assert rows[2].passed  # nulls are ignored by greater_than
    assert rows[3].unexpected_count == 1  # NaN counts as missing


def test_preset_suites_sizes_and_one_pass(fact):
    res = Q.run_suites(fact, Q.TAXI_SUITES)
    sizes = {r.suite: r.n for r in res.groupBy("suite").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sizes == {"service": 13, "validator": 14, "bot": 12}
    plan = res._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") + plan.count("LocalTableScan") + plan.count("Scan") >= 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_suite_summary_and_failures(spark, fact):
    suites = {"service": Q.TAXI_SUITES["service"], "empty": []}
    res = Q.run_suites(fact, suites)
    summary = {r.suite: r for r in Q.suite_summary(res, fact, list(suites)).collect()}
    assert summary["empty"].success and summary["empty"].success_pct == 0.0 and summary["empty"].rows_checked == 3
    assert not summary["service"].success
    assert summary["service"].evaluated == 13
    failed = Q.failed_checks(res).collect()
    assert [r.ordinal for r in failed] == sorted(r.ordinal for r in failed)
    assert len(Q.failed_checks(res, max_per_suite=1).collect()) == 1


def _gold(spark, data_root):
    return jobs._profiles(spark, os.path.join(data_root, "sf0.01"))


def test_audit_counts_and_verdict(spark, data_root):
    g = _gold(spark, data_root)
    rows = Q.audit_check_rows(g).collect()
    assert len(rows) == 38
    verdict = Q.gold_audit(g).collect()[0]
    failed_gating = sum(1 for r in rows if not r.passed and r.gating)
    assert verdict.failed_gating == failed_gating and verdict.verdict == (failed_gating == 0)


def test_non_gating_failure_keeps_the_verdict(spark):
    rows = spark.createDataFrame([(True, True), (False, False), (True, False)], "passed boolean, gating boolean")
    v = Q.audit_verdict(rows).collect()[0]
    assert (v.checks, v.passed_checks, v.failed_checks, v.failed_gating, v.verdict) == (3, 2, 1, 0, True)
    v = Q.audit_verdict(rows.union(spark.createDataFrame([(False, True)], rows.schema))).collect()[0]
    assert v.failed_gating == 1 and not v.verdict


def test_unreadable_table_fails_its_checks(spark, data_root):
    def missing():
        return spark.read.parquet("/nonexistent/citylake/DimZone")

    lake = jobs._lake(spark, os.path.join(data_root, "sf0.01"))
    sources = {n: (lambda n=n: lake.table(n)) for n in Q.GOLD_TABLES}
    sources["DimZone"] = missing
    g = Q.GoldProfiles(sources)
    counts = {r.table_name: r for r in Q.check_row_counts(g).collect()}
    assert counts["DimZone"].row_count is None and not counts["DimZone"].passed
    nulls = [r for r in Q.check_critical_nulls(g).collect() if r.table_name == "DimZone"]
    assert len(nulls) == 2 and all(r.null_count is None and not r.passed for r in nulls)
    assert counts["DimDate"].row_count == 730 and counts["DimDate"].passed


def test_audit_reads_each_table_through_one_persisted_profile(spark, data_root):
    g = _gold(spark, data_root)
    Q.gold_audit(g).collect()
    for name in Q.GOLD_TABLES:
        profile = g.profile(name)
        assert profile is not None and profile.is_cached, name
        assert g.profile(name) is profile  # every check reuses the same one-row aggregate
    plan = Q.check_row_counts(g)._jdf.queryExecution().executedPlan().toString()
    assert "InMemoryTableScan" in plan
