"""Rules of the user's own, and SQL over the Gold tables."""

import os

from citylake.operators.quality import own_rule, positive, run_expectation_suite
from citylake.plans import jobs
from citylake.plans.lake import GOLD_TABLES


def test_own_rules_run_beside_preset_ones(spark):
    table = spark.createDataFrame([(1.0, 5.0), (6.0, 5.0), (None, 5.0)], "tips double, fare double")
    rules = [positive("fare"), own_rule("tips_within_fare", "tips <= fare"), own_rule("exists", "fare = 5"), own_rule("lost", "nowhere > 1")]
    found = [(r["ordinal"], r["rule"], r["column_name"], r["passed"], r["element_count"], r["unexpected_count"])
             for r in run_expectation_suite(table, rules).collect()]
    assert found == [
        (1, "positive", "fare", True, 3, 0),
        (2, "tips_within_fare", None, False, 3, 2),
        (3, "exists", None, True, 3, 0),
        (4, "lost", None, False, None, None),
    ]
    assert run_expectation_suite(table.limit(0), rules[1:2]).first()["passed"]


def test_sql_reaches_every_gold_table(spark, data_root):
    landed = os.path.join(data_root, "sf0.001")
    counts = " UNION ALL ".join(f"SELECT '{name}' AS name, count(*) AS n FROM {name}" for name in GOLD_TABLES)
    assert all(row["n"] > 0 for row in jobs.gold_sql_report(spark, landed, counts).collect())
    fact = jobs.gold_fact_taxi_daily(spark, landed)
    in_calendar = fact.where("date_key between 20250101 and 20261231").selectExpr("sum(total_trips)").first()[0]
    report = jobs.gold_sql_report(spark, landed).collect()
    assert sum(row["trips"] for row in report) == in_calendar
    assert len({(row["year"], row["month"], row["borough"]) for row in report}) == len(report)
