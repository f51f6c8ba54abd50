"""Publishing the trip fact day by day, each day only once it passes its quality rules."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake import config
from citylake.operators.quality import TAXI_SUITES, Rule, run_suites
from citylake.plans.lake import LandedLake
from citylake.sources.parts import PartTable, Staged

REPORT = "date_key int, delivered_rows long, failed_rules int, published boolean, table_rows long"
DAY = "date_key"


def publish_days(fact: DataFrame, published: PartTable, rejected: PartTable, rules: Sequence[Rule]) -> DataFrame:
    """Deliver each day of ``fact`` to the published table, in order, if its rows meet all rules.

    The rows are first written where no reader sees them, and checked there in one
    aggregate for all days. A good day replaces its earlier rows in one commit. A
    failed one leaves the table as it was, and goes to ``rejected`` with the names of
    the rules in ``failed_rules``. Returns one row for each day.
    """
    spark = fact.sparkSession
    staged = published.stage(fact.where(F.col(DAY).isNotNull()), ["pickup_zone_id", "dropoff_zone_id"])
    if not staged.parts:
        return spark.createDataFrame([], REPORT)
    results = run_suites(published.staged_rows(staged), {"publication": rules}, by=[DAY])
    name = F.concat_ws(":", "rule", "column_name")
    failed = {row[DAY]: row["names"] for row in results.where("not passed").groupBy(DAY).agg(F.sort_array(F.collect_list(name)).alias("names")).collect()}
    report, rows = [], published.version().rows
    for label in sorted(staged.parts, key=int):
        names, part = failed.get(int(label), []), {label: staged.parts[label]}
        if not names:
            rows = published.replace(Staged(staged.schema, part), [label]).rows
        report.append((int(label), part[label][1], len(names), not names, rows))
    bad = {str(day): staged.parts[str(day)] for day in failed}
    if bad:
        rejected.replace(Staged(staged.schema, bad), bad)
        reasons = PartTable(spark, f"{rejected.path}/failed_rules", DAY)
        named = [(day, rule) for day, names in failed.items() for rule in names]
        reasons.replace(reasons.stage(spark.createDataFrame(named, f"{DAY} int, rule string")), bad)
    return spark.createDataFrame(report, REPORT)


def checked_fact_publication(spark: SparkSession, landed_dir: str, suite: str = "service", name: str | None = None) -> DataFrame:
    """Publish every day of the landed trips that passes a preset suite, and report on all days.

    ``name`` names the published tables to go on with; without one they are new.
    """
    root = f"{config.lake_root(spark, landed_dir)}/published/{name or uuid.uuid4().hex}"
    tables = [PartTable(spark, f"{root}/{name}", DAY) for name in ("FactTaxiDaily", "FactTaxiDaily_rejected")]
    return publish_days(LandedLake(spark, landed_dir).FactTaxiDaily, *tables, TAXI_SUITES[suite])
