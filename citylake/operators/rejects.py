"""Landed records that a refresh can't use: the reason for each, and their way back.

Every landed record gets the first reason that applies to it, or ``accepted``.
Rejected ones are kept as JSON of their landed row, so that records of all tables
fit in one quarantine table and can be landed again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from citylake import schemas
from citylake.operators import ingest
from citylake.sources import overwrite_table

ACCEPTED = "accepted"
#: The reasons to reject records of each landed table, in the order in which they apply.
REASONS = {
    "taxi_trips": ("distance", "fare"),
    "fx_rate_files": ("rate",),
    "gdp_payloads": ("body",),
    "aq_locations": ("body",),
    "aq_sensor_days": ("status", "body"),
    "weather_fetches": ("body",),
}
#: Times keep their microseconds.
JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _has_array(body: Column, path: str) -> Column:
    """Whether a text is one whole JSON object with an array at ``path``, such as ``hourly.time``.

    The text is read as the only element of a list, so that anything after the object shows.
    """
    *outer, last = path.split(".")
    kind = reduce(lambda inner, name: f"struct<{name}:{inner}>", reversed(outer), f"struct<{last}:array<string>>")
    read = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{kind}>", {"allowSingleQuotes": "false"})
    found = reduce(Column.getField, path.split("."), F.get(read, F.lit(0)))
    return F.coalesce((F.size(read) == 1) & found.isNotNull(), F.lit(False))


def _judged(name: str, rows: DataFrame, *usable: Column, key: str | None = None) -> DataFrame:
    """``table_name, reason, record`` of each row; rows with the same ``key`` are copies and count once.

    ``usable`` holds one test for each of the table's reasons, in their order. Accepted records carry no text, so removing copies moves only their keys.
    """
    failed = [F.when(~F.coalesce(test, F.lit(False)), reason) for reason, test in zip(REASONS[name], usable, strict=True)]
    reason = F.coalesce(*failed, F.lit(ACCEPTED))
    record = F.to_json(F.struct(*schemas.LANDED[name].names), JSON)
    judged = rows.withColumn("reason", reason).select(
        F.lit(name).alias("table_name"), "reason", F.when(F.col("reason") != ACCEPTED, record).alias("record"), *([key] if key else [])
    )
    return judged.dropDuplicates([key]).drop(key) if key else judged


def judge_landed(landed: dict[str, DataFrame]) -> DataFrame:
    """Every landed record of the given tables with its reason: ``table_name, reason, record``.

    ``record`` is null for accepted ones. Each data row of a rate file is a record of its
    own, kept as a file of its header and that row.
    """
    lines = ingest.fx_lines(landed["fx_rate_files"], keep=("file_id", "landed_at", "file_name"))
    rates = lines.withColumn("body", F.concat_ws("\n", "header", "line"))
    records = F.get_json_object("body", "$[1]")
    results = _has_array(F.col("body"), "results")
    return reduce(DataFrame.unionByName, [
        _judged("taxi_trips", landed["taxi_trips"], F.col("trip_distance") > 0, F.col("fare_amount") > 0),
        _judged("fx_rate_files", rates, (F.col("obs") != "") & F.col("usd_eur_rate").isNotNull()),
        _judged("gdp_payloads", landed["gdp_payloads"], records.startswith("[")),
        _judged("aq_locations", landed["aq_locations"], results, key="page_id"),
        _judged("aq_sensor_days", landed["aq_sensor_days"], F.col("http_status") == 200, results, key="fetch_id"),
        _judged("weather_fetches", landed["weather_fetches"], _has_array(F.col("body"), "hourly.time"), key="fetch_id"),
    ])


def quarantine_rejects(landed: dict[str, DataFrame], path: str) -> DataFrame:
    """Replace the quarantine table with all rejected records and count those of each table and reason.

    The counts are taken while the table is written, so every landed table is read once.
    """
    judged, counts = judge_landed(landed), Observation("landed records")
    cases = [(name, reason) for name, reasons in REASONS.items() for reason in (*reasons, ACCEPTED)]
    is_case = lambda name, reason: (F.col("table_name") == name) & (F.col("reason") == reason)
    observed = judged.observe(counts, *[F.count_if(is_case(*case)).alias(":".join(case)) for case in cases])
    overwrite_table(observed.where(F.col("reason") != ACCEPTED), path, name="quarantine")
    found = [(*case, counts.get[":".join(case)]) for case in cases]
    return judged.sparkSession.createDataFrame([row for row in found if row[2]], "table_name string, reason string, records long")


def quarantined_rows(quarantine: DataFrame, name: str) -> DataFrame:
    """The rejected records of one table as landed rows again."""
    row = F.from_json("record", schemas.LANDED[name], JSON)
    return quarantine.where(F.col("table_name") == name).select(row.alias("row")).select("row.*")
