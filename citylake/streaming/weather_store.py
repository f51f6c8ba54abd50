"""The hourly weather series as appended changes, and a record of every run that added some.

A run writes only what it brings: the merged hours of its fetches, each field with
the version it came from. Readers merge all changes, which gives the same series in
whatever order and however often fetches arrive. Now and then the changes are
merged into one part. No file is ever changed under a reader.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake import schemas
from citylake.operators.weather import FIELDS, ingest_run_stats, merge_series, parse_weather, series_view, versioned_rows, weather_points
from citylake.sources.parts import PartTable

#: Changes that readers merge before they are made one part.
MOST_PARTS = 50
RUN_STATS = (
    "run string, run_date date, fetches long, failed_fetches long, records_fetched long, points_written long, "
    "new_hours long, revised_hours long, status string"
)


class WeatherStore:
    """The series under ``path``: ``changes`` holds its parts, ``runs`` one row for each run."""

    def __init__(self, spark: SparkSession, path: str, most_parts: int = MOST_PARTS):
        self.spark = spark
        self.changes = PartTable(spark, f"{path}/changes")
        self.runs = PartTable(spark, f"{path}/runs")
        self.most_parts = most_parts

    def series(self) -> DataFrame | None:
        """The hourly series as of now; None before the first run."""
        changes = self.changes.read()
        return None if changes is None else series_view(merge_series(changes))

    def add(self, run: str, fetches: DataFrame) -> None:
        """Add landed fetches and record the run; a run that is recorded already changes nothing.

        A run that was interrupted can be repeated: it sees the series without its own rows.
        """
        if run in self.runs.version().deliveries:
            return
        parsed = parse_weather(fetches, keep=("fetch_id", "location", "fetched_at"), distinct=False)
        staged = self.changes.stage(merge_series(versioned_rows(parsed)))
        changed = self._changed_hours(run, self.changes.staged_rows(staged))
        stats = ingest_run_stats(fetches).agg(
            F.count("*").alias("fetches"), F.count_if(F.col("status") == "failed").alias("failed_fetches"),
            F.coalesce(F.sum("records_fetched"), F.lit(0)).alias("records_fetched"), F.coalesce(F.sum("points_written"), F.lit(0)).alias("points_written"),
        )
        first = fetches.agg(F.to_date(F.min("landed_at")).alias("run_date"))
        status = F.when(F.col("points_written") > 0, "success").otherwise("failed")
        # Three results of one row each.
        row = stats.join(changed).join(first).select(F.lit(run).alias("run"), "*", status.alias("status"))
        recorded = self.runs.stage(row.select(*[part.split()[0] for part in RUN_STATS.split(", ")]))
        self.changes.append(staged, run)
        self.runs.append(recorded, run)
        if len(self.changes.version().parts) > self.most_parts:
            self.compact()

    def _changed_hours(self, run: str, new: DataFrame) -> DataFrame:
        """How many hours are new to the series, and in how many earlier ones a field changes."""
        version = self.changes.version()
        before = self.changes.read(version, [label for label in version.parts if not label.startswith(f"{run}/")])
        if before is None:
            return new.agg(F.count("*").alias("new_hours"), F.lit(0).cast("long").alias("revised_hours"))
        # Only earlier rows within the time that the run covers can change.
        span = new.agg(F.min("ts").alias("first"), F.max("ts").alias("last")).first()
        before = before.where(F.col("ts").between(span["first"], span["last"])) if span["first"] else before.limit(0)
        rows = before.withColumn("known", F.lit(True)).unionByName(new.withColumn("known", F.lit(False)))
        version_of = lambda field: F.col(f"{field}__ver")
        old = [F.max_by(field, F.when(F.col("known"), version_of(field))).alias(f"old_{field}") for field in FIELDS]
        now = [F.max_by(field, version_of(field)).alias(f"now_{field}") for field in FIELDS]
        same = F.lit(True)
        for field in FIELDS:
            same = same & F.col(f"old_{field}").eqNullSafe(F.col(f"now_{field}"))
        return rows.groupBy("location", "ts").agg(F.max("known").alias("known"), *old, *now).agg(
            F.count_if(~F.col("known")).alias("new_hours"), F.count_if(F.col("known") & ~same).alias("revised_hours")
        )

    def compact(self) -> None:
        """Make the present changes one part; those added meanwhile stay beside it."""
        version = self.changes.version()
        merged = merge_series(self.changes.read(version))
        self.changes.replace(self.changes.stage(merged, ["location", "ts"]), version.parts)


def start_weather_runs(
    spark: SparkSession, landing_dir: str, store: WeatherStore, checkpoint_dir: str, files_per_run: int | None = None,
    run_name: Callable[[int], str] = "batch-{}".format,
):
    """Stream landed fetch files into a store, one recorded run a micro-batch; returns the StreamingQuery.

    It takes what has landed and stops. Progress is kept in ``checkpoint_dir``; a batch
    that is repeated after a stop has the same name, so it counts once.
    """
    reader = spark.readStream.schema(schemas.WEATHER_FETCHES)
    if files_per_run:
        reader = reader.option("maxFilesPerTrigger", files_per_run)
    writer = reader.parquet(landing_dir).writeStream.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    return writer.foreachBatch(lambda fetches, batch: store.add(run_name(batch), fetches)).start()


def upsert_points(table: PartTable, fetches: DataFrame, measurement: str, city: str, source: str) -> DataFrame:
    """Merge fetches into the long series, one point for each hour and field, and return it.

    ``table`` has days as its parts; only days that the fetches touch are written. The
    latest fetch with a value wins, so applying fetches again changes nothing.
    """
    keep = ("fetch_id", "location", "fetched_at")
    new = weather_points(parse_weather(fetches, keep=keep, distinct=False), measurement, city, source, keep=("fetched_at",))
    new = new.withColumn("day", F.date_format("ts", "yyyy-MM-dd"))
    days = [row[0] for row in new.select("day").distinct().collect()]
    known = table.read(labels=days)
    keys = ["day", "measurement", "city", "source", "location", "ts", "field"]
    latest = F.max_by(F.struct("value", "fetched_at", "fetch_id"), F.struct("fetched_at", "fetch_id")).alias("latest")
    merged = (new if known is None else known.unionByName(new)).groupBy(*keys).agg(latest).select(*keys, "latest.*")
    table.replace(table.stage(merged, ["location", "ts"]), days)
    return table.read().select(*keys[1:], "value")
