"""Keeping the hourly weather series current from landed fetches read as a stream.

Landed fetch files are read with Structured Streaming (declared schema,
checkpointed progress). Each micro-batch is parsed and merged into the series
table inside ``foreachBatch``:

1. the batch's rows are parsed and versioned by (fetched_at, fetch_id);
2. the series partitions (one per UTC date) the batch touches are read, and
   merged with the batch by ``merge_series``; staged copies of this batch
   left by an interrupted earlier attempt are merged in too;
3. the merged partitions are written to a staging folder, then swapped into
   the table with a dynamic partition overwrite, so the table is never
   overwritten while it is being read;
4. the hourly means of the touched dates are recomputed from the merged rows
   and swapped into the hourly-mean table the same way.

The merge is commutative and idempotent, so a replayed batch, a restart, a
batch boundary anywhere or a fetch that lands days late all give the same
table as one batch merge of every fetch.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake import schemas
from citylake.operators.weather import (
    FIELDS,
    hourly_mean,
    merge_series,
    parse_weather,
    series_view,
    versioned_rows,
)

PARTITION = "date"


def _utc_date(col: str) -> F.Column:
    # The UTC calendar date of a timestamp, whatever the session time zone.
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(col)) / 86400).cast("int"))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _completed(spark: SparkSession, pattern: str) -> list[str]:
    """Outputs matching a path or glob whose write job finished (they hold _SUCCESS)."""
    p, fs = _fs_path(spark, pattern)
    matches = fs.globStatus(p) or []
    jvm = spark.sparkContext._jvm
    return [m.getPath().toString() for m in matches
            if fs.exists(jvm.org.apache.hadoop.fs.Path(m.getPath(), "_SUCCESS"))]


def _read_table(spark: SparkSession, path: str) -> DataFrame | None:
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _delete(spark: SparkSession, path: str) -> None:
    p, fs = _fs_path(spark, path)
    fs.delete(p, True)


def merge_batch(
    spark: SparkSession,
    batch: DataFrame,
    series_dir: str,
    hourly_dir: str | None,
    batch_id: int,
) -> None:
    """Merge one batch of landed fetches into the series table (and the hourly means)."""
    parsed = parse_weather(batch, keep=("fetch_id", "location", "fetched_at"), distinct=False)
    new = versioned_rows(parsed).withColumn(PARTITION, _utc_date("ts"))
    new = new.persist()
    try:
        touched = [r[0] for r in new.select(PARTITION).distinct().collect()]
        if not touched:
            return
        parts = [new]
        existing = _read_table(spark, series_dir)
        if existing is not None:
            parts.append(existing.filter(F.col(PARTITION).isin(touched)))
        staged_before = _completed(spark, f"{series_dir}_staging/batch-{batch_id}-*")
        if staged_before:
            parts.append(spark.read.parquet(*staged_before).filter(F.col(PARTITION).isin(touched)))
        cols = new.columns
        # Range-spread by date so each write task covers few dates and writes
        # few, large files, even when one date holds most of the batch.
        merged = (
            merge_series(*[p.select(*cols).drop(PARTITION) for p in parts])
            .withColumn(PARTITION, _utc_date("ts"))
            .repartitionByRange(PARTITION, "location", "ts")
        )
        staging = f"{series_dir}_staging/batch-{batch_id}-{uuid.uuid4().hex}"
        merged.write.mode("errorifexists").partitionBy(PARTITION).parquet(staging)
        staged = spark.read.parquet(staging)

        def swap_series():
            (
                staged.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(PARTITION)
                .parquet(series_dir)
            )

        def swap_hourly():
            means = hourly_mean(series_view(staged)).withColumn(PARTITION, _utc_date("window_start"))
            (
                means.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(PARTITION)
                .parquet(hourly_dir)
            )

        # Both swaps read only the staged rows, so they run as concurrent jobs.
        swaps = [swap_series] + ([swap_hourly] if hourly_dir is not None else [])
        with ThreadPoolExecutor(max_workers=len(swaps)) as pool:
            for done in [pool.submit(f) for f in swaps]:
                done.result()
        _delete(spark, staging)
    finally:
        new.unpersist()


def start_weather_stream(
    spark: SparkSession,
    landing_dir: str,
    series_dir: str,
    checkpoint_dir: str,
    hourly_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the stream from ``landing_dir`` into ``series_dir``; returns the StreamingQuery.

    ``available_now`` processes what has landed and stops; otherwise the
    query runs on a ``processing_time`` trigger. Progress is kept in
    ``checkpoint_dir``, so a restart resumes after the last merged batch.
    """
    reader = spark.readStream.schema(schemas.WEATHER_FETCHES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    fetches = reader.parquet(landing_dir)
    writer = fetches.writeStream.foreachBatch(
        lambda df, batch_id: merge_batch(spark, df, series_dir, hourly_dir, batch_id)
    ).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_series(spark: SparkSession, series_dir: str) -> DataFrame:
    """The series table's published columns."""
    return spark.read.parquet(series_dir).select("location", "ts", *FIELDS)


def read_hourly(spark: SparkSession, hourly_dir: str) -> DataFrame:
    """The hourly-mean table kept current by the stream."""
    return spark.read.parquet(hourly_dir).select(
        "location", "window_start", "window_end", "temperature_c", "humidity_pct", "wind_speed_kmh"
    )

