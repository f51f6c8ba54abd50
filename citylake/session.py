"""A SparkSession with the settings the jobs assume.

On a cluster, pass the master and shared folders through spark-submit and
call ``configure`` on the session; locally, ``local_session`` builds one.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# handling, and ANSI SQL semantics (bad casts raise unless try_* is used).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings to an existing session."""
    for k, v in SESSION_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    warehouse_dir: str | None = None,
    checkpoint_dir: str | None = None,
    driver_memory: str = "8g",
    app_name: str = "citylake",
) -> SparkSession:
    """A local session for development and tests; the Spark UI stays off."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for k, v in SESSION_SETTINGS.items():
        b = b.config(k, v)
    if warehouse_dir:
        b = b.config("spark.sql.warehouse.dir", warehouse_dir)
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
