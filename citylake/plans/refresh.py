"""Refresh jobs: write the Silver and Gold layers and report the rows written.

Each table is written once with its row count observed during the write.
Gold reads Silver back from storage, so a Gold refresh depends only on what
the Silver refresh left behind, not on anything held in memory.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from citylake.operators import clean, ingest, model
from citylake.plans.lake import LandedLake, StoredLake
from citylake.sources import DEFAULT_FORMAT, read_landed

REFRESH_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows_written", T.LongType())
])
LAYERED_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
])


def _write(spark: SparkSession, landed_dir: str, name: str, df: DataFrame, fmt: str) -> int:
    return StoredLake(spark, landed_dir, fmt).write(name, df)


def _write_all(spark: SparkSession, landed_dir: str, tables: dict[str, DataFrame], fmt: str) -> list[tuple[str, int]]:
    """Write independent tables as concurrent Spark jobs; results keep the given order.

    Each write is its own job, so small tables no longer wait for large ones
    and the cluster's cores stay busy across all of them.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = {name: pool.submit(_write, spark, landed_dir, name, df, fmt) for name, df in tables.items()}
        return [(name, futures[name].result()) for name in tables]


def bronze_to_silver(spark: SparkSession, landed_dir: str, fmt: str = DEFAULT_FORMAT) -> list[tuple[str, int]]:
    """Write cleaned_taxi_trips, cleaned_gdp and cleaned_fx_rates from the landed tables."""
    tables = {
        "cleaned_taxi_trips": clean.clean_trips(read_landed(spark, landed_dir, "taxi_trips")),
        "cleaned_gdp": ingest.parse_gdp(read_landed(spark, landed_dir, "gdp_payloads")),
        "cleaned_fx_rates": ingest.parse_fx(read_landed(spark, landed_dir, "fx_rate_files")),
    }
    return _write_all(spark, landed_dir, tables, fmt)


def silver_to_gold(
    spark: SparkSession,
    landed_dir: str,
    fmt: str = DEFAULT_FORMAT,
    calendar_years: tuple[int, int] = (2025, 2026),
) -> list[tuple[str, int]]:
    """Write DimDate, DimFX, DimGDP and FactTaxiDaily from the stored Silver tables of this lake."""
    silver = StoredLake(spark, landed_dir, fmt)
    tables = {
        "DimDate": model.dim_date(spark, *calendar_years),
        "DimFX": model.dim_fx(silver.table("cleaned_fx_rates")),
        "DimGDP": model.dim_gdp(silver.table("cleaned_gdp")),
        "FactTaxiDaily": model.fact_taxi_daily(silver.table("cleaned_taxi_trips")),
    }
    return _write_all(spark, landed_dir, tables, fmt)


def air_quality_to_gold(spark: SparkSession, landed_dir: str, fmt: str = DEFAULT_FORMAT) -> list[tuple[str, int]]:
    """Write DimZone and FactAirQualityDaily; with no station sensors, write neither.

    The station dimension is written first and the fact's zone lookup reads it
    back, so the nearest-zone search runs once.
    """
    lake = LandedLake(spark, landed_dir)
    if lake.station_sensor_rows.isEmpty():
        return []
    zone_rows = _write(spark, landed_dir, "DimZone", lake.DimZone, fmt)
    stored_zones = StoredLake(spark, landed_dir, fmt).table("DimZone")
    days = ingest.latest_sensor_days(lake.landed("aq_sensor_days"))
    readings = ingest.lookback(
        ingest.enrich_readings(days, lake.target_sensors, stored_zones), lake.readings_as_of, lake.readings_days
    )
    fact = model.fact_air_quality_daily(model.pivot_pollutants(readings))
    fact_rows = _write(spark, landed_dir, "FactAirQualityDaily", fact, fmt)
    return [("DimZone", zone_rows), ("FactAirQualityDaily", fact_rows)]


def medallion(spark: SparkSession, landed_dir: str, fmt: str = DEFAULT_FORMAT) -> list[tuple[str, str, int]]:
    """Refresh all Silver and Gold tables in one run; returns (layer, table, rows written).

    The air-quality tables do not depend on Silver, so they are built while
    the Silver and then the Gold tables are written.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        air = pool.submit(air_quality_to_gold, spark, landed_dir, fmt)
        out = [("silver", t, n) for t, n in bronze_to_silver(spark, landed_dir, fmt)]
        out += [("gold", t, n) for t, n in silver_to_gold(spark, landed_dir, fmt)]
        out += [("gold", t, n) for t, n in air.result()]
    return out


def as_frame(spark: SparkSession, rows: list[tuple], layered: bool = False) -> DataFrame:
    """The refresh report as a DataFrame (a handful of rows, one per table written)."""
    return spark.createDataFrame(rows, LAYERED_SCHEMA if layered else REFRESH_SCHEMA)
