"""The lake's tables, built lazily from landed tables or read back from storage.

``LandedLake`` turns a folder of landed tables into Silver and Gold
DataFrames without writing anything; every table is one lazy plan over the
landed files, so Catalyst sees the whole query. ``StoredLake`` reads the
tables a refresh wrote. Both expose ``table(name)``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from citylake import config, schemas
from citylake.operators import clean, ingest, model
from citylake.sources import DEFAULT_FORMAT, overwrite_table, read_landed, read_table

SILVER_TABLES = ("cleaned_taxi_trips", "cleaned_gdp", "cleaned_fx_rates")
GOLD_TABLES = ("DimDate", "DimFX", "DimGDP", "FactTaxiDaily", "DimZone", "FactAirQualityDaily")
LAYER_OF = {**{t: config.SILVER for t in SILVER_TABLES}, **{t: config.GOLD for t in GOLD_TABLES}}

# Columns that order the stored rows of the tables that grow with the trips. Each
# file then covers a short range of them, so a filter on a day or month skips
# the other files, which stay large whatever the number of days.
ORDERED = {
    "cleaned_taxi_trips": ("pickup_datetime",),
    "FactTaxiDaily": ("date_key", "pickup_zone_id", "dropoff_zone_id"),
}
COLUMNS = {"FactTaxiDaily": [f.name for f in schemas.FACT_TAXI_DAILY.fields]}


class LandedLake:
    """Silver and Gold tables as lazy plans over the landed tables in ``base_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        calendar_years: tuple[int, int] = (2025, 2026),
        readings_as_of: str = "2025-10-31",
        readings_days: int = 90,
    ):
        self.spark = spark
        self.base_dir = base_dir
        self.calendar_years = calendar_years
        self.readings_as_of = readings_as_of
        self.readings_days = readings_days

    def landed(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.base_dir, name)

    # Silver
    @cached_property
    def cleaned_taxi_trips(self) -> DataFrame:
        return clean.clean_trips(self.landed("taxi_trips"))

    @cached_property
    def cleaned_gdp(self) -> DataFrame:
        return ingest.parse_gdp(self.landed("gdp_payloads"))

    @cached_property
    def cleaned_fx_rates(self) -> DataFrame:
        return ingest.parse_fx(self.landed("fx_rate_files"))

    # Gold
    @cached_property
    def DimDate(self) -> DataFrame:
        return model.dim_date(self.spark, *self.calendar_years)

    @cached_property
    def DimFX(self) -> DataFrame:
        return model.dim_fx(self.cleaned_fx_rates)

    @cached_property
    def DimGDP(self) -> DataFrame:
        return model.dim_gdp(self.cleaned_gdp)

    @cached_property
    def FactTaxiDaily(self) -> DataFrame:
        return model.fact_taxi_daily(self.cleaned_taxi_trips)

    # Air quality
    @cached_property
    def taxi_zones(self) -> DataFrame:
        return self.landed("taxi_zones")

    # Copies of a landed page leave first-occurrence reductions unchanged, so
    # these keep them instead of shuffling page bodies to remove them.
    @cached_property
    def station_locations(self) -> DataFrame:
        return ingest.station_locations(self.landed("aq_locations"), distinct=False)

    @cached_property
    def station_sensor_rows(self) -> DataFrame:
        return ingest.station_sensor_rows(self.landed("aq_locations"), distinct=False)

    @cached_property
    def target_sensors(self) -> DataFrame:
        return ingest.target_sensors(self.station_sensor_rows)

    @cached_property
    def DimZone(self) -> DataFrame:
        return model.dim_zone(self.station_sensor_rows, self.taxi_zones)

    @cached_property
    def sensor_day_readings(self) -> DataFrame:
        days = ingest.latest_sensor_days(self.landed("aq_sensor_days"))
        return ingest.enrich_readings(days, self.target_sensors, self.DimZone)

    @cached_property
    def readings_lookback(self) -> DataFrame:
        return ingest.lookback(self.sensor_day_readings, self.readings_as_of, self.readings_days)

    @cached_property
    def pivot_pollutants(self) -> DataFrame:
        return model.pivot_pollutants(self.readings_lookback)

    @cached_property
    def FactAirQualityDaily(self) -> DataFrame:
        return model.fact_air_quality_daily(self.pivot_pollutants)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def sql(self, statement: str) -> DataFrame:
        """The answer to a query over the Gold tables, which become temporary views under their names."""
        for name in GOLD_TABLES:
            self.table(name).createOrReplaceTempView(name)
        return self.spark.sql(statement)


class StoredLake:
    """Tables written under the lake root, read back from storage."""

    def __init__(self, spark: SparkSession, landed_dir: str | None = None, fmt: str = DEFAULT_FORMAT):
        self.spark = spark
        self.landed_dir = landed_dir
        self.fmt = fmt

    def path(self, name: str) -> str:
        return config.table_path(self.spark, LAYER_OF[name], name, self.landed_dir)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), self.fmt)

    def write(self, name: str, df: DataFrame) -> int:
        """Replace one table, in its stored layout, and return the rows written."""
        if name in ORDERED:
            df = df.repartitionByRange(*ORDERED[name]).sortWithinPartitions(*ORDERED[name])
        return overwrite_table(df, self.path(name), self.fmt, name=name)
