"""The Gold star schema: calendar, rate, GDP and station dimensions and the two daily facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylake.functions.aqi import aqi_from_pm25
from citylake.functions.dates import calendar_parts, date_key
from citylake.functions.numeric import round_ratio_half_away, round_units_half_away, sum_units
from citylake.operators.geo import nearest_zone
from citylake.operators.ingest import first_station_occurrence

# Exact sums of money and distance use whole millionths.
UNIT_SCALE = 6

POLLUTANTS = ("pm25", "no2", "o3")


def dense_key(df: DataFrame, order_cols: list[str], key: str) -> DataFrame:
    """Number rows 1, 2, 3, ... in ``order_cols`` order with no gaps.

    A global ordering runs in one task, so this is meant for dimensions
    whose size is bounded by the calendar or a code list, not for facts.
    """
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    return df.withColumn(key, F.row_number().over(w).cast("int"))


def dim_date(spark: SparkSession, start_year: int = 2025, end_year: int = 2026) -> DataFrame:
    """One row per day from 1 January ``start_year`` to 31 December ``end_year``."""
    days = spark.range(1).select(
        F.explode(
            F.sequence(
                F.make_date(F.lit(start_year), F.lit(1), F.lit(1)),
                F.make_date(F.lit(end_year), F.lit(12), F.lit(31)),
            )
        ).alias("full_date")
    )
    parts = calendar_parts("full_date")
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        *[parts[k].alias(k) for k in
          ("year", "quarter", "month", "month_name", "week", "day_of_week", "day_name", "is_weekend")],
    )


def dim_fx(cleaned_fx: DataFrame) -> DataFrame:
    """Rate dimension: dates with a rate, the rate as decimal(10,6) rounded half up, dense keys by date."""
    rated = cleaned_fx.filter(F.col("usd_eur_rate").isNotNull()).select(
        F.col("date").alias("fx_date"),
        F.col("usd_eur_rate").try_cast(T.DecimalType(10, 6)).alias("usd_eur_rate"),
    ).filter(F.col("usd_eur_rate").isNotNull())
    return dense_key(rated, ["fx_date"], "fx_key").select("fx_key", "fx_date", "usd_eur_rate")


def dim_gdp(cleaned_gdp: DataFrame) -> DataFrame:
    """GDP dimension: known values as decimal(20,2) rounded half up, dense keys by (country, year)."""
    known = cleaned_gdp.filter(F.col("gdp_usd").isNotNull()).select(
        "year",
        "country_code",
        F.col("gdp_usd").try_cast(T.DecimalType(20, 2)).alias("gdp_usd"),
    ).filter(F.col("gdp_usd").isNotNull())
    return dense_key(known, ["country_code", "year"], "gdp_key").select(
        "gdp_key", "year", "country_code", "gdp_usd"
    )


def fact_taxi_daily(trips: DataFrame) -> DataFrame:
    """Daily trip fact per pickup day, pickup zone and dropoff zone.

    Sums and means of distance, fare and tips are computed on the exact
    decimal values (whole millionths) and rounded to 2 places, halves away
    from zero. Spark aggregates partially on each partition before the
    shuffle, so a hot pickup zone is combined locally first.
    """
    s = UNIT_SCALE
    (distance, distances), (fare, fares), (tip, _) = (sum_units(c, s) for c in ("trip_distance", "fare_amount", "tip_amount"))
    grouped = trips.groupBy(
        date_key("pickup_datetime").alias("date_key"),
        F.col("pickup_location_id").alias("pickup_zone_id"),
        F.col("dropoff_location_id").alias("dropoff_zone_id"),
    ).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum(F.col("passenger_count").cast("long")).alias("total_passengers"),
        distance.alias("dist_u"),
        fare.alias("fare_u"),
        tip.alias("tip_u"),
        distances.alias("dist_n"),
        fares.alias("fare_n"),
    )
    return grouped.select(
        "date_key",
        "pickup_zone_id",
        "dropoff_zone_id",
        "total_trips",
        "total_passengers",
        round_units_half_away("dist_u", s, 2).alias("total_distance"),
        round_units_half_away("fare_u", s, 2).alias("total_fare"),
        round_units_half_away("tip_u", s, 2).alias("total_tips"),
        round_ratio_half_away("dist_u", "dist_n", s, 2).alias("avg_trip_distance"),
        round_ratio_half_away("fare_u", "fare_n", s, 2).alias("avg_fare"),
    )


def dim_zone(sensor_rows: DataFrame, centroids: DataFrame) -> DataFrame:
    """Station dimension: one row per station with a sensor, from its first sensor row.

    ``sensor_rows`` is ``station_sensor_rows``; the first row is the smallest
    (landed_at, page, location_index, sensor_index). The nearest taxi zone
    comes from ``nearest_zone`` on the station's coordinates.
    """
    order = F.struct("landed_at", "page", "location_index", "sensor_index")
    firsts = (
        sensor_rows.groupBy("location_id")
        .agg(F.min_by(F.struct("location_name", "latitude", "longitude"), order).alias("f"))
        .select("location_id", "f.location_name", "f.latitude", "f.longitude")
    )
    return zoned_stations(firsts, centroids)


def zoned_stations(stations: DataFrame, centroids: DataFrame) -> DataFrame:
    """Rows of the station dimension for stations with their name and coordinates."""
    zoned = nearest_zone(stations, centroids)
    return zoned.select(
        F.col("location_id").alias("zone_key"),
        F.col("location_id").alias("zone_id"),
        F.col("location_name").alias("zone_name"),
        "borough",
        "taxi_zone_id",
        "taxi_zone_name",
        "latitude",
        "longitude",
    )


def station_nearest_zone(locations: DataFrame, centroids: DataFrame) -> DataFrame:
    """Every distinct station (first occurrence) with its nearest centroid."""
    stations = first_station_occurrence(locations)
    return nearest_zone(stations, centroids).select(
        "location_id", "taxi_zone_id", "taxi_zone_name", "borough", "distance_km"
    )


def pivot_pollutants(readings: DataFrame, pollutants: tuple[str, ...] = POLLUTANTS) -> DataFrame:
    """One row per (date, location_id, taxi_zone_id) with a mean column per pollutant.

    Equivalent to a pivot on a fixed value list: one conditional sum and count
    per pollutant in a single aggregate. Means are exact over the 2-decimal
    values and rounded to 1 place, halves away from zero; a pollutant with no
    reading in the group is null, and a pollutant absent everywhere is still
    a column.
    """
    aggs = []
    for p in pollutants:
        total, count = sum_units(F.when(F.col("parameter") == p, F.col("value")), 2)
        aggs += [total.alias(f"{p}_u"), count.alias(f"{p}_n")]
    grouped = readings.groupBy("date", "location_id", "taxi_zone_id").agg(*aggs)
    return grouped.select(
        "date",
        "location_id",
        "taxi_zone_id",
        *[round_ratio_half_away(f"{p}_u", f"{p}_n", 2, 1).alias(p) for p in pollutants],
    )


def fact_air_quality_daily(pivoted: DataFrame) -> DataFrame:
    """Daily air-quality fact: date key, zone, pollutants as decimal(5,1) and the simplified AQI.

    Negative PM2.5 is set to null after the pivot's rounding; NO2 and ozone
    keep negatives. The AQI is computed from that PM2.5 before the cast.
    """
    pm25 = F.when(F.col("pm25") >= 0, F.col("pm25"))
    dec = T.DecimalType(5, 1)
    return pivoted.select(
        date_key(F.col("date").try_cast(T.DateType())).alias("date_key"),
        "location_id",
        "taxi_zone_id",
        pm25.try_cast(dec).alias("pm25"),
        F.col("no2").try_cast(dec).alias("no2"),
        F.col("o3").try_cast(dec).alias("o3"),
        aqi_from_pm25(pm25).alias("aqi"),
    )
