"""How taxi demand goes with air quality and weather, and what it earns in euros."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions.dates import date_key_to_date
from citylake.functions.numeric import sum_units
from citylake.operators.analytics import exact_mean

CITY = "city"
CITY_TIME_ZONE = "America/New_York"


def _by_day_and_zone(fact: DataFrame, zone_col: str, *measures: Column) -> DataFrame:
    """Measures for each day of the whole city and of each zone, in one pass; rows without a zone count in the city."""
    rows = fact.where("date_key is not null").withColumn("zone_id", F.col(zone_col))
    day, zone = F.col("date_key"), F.col("zone_id")
    found = rows.groupingSets([[day, zone], [day]], day, zone).agg(F.grouping(zone).alias("whole"), *measures)
    return (
        found.withColumn("zone", F.when(F.col("whole") == 1, CITY).otherwise(F.col("zone_id").cast("string")))
        .where("zone is not null").drop("zone_id", "whole")
    )


def traffic_pm25_correlation(trip_fact: DataFrame, air_fact: DataFrame) -> DataFrame:
    """Whether days with many trips are days with high PM2.5: for the city and each zone, on all days, weekdays and weekends.

    Each day pairs its trips with the unweighted mean of its PM2.5 readings; days
    without either don't count. ``correlation`` is Pearson's, null below three days or
    where a figure never changes.
    """
    total, count = sum_units("pm25", 1)
    trips = _by_day_and_zone(trip_fact, "pickup_zone_id", F.sum("total_trips").alias("trips"))
    air = _by_day_and_zone(air_fact.where("pm25 is not null"), "taxi_zone_id", total.alias("pm_u"), count.alias("pm_n"))
    days = trips.join(air, ["zone", "date_key"]).where("trips is not null").select(
        "zone", F.col("trips").cast("double").alias("trips"), exact_mean("pm_u", "pm_n", 1).alias("pm25"),
        F.explode(F.array(F.lit("all"), F.when(F.weekday(date_key_to_date("date_key")) < 5, "weekday").otherwise("weekend"))).alias("day_type"),
    )
    varied = (F.min("trips") < F.max("trips")) & (F.min("pm25") < F.max("pm25"))
    # Not F.corr, which divides by zero where a figure never changes.
    pearson = F.try_divide(F.covar_pop("trips", "pm25"), F.stddev_pop("trips") * F.stddev_pop("pm25"))
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson))
    return days.groupBy("zone", "day_type").agg(
        F.count("*").alias("days"),
        F.avg("trips").alias("avg_trips"),
        F.avg("pm25").alias("avg_pm25"),
        F.when((F.count("*") >= 3) & varied, within).alias("correlation"),
    )


def demand_vs_weather(trips: DataFrame, series: DataFrame, location: str, time_zone: str = CITY_TIME_ZONE) -> DataFrame:
    """Trips of each hour beside its weather, and as a percentage of what that weekday and hour usually see.

    ``trips`` have ``pickup_datetime`` as wall time of ``time_zone``. A time that a clock
    change skips or repeats is read with the offset before the change. Only hours with
    trips and weather appear, so there are no more rows than hours.
    """
    pickup = F.to_utc_timestamp(F.col("pickup_datetime").cast("timestamp"), time_zone)
    hours = trips.groupBy(F.date_trunc("hour", pickup).alias("hour_start")).agg(F.count("*").alias("trips"))
    weather = series.where(F.col("location") == location).select(
        F.col("ts").alias("hour_start"), "temperature_c", "precipitation_mm", "wind_speed_kmh"
    )
    local = F.from_utc_timestamp("hour_start", time_zone)
    usual = F.avg("trips").over(Window.partitionBy(F.dayofweek(local), F.hour(local)))
    return hours.join(weather, "hour_start").select(
        "hour_start", "trips", "temperature_c", "precipitation_mm", "wind_speed_kmh",
        usual.alias("typical_trips"), (100 * F.col("trips") / usual).alias("demand_pct"),
    )


def net_revenue_eur(raw_trips: DataFrame, fx_dim: DataFrame) -> DataFrame:
    """Charges, refunds and net revenue of each day, also in euros at the latest rate known on that day.

    Every raw trip counts; refunds are those with a negative total. Days and rates have
    one row per calendar day, so one task can hold them side by side.
    """
    amount = F.col("total_amount")
    sums = raw_trips.groupBy(F.to_date("tpep_pickup_datetime").alias("day")).agg(
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0.0)).alias("charged_usd"),
        F.coalesce(F.sum(F.when(amount < 0, -amount)), F.lit(0.0)).alias("refunded_usd"),
    )
    rates = fx_dim.select(F.col("fx_date").alias("day"), F.struct(F.col("fx_date").alias("rate_date"), "usd_eur_rate").alias("rate"))
    latest = F.last("rate", ignorenulls=True).over(Window.orderBy("day", F.col("rate").isNull()))
    net = F.col("charged_usd") - F.col("refunded_usd")
    return (
        sums.unionByName(rates, allowMissingColumns=True).withColumn("rate", latest).where("charged_usd is not null")
        .select(
            "day", "charged_usd", "refunded_usd", net.alias("net_usd"), "rate.rate_date", "rate.usd_eur_rate",
            (net / F.col("rate.usd_eur_rate").cast("double")).alias("net_eur"),
        )
    )
