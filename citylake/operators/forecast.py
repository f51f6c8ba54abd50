"""Forecasts of taxi demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEK = 7 * 24


def zone_demand_forecast(trips: DataFrame, cutoff: str, weeks: int = 3) -> DataFrame:
    """Expected and actual pickups of each zone in every hour of the week from ``cutoff`` on.

    ``trips`` have ``pickup_datetime`` and ``pickup_location_id``. A zone's own counts
    for an hour of the week are few and vary by chance. So they are drawn towards what
    the zone's total and the city's weekly rhythm suggest: all the way where the counts
    vary no more than chance would make them, less where the zone has a rhythm of its
    own. Only the ``weeks`` before the cutoff count. Zones first seen later are absent;
    those not seen in these weeks have a forecast of 0.
    """
    start = F.lit(cutoff).cast("timestamp_ntz")
    pickup = F.col("pickup_datetime")
    ahead = F.date_diff(pickup, start) * 24 + F.hour(pickup) - F.hour(start)
    cells = (
        trips.select(F.col("pickup_location_id").alias("zone_id"), ahead.alias("ahead"))
        .where(F.col("ahead") < WEEK)
        .groupBy("zone_id", F.pmod("ahead", F.lit(WEEK)).alias("slot"))
        .agg(
            F.count_if(F.col("ahead") < 0).alias("earlier"),
            F.count_if(F.col("ahead").between(-WEEK * weeks, -1)).alias("past"),
            F.count_if(F.col("ahead") >= 0).alias("actual"),
        )
    )
    # At most one entry for each hour of the week, so a zone stays small however many trips it has.
    zones = cells.groupBy("zone_id").agg(
        F.sum("earlier").alias("earlier"),
        F.map_from_entries(F.collect_list(F.struct("slot", F.struct("past", "actual")))).alias("hours"),
    )
    counts = F.try_element_at("hours", F.col("slot"))
    grid = zones.where("earlier > 0").select("zone_id", "hours", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))).alias("slot")).select(
        "zone_id", "slot",
        F.coalesce(counts["past"], F.lit(0)).alias("past"),
        F.coalesce(counts["actual"], F.lit(0)).alias("actual_trips"),
    )
    zone = Window.partitionBy("zone_id")
    city = grid.withColumn("city", F.sum("past").over(Window.partitionBy("slot")))
    expected = F.try_divide(F.sum("past").over(zone) * F.col("city"), F.sum("city").over(zone))
    usual = city.withColumn("usual", F.coalesce(expected, F.lit(0.0)))
    # Counts of pure chance have a variance equal to their mean; the rest is the zone's own rhythm.
    own = F.sum(F.pow(F.col("past") - F.col("usual"), 2) - F.col("past")).over(zone)
    share = F.greatest(F.lit(0.0), own) / F.sum(F.pow("usual", 2)).over(zone)
    drawn = F.col("usual") * (1 + F.col("share") * F.col("past")) / (1 + F.col("share") * F.col("usual"))
    return usual.withColumn("share", F.when(F.sum("past").over(zone) > 0, share).otherwise(0.0)).select(
        "zone_id",
        (start + F.make_dt_interval(hours=F.col("slot"))).alias("hour_start"),
        (drawn / weeks).alias("predicted_trips"),
        "actual_trips",
    )
