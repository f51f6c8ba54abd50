"""KPI summaries and export reports over the Gold layer.

Each report is one aggregate over its input followed by formatting in a
single ``select``; nothing is collected to the driver. An empty trip fact
makes the flat report fail at run time through ``raise_error``.
"""

from __future__ import annotations

from collections.abc import Mapping
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.functions.formatting import dollars
from citylake.functions.numeric import round_ratio_half_away, round_ratio_half_even, sum_units
from citylake.operators.analytics import top_n

REPORT_TITLE = "Taxi Data Report - "
TITLE_PREFIX = "New Report: "


def kpi_summary(trip_fact: DataFrame) -> DataFrame:
    """Trips, revenue, passengers, mean fare and distance, zone counts and the date range."""
    (revenue, _), (fare, fares), (distance, distances) = (sum_units(c, 2) for c in ("total_fare", "avg_fare", "avg_trip_distance"))
    return trip_fact.agg(
        F.sum("total_trips").alias("total_trips"),
        revenue.alias("rev_u"),
        F.sum("total_passengers").alias("total_passengers"),
        fare.alias("fare_u"),
        fares.alias("fare_n"),
        distance.alias("dist_u"),
        distances.alias("dist_n"),
        F.count_distinct("pickup_zone_id").alias("pickup_zones"),
        F.count_distinct("dropoff_zone_id").alias("dropoff_zones"),
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
    ).select(
        "total_trips",
        (F.col("rev_u").cast("double") / 100).alias("total_revenue"),
        "total_passengers",
        round_ratio_half_away("fare_u", "fare_n", 2, 2).alias("avg_fare"),
        round_ratio_half_away("dist_u", "dist_n", 2, 2).alias("avg_distance"),
        "pickup_zones",
        "dropoff_zones",
        "first_date_key",
        "last_date_key",
    )


def _top_record(cols: set[str]) -> Column:
    rec = F.struct(
        F.col("date_key"), F.col("total_trips") if "total_trips" in cols else F.lit(None).cast("long"),
        F.col("total_fare"),
    )
    order = F.struct(
        F.col("total_fare"),
        -F.col("date_key").cast("long"),
        -F.col("pickup_zone_id").cast("long"),
        -F.col("dropoff_zone_id").cast("long"),
    )
    return F.max_by(rec, F.when(F.col("total_fare").isNotNull(), order))


def flat_report(
    trip_fact: DataFrame,
    period: str,
    run_time: datetime,
    source: str,
    title_prefix: str = TITLE_PREFIX,
) -> DataFrame:
    """The 16-field flat export report over the trip fact.

    ``period`` is a label and filters nothing; ``run_time`` is written as
    given, in its own wall time. Decimal places round half to even on the
    exact values. Missing passenger or distance columns count as
    0; an empty fact raises an error when the report runs.
    """
    cols = set(trip_fact.columns)
    zero_long = F.lit(0).cast("long")
    agg = trip_fact.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("total_trips").alias("total_trips"),
        sum_units("total_fare", 2)[0].alias("rev_u"),
        (F.sum("total_passengers") if "total_passengers" in cols else zero_long).alias("total_passengers"),
        sum_units("avg_fare", 2)[0].alias("fare_u"),
        sum_units("avg_fare", 2)[1].alias("fare_n"),
        (sum_units("avg_trip_distance", 2)[0] if "avg_trip_distance" in cols else zero_long).alias("dist_u"),
        (sum_units("avg_trip_distance", 2)[1] if "avg_trip_distance" in cols else zero_long).alias("dist_n"),
        _top_record(cols).alias("top"),
    )
    revenue = dollars(F.col("rev_u").cast("decimal(38,0)") / 100)
    avg_fare = dollars(round_ratio_half_even("fare_u", "fare_n", 2, 2), separators=False)
    mean_dist = F.coalesce(round_ratio_half_even("dist_u", "dist_n", 2, 1), F.lit(0.0))
    distance = F.concat(F.regexp_replace(F.format_number(mean_dist, 1), ",", ""), F.lit(" miles"))
    # A filter, so that the check runs whichever columns are asked for.
    empty = F.raise_error(F.lit("the trip fact has no rows to report")).cast("boolean")
    return agg.where(F.when(F.col("row_count") == 0, empty).otherwise(True)).select(
        F.concat(F.lit(REPORT_TITLE), F.lit(period)).alias("report_title"),
        F.lit(period).alias("period"),
        F.lit(run_time.strftime("%Y-%m-%d")).alias("export_date"),
        F.lit(run_time.strftime("%H:%M:%S")).alias("export_time"),
        F.lit(source).alias("source"),
        "row_count",
        "total_trips",
        revenue.alias("total_revenue"),
        F.coalesce(F.col("total_passengers").cast("long"), zero_long).alias("total_passengers"),
        avg_fare.alias("avg_fare"),
        distance.alias("avg_distance"),
        F.format_string("%08d", F.col("top.date_key")).alias("top_zone_date"),
        F.col("top.total_trips").alias("top_zone_trips"),
        dollars(F.col("top.total_fare")).alias("top_zone_revenue"),
        F.concat(F.lit(title_prefix), F.lit(period)).alias("notification_title"),
        F.concat(
            F.lit("Taxi data export completed. "),
            F.col("row_count").cast("string"),
            F.lit(" records processed. Total revenue: "),
            revenue,
        ).alias("notification_message"),
    )


def nested_report(
    trip_fact: DataFrame,
    period: str,
    run_time: datetime,
    source: str,
    top: int = 3,
    title_prefix: str = TITLE_PREFIX,
) -> DataFrame:
    """One JSON document with ``metadata``, ``summary``, ``top_records`` and ``notification``.

    Returns a single ``report`` string column. The top records are the ``top``
    fact rows by revenue (ties by the grain keys), so at most ``top`` rows are
    gathered.
    """
    kpi = kpi_summary(trip_fact)
    order = [F.col("total_fare").desc(), F.col("date_key"), F.col("pickup_zone_id"), F.col("dropoff_zone_id")]
    records = top_n(trip_fact.filter(F.col("total_fare").isNotNull()), top, order).select(
        F.struct(
            "rank",
            F.format_string("%08d", F.col("date_key")).alias("date"),
            F.col("pickup_zone_id").alias("zone"),
            F.col("total_trips").alias("trips"),
            dollars("total_fare").alias("revenue"),
            dollars("avg_fare").alias("avg_fare"),
        ).alias("rec")
    )
    tops = records.agg(F.sort_array(F.collect_list("rec")).alias("top_records"))
    summary = kpi.select(
        F.struct(
            "total_trips",
            dollars(F.col("total_revenue")).alias("total_revenue"),
            "total_passengers",
            dollars(F.col("avg_fare"), separators=False).alias("avg_fare"),
            F.concat(F.col("avg_distance").cast("string"), F.lit(" miles")).alias("avg_distance"),
            "pickup_zones",
            "dropoff_zones",
            F.format_string("%08d", F.col("first_date_key")).alias("first_date"),
            F.format_string("%08d", F.col("last_date_key")).alias("last_date"),
        ).alias("summary")
    )
    stacked = summary.unionByName(tops, allowMissingColumns=True)
    both = stacked.agg(
        F.first("summary", ignorenulls=True).alias("summary"),
        F.first("top_records", ignorenulls=True).alias("top_records"),
    )
    doc = F.struct(
        F.struct(
            F.concat(F.lit(REPORT_TITLE), F.lit(period)).alias("report_title"),
            F.lit(period).alias("period"),
            F.lit(run_time.strftime("%Y-%m-%dT%H:%M:%S")).alias("generated_at"),
            F.lit(source).alias("source"),
        ).alias("metadata"),
        F.col("summary"),
        F.coalesce(F.col("top_records"), F.array()).alias("top_records"),
        F.struct(
            F.concat(F.lit(title_prefix), F.lit(period)).alias("title"),
            F.concat(
                F.lit("Taxi data export completed. Total revenue: "), F.col("summary.total_revenue")
            ).alias("message"),
        ).alias("notification"),
    )
    return both.select(F.to_json(doc).alias("report"))


def gold_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Gold metrics as (metric, value) rows: table sizes, trips, revenue, PM2.5, AQI and rate."""
    parts = []
    for name in ("DimDate", "DimFX", "DimGDP", "DimZone", "FactTaxiDaily", "FactAirQualityDaily"):
        df = tables[name]
        measures = [F.struct(F.lit(f"rows_{name}").alias("metric"), F.count(F.lit(1)).cast("double").alias("value"))]
        if name == "FactTaxiDaily":
            measures += [
                F.struct(F.lit("total_trips").alias("metric"), F.sum("total_trips").cast("double").alias("value")),
                F.struct(F.lit("total_revenue").alias("metric"),
                         (sum_units("total_fare", 2)[0].cast("double") / 100).alias("value")),
            ]
        if name == "FactAirQualityDaily":
            has = F.col("pm25").isNotNull()
            pm_total, pm_count = sum_units(F.when(has, F.col("pm25")), 1)
            measures += [
                F.struct(F.lit("avg_pm25").alias("metric"),
                         F.try_divide(pm_total.cast("double"), pm_count.cast("double") * 10).alias("value")),
                F.struct(F.lit("avg_aqi").alias("metric"),
                         F.avg(F.when(has, F.col("aqi").cast("double"))).alias("value")),
            ]
        if name == "DimFX":
            measures.append(F.struct(F.lit("avg_usd_eur_rate").alias("metric"),
                                     F.avg(F.col("usd_eur_rate").cast("double")).alias("value")))
        parts.append(df.agg(F.array(*measures).alias("m")).select(F.inline("m")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_file_name(period: str, run_time: datetime) -> str:
    """File name of an exported report: the period, the run time and a mark of this export."""
    safe = "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in period)
    return f"taxi_report_{safe}_{run_time.strftime('%Y%m%d_%H%M%S')}_{uuid.uuid4().hex[:8]}.json"


def write_report_json(report: DataFrame, folder: str, period: str, run_time: datetime) -> str:
    """Write the one report row as a UTF-8 JSON file of its own into ``folder`` and return the file's path."""
    path = f"{folder.rstrip('/')}/{report_file_name(period, run_time)}"
    report.coalesce(1).write.option("encoding", "UTF-8").json(f"{path}.parts")
    hadoop = report.sparkSession._jvm.org.apache.hadoop.fs.Path
    parts = hadoop(f"{path}.parts")
    files = parts.getFileSystem(report.sparkSession._jsc.hadoopConfiguration())
    [written] = files.globStatus(hadoop(parts, "part-*"))
    if not files.rename(written.getPath(), hadoop(path)):
        raise OSError(f"cannot create {path}")
    files.delete(parts, True)
    return path
