"""Reports on small frames built here, and the JSON export round trip."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from citylake.operators import reports as R
from citylake.plans import jobs
from citylake.sources import SourceNotFound, scan_first_available

RUN = dt.datetime(2025, 11, 1, 6, 30, 5)


@pytest.fixture
def fact(spark):
    return spark.createDataFrame(
        [(20251001, 1, 2, 10, 20, 1234.5, 12.345, 1.25), (20251002, 3, 4, 5, None, 1234.5, 20.0, 2.0),
         (20251003, 5, 6, 1, 1, 2.675, 2.675, 0.05)],
        "date_key int, pickup_zone_id int, dropoff_zone_id int, total_trips long, total_passengers long, "
        "total_fare double, avg_fare double, avg_trip_distance double",
    )


def test_flat_report_fields(fact):
    row = R.flat_report(fact, "2025-10", RUN, "unit").collect()[0]
    assert row.report_title == "Taxi Data Report - 2025-10" and row.export_date == "2025-11-01"
    assert row.export_time == "06:30:05" and row.row_count == 3 and row.total_trips == 16
    assert row.total_revenue == "$2,471.68" and row.total_passengers == 21
    # (12.35 + 20.00 + 2.68) / 3 = 11.6766..., cents of the stored values
    assert row.avg_fare == "$11.68"
    assert row.avg_distance == "1.1 miles"
    assert (row.top_zone_date, row.top_zone_trips, row.top_zone_revenue) == ("20251001", 10, "$1,234.50")
    assert row.notification_title == "New Report: 2025-10"
    assert row.notification_message == "Taxi data export completed. 3 records processed. Total revenue: $2,471.68"


def test_flat_report_without_optional_columns(fact):
    row = R.flat_report(fact.drop("total_passengers", "avg_trip_distance"), "p", RUN, "s").collect()[0]
    assert row.total_passengers == 0 and row.avg_distance == "0.0 miles"


def test_flat_report_of_empty_fact_fails(fact):
    with pytest.raises(Exception, match="no rows to report"):
        R.flat_report(fact.filter(F.lit(False)), "p", RUN, "s").collect()


def test_kpi_summary(fact):
    row = R.kpi_summary(fact.withColumn("avg_trip_distance", F.col("avg_trip_distance"))).collect()[0]
    assert row.total_trips == 16 and row.total_revenue == 2471.68 and row.total_passengers == 21
    assert row.avg_fare == 11.68 and row.pickup_zones == 3 and (row.first_date_key, row.last_date_key) == (20251001, 20251003)


def test_nested_report_is_valid_json(fact):
    doc = json.loads(R.nested_report(fact, "2025-10", RUN, "unit", top=2).collect()[0].report)
    assert set(doc) == {"metadata", "summary", "top_records", "notification"}
    assert [r["rank"] for r in doc["top_records"]] == [1, 2]
    assert doc["top_records"][0]["date"] == "20251001"


def test_source_fallback(spark, fact, scratch):
    good = f"{scratch}/fallback/good"
    fact.write.mode("overwrite").parquet(good)
    missing = f"{scratch}/fallback/missing"
    assert scan_first_available(spark, [missing, good]).count() == 3
    with pytest.raises(SourceNotFound):
        scan_first_available(spark, {"a": missing, "b": good}, source="a")
    with pytest.raises(SourceNotFound):
        scan_first_available(spark, [missing])


def test_json_export_round_trip(spark, data_root):
    landed = os.path.join(data_root, "sf0.001")
    exported = jobs.report_json_export(spark, landed).collect()
    direct = jobs.flat_report(spark, landed).collect()
    assert exported == direct and len(exported) == 1


def test_export_is_one_named_file(spark, fact, tmp_path):
    path = R.write_report_json(R.flat_report(fact, "2025-10", RUN, "unit"), str(tmp_path), "2025-10", RUN)
    [file] = [f for f in tmp_path.iterdir() if not f.name.startswith(".")]
    assert str(file) == path and file.name.startswith(f"taxi_report_2025-10_{RUN:%Y%m%d_%H%M%S}")
    assert json.loads(file.read_text("utf-8"))["period"] == "2025-10"


def test_an_empty_fact_is_an_error_however_it_is_read(spark, fact):
    report = R.flat_report(fact.limit(0), "2025-10", RUN, "unit")
    for read in (report.count, report.collect):
        with pytest.raises(Exception, match="no rows to report"):
            read()


def test_gold_summary_metrics(spark, data_root):
    rows = {r.metric: r.value for r in jobs.gold_summary(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert rows["rows_DimDate"] == 730.0
    assert set(rows) >= {"total_trips", "total_revenue", "avg_pm25", "avg_aqi", "avg_usd_eur_rate"}


def test_business_questions_run_holds_each_question(spark, data_root):
    landed = os.path.join(data_root, "sf0.01")
    run = jobs.business_questions_run(spark, landed)
    questions = {r.question for r in run.select("question").distinct().collect()}
    assert questions >= {"q1_demand_vs_air_quality", "q2_zone_demand_vs_pollution",
                         "q4_key_metrics", "q4_yearly_mobility", "q4_gdp_trend"}
    # Q3 has three series per busy day, and no rows when no day passes the trip threshold.
    busy_days = jobs.q3_fare_usd_eur(spark, landed).count()
    assert run.filter(F.col("question") == "q3_fare_usd_eur").count() == 3 * busy_days
    trips = {int(r.key): r.value for r in run.filter((F.col("question") == "q1_demand_vs_air_quality")
                                                     & (F.col("series") == "total_trips")).collect()
             if r.value is not None}
    direct = {r.date_key: float(r.total_trips) for r in jobs.q1_daily_trips(spark, landed).collect()}
    assert trips == direct
