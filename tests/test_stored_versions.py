"""Tables keep their versions apart, and readers never see half a write."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from citylake import config
from citylake.operators import analytics, ingest, model, reports, weather
from citylake.plans import jobs, refresh
from citylake.sources import overwrite_table, read_table, scan_first_available


def test_a_reader_keeps_its_version(spark, tmp_path):
    path = f"{tmp_path}/table"
    assert overwrite_table(spark.range(5), path) == 5
    opened = read_table(spark, path)
    assert overwrite_table(spark.range(7), path) == 7
    assert (opened.count(), read_table(spark, path).count()) == (5, 7)


def test_audits_run_beside_refreshes(spark, data_root):
    landed = f"{data_root}/sf0.001"
    audits = [jobs.check_row_counts, jobs.check_key_overlap, jobs.check_plausibility, jobs.gold_audit]
    with ThreadPoolExecutor(6) as pool:
        writes = [pool.submit(refresh.medallion, spark, landed) for _ in range(2)]
        reads = [pool.submit(lambda job=job: job(spark, landed).collect()) for job in audits]
        assert writes[0].result() == writes[1].result()
        assert [len(r.result()) > 0 for r in reads] == [True] * 4


def test_landed_folders_of_one_name_have_lakes_of_their_own(spark):
    assert config.lake_root(spark, "/a/landed") != config.lake_root(spark, "/b/landed")
    assert config.lake_root(spark, "/a/landed/") == config.lake_root(spark, "/a/landed")


def test_unreadable_first_location_is_passed_over(spark, tmp_path):
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("no table: made up for the test")
    spark.range(3).write.parquet(f"{tmp_path}/good")
    assert scan_first_available(spark, [f"{tmp_path}/broken", f"{tmp_path}/good"]).count() == 3


def test_huge_values_count_in_the_trip_fact(spark):
    when = datetime(2025, 10, 1, 8)
    trips = [(when, 1, 2, 1, 1.0, 10.0, None), (when, 1, 2, 1, 1e13, 5000.25, 0.1)]
    names = "pickup_datetime timestamp, pickup_location_id int, dropoff_location_id int, passenger_count int, trip_distance double, fare_amount double, tip_amount double"
    row = model.fact_taxi_daily(spark.createDataFrame(trips, names)).first()
    assert (row["total_distance"], row["avg_trip_distance"]) == (1e13 + 1, 5e12 + 0.5)
    assert (row["total_fare"], row["avg_fare"], row["total_tips"]) == (5010.25, 2505.13, 0.1)


def test_values_of_any_size_count_in_reports(spark):
    when = datetime(2025, 10, 1, 8)
    trips = [(when, 1, 2, 1, 1.0, 10.0, 0.0), (when, 3, 2, 1, 1.0, 1e17, 0.0), (when, 4, 2, 1, 1.0, 20.0, 0.0)]
    names = "pickup_datetime timestamp, pickup_location_id int, dropoff_location_id int, passenger_count int, trip_distance double, fare_amount double, tip_amount double"
    fact = model.fact_taxi_daily(spark.createDataFrame(trips, names))
    summary = reports.kpi_summary(fact).first()
    near = lambda value: pytest.approx(value, rel=1e-15)
    assert (summary["total_revenue"], summary["avg_fare"], summary["avg_distance"]) == (near(1e17 + 30), near((1e17 + 30) / 3), 1.0)
    assert analytics.yearly_mobility(fact).first()["total_revenue"] == near(1e17 + 30)
    assert {r["pickup_zone_id"]: r["avg_fare"] for r in analytics.fare_by_zone(fact).collect()} == {1: 10.0, 3: 1e17, 4: 20.0}
    assert analytics.daily_fare_complete_days(fact, min_trips=2).first()["avg_fare_usd"] == near((1e17 + 30) / 3)
    readings = spark.createDataFrame([("2025-10-01", 1, 2, "no2", 1e17), ("2025-10-01", 1, 2, "no2", 3e17)], "date string, location_id long, taxi_zone_id int, parameter string, value double")
    assert model.pivot_pollutants(readings).first()["no2"] == 2e17


def test_only_arrays_hold_gdp_records_and_only_numbers_are_readings(spark):
    body = '[{"page": 1}, {"country": {"id": "US"}, "date": "2020", "value": 1}]'
    payload = spark.createDataFrame([(1, datetime(2025, 1, 1), body)], "payload_id long, landed_at timestamp, body string")
    assert ingest.parse_gdp(payload).count() == 0
    texts = spark.createDataFrame([("1.5",), ("-2e3",), ("NaN",), ("1d",), ("Infinity",), ("n/a",)], "t string")
    assert [r[0] for r in texts.select(weather._number(F.col("t"))).collect()] == [1.5, -2000.0, None, None, None, None]
