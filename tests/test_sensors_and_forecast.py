"""Sensor checks, demand forecasts and rejected records, on rows worked out by hand."""

import os
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from citylake import schemas
from citylake.operators.forecast import zone_demand_forecast
from citylake.operators.geo import pairs_within
from citylake.operators.rejects import quarantine_rejects, quarantined_rows
from citylake.operators.sensors import neighbour_differences
from citylake.plans import jobs
from citylake.sources import read_table


def test_pairs_equal_a_comparison_of_all_points(spark):
    rng = np.random.default_rng(7)
    places = [(i, float(lat), float(lon)) for i, (lat, lon) in enumerate(rng.uniform((-90, -180), (90, 180), (150, 2)))]
    places += [(200, 10.0, 179.99), (201, 10.0, -179.99), (202, 90.0, 5.0), (203, 89.99, -120.0), (204, None, 1.0), (205, 10.0, 179.99)]
    points = spark.createDataFrame(places, "id int, latitude double, longitude double")

    def km(a, b):
        la, lo, lb, lp = np.radians([*a[1:], *b[1:]])
        h = np.sin((lb - la) / 2) ** 2 + np.cos(la) * np.cos(lb) * np.sin((lp - lo) / 2) ** 2
        return 2 * 6371 * np.arcsin(np.sqrt(min(1.0, h)))

    known = [p for p in places if p[1] is not None]
    for radius in (5.0, 900.0, 30000.0):
        found = [tuple(r) for r in pairs_within(points, "id", radius).collect()]
        want = {(a[0], b[0]) for a in known for b in known if a[0] != b[0] and km(a, b) <= radius}
        assert len(found) == len(set(found)) and set(found) == want


def test_differences_from_neighbours(spark):
    # Stations 1, 2 and 3 lie within 5 km; station 4 is far away and 5 has no place.
    stations = spark.createDataFrame(
        [(1, 40.70, -74.0), (2, 40.72, -74.0), (3, 40.74, -74.0), (4, 41.70, -74.0), (5, None, None)],
        "zone_id long, latitude double, longitude double",
    )
    readings = [
        (1, 11, "d1", 10.0), (1, 12, "d1", 99.0), (2, 21, "d1", 4.0), (3, 31, "d1", 6.0),
        (1, 11, "d2", 2.0), (2, 21, "d2", 5.0), (1, 11, "d3", 7.0), (4, 41, "d1", 1.0), (5, 51, "d1", 1.0),
    ]
    frame = spark.createDataFrame(readings, "location_id long, sensor_id long, date string, value double")
    found = {r["sensor_id"]: tuple(r)[1:] for r in neighbour_differences(frame, stations).collect()}
    assert found == {
        # 10 against the mean of 4 and 6, then 2 against 5; the third day has no neighbour.
        11: (1, 2, 2, 1.0, 4.0),
        12: (1, 2, 1, 94.0, 94.0),
        21: (2, 3, 2, pytest.approx((4 - 115 / 3 + 3) / 2), pytest.approx((115 / 3 - 4 + 3) / 2)),
        31: (3, 3, 1, pytest.approx(6 - 113 / 3), pytest.approx(113 / 3 - 6)),
    }


def _most_rows(plan):
    """The most rows that any step of an executed plan gave out."""
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        return _most_rows(plan.executedPlan())
    if plan.getClass().getSimpleName().endswith("QueryStageExec"):
        return _most_rows(plan.plan())
    own = plan.metrics().get("numOutputRows")
    below = [_most_rows(plan.children().apply(i)) for i in range(plan.children().size())]
    return max([own.get().value() if own.isDefined() else 0, *below])


def test_crowded_sensors_are_compared_without_a_row_for_each_pair(spark):
    rng = np.random.default_rng(3)
    places = [(i, float(lat), float(lon)) for i, (lat, lon) in enumerate(rng.uniform((40.6, -74.1), (40.9, -73.7), (200, 2)))]
    readings = [(i % 200, 1000 + i, f"d{d}", float(rng.integers(0, 900)) / 10) for i in range(400) for d in range(5) if rng.random() < 0.4]
    stations = spark.createDataFrame(places, "zone_id long, latitude double, longitude double")
    frame = spark.createDataFrame(readings, "location_id long, sensor_id long, date string, value double")

    near = {(r["id"], r["other"]) for r in pairs_within(stations.withColumnRenamed("zone_id", "id"), "id", 10.0).collect()}
    wanted = {}
    for place, sensor, date, value in readings:
        others = [(s, v) for p, s, d, v in readings if d == date and (place, p) in near]
        if others:
            met, differences = wanted.setdefault((sensor, place), (set(), []))
            met.update(s for s, _ in others)
            differences.append(value - np.mean([v for _, v in others]))
    wanted = {key: (len(met), len(d), pytest.approx(np.mean(d)), pytest.approx(np.mean(np.abs(d)))) for key, (met, d) in wanted.items()}

    compared = neighbour_differences(frame, stations)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in compared.collect()} == wanted
    assert 0 < _most_rows(compared._jdf.queryExecution().executedPlan()) <= 27 * 400
    in_parts = neighbour_differences(frame, stations, side=30)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in in_parts.collect()} == wanted


def _trips(spark, rows):
    return spark.createDataFrame(rows, "t string, pickup_location_id int").select(F.col("t").cast("timestamp_ntz").alias("pickup_datetime"), "pickup_location_id")


def test_forecast_beats_the_mean_of_earlier_weeks_and_ignores_later_trips(spark):
    rng, start = np.random.default_rng(9), datetime(2025, 10, 24)
    rows, counts = [], {}
    for hour in range(-21 * 24, 7 * 24):
        at = start + timedelta(hours=hour)
        for zone in range(1, 13):
            # Zone 12 is busy by night, all others by day.
            busy = (at.hour < 8) == (zone == 12)
            counts[zone, hour] = rng.poisson(zone * (0.5 if busy else 0.05))
            rows += [(str(at + timedelta(minutes=m)), zone) for m in range(counts[zone, hour])]
    rows += [("2025-10-24 05:00:00", 50), ("2024-01-01 00:00:00", 51), ("2025-11-30 00:00:00", 1)]
    found = zone_demand_forecast(_trips(spark, rows), "2025-10-24T00:00").collect()
    assert {r["zone_id"] for r in found} == {*range(1, 13), 51} and len(found) == 13 * 168
    errors = np.zeros(2)
    for r in found:
        hour = (r["hour_start"] - start) // timedelta(hours=1)
        usual = sum(counts.get((r["zone_id"], hour - 168 * week), 0) for week in (1, 2, 3)) / 3
        assert r["actual_trips"] == counts.get((r["zone_id"], hour), 0) and r["predicted_trips"] >= 0
        errors += [(r["predicted_trips"] - r["actual_trips"]) ** 2, (usual - r["actual_trips"]) ** 2]
    assert errors[0] <= 0.9 * errors[1]
    past = [row for row in rows if row[0] < "2025-10-24"]
    again = zone_demand_forecast(_trips(spark, past), "2025-10-24T00:00").collect()
    key = lambda r: (r["zone_id"], r["hour_start"], r["predicted_trips"])
    assert sorted(map(key, again)) == sorted(map(key, found))


def test_rejected_records_can_be_landed_again(spark, tmp_path):
    # All bodies are made up for this test, broken ones included.
    at = datetime(2025, 10, 1, 5, 6, 7, 123456, tzinfo=timezone.utc)

    def table(name, rows):
        schema = schemas.LANDED[name]
        return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)

    trip = lambda distance, fare: {"tpep_pickup_datetime": datetime(2025, 10, 1, 1, 2, 3, 4), "trip_distance": distance, "fare_amount": fare}
    day = lambda key, status, body: {"fetch_id": key, "http_status": status, "body": body, "fetched_at": at}
    rates = 'note\r\nKEY,OBS_VALUE,TIME_PERIOD\r\na,1.5,2025-10-01\r\nb,,2025-10-02\r\n"c,d",NaN,2025-10-03\r\n\r\n'
    landed = {
        "taxi_trips": table("taxi_trips", [trip(1.0, 2.0), trip(0.0, -1.0), trip(None, 1.0), trip(1.0, None), trip(1.0, float("-inf")), trip(1.0, 2.0)]),
        "fx_rate_files": table("fx_rate_files", [{"file_id": 1, "landed_at": at, "file_name": "r.csv", "body": rates}, {"file_id": 2, "body": "no header"}]),
        "gdp_payloads": table("gdp_payloads", [{"payload_id": i, "body": b} for i, b in enumerate(['[{}, []]', '[{"message": []}]', "[{}, null]", "oops"])]),
        "aq_locations": table("aq_locations", [{"page_id": i, "body": b} for i, b in [(1, '{"results": []}'), (1, '{"results": []}'), (2, '{"results": [{"id": 1}'), (2, '{"results": [{"id": 1}')]]),
        "aq_sensor_days": table("aq_sensor_days", [
            day(1, 200, '{"meta": {}, "results": [{"value": 1}]}'), day(2, 500, '{"results": []}'), day(3, None, "x"), day(4, 200, '{"results": {}}'),
            day(5, 200, None), day(6, 200, '{"results": []} and more'), day(7, 200, '{"results": null}'), day(4, 200, '{"results": {}}'),
        ]),
        "weather_fetches": table("weather_fetches", [{"fetch_id": i, "body": b} for i, b in enumerate(['{"hourly": {"time": [], "x": [1]}}', '{"hourly": {}}', '{"hourly": {"time": ["a"]}'])]),
    }
    path = f"{tmp_path}/quarantine"
    assert {tuple(r)[:2]: r["records"] for r in quarantine_rejects(landed, path).collect()} == {
        ("taxi_trips", "distance"): 2, ("taxi_trips", "fare"): 2, ("taxi_trips", "accepted"): 2,
        ("fx_rate_files", "rate"): 2, ("fx_rate_files", "accepted"): 1,
        ("gdp_payloads", "body"): 3, ("gdp_payloads", "accepted"): 1,
        ("aq_locations", "body"): 1, ("aq_locations", "accepted"): 1,
        ("aq_sensor_days", "status"): 2, ("aq_sensor_days", "body"): 4, ("aq_sensor_days", "accepted"): 1,
        ("weather_fetches", "body"): 2, ("weather_fetches", "accepted"): 1,
    }
    kept = read_table(spark, path)
    back = lambda name: sorted(quarantined_rows(kept, name).collect(), key=str)
    usable = (F.col("trip_distance") > 0) & (F.col("fare_amount") > 0)
    assert back("taxi_trips") == sorted(landed["taxi_trips"].where(~F.coalesce(usable, F.lit(False))).collect(), key=str)
    bad_days = landed["aq_sensor_days"].where("fetch_id not in (1)").distinct()
    assert back("aq_sensor_days") == sorted(bad_days.collect(), key=str)
    assert [r["body"] for r in back("fx_rate_files")] == ['KEY,OBS_VALUE,TIME_PERIOD\n"c,d",NaN,2025-10-03', "KEY,OBS_VALUE,TIME_PERIOD\nb,,2025-10-02"]


def test_landed_tables_as_a_whole(spark, data_root):
    landed = os.path.join(data_root, "odd")
    counts = jobs.landing_rejects(spark, landed).collect()
    trips = spark.read.parquet(f"{landed}/taxi_trips.parquet").count()
    assert sum(r["records"] for r in counts if r["table_name"] == "taxi_trips") == trips
    rows = jobs.zone_demand_forecast(spark, landed).count()
    assert rows > 0 and rows % 168 == 0
    assert jobs.sensor_neighbour_check(spark, landed).where("days < 1 or neighbours < 1").count() == 0
