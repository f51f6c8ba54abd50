"""Operators on small frames built here: the edge cases each one must get right."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from citylake import schemas
from citylake.operators import analytics as A
from citylake.operators import clean, geo, ingest, model

TRIP_COLS = [f.name for f in schemas.RAW_TAXI_TRIPS.fields]


def _trips(spark, rows):
    """Raw trips from (pickup, pu, do, passengers, distance, fare, tip) tuples."""
    full = []
    for pickup, pu, do, pax, dist, fare, tip in rows:
        full.append((1, pickup, pickup, pax, dist, 1, "N", pu, do, 1, fare, 0.0, 0.5, tip, 0.0, 1.0,
                     None if fare is None else fare + (tip or 0), 2.5, 0.0, 0.0))
    return spark.createDataFrame(full, schemas.RAW_TAXI_TRIPS)


def test_clean_drops_bad_distance_and_fare(spark):
    t = dt.datetime(2025, 10, 1, 8)
    raw = _trips(spark, [
        (t, 1, 2, 1, 1.0, 10.0, 1.0),
        (t, 1, 2, 1, 0.0, 10.0, 1.0),
        (t, 1, 2, 1, -1.0, 10.0, 1.0),
        (t, 1, 2, 1, None, 10.0, 1.0),
        (t, 1, 2, 1, 1.0, 0.0, 1.0),
        (t, 1, 2, 1, 1.0, -5.0, 1.0),
        (t, 1, 2, None, 1.0, None, 1.0),
        (t, 1, 2, None, 1.0, 10.0, None),
        (t, 1, 2, None, 1.0, 10.0, None),
    ])
    out = clean.clean_trips(raw)
    assert out.columns == [f.name for f in schemas.CLEANED_TAXI_TRIPS.fields]
    assert out.count() == 3  # repeated rows stay repeated


def test_fact_rounds_exact_sums_and_counts_all_rows(spark):
    t = dt.datetime(2025, 10, 1, 8)
    raw = _trips(spark, [
        (t, 5, 6, None, 0.005, 1.005, None),
        (t, 5, 6, None, 0.005, 1.005, None),
        (t + dt.timedelta(hours=20), 5, 6, 2, 1.0, 3.0, 0.5),
    ])
    fact = model.fact_taxi_daily(clean.clean_trips(raw)).orderBy("date_key").collect()
    first = fact[0]
    assert first.date_key == 20251001 and first.total_trips == 2
    assert first.total_passengers is None and first.total_tips is None
    assert first.total_fare == 2.01 and first.avg_fare == 1.01  # 1.005 exactly, halves away from zero
    assert first.total_distance == 0.01 and first.avg_trip_distance == 0.01
    assert fact[1].date_key == 20251002 and fact[1].total_passengers == 2


def test_fare_by_zone_is_a_mean_of_group_means(spark):
    fact = spark.createDataFrame(
        [(20251001, 7, 1, 1, 10.0), (20251001, 7, 2, 9, 20.0)],
        "date_key int, pickup_zone_id int, dropoff_zone_id int, total_trips long, avg_fare double",
    )
    row = A.fare_by_zone(fact).collect()[0]
    assert row.trips == 10 and row.avg_fare == 15.0


def test_busy_days_threshold_is_strict(spark):
    fact = spark.createDataFrame(
        [(20251001, 1, 10000, 10.0), (20251002, 1, 10001, 12.0)],
        "date_key int, pickup_zone_id int, total_trips long, avg_fare double",
    )
    assert [r.date_key for r in A.daily_fare_complete_days(fact).collect()] == [20251002]


def test_top_zones_cut_before_the_join(spark):
    zones = spark.createDataFrame([(z, 100 - z, 10.0) for z in range(1, 22)],
                                  "pickup_zone_id int, trips long, avg_fare double")
    top = A.top_zones_by_trips(zones, 20)
    assert top.count() == 20
    pm = spark.createDataFrame([(21, 5.0), (None, 9.0)], "taxi_zone_id int, avg_pm25 double")
    assert A.zone_demand_vs_pollution(top, pm).count() == 0


def test_top_ties_break_on_zone_id(spark):
    zones = spark.createDataFrame([(3, 5, 1.0), (1, 5, 1.0), (2, 9, 1.0)],
                                  "pickup_zone_id int, trips long, avg_fare double")
    got = [(r.rank, r.pickup_zone_id) for r in A.top_zones_by_trips(zones, 2).orderBy("rank").collect()]
    assert got == [(1, 2), (2, 1)]


def test_orphans_treat_null_as_a_value(spark):
    fact = spark.createDataFrame([(None,), (20250101,), (20990101,)], "date_key int")
    dim = spark.createDataFrame([(None,), (20250101,)], "date_key int")
    got = {(r.fact, r.date_key) for r in A.orphan_keys({"F": fact}, dim).collect()}
    assert got == {("F", 20990101)}


def test_air_quality_fact_nulls_negative_pm25_after_the_mean(spark):
    readings = spark.createDataFrame(
        [("2025-10-01", 1, 10, "pm25", -4.0), ("2025-10-01", 1, 10, "pm25", 10.0),
         ("2025-10-02", 1, 10, "pm25", -4.0), ("2025-10-02", 1, 10, "no2", -1.25)],
        "date string, location_id long, taxi_zone_id int, parameter string, value double",
    )
    fact = model.fact_air_quality_daily(model.pivot_pollutants(readings)).orderBy("date_key").collect()
    assert float(fact[0].pm25) == 3.0 and fact[0].aqi == 12 and fact[0].o3 is None
    assert fact[1].pm25 is None and fact[1].aqi is None and float(fact[1].no2) == -1.3


def test_empty_readings_give_the_full_schema(spark):
    empty = spark.createDataFrame([], "date string, location_id long, taxi_zone_id int, parameter string, value double")
    fact = model.fact_air_quality_daily(model.pivot_pollutants(empty))
    assert fact.columns == ["date_key", "location_id", "taxi_zone_id", "pm25", "no2", "o3", "aqi"]
    assert fact.count() == 0


def _zones(spark, rows):
    return spark.createDataFrame(rows, schemas.TAXI_ZONES)


def test_nearest_zone_ties_and_nulls(spark):
    # Two centroids on one point: the smaller list position wins, whatever the id.
    zones = _zones(spark, [(79, "B", "X", 40.7, -74.0, 2), (4, "A", "Y", 40.7, -74.0, 1),
                           (9, "C", "Z", 41.5, -73.0, 3)])
    pts = spark.createDataFrame([(1, 40.71, -74.0), (2, None, -74.0), (3, 41.4, -73.1)],
                                "id long, latitude double, longitude double")
    got = {r.id: (r.taxi_zone_id, r.taxi_zone_name, r.borough) for r in geo.nearest_zone(pts, zones).collect()}
    assert got == {1: (4, "A", "Y"), 2: (None, "Unknown", "Unknown"), 3: (9, "C", "Z")}


def test_nearest_zone_keeps_names_exactly(spark):
    name = "O'Brien \\ Yard \u00f1 "  # made-up zone name with a quote, a backslash and a trailing space
    zones = _zones(spark, [(1, name, "Boro's", 40.7, -74.0, 1)])
    pts = spark.createDataFrame([(1, 40.71, -74.0)], "id long, latitude double, longitude double")
    row = geo.nearest_zone(pts, zones).collect()[0]
    assert row.taxi_zone_name == name and row.borough == "Boro's"


def test_nearest_zone_with_no_centroids(spark):
    pts = spark.createDataFrame([(1, 40.71, -74.0)], "id long, latitude double, longitude double")
    row = geo.nearest_zone(pts, _zones(spark, [])).collect()[0]
    assert row.taxi_zone_id is None and row.taxi_zone_name == "Unknown" and row.distance_km is None


def test_grid_nearest_equals_embedded_search(spark):
    import random

    rnd = random.Random(7)
    zones = _zones(spark, [(i, f"z{i}", "b", 40 + rnd.random() * 2, -75 + rnd.random() * 3, i) for i in range(1, 120)])
    pts = spark.createDataFrame([(i, 39 + rnd.random() * 4, -76 + rnd.random() * 5) for i in range(300)]
                                + [(999, None, None)], "id long, latitude double, longitude double")
    embedded = {r.id: r.taxi_zone_id for r in geo.nearest_zone(pts, zones).collect()}
    grid = {r.id: r.taxi_zone_id for r in geo.nearest_zone(pts, zones, max_embedded=10, cube_width=0.001).collect()}
    assert grid == embedded


def test_nearest_zone_across_the_date_line_for_short_and_long_lists(spark):
    few = [(1, "west", "b", 0.0, -179.95, 1), (2, "east", "b", 0.0, 179.5, 2), (3, "pole", "b", 89.9, 10.0, 3)]
    many = [(100 + i, "far", "b", -60.0 + i % 100 / 100, i / 100, 100 + i) for i in range(6000)]
    pts = spark.createDataFrame([(1, 0.0, 179.9), (2, 0.0, 179.6), (3, 0.0, -179.9), (4, 89.9, -170.0)],
                                "id long, latitude double, longitude double")
    for zones in (few, few + many):
        found = geo.nearest_zone(pts, _zones(spark, zones)).collect()
        assert {r.id: r.taxi_zone_id for r in found} == {1: 1, 2: 2, 3: 1, 4: 3}


def test_within_radius(spark):
    pts = spark.createDataFrame([(1, 40.7128, -74.0060), (2, 40.95, -74.0060), (3, None, -74.0)],
                                "id long, latitude double, longitude double")
    assert [r.id for r in geo.within_radius(pts, 40.7128, -74.0060, 25.0).collect()] == [1]


def _location_page(page_id, page, landed_at, locations):
    return (page_id, landed_at, "search", page, json.dumps({"meta": {}, "results": locations}))


def test_station_sensors_and_targets(spark):
    t0 = dt.datetime(2025, 11, 1, 5)
    loc_a = {"id": 1, "name": None, "coordinates": {"latitude": 40.7, "longitude": -74.0},
             "sensors": [{"id": 11, "parameter": {"name": "PM2.5"}}, {"id": 12, "parameter": None},
                         {"id": 13, "parameter": {"name": "co"}}]}
    loc_b = {"id": 2, "name": "B", "coordinates": None, "sensors": []}
    loc_a_again = {"id": 1, "name": "A2", "coordinates": {"latitude": 40.7, "longitude": -74.0},
                   "sensors": [{"id": 11, "parameter": {"name": "pm25"}}, {"id": 14, "parameter": {"name": "NO2"}}]}
    pages = spark.createDataFrame([
        _location_page(100, 1, t0, [loc_a, loc_b]),
        _location_page(100, 1, t0, [loc_a, loc_b]),
        _location_page(101, 2, t0 + dt.timedelta(minutes=1), [loc_a_again]),
    ], schemas.AQ_LOCATIONS)
    rows = ingest.station_sensors(pages).orderBy("page_id", "location_index", "sensor_index").collect()
    assert [(r.page_id, r.sensor_id, r.parameter, r.location_name) for r in rows] == [
        (100, 11, "PM2.5", "Unknown"), (100, 12, "unknown", "Unknown"), (100, 13, "co", "Unknown"),
        (101, 11, "pm25", "A2"), (101, 14, "NO2", "A2")]
    targets = {r.sensor_id: r.parameter for r in ingest.target_sensors(ingest.station_sensor_rows(pages)).collect()}
    assert targets == {11: "pm25", 14: "no2"}
    capped = ingest.target_sensors(ingest.station_sensor_rows(pages), max_sensors=1).collect()
    assert [r.sensor_id for r in capped] == [11]


def test_sensor_days_latest_fetch_wins_and_bad_bodies_are_skipped(spark):
    def body(values):
        return json.dumps({"results": [
            {"value": v, "period": {"datetimeFrom": {"local": d}}} for d, v in values]})

    t = dt.datetime(2025, 11, 1, 6)
    rows = [
        (1, 7, t, "a", "b", 200, body([("2025-10-01T00:00:00-04:00", 2.675), ("2025-10-02T00:00:00-04:00", None)])),
        (2, 7, t + dt.timedelta(days=1), "a", "b", 200, body([("2025-10-01T00:00:00-04:00", 3.125)])),
        (3, 7, t + dt.timedelta(days=2), "a", "b", 200, body([("2025-10-01T00:00:00-04:00", None), (None, 9.0)])),
        (4, 7, t + dt.timedelta(days=3), "a", "b", 429, '{"detail": "Too many requests"}'),
        # A made-up response cut off mid-body, as a truncated landing would leave it.
        (5, 7, t + dt.timedelta(days=4), "a", "b", 200, '{"results": [{"value": 1.0, "peri'),
    ]
    df = spark.createDataFrame(rows, schemas.AQ_SENSOR_DAYS)
    got = {(r.day, r.value) for r in ingest.latest_sensor_days(df).collect()}
    assert got == {("2025-10-01", 3.12)}  # 3.125 as written, halves to even


def test_gdp_and_fx_parsers(spark):
    def rec(c, y, v):
        return {"country": {"id": c, "value": c}, "countryiso3code": c, "date": y, "value": v}

    t = dt.datetime(2025, 11, 1)
    payloads = spark.createDataFrame([
        (1, t, "u", 1, json.dumps([{"page": 1}, [rec("US", "2024", 1.0), rec("US", "2025", None)]])),
        (2, t + dt.timedelta(hours=1), "u", 1, json.dumps([{"page": 1}, [rec("US", "2024", 2.0)]])),
        (3, t, "u", 1, json.dumps([{"message": [{"id": "120"}]}])),
    ], schemas.GDP_PAYLOADS)
    got = {(r.country_code, r.year, r.gdp_usd) for r in ingest.parse_gdp(payloads).collect()}
    assert got == {("US", 2024, 2.0), ("US", 2025, None)}

    header = "KEY,FREQ,CURRENCY,CURRENCY_DENOM,EXR_TYPE,EXR_SUFFIX,TIME_PERIOD,OBS_VALUE,OBS_STATUS,TITLE"
    title = '"US dollar/Euro, daily"'
    body1 = "\n".join(["Made-up metadata line", ",EXR", header,
                       f"E,D,USD,EUR,SP00,A,2025-10-01,1.2114,A,{title}",
                       f"E,D,USD,EUR,SP00,A,2025-10-02,,A,{title}",
                       f"E,D,USD,EUR,SP00,A,2025-10-03,NaN,A,{title}", ""])
    reordered = "KEY,TIME_PERIOD,TITLE,OBS_VALUE"
    body2 = "\r\n".join([reordered, f"E,2025-10-01,{title},1.2114", f"E,2025-10-06,{title},-"])
    files = spark.createDataFrame([(1, t, "a.csv", body1), (2, t, "b.csv", body2)], schemas.FX_RATE_FILES)
    got = {(r.date, r.usd_eur_rate) for r in ingest.parse_fx(files).collect()}
    assert got == {(dt.date(2025, 10, 1), 1.2114), (dt.date(2025, 10, 3), None), (dt.date(2025, 10, 6), None)}


def test_dimension_keys_are_dense_in_natural_order(spark):
    fx = spark.createDataFrame([(dt.date(2025, 1, 3), 1.1234565), (dt.date(2025, 1, 1), 1.0), (dt.date(2025, 1, 2), None)],
                               "date date, usd_eur_rate double")
    rows = model.dim_fx(fx).orderBy("fx_key").collect()
    assert [(r.fx_key, r.fx_date.day) for r in rows] == [(1, 1), (2, 3)]
    assert str(rows[1].usd_eur_rate) == "1.123457"


def test_lookback_includes_both_ends(spark):
    df = spark.createDataFrame([("2025-08-02",), ("2025-08-01",), ("2025-10-31",), ("2025-11-01",), ("bad",)], "date string")
    got = [r.date for r in ingest.lookback(df, "2025-10-31", 90).orderBy("date").collect()]
    assert got == ["2025-08-02", "2025-10-31"]


def test_weekday_weekend_star_join(spark):
    cal = model.dim_date(spark, 2025, 2025)
    trips = spark.createDataFrame([(20251004, 5), (20251006, 7), (20240101, 100)], "date_key int, total_trips long")
    air = spark.createDataFrame([(20251004, 4.0), (20251005, None)], "date_key int, pm25 double")
    rows = {r.is_weekend: r for r in A.weekday_weekend(trips, air, cal).collect()}
    assert rows[True].trip_days == 1 and rows[True].total_trips == 5 and rows[True].avg_pm25 == pytest.approx(4.0)
    assert rows[False].total_trips == 7 and rows[False].avg_pm25 is None


def test_series_summary_of_an_empty_series(spark):
    empty = spark.createDataFrame([], "date_key int, v double")
    row = A.series_summary({"s": (empty, "v")}).collect()[0]
    assert row.days == 0 and row.first_date_key is None and row.mean_pct_of_max == 0.0


def test_top_revenue_record_ties(spark):
    fact = spark.createDataFrame([(20251002, 1, 1, 3, 50.0), (20251001, 9, 1, 2, 50.0), (20251001, 2, 1, 1, 10.0)],
                                 "date_key int, pickup_zone_id int, dropoff_zone_id int, total_trips long, total_fare double")
    row = A.top_revenue_record(fact).collect()[0]
    assert (row.date_key, row.pickup_zone_id) == (20251001, 9)
    assert A.top_revenue_record(fact.filter(F.lit(False))).count() == 0
