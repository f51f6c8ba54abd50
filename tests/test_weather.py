"""Weather parsing, upserts, dashboard queries and the stream, on fetches built here."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from citylake import schemas
from citylake.operators import weather as W
from citylake.streaming import read_hourly, read_series, start_weather_stream
from citylake.streaming.weather_stream import merge_batch

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 10, 10, 12, 0, 0)


def _body(times, offset=-14400, **arrays):
    hourly = {"time": times}
    hourly.update(arrays)
    return json.dumps({"utc_offset_seconds": offset, "hourly": hourly})


def _fetches(spark, rows):
    """(fetch_id, location, fetched_at, body) rows as landed fetches."""
    return spark.createDataFrame(
        [(fid, loc, 40.7, -74.0, at, at, body) for fid, loc, at, body in rows], schemas.WEATHER_FETCHES
    )


def test_sparse_parse_skips_bad_rows(spark):
    body = _body(["2025-10-10T08:00", "2025-10-10T09:00", "bad", "2025-10-10T11:00"],
                 temperature_2m=["1.5", None, "3", "n/a"], relative_humidity_2m=["50", "51", "52", "53"],
                 precipitation=["0", "0", "0"], wind_speed_10m=[1, 2, 3, 4], pressure_msl=["1", "2", "3", "4"],
                 cloud_cover=["1", "2", "3", "4"])
    # Made-up fetches: a landed copy, an error body and a body cut off mid-array.
    df = _fetches(spark, [(1, "a", T0, body), (1, "a", T0, body), (2, "a", T0, '{"error": true, "reason": "x"}'),
                          (3, "a", T0, '{"hourly": {"time": ["2025-10-10T08:00"')])
    rows = W.parse_weather_sparse(df).orderBy("ts").collect()
    # 10:00 has a bad time, 11:00 has a non-number and a short precipitation array.
    assert [r.ts for r in rows] == [dt.datetime(2025, 10, 10, 12), dt.datetime(2025, 10, 10, 13)]
    assert rows[0].temperature_c == 1.5 and rows[1].temperature_c is None and rows[1].wind_speed_kmh == 2.0


def test_padded_parse_fills_missing_positions(spark):
    body = _body(["2025-10-10T08:00", "2025-10-10T09:00", "2025-10-10T10:00"],
                 temperature_2m=["1", "2"], relative_humidity_2m=["5", None, "7"], wind_speed_10m=["1", "2", "3"])
    rows = W.parse_weather_padded(_fetches(spark, [(1, "a", T0, body)])).orderBy("ts").collect()
    assert len(rows) == 3
    assert rows[2].temperature_c == 0.0 and rows[1].humidity_pct is None and rows[0].precipitation_mm == 0.0


def test_run_stats(spark):
    good = _body(["2025-10-10T08:00", "x"], temperature_2m=["1", "2"])
    df = _fetches(spark, [(1, "a", T0, good), (2, "b", T0, "not json"), (3, "c", T0, _body(["x"]))])
    got = {r.fetch_id: (r.records_fetched, r.points_written, r.status) for r in W.ingest_run_stats(df).collect()}
    assert got == {1: (2, 1, "success"), 2: (0, 0, "failed"), 3: (1, 0, "failed")}


def _three_fetches(spark):
    times = ["2025-10-10T08:00"]
    return _fetches(spark, [
        (1, "a", T0, _body(times, temperature_2m=["5.0"], relative_humidity_2m=["40"])),
        (2, "a", T0 + dt.timedelta(hours=1), _body(times, temperature_2m=["6.0"])),
        (3, "a", T0 + dt.timedelta(hours=2), _body(times, temperature_2m=[None], relative_humidity_2m=["41"])),
    ])


def test_upsert_latest_non_null_wins(spark):
    fetches = _three_fetches(spark)
    parsed = W.parse_weather(fetches, keep=("fetch_id", "location", "fetched_at"))
    row = W.series_view(W.merge_series(W.versioned_rows(parsed))).collect()[0]
    assert row.temperature_c == 6.0 and row.humidity_pct == 41.0


def test_merge_is_order_free_and_replay_safe(spark, scratch):
    fetches = _three_fetches(spark)
    series = f"{scratch}/weather/series"
    for fid in (3, 1, 2, 1, 3):
        merge_batch(spark, fetches.filter(F.col("fetch_id") == fid), series, None, batch_id=fid)
    rows = read_series(spark, series).collect()
    assert len(rows) == 1 and rows[0].temperature_c == 6.0 and rows[0].humidity_pct == 41.0


def test_stream_survives_restart_and_late_files(spark, scratch):
    base = f"{scratch}/weather/stream"
    landing, series, hourly, ckpt = f"{base}/landing", f"{base}/series", f"{base}/hourly", f"{base}/ckpt"
    fetches = _three_fetches(spark)
    order = [2, 3, 1]  # the oldest fetch lands last
    for n, fid in enumerate(order):
        fetches.filter(F.col("fetch_id") == fid).write.mode("overwrite").parquet(f"{landing}/{n}")
        start_weather_stream(spark, f"{landing}/*", series, ckpt, hourly_dir=hourly).awaitTermination()
    start_weather_stream(spark, f"{landing}/*", series, ckpt, hourly_dir=hourly).awaitTermination()
    row = read_series(spark, series).collect()[0]
    assert row.temperature_c == 6.0 and row.humidity_pct == 41.0
    mean = read_hourly(spark, hourly).collect()
    assert len(mean) == 1 and mean[0].temperature_c == 6.0


def _series(spark, rows):
    return spark.createDataFrame(rows, schemas.WEATHER_SERIES)


def _pt(loc, hour, minute, t=None, h=None, w=None):
    return (loc, dt.datetime(2025, 10, 31, hour, minute), t, h, None, w, None, None)


def test_hourly_windows_and_stats(spark):
    s = _series(spark, [_pt("a", 10, 0, 1.0, 50.0, 3.0), _pt("a", 10, 59, 3.0, None, 5.0), _pt("a", 12, 0, 5.0, 70.0, None)])
    hourly = W.hourly_mean(s).orderBy("window_start").collect()
    assert [r.window_start.hour for r in hourly] == [10, 12]
    assert hourly[0].temperature_c == 2.0 and hourly[0].humidity_pct == 50.0 and hourly[1].wind_speed_kmh is None
    stats = {r.field: r for r in W.series_stats(W.hourly_mean(s)).collect()}
    assert stats["temperature_c"].min_value == 2.0 and stats["wind_speed_kmh"].min_value is None


def test_latest_reading_and_bands(spark):
    as_of = dt.datetime(2025, 11, 1, 0, 0)
    s = _series(spark, [_pt("a", 23, 10, -1.0, 20.0), _pt("a", 23, 50, None, 85.0), _pt("b", 21, 0, 30.0, 50.0)])
    latest = {(r.location, r.field): r.value for r in W.latest_reading(s, as_of).collect()}
    assert latest == {("a", "temperature_c"): -1.0, ("a", "humidity_pct"): 85.0}
    bands = {r.field: r.band for r in W.threshold_bands(W.latest_reading(s, as_of)).collect()}
    assert bands == {"temperature_c": "blue", "humidity_pct": "blue"}


@pytest.mark.parametrize("value,band", [(-1.0, "blue"), (0.0, "green"), (10.0, "yellow"), (29.9, "orange"), (30.0, "red")])
def test_temperature_bands(spark, value, band):
    df = spark.createDataFrame([(value,)], "v double")
    base, steps = W.THRESHOLD_STEPS["temperature_c"]
    assert df.select(W.band(F.col("v"), base, steps).alias("b")).collect()[0].b == band


def test_range_selects_half_open_interval(spark):
    stop = dt.datetime(2025, 11, 1, 0, 0)
    s = _series(spark, [("a", stop - dt.timedelta(days=7), 1.0, None, None, None, None, None),
                        ("a", stop, 2.0, None, None, None, None, None),
                        ("b", stop - dt.timedelta(hours=1), 3.0, None, None, None, None, None)])
    assert [r.value for r in W.series_range(s, "a", "temperature_c", stop).collect()] == [1.0]
