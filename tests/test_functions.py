"""Column helpers on small frames built here, including odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from citylake.functions import (
    aqi_from_pm25,
    calendar_parts,
    date_key,
    date_key_text,
    date_key_to_date,
    date_key_year,
    dollars,
    haversine_km,
    miles,
    nested_get,
    percent,
    round_ratio_half_away,
    round_ratio_half_even,
    to_units,
)
from citylake.operators.model import dim_date


def test_aqi_segments(spark):
    values = [0.0, 6.0, 12.0, 12.1, 20.0, 35.4, 200.0, None]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = [r.a for r in df.select(aqi_from_pm25("p").alias("a")).collect()]
    assert got == [0, 25, 50, 50, 67, 100, 100, None]


def test_date_keys_and_decoding(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 10, 1, 23, 59), 20251001), (None, None), (None, 20250230)],
        "t timestamp_ntz, k int",
    )
    rows = df.select(
        date_key("t").alias("dk"),
        date_key_text("k").alias("txt"),
        date_key_to_date("k").alias("d"),
        date_key_year("k").alias("y"),
    ).collect()
    assert rows[0].dk == 20251001 and rows[0].txt == "2025-10-01" and rows[0].d == dt.date(2025, 10, 1)
    assert rows[1].dk is None and rows[1].txt == "N/A" and rows[1].d is None and rows[1].y is None
    # An impossible day decodes to text but not to a date.
    assert rows[2].txt == "2025-02-30" and rows[2].d is None and rows[2].y == 2025


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 5),), (dt.date(2025, 12, 29),)], "d date")
    parts = calendar_parts("d")
    rows = df.select(*[v.alias(k) for k, v in parts.items()]).collect()
    assert rows[0].day_of_week == 1 and rows[0].is_weekend and rows[0].day_name == "Sunday"
    assert rows[1].week == 1 and rows[1].year == 2025 and not rows[1].is_weekend


@pytest.mark.parametrize("years,days", [((2025, 2026), 730), ((2024, 2024), 366), ((2100, 2100), 365)])
def test_calendar_lengths(spark, years, days):
    cal = dim_date(spark, *years)
    assert cal.count() == days
    assert cal.select("date_key").distinct().count() == days


def test_haversine(spark):
    df = spark.createDataFrame([(40.7128, -74.0060, 40.7128, -74.0060), (0.0, 0.0, 0.0, 180.0), (None, 1.0, 2.0, 3.0)],
                               "a double, b double, c double, d double")
    got = [r.km for r in df.select(haversine_km("a", "b", "c", "d").alias("km")).collect()]
    assert got[0] == pytest.approx(0.0)
    assert got[1] == pytest.approx(3.141592653589793 * 6371.0)
    assert got[2] is None


def test_exact_rounding(spark):
    # Sums in cents: 1.005 dollars at scale 3 rounds half away to 1.01; halves to even give 1.00.
    df = spark.createDataFrame([(1005, 1), (-1005, 1), (2675, 1), (2665, 1), (3, 2), (None, 3), (10, 0)],
                               "u long, n long")
    rows = df.select(
        round_ratio_half_away("u", "n", 3, 2).alias("away"),
        round_ratio_half_even("u", "n", 3, 2).alias("even"),
    ).collect()
    assert [r.away for r in rows] == [1.01, -1.01, 2.68, 2.67, 0.0, None, None]
    assert [r.even for r in rows] == [1.0, -1.0, 2.68, 2.66, 0.0, None, None]


def test_units_of_decimal_values(spark):
    df = spark.createDataFrame([(9.37,), (0.1,), (float("nan"),), (None,), (-2.71,)], "x double")
    assert [r.u for r in df.select(to_units("x", 2).alias("u")).collect()] == [937, 10, None, None, -271]


def test_formats(spark):
    df = spark.createDataFrame([(1234.5,), (2.675,), (0.005,)], "v double")
    rows = df.select(dollars("v").alias("d"), dollars("v", separators=False).alias("n"),
                     miles("v").alias("m"), percent("v").alias("p")).collect()
    assert rows[0].d == "$1,234.50" and rows[0].n == "$1234.50" and rows[0].m == "1234.5 miles"
    assert rows[1].d == "$2.68" and rows[1].p == "2.68%"
    assert rows[2].d == "$0.00"


def test_nested_get_defaults(spark):
    df = spark.createDataFrame([({"a": {"b": "x"}},), ({"a": None},), (None,)], "s struct<a: struct<b: string>>")
    got = [r.v for r in df.select(nested_get("s", "a", "b", default="none").alias("v")).collect()]
    assert got == ["x", "none", "none"]
    assert df.select(F.lit(1)).count() == 3
