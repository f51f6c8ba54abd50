"""Demand beside air quality, weather and exchange rates, on days worked out by hand."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from citylake.operators.quality import TAXI_SUITES
from citylake.operators.relations import demand_vs_weather, net_revenue_eur, traffic_pm25_correlation
from citylake.plans.publication import publish_days
from citylake.sources.parts import PartTable


def test_traffic_and_pm25(spark):
    # 3 and 6 to 8 October 2025 are a Friday and Monday to Wednesday; the 4th is a Saturday.
    trips = [(20251003, 1, 10), (20251003, 2, 10), (20251006, 1, 40), (20251007, 1, 60), (20251004, 1, 5), (20251008, None, 7), (20251009, 1, 1)]
    # Zone 5 has as many trips every day.
    trips += [(day, 5, 0) for day in (20251003, 20251006, 20251007)]
    air = [(20251003, 1, "1.0"), (20251003, 9, "3.0"), (20251006, 1, "4.0"), (20251007, 1, "6.0"), (20251004, None, "9.0"), (20251008, 1, None)]
    air += [(20251003, 5, "2.0"), (20251006, 5, "4.0"), (20251007, 5, "6.0")]
    facts = (
        spark.createDataFrame(trips, "date_key int, pickup_zone_id int, total_trips long"),
        spark.createDataFrame([(*row[:2], row[2] and Decimal(row[2])) for row in air], "date_key int, taxi_zone_id int, pm25 decimal(5,1)"),
    )
    found = {(r["zone"], r["day_type"]): tuple(r)[2:] for r in traffic_pm25_correlation(*facts).collect()}
    assert set(found) == {("city", "all"), ("city", "weekday"), ("city", "weekend"), *((z, d) for z in "15" for d in ("all", "weekday"))}
    assert found["5", "all"] == (3, 0.0, 4.0, None)
    # City on weekdays: (20, 2), (40, 4) and (60, 6).
    assert found["city", "weekday"] == (3, 40.0, 4.0, pytest.approx(1.0))
    assert found["city", "all"][:3] == (4, 31.25, 5.25)
    assert found["city", "weekend"] == (1, 5.0, 9.0, None)
    # Zone 1: (10, 1), (40, 4) and (60, 6).
    assert found["1", "all"] == (3, pytest.approx(110 / 3), pytest.approx(11 / 3), pytest.approx(1.0))


def test_hours_across_both_clock_changes(spark):
    # In 2025 New York's clocks skip 02:00-03:00 on 9 March and repeat 01:00-02:00 on 2 November.
    cases = {
        "2025-03-09 01:30": "2025-03-09 06:00", "2025-03-09 02:30": "2025-03-09 07:00", "2025-03-09 03:10": "2025-03-09 07:00",
        "2025-11-02 00:59": "2025-11-02 04:00", "2025-11-02 01:30": "2025-11-02 05:00", "2025-11-02 02:00": "2025-11-02 07:00",
    }
    trips = spark.createDataFrame([(t,) for t in cases], "t string").select(F.to_timestamp_ntz("t", F.lit("yyyy-MM-dd HH:mm")).alias("pickup_datetime"))
    at = [datetime(2025, month, day, hour, tzinfo=timezone.utc) for month, day in ((3, 9), (11, 2)) for hour in range(24)]
    series = spark.createDataFrame(
        [(place, ts, float(ts.hour), None, 1.0) for ts in at for place in ("a", "b")],
        "location string, ts timestamp, temperature_c double, precipitation_mm double, wind_speed_kmh double",
    )
    rows = demand_vs_weather(trips, series, "a").select("*", F.date_format("hour_start", "yyyy-MM-dd HH:mm").alias("hour")).collect()
    assert {r["hour"]: r["trips"] for r in rows} == {hour: list(cases.values()).count(hour) for hour in set(cases.values())}
    assert all(r["temperature_c"] == int(r["hour"][11:13]) and r["precipitation_mm"] is None for r in rows)
    # Sundays at 01:00 in New York: once in March and once in November.
    assert all(r["demand_pct"] == 100 * r["trips"] / r["typical_trips"] for r in rows)
    assert {r["hour"]: r["typical_trips"] for r in rows}["2025-03-09 06:00"] == 1.0


def test_net_revenue_takes_the_latest_rate(spark):
    day = lambda d: datetime(2025, 10, d, 23, 30)
    trips = spark.createDataFrame([(day(3), 12.5), (day(3), -2.5), (day(5), 8.0), (day(5), None), (day(1), None)], "t timestamp, total_amount double")
    trips = trips.select(F.col("t").cast("timestamp_ntz").alias("tpep_pickup_datetime"), "total_amount")
    rates = spark.createDataFrame([(date(2025, 10, 3), Decimal("1.25")), (date(2025, 10, 6), Decimal("2"))], "fx_date date, usd_eur_rate decimal(10,6)")
    found = {r["day"].day: tuple(r)[1:] for r in net_revenue_eur(trips, rates).collect()}
    assert found == {
        1: (0.0, 0.0, 0.0, None, None, None),
        3: (12.5, 2.5, 10.0, date(2025, 10, 3), Decimal("1.25"), 8.0),
        5: (8.0, 0.0, 8.0, date(2025, 10, 3), Decimal("1.25"), 6.4),
    }


def test_only_days_that_pass_are_published(spark, tmp_path):
    def fact(rows):
        names = "date_key int, pickup_zone_id int, dropoff_zone_id int, total_trips long, total_fare double, avg_fare double"
        return spark.createDataFrame(rows, names)

    tables = [PartTable(spark, f"{tmp_path}/{name}", "date_key") for name in ("good", "bad")]
    publish = lambda rows: [tuple(r) for r in publish_days(fact(rows), *tables, TAXI_SUITES["service"]).collect()]
    first = [(20251001, 1, 2, 3, 30.0, 10.0), (20251001, 2, 2, 1, 9.0, 9.0), (20251002, 999, 1, 1, 9.0, 900.0), (20251003, 4, 1, 1, 9.0, 9.0)]
    assert publish(first) == [(20251001, 2, 0, True, 2), (20251002, 1, 2, False, 2), (20251003, 1, 0, True, 3)]
    opened = tables[0].read()
    # The first day comes again and is bad; the third comes again with more rows.
    again = [(20251001, 1, 2, 3, -1.0, 10.0), (20251003, 4, 1, 1, 9.0, 9.0), (20251003, 5, 1, 1, 9.0, 9.0)]
    assert publish(again) == [(20251001, 1, 1, False, 3), (20251003, 2, 0, True, 4)]
    assert (opened.count(), tables[0].read().count()) == (3, 4)
    reasons = PartTable(spark, f"{tmp_path}/bad/failed_rules", "date_key").read()
    assert {tuple(r) for r in reasons.collect()} == {(20251001, "positive:total_fare"), (20251002, "between:avg_fare"), (20251002, "between:pickup_zone_id")}
    assert publish([]) == []
