"""Refresh jobs write consistent layers; plans stay JVM-side and push work to the scans."""

import os

from pyspark.sql import functions as F

from citylake.operators import model
from citylake.plans import jobs, refresh
from citylake.plans.lake import LandedLake, StoredLake


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_medallion_counts_match_the_tables_and_rerun(spark, data_root):
    landed = os.path.join(data_root, "sf0.001")
    first = refresh.medallion(spark, landed)
    stored = StoredLake(spark, landed)
    for layer, name, rows in first:
        assert stored.table(name).count() == rows, name
    assert [r[1] for r in first] == ["cleaned_taxi_trips", "cleaned_gdp", "cleaned_fx_rates", "DimDate", "DimFX",
                                     "DimGDP", "FactTaxiDaily", "DimZone", "FactAirQualityDaily"]
    assert refresh.medallion(spark, landed) == first
    fact = stored.table("FactTaxiDaily")
    assert fact.agg(F.sum("total_trips")).first()[0] == stored.table("cleaned_taxi_trips").count()
    assert fact.select("date_key", "pickup_zone_id", "dropoff_zone_id").distinct().count() == fact.count()


def test_no_python_evaluation_in_any_plan(spark, data_root):
    landed = os.path.join(data_root, "sf0.001")
    for name in ("q2_zone_demand_vs_pollution", "q3_fare_usd_eur", "weather_dashboard", "taxi_quality_suites",
                 "sensor_day_readings", "flat_report"):
        plan = _plan(getattr(jobs, name)(spark, landed))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_trip_filter_and_columns_reach_the_scan(spark, data_root):
    fact = LandedLake(spark, os.path.join(data_root, "sf0.001")).FactTaxiDaily
    plan = _plan(fact)
    assert "PushedFilters: [IsNotNull(trip_distance), IsNotNull(fare_amount), GreaterThan(trip_distance,0.0)" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,passenger_count:int,trip_distance:double" in plan
    assert "tolls_amount" not in plan


def test_fact_aggregates_partially_before_the_shuffle(spark, data_root):
    fact = LandedLake(spark, os.path.join(data_root, "sf0.001")).FactTaxiDaily
    plan = _plan(fact)
    assert plan.count("HashAggregate") >= 2 and "partial_sum" in plan


def test_rate_dimension_is_broadcast_into_the_currency_join(spark, data_root):
    plan = _plan(jobs.q3_fare_usd_eur(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_results_do_not_depend_on_partitioning(spark, data_root):
    lake = LandedLake(spark, os.path.join(data_root, "sf0.001"))
    a = sorted(model.fact_taxi_daily(lake.cleaned_taxi_trips).collect())
    b = sorted(model.fact_taxi_daily(lake.cleaned_taxi_trips.repartition(7, "fare_amount")).collect())
    assert a == b


def test_air_quality_refresh_skips_without_sensors(spark, scratch, data_root):
    import shutil

    landed = f"{scratch}/no_sensors"
    os.makedirs(landed, exist_ok=True)
    src = os.path.join(data_root, "sf0.001")
    for t in ("aq_sensor_days", "taxi_zones"):
        shutil.copytree(f"{src}/{t}.parquet", f"{landed}/{t}.parquet") if os.path.isdir(f"{src}/{t}.parquet") \
            else shutil.copy(f"{src}/{t}.parquet", f"{landed}/{t}.parquet")
    pages = spark.read.parquet(f"{src}/aq_locations.parquet").withColumn("body", F.lit('{"results": []}'))
    pages.write.parquet(f"{landed}/aq_locations.parquet")
    assert refresh.air_quality_to_gold(spark, landed) == []
