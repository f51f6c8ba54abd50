"""The published jobs, one function of (spark, landed_dir) each.

``landed_dir`` is the folder that holds the landed tables (one Parquet file
per table). Jobs that refresh a table write it under the lake root (see
``citylake.config``) and return what they wrote, read back from storage.
All other jobs return one lazy DataFrame plan over the landed tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake import config
from citylake.operators import analytics as A
from citylake.operators import forecast, geo, ingest, model, quality, rejects, relations, reports, sensors, weather
from citylake.plans import refresh
from citylake.plans.lake import COLUMNS, LandedLake, StoredLake
from citylake.sources import read_landed, scan_first_available
from citylake.sources.parts import PartTable

# Report parameters used when a job is run without its own.
REPORT_PERIOD = "2025-10"
REPORT_RUN_TIME = datetime(2025, 11, 1, 6, 0, 0)
REPORT_SOURCE = "gold/FactTaxiDaily"

# Reference instant of the weather dashboard and its default seven-day range.
WEATHER_AS_OF = datetime(2025, 11, 1, 0, 0, 0)
WEATHER_SITE = "grid-central"

# Measurement name and constant tags of weather points: measurement, city, source.
WEATHER_POINT_TAGS = ("nyc_weather", "New York", "open-meteo")

# First hour of the week to forecast.
FORECAST_FROM = "2025-10-24T00:00"

# Centre and radius of the station search.
SEARCH_CENTRE = (40.7128, -74.0060)
SEARCH_RADIUS_KM = 25.0


def _lake(spark: SparkSession, landed_dir: str) -> LandedLake:
    return LandedLake(spark, landed_dir)


def _computed_once(df: DataFrame) -> DataFrame:
    """The same rows, kept in the checkpoint folder for the several readers of one job."""
    config.checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _written(spark: SparkSession, landed_dir: str, name: str, df: DataFrame) -> DataFrame:
    stored = StoredLake(spark, landed_dir)
    stored.write(name, df)
    return stored.table(name)


# --- Silver -------------------------------------------------------------------


def silver_taxi_trips(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Write cleaned_taxi_trips from the raw trips and return it."""
    return _written(spark, landed_dir, "cleaned_taxi_trips", _lake(spark, landed_dir).cleaned_taxi_trips)


def silver_gdp(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Write cleaned_gdp from the landed GDP responses and return it."""
    return _written(spark, landed_dir, "cleaned_gdp", _lake(spark, landed_dir).cleaned_gdp)


def silver_fx_rates(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Write cleaned_fx_rates from the landed rate files and return it."""
    return _written(spark, landed_dir, "cleaned_fx_rates", _lake(spark, landed_dir).cleaned_fx_rates)


# --- Gold -------------------------------------------------------------------


def gold_dim_date(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Write the 2025-2026 calendar dimension and return it."""
    return _written(spark, landed_dir, "DimDate", _lake(spark, landed_dir).DimDate)


def gold_dim_fx(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Write DimFX and return it."""
    return _written(spark, landed_dir, "DimFX", _lake(spark, landed_dir).DimFX)


def gold_dim_gdp(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Write DimGDP and return it."""
    return _written(spark, landed_dir, "DimGDP", _lake(spark, landed_dir).DimGDP)


def gold_fact_taxi_daily(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Write FactTaxiDaily and return it."""
    return _written(spark, landed_dir, "FactTaxiDaily", _lake(spark, landed_dir).FactTaxiDaily)


def gold_dim_zone(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Write DimZone and return it."""
    return _written(spark, landed_dir, "DimZone", _lake(spark, landed_dir).DimZone)


def gold_fact_air_quality_daily(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Write FactAirQualityDaily and return it."""
    return _written(spark, landed_dir, "FactAirQualityDaily", _lake(spark, landed_dir).FactAirQualityDaily)


# --- Refresh entry points ---------------------------------------------------


def bronze_to_silver_refresh(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Refresh the three Silver tables; one row per table with the rows written."""
    return refresh.as_frame(spark, refresh.bronze_to_silver(spark, landed_dir))


def silver_to_gold_refresh(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Refresh Silver, then build DimDate, DimFX, DimGDP and FactTaxiDaily from the stored Silver."""
    refresh.bronze_to_silver(spark, landed_dir)
    return refresh.as_frame(spark, refresh.silver_to_gold(spark, landed_dir))


def air_quality_to_gold_refresh(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Build DimZone and FactAirQualityDaily from the landed station and sensor responses."""
    return refresh.as_frame(spark, refresh.air_quality_to_gold(spark, landed_dir))


def medallion_refresh(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Refresh every Silver and Gold table; one row per table with its layer and rows written."""
    return refresh.as_frame(spark, refresh.medallion(spark, landed_dir), layered=True)


# --- Stations, sensors and readings -------------------------------------------


def station_sensors(spark: SparkSession, landed_dir: str) -> DataFrame:
    """One row per station occurrence and sensor of the landed search pages."""
    return ingest.station_sensors(read_landed(spark, landed_dir, "aq_locations"))


def stations_within_radius(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Distinct stations within 25 km of the search centre."""
    lake = _lake(spark, landed_dir)
    stations = ingest.first_station_occurrence(lake.station_locations)
    lat, lon = SEARCH_CENTRE
    return geo.within_radius(stations, lat, lon, SEARCH_RADIUS_KM).select(
        "location_id", "location_name", "latitude", "longitude", "distance_km"
    )


def target_sensors(spark: SparkSession, landed_dir: str) -> DataFrame:
    """PM2.5, NO2 and ozone sensors, each from its first occurrence."""
    return _lake(spark, landed_dir).target_sensors


def nearest_zone(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Every distinct station with its nearest taxi-zone centroid."""
    lake = _lake(spark, landed_dir)
    return model.station_nearest_zone(lake.station_locations, lake.taxi_zones)


def sensor_day_readings(spark: SparkSession, landed_dir: str) -> DataFrame:
    """One reading per sensor and day with station, zone and pollutant."""
    return _lake(spark, landed_dir).sensor_day_readings


def readings_lookback(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Sensor readings of the 90 days up to 2025-10-31."""
    return _lake(spark, landed_dir).readings_lookback


def sensor_refetch_plan(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Date ranges that each target sensor still lacks, to request only those."""
    lake = _lake(spark, landed_dir)
    return ingest.missing_ranges(lake.sensor_day_readings, lake.target_sensors, lake.readings_as_of, lake.readings_days)


def pivot_pollutants(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Readings as one row per day and station with PM2.5, NO2 and ozone means."""
    return _lake(spark, landed_dir).pivot_pollutants


# --- Air-quality and period profiles --------------------------------------------


def fact_completeness(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Rows of the air-quality fact, with PM2.5, and with a taxi zone."""
    return A.fact_completeness(_lake(spark, landed_dir).FactAirQualityDaily)


def period_profile(spark: SparkSession, landed_dir: str) -> DataFrame:
    """First and last date key and distinct days of both facts."""
    lake = _lake(spark, landed_dir)
    return A.period_profile({A.TRIP_FACT: lake.FactTaxiDaily, A.AIR_FACT: lake.FactAirQualityDaily})


def period_overlap(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Days present in both facts."""
    lake = _lake(spark, landed_dir)
    return A.period_overlap(lake.FactTaxiDaily, lake.FactAirQualityDaily)


def orphan_keys(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Fact date keys missing from the calendar."""
    lake = _lake(spark, landed_dir)
    return A.orphan_keys({A.TRIP_FACT: lake.FactTaxiDaily, A.AIR_FACT: lake.FactAirQualityDaily}, lake.DimDate)


def distinct_date_keys(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Sorted distinct date keys of the trip fact."""
    return A.distinct_keys(_lake(spark, landed_dir).FactTaxiDaily)


def date_key_labels(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The trip fact's date keys as text, date and year."""
    return A.date_key_labels(_lake(spark, landed_dir).FactTaxiDaily)


# --- Q1: daily demand against daily air quality ---------------------------------


def q1_daily_trips(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Trips per day."""
    return A.daily_trips(_lake(spark, landed_dir).FactTaxiDaily)


def q1_daily_pm25(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Mean PM2.5 per day with the day of week."""
    return A.daily_pm25(_lake(spark, landed_dir).FactAirQualityDaily)


def q1_series_summary(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Summary of the daily trip series and the daily PM2.5 series."""
    lake = _lake(spark, landed_dir)
    return A.series_summary({
        "trips": (A.daily_trips(lake.FactTaxiDaily), "total_trips"),
        "pm25": (A.daily_pm25(lake.FactAirQualityDaily), "avg_pm25"),
    })


def daily_trips_vs_pm25(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Daily trips and daily PM2.5 on one date axis."""
    lake = _lake(spark, landed_dir)
    return A.daily_trips_vs_pm25(A.daily_trips(lake.FactTaxiDaily), A.daily_pm25(lake.FactAirQualityDaily))


def weekday_weekend_star_join(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Trips and PM2.5 on weekdays against weekends through the calendar."""
    lake = _lake(spark, landed_dir)
    return A.weekday_weekend(lake.FactTaxiDaily, lake.FactAirQualityDaily, lake.DimDate)


# --- Q2: busy zones against zone pollution ---------------------------------------


def zone_pm25(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Mean PM2.5 per taxi zone."""
    return A.zone_pm25(_lake(spark, landed_dir).FactAirQualityDaily)


def fare_by_zone(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Trips and mean fare per pickup zone."""
    return A.fare_by_zone(_lake(spark, landed_dir).FactTaxiDaily)


def top_zones_by_trips(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The 20 busiest pickup zones."""
    return A.top_zones_by_trips(A.fare_by_zone(_lake(spark, landed_dir).FactTaxiDaily), 20)


def q2_zone_demand_vs_pollution(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Busiest zones joined to their PM2.5, each as a percentage of its maximum."""
    lake = _lake(spark, landed_dir)
    top = A.top_zones_by_trips(A.fare_by_zone(lake.FactTaxiDaily), 20)
    return A.zone_demand_vs_pollution(top, A.zone_pm25(lake.FactAirQualityDaily))


# --- Q3: fares in two currencies -----------------------------------------------


def daily_fare_complete_days(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Days with more than 10,000 trips, with their mean fare."""
    return A.daily_fare_complete_days(_lake(spark, landed_dir).FactTaxiDaily, 10000)


def q3_fare_usd_eur(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Busy days' mean fare in US dollars and in euros."""
    lake = _lake(spark, landed_dir)
    return A.fare_usd_eur(A.daily_fare_complete_days(lake.FactTaxiDaily, 10000), lake.DimFX)


def q3_currency_summary(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Means of the busy days' USD fare, EUR fare and rate."""
    return A.currency_summary(q3_fare_usd_eur(spark, landed_dir))


# --- Q4: trends --------------------------------------------------------------------


def q4_yearly_mobility(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Trips and fare revenue per year."""
    return A.yearly_mobility(_lake(spark, landed_dir).FactTaxiDaily)


def q4_air_quality_means(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Mean PM2.5 and AQI over station-days with PM2.5."""
    return A.air_quality_means(_lake(spark, landed_dir).FactAirQualityDaily)


def q4_key_metrics(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Headline trips and revenue in millions, mean PM2.5 and AQI."""
    lake = _lake(spark, landed_dir)
    return A.key_metrics(A.yearly_mobility(lake.FactTaxiDaily), A.air_quality_means(lake.FactAirQualityDaily))


def q4_gdp_trend(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The latest 20 years of US GDP in trillions."""
    return A.gdp_trend(_lake(spark, landed_dir).DimGDP, "US", 20)


def business_questions_run(spark: SparkSession, landed_dir: str) -> DataFrame:
    """All four business questions as one long table of chart series.

    Rows are (question, series, key, value): the key is a date key, zone id
    or year as text, and each series is what one chart of the question plots.
    """
    lake = _lake(spark, landed_dir)
    trip, air = _computed_once(lake.FactTaxiDaily), _computed_once(lake.FactAirQualityDaily)

    def rows(df: DataFrame, question: str, key: str, values: list[str]) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(v).alias("series"), F.col(v).cast("double").alias("value")) for v in values])
        return df.select(
            F.lit(question).alias("question"), F.col(key).cast("string").alias("key"), F.inline(arr)
        ).select("question", "series", "key", "value")

    daily = A.daily_trips_vs_pm25(A.daily_trips(trip), A.daily_pm25(air))
    zones = A.zone_demand_vs_pollution(A.top_zones_by_trips(A.fare_by_zone(trip), 20), A.zone_pm25(air))
    fares = A.fare_usd_eur(A.daily_fare_complete_days(trip, 10000), lake.DimFX)
    metrics = A.key_metrics(A.yearly_mobility(trip), A.air_quality_means(air)).withColumn("key", F.lit("all"))
    gdp = A.gdp_trend(lake.DimGDP, "US", 20)
    yearly = A.yearly_mobility(trip)
    parts = [
        rows(daily, "q1_demand_vs_air_quality", "date_key", ["total_trips", "avg_pm25"]),
        rows(zones, "q2_zone_demand_vs_pollution", "pickup_zone_id", ["trips_pct", "pm25_pct", "avg_fare"]),
        rows(fares, "q3_fare_usd_eur", "date_key", ["avg_fare_usd", "avg_fare_eur", "usd_eur_rate"]),
        rows(metrics, "q4_key_metrics", "key", ["trips_millions", "revenue_millions", "avg_pm25", "avg_aqi"]),
        rows(yearly, "q4_yearly_mobility", "year", ["total_trips", "total_revenue"]),
        rows(gdp, "q4_gdp_trend", "year", ["gdp_trillions"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- Gold audit -------------------------------------------------------------------


def _profiles(spark: SparkSession, landed_dir: str) -> quality.GoldProfiles:
    """Profiles of the Gold tables as the landed tables give them; an unreadable one fails its checks."""
    lake = _lake(spark, landed_dir)
    return quality.GoldProfiles({name: (lambda n=name: lake.table(n)) for name in quality.GOLD_TABLES})


def check_row_counts(spark: SparkSession, landed_dir: str) -> DataFrame:
    return quality.check_row_counts(_profiles(spark, landed_dir))


def check_critical_nulls(spark: SparkSession, landed_dir: str) -> DataFrame:
    return quality.check_critical_nulls(_profiles(spark, landed_dir))


def check_value_ranges(spark: SparkSession, landed_dir: str) -> DataFrame:
    return quality.check_value_ranges(_profiles(spark, landed_dir))


def check_key_overlap(spark: SparkSession, landed_dir: str) -> DataFrame:
    return quality.check_key_overlap(_profiles(spark, landed_dir))


def check_referential_integrity(spark: SparkSession, landed_dir: str) -> DataFrame:
    return quality.check_referential_integrity(_profiles(spark, landed_dir))


def check_period_coverage(spark: SparkSession, landed_dir: str) -> DataFrame:
    return quality.check_period_coverage(_profiles(spark, landed_dir))


def check_aqi_consistency(spark: SparkSession, landed_dir: str) -> DataFrame:
    return quality.check_aqi_consistency(_profiles(spark, landed_dir))


def check_plausibility(spark: SparkSession, landed_dir: str) -> DataFrame:
    return quality.check_plausibility(_profiles(spark, landed_dir))


def gold_audit(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The whole Gold audit and its verdict."""
    return quality.gold_audit(_profiles(spark, landed_dir))


# --- Expectation suites ---------------------------------------------------------------


def run_expectation_suite(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The 'service' suite on the daily trip fact, one row per rule."""
    return quality.run_expectation_suite(_lake(spark, landed_dir).FactTaxiDaily, quality.TAXI_SUITES["service"])


def taxi_quality_suites(spark: SparkSession, landed_dir: str) -> DataFrame:
    """All three preset suites on the daily trip fact, in one pass."""
    return quality.run_suites(_lake(spark, landed_dir).FactTaxiDaily, quality.TAXI_SUITES)


#: Rules on the daily trip fact beside the preset ones: a name and what each row has to meet.
OWN_TAXI_RULES = (("tips_within_fare", "total_tips <= total_fare"), ("has_passengers", "total_passengers >= 1"))


def custom_rule_suite(spark: SparkSession, landed_dir: str, own_rules: Sequence[tuple[str, str]] = OWN_TAXI_RULES) -> DataFrame:
    """The 'service' suite and the caller's own rules on the daily trip fact, in one pass."""
    rules = [*quality.TAXI_SUITES["service"], *[quality.own_rule(*rule) for rule in own_rules]]
    return quality.run_expectation_suite(_lake(spark, landed_dir).FactTaxiDaily, rules).drop("observed_min", "observed_max")


def suite_summary(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per-suite totals of the preset suites."""
    fact = _computed_once(_lake(spark, landed_dir).FactTaxiDaily)
    return quality.suite_summary(quality.run_suites(fact, quality.TAXI_SUITES), fact, list(quality.TAXI_SUITES))


def failed_checks(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Failed rules of the preset suites, in suite order."""
    return quality.failed_checks(quality.run_suites(_lake(spark, landed_dir).FactTaxiDaily, quality.TAXI_SUITES))


# --- Reports --------------------------------------------------------------------------


def kpi_summary(spark: SparkSession, landed_dir: str) -> DataFrame:
    return reports.kpi_summary(_lake(spark, landed_dir).FactTaxiDaily)


def top_revenue_record(spark: SparkSession, landed_dir: str) -> DataFrame:
    return A.top_revenue_record(_lake(spark, landed_dir).FactTaxiDaily)


def top_revenue_records(spark: SparkSession, landed_dir: str) -> DataFrame:
    return A.top_revenue_records(_lake(spark, landed_dir).FactTaxiDaily, 5)


def flat_report(spark: SparkSession, landed_dir: str) -> DataFrame:
    return reports.flat_report(
        _lake(spark, landed_dir).FactTaxiDaily, REPORT_PERIOD, REPORT_RUN_TIME, REPORT_SOURCE
    )


def nested_report(spark: SparkSession, landed_dir: str) -> DataFrame:
    return reports.nested_report(
        _lake(spark, landed_dir).FactTaxiDaily, REPORT_PERIOD, REPORT_RUN_TIME, REPORT_SOURCE
    )


def gold_summary(spark: SparkSession, landed_dir: str) -> DataFrame:
    lake = _lake(spark, landed_dir)
    return reports.gold_summary({name: lake.table(name) for name in quality.GOLD_TABLES})


def report_source_fallback(spark: SparkSession, landed_dir: str) -> DataFrame:
    """FactTaxiDaily from the first readable of the Gold table and the job's own export copy.

    The Gold table is written first, so the first location is readable.
    """
    gold_fact_taxi_daily(spark, landed_dir)
    locations = {
        "gold": StoredLake(spark, landed_dir).path("FactTaxiDaily"),
        "export": config.lake_root(spark, landed_dir) + "/exports/FactTaxiDaily",
    }
    return scan_first_available(spark, locations).select(*COLUMNS["FactTaxiDaily"])


def report_json_export(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Write the flat report as one UTF-8 JSON file and return the file read back."""
    fact = report_source_fallback(spark, landed_dir)
    report = reports.flat_report(fact, REPORT_PERIOD, REPORT_RUN_TIME, REPORT_SOURCE)
    folder = config.lake_root(spark, landed_dir) + "/reports"
    path = reports.write_report_json(report, folder, REPORT_PERIOD, REPORT_RUN_TIME)
    return spark.read.schema(report.schema).json(path)


# --- Weather -----------------------------------------------------------------------------


def _fetches(spark: SparkSession, landed_dir: str) -> DataFrame:
    return read_landed(spark, landed_dir, "weather_fetches")


def weather_parse_sparse(spark: SparkSession, landed_dir: str) -> DataFrame:
    return weather.parse_weather_sparse(_fetches(spark, landed_dir))


def weather_parse_padded(spark: SparkSession, landed_dir: str) -> DataFrame:
    return weather.parse_weather_padded(_fetches(spark, landed_dir))


def weather_points(spark: SparkSession, landed_dir: str) -> DataFrame:
    return weather.weather_points(
        weather.parse_weather_sparse(_fetches(spark, landed_dir)), *WEATHER_POINT_TAGS
    )


def weather_ingest_run_stats(spark: SparkSession, landed_dir: str) -> DataFrame:
    return weather.ingest_run_stats(_fetches(spark, landed_dir))


def weather_series(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The upserted hourly series of every landed fetch, as a lazy plan."""
    parsed = weather.parse_weather(
        _fetches(spark, landed_dir), keep=("fetch_id", "location", "fetched_at"), distinct=False
    )
    return weather.series_view(weather.merge_series(weather.versioned_rows(parsed)))


def weather_upsert(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Merge every landed fetch into the stored hourly series table and return the series."""
    from citylake.streaming.weather_stream import merge_batch, read_series

    series_dir = config.table_path(spark, config.GOLD, "nyc_weather", landed_dir)
    merge_batch(spark, _fetches(spark, landed_dir), series_dir, None, batch_id=-1)
    return read_series(spark, series_dir)


def weather_points_hourly_upsert(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Merge every landed fetch into the long hourly series, one point for each hour and field, and return it."""
    from citylake.streaming.weather_store import upsert_points

    table = PartTable(spark, config.table_path(spark, config.GOLD, "nyc_weather_points", landed_dir), "day")
    return upsert_points(table, _fetches(spark, landed_dir), *WEATHER_POINT_TAGS)


def weather_range(spark: SparkSession, landed_dir: str) -> DataFrame:
    return weather.series_range(weather_series(spark, landed_dir), WEATHER_SITE, "temperature_c", WEATHER_AS_OF)


def weather_hourly_mean(spark: SparkSession, landed_dir: str) -> DataFrame:
    return weather.hourly_mean(weather_series(spark, landed_dir))


def weather_series_stats(spark: SparkSession, landed_dir: str) -> DataFrame:
    return weather.series_stats(weather.hourly_mean(weather_series(spark, landed_dir)))


def weather_latest_reading(spark: SparkSession, landed_dir: str) -> DataFrame:
    return weather.latest_reading(weather_series(spark, landed_dir), WEATHER_AS_OF)


def weather_threshold_bands(spark: SparkSession, landed_dir: str) -> DataFrame:
    return weather.threshold_bands(weather.latest_reading(weather_series(spark, landed_dir), WEATHER_AS_OF))


def weather_dashboard(spark: SparkSession, landed_dir: str) -> DataFrame:
    return weather.dashboard(weather_series(spark, landed_dir), WEATHER_AS_OF)


def weather_forecast_error(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Mean and largest forecast error by field and hours ahead."""
    return weather.forecast_error(weather.parse_weather(_fetches(spark, landed_dir), keep=("fetch_id", "location", "fetched_at")))


# --- Demand beside air quality, weather and exchange rates -----------------------


def traffic_pm25_correlation(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Correlation of daily trips and PM2.5 for the city and each zone."""
    lake = _lake(spark, landed_dir)
    return relations.traffic_pm25_correlation(lake.FactTaxiDaily, lake.FactAirQualityDaily)


def demand_vs_weather(spark: SparkSession, landed_dir: str, location: str = WEATHER_SITE) -> DataFrame:
    """Trips of each hour beside one site's weather."""
    return relations.demand_vs_weather(_lake(spark, landed_dir).cleaned_taxi_trips, weather_series(spark, landed_dir), location)


def net_revenue_eur(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Daily revenue after refunds, in dollars and euros."""
    lake = _lake(spark, landed_dir)
    return relations.net_revenue_eur(lake.landed("taxi_trips"), lake.DimFX)


def zone_demand_forecast(spark: SparkSession, landed_dir: str, cutoff: str = FORECAST_FROM) -> DataFrame:
    """Expected and actual pickups of each zone in every hour of the week after the cutoff."""
    return forecast.zone_demand_forecast(_lake(spark, landed_dir).cleaned_taxi_trips, cutoff)


def sensor_neighbour_check(spark: SparkSession, landed_dir: str) -> DataFrame:
    """How far each PM2.5 sensor reads from the sensors around it."""
    lake = _lake(spark, landed_dir)
    return sensors.neighbour_differences(lake.readings_lookback.where("parameter = 'pm25'"), lake.DimZone)


# --- Landed records that can't be used -------------------------------------------


def landing_rejects(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Write every unusable landed record to the quarantine table and count records by table and reason."""
    landed = {name: read_landed(spark, landed_dir, name) for name in rejects.REASONS}
    return rejects.quarantine_rejects(landed, config.lake_root(spark, landed_dir) + "/quarantine")


# --- SQL over Gold --------------------------------------------------------------

MONTHLY_BOROUGHS = """
WITH zones AS (SELECT taxi_zone_id, min(borough) AS borough FROM DimZone GROUP BY taxi_zone_id),
air AS (
  SELECT year, month, coalesce(borough, 'Unknown') AS borough, avg(pm25) AS avg_pm25
  FROM FactAirQualityDaily a JOIN DimDate d ON a.date_key = d.date_key
  LEFT JOIN zones z ON a.taxi_zone_id = z.taxi_zone_id GROUP BY ALL),
trips AS (
  SELECT year, month, coalesce(borough, 'Unknown') AS borough, sum(total_trips) AS trips, sum(total_fare) AS revenue_usd
  FROM FactTaxiDaily f JOIN DimDate d ON f.date_key = d.date_key
  LEFT JOIN zones z ON f.pickup_zone_id = z.taxi_zone_id GROUP BY ALL)
SELECT t.year, t.month, t.borough, trips, revenue_usd, avg_pm25
FROM trips t LEFT JOIN air a ON t.year = a.year AND t.month = a.month AND t.borough = a.borough
"""


def gold_sql_report(spark: SparkSession, landed_dir: str, statement: str = MONTHLY_BOROUGHS) -> DataFrame:
    """Any SQL query over the Gold tables; by default trips, revenue and PM2.5 by month and borough."""
    return _lake(spark, landed_dir).sql(statement)
