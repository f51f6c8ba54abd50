"""Declared schemas of the landed tables, the API payloads and the output tables.

Every read uses one of these, so a file with a drifted schema fails loudly
instead of silently changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, NTZ, DATE = T.TimestampType(), T.TimestampNTZType(), T.DateType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Landed tables -----------------------------------------------------------

RAW_TAXI_TRIPS = struct(
    ("VendorID", I),
    ("tpep_pickup_datetime", NTZ),
    ("tpep_dropoff_datetime", NTZ),
    ("passenger_count", I),
    ("trip_distance", D),
    ("RatecodeID", I),
    ("store_and_fwd_flag", S),
    ("PULocationID", I),
    ("DOLocationID", I),
    ("payment_type", I),
    ("fare_amount", D),
    ("extra", D),
    ("mta_tax", D),
    ("tip_amount", D),
    ("tolls_amount", D),
    ("improvement_surcharge", D),
    ("total_amount", D),
    ("congestion_surcharge", D),
    ("Airport_fee", D),
    ("cbd_congestion_fee", D),
)

TAXI_ZONES = struct(
    ("zone_id", I), ("zone_name", S), ("borough", S), ("lat", D), ("lon", D), ("list_position", I)
)

GDP_PAYLOADS = struct(
    ("payload_id", L), ("landed_at", TS), ("request_url", S), ("page", I), ("body", S)
)

FX_RATE_FILES = struct(("file_id", L), ("landed_at", TS), ("file_name", S), ("body", S))

AQ_LOCATIONS = struct(
    ("page_id", L), ("landed_at", TS), ("request", S), ("page", I), ("body", S)
)

AQ_SENSOR_DAYS = struct(
    ("fetch_id", L),
    ("sensor_id", L),
    ("fetched_at", TS),
    ("date_from", S),
    ("date_to", S),
    ("http_status", I),
    ("body", S),
)

WEATHER_FETCHES = struct(
    ("fetch_id", L),
    ("location", S),
    ("latitude", D),
    ("longitude", D),
    ("fetched_at", TS),
    ("landed_at", TS),
    ("body", S),
)

LANDED = {
    "taxi_trips": RAW_TAXI_TRIPS,
    "taxi_zones": TAXI_ZONES,
    "gdp_payloads": GDP_PAYLOADS,
    "fx_rate_files": FX_RATE_FILES,
    "aq_locations": AQ_LOCATIONS,
    "aq_sensor_days": AQ_SENSOR_DAYS,
    "weather_fetches": WEATHER_FETCHES,
}

# Payloads (only the fields that are read) --------------------------------

# GDP indicator record; the body is [metadata, [record, ...]].
GDP_RECORD = struct(
    ("country", struct(("id", S), ("value", S))),
    ("countryiso3code", S),
    ("date", S),
    ("value", S),
)
GDP_RECORDS = T.ArrayType(GDP_RECORD)

AQ_LOCATION_PAGE = struct(
    (
        "results",
        T.ArrayType(
            struct(
                ("id", L),
                ("name", S),
                ("coordinates", struct(("latitude", D), ("longitude", D))),
                ("sensors", T.ArrayType(struct(("id", L), ("parameter", struct(("name", S)))))),
            )
        ),
    ),
)

# Daily values are read as text so that rounding works on the number as written.
AQ_SENSOR_DAY_PAGE = struct(
    (
        "results",
        T.ArrayType(
            struct(
                ("value", S),
                ("period", struct(("datetimeFrom", struct(("local", S))))),
            )
        ),
    ),
)

# Hourly arrays are read as text so that one bad element costs one row, not the fetch.
WEATHER_SOURCE_FIELDS = [
    ("temperature_2m", "temperature_c"),
    ("relative_humidity_2m", "humidity_pct"),
    ("precipitation", "precipitation_mm"),
    ("wind_speed_10m", "wind_speed_kmh"),
    ("pressure_msl", "pressure_hpa"),
    ("cloud_cover", "cloud_cover_pct"),
]
WEATHER_FIELDS = [out for _, out in WEATHER_SOURCE_FIELDS]
WEATHER_BODY = struct(
    ("utc_offset_seconds", L),
    ("hourly", struct(("time", T.ArrayType(S)), *[(src, T.ArrayType(S)) for src, _ in WEATHER_SOURCE_FIELDS])),
)

# Output tables -------------------------------------------------------------

CLEANED_TAXI_TRIPS = struct(
    ("pickup_datetime", NTZ),
    ("dropoff_datetime", NTZ),
    ("passenger_count", I),
    ("trip_distance", D),
    ("pickup_location_id", I),
    ("dropoff_location_id", I),
    ("fare_amount", D),
    ("tip_amount", D),
    ("total_amount", D),
    ("payment_type", I),
)

FACT_TAXI_DAILY = struct(
    ("date_key", I),
    ("pickup_zone_id", I),
    ("dropoff_zone_id", I),
    ("total_trips", L),
    ("total_passengers", L),
    ("total_distance", D),
    ("total_fare", D),
    ("total_tips", D),
    ("avg_trip_distance", D),
    ("avg_fare", D),
)

WEATHER_SERIES = struct(("location", S), ("ts", TS), *[(f, D) for f in WEATHER_FIELDS])
