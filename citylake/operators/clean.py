"""Bronze to Silver cleaning of raw trip records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Raw column -> Silver column, in Silver order.
TRIP_COLUMNS = [
    ("tpep_pickup_datetime", "pickup_datetime"),
    ("tpep_dropoff_datetime", "dropoff_datetime"),
    ("passenger_count", "passenger_count"),
    ("trip_distance", "trip_distance"),
    ("PULocationID", "pickup_location_id"),
    ("DOLocationID", "dropoff_location_id"),
    ("fare_amount", "fare_amount"),
    ("tip_amount", "tip_amount"),
    ("total_amount", "total_amount"),
    ("payment_type", "payment_type"),
]


def clean_trips(raw: DataFrame) -> DataFrame:
    """Keep ten renamed columns and the trips with positive distance and fare.

    A null distance or fare drops the row; everything else, repeats and rows
    outside the expected month included, passes through unchanged. The filter
    is a plain predicate, so it reaches the Parquet scan.
    """
    return raw.filter((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0)).select(
        *[F.col(src).alias(dst) for src, dst in TRIP_COLUMNS]
    )
