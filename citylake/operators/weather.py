"""Hourly weather: parsing landed responses, time-series points, the upserted series and dashboard queries.

A response holds parallel hourly arrays. Each hour is one position ``i`` of
``hourly.time``; the validity of that row and its field values are Column
expressions of (parsed body, i), shared by the parsers and the run
statistics. Parsing builds one small struct for each valid hour and makes rows of
those, so one bad element costs one row and never the whole fetch.

The series keeps, for every field, the value of the latest fetch that had
one, and the version (fetched_at, fetch_id) it came from. Merging is an
aggregate of ``max_by`` over versions, so it is commutative and idempotent:
replaying fetches or applying them in any order gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylake import schemas

FIELDS = schemas.WEATHER_FIELDS
SOURCE_OF = {out: src for src, out in schemas.WEATHER_SOURCE_FIELDS}
PADDED_FIELDS = ["temperature_c", "humidity_pct", "precipitation_mm", "wind_speed_kmh"]
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"


def _hourly(parsed: Column, field: str) -> Column:
    return parsed.getField("hourly").getField(field)


def _number(text: Column) -> Column:
    """The value of a JSON number; other texts that Spark can cast, such as ``NaN`` or ``1d``, are null."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(T.DoubleType()))


def _time_valid(t: Column) -> Column:
    day = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    hour = F.substring(t, 12, 2).try_cast("int")
    minute = F.substring(t, 15, 2).try_cast("int")
    return (
        t.rlike(TIME_PATTERN) & day.isNotNull() & hour.between(0, 23) & minute.between(0, 59)
    )


def _utc_ts(t: Column, offset_seconds: Column) -> Column:
    """Local wall time text minus the UTC offset, as a UTC timestamp (session time zone free)."""
    day = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    secs = (
        F.unix_date(day).cast("long") * 86400
        + F.substring(t, 12, 2).cast("long") * 3600
        + F.substring(t, 15, 2).cast("long") * 60
        - F.coalesce(offset_seconds, F.lit(0)).cast("long")
    )
    return F.timestamp_seconds(secs)


def _field_ok(parsed: Column, src: str, i: Column, padded: bool) -> Column:
    """Whether position i of one array lets the row stand."""
    arr = _hourly(parsed, src)
    elem = F.get(arr, i)
    in_range = arr.isNull() | (i < F.size(arr))
    parsable = elem.isNull() | _number(elem).isNotNull()
    return parsable if padded else (in_range & parsable)


def _field_value(parsed: Column, src: str, i: Column, padded: bool) -> Column:
    arr = _hourly(parsed, src)
    value = _number(F.get(arr, i))
    if padded:
        missing_position = arr.isNull() | (i >= F.size(arr))
        return F.when(missing_position, F.lit(0.0)).otherwise(value)
    return value


def row_valid(parsed: Column, i: Column, fields: Sequence[str] = FIELDS, padded: bool = False) -> Column:
    """Whether hour i of a parsed body gives a row."""
    ok = _time_valid(F.get(_hourly(parsed, "time"), i))
    for f in fields:
        ok = ok & _field_ok(parsed, SOURCE_OF[f], i, padded)
    return ok


def distinct_fetches(fetches: DataFrame) -> DataFrame:
    """Rows equal in fetch_id are copies of one landed fetch."""
    return fetches.dropDuplicates(["fetch_id"])


def parse_weather(
    fetches: DataFrame,
    padded: bool = False,
    keep: Sequence[str] = ("fetch_id", "location"),
    distinct: bool = True,
) -> DataFrame:
    """Hourly rows of every distinct fetch.

    Sparse (the default): six fields; a null element or an absent array
    leaves a null; the row is skipped for a bad time, a present array that is
    too short, or an element that is not a number. Padded: four fields, and
    absent arrays or missing positions give 0.0 instead of skipping. ``ts``
    is the local time minus ``utc_offset_seconds``, a UTC timestamp.

    ``distinct=False`` skips removing landed copies; a consumer that merges
    by version (the series upsert) gets the same result without the shuffle
    of raw bodies that removing them costs.
    """
    fields = PADDED_FIELDS if padded else FIELDS
    source = distinct_fetches(fetches) if distinct else fetches
    p = F.col("p")

    def hour(t: Column, i: Column) -> Column:
        values = [_field_value(p, SOURCE_OF[f], i, padded).alias(f) for f in fields]
        return F.when(row_valid(p, i, fields, padded), F.struct(_utc_ts(t, p.getField("utc_offset_seconds")).alias("ts"), *values))

    # The hours are built first, so that the rows made from them do not carry the body.
    hours = F.filter(F.transform(_hourly(p, "time"), hour), lambda h: h.isNotNull())
    return source.select(*keep, F.from_json("body", schemas.WEATHER_BODY).alias("p")).select(*keep, F.inline(hours))


def parse_weather_sparse(fetches: DataFrame) -> DataFrame:
    """The six-field sparse parse: fetch_id, location, ts and the fields."""
    return parse_weather(fetches, padded=False)


def parse_weather_padded(fetches: DataFrame) -> DataFrame:
    """The four-field padded parse: fetch_id, location, ts and the fields."""
    return parse_weather(fetches, padded=True)


def ingest_run_stats(fetches: DataFrame) -> DataFrame:
    """Per distinct fetch: hourly records in the body, rows the sparse parse keeps, and a status.

    Both counts come from the body with array functions, with no explode
    and no second pass; landed copies are removed afterwards, on the small
    per-fetch rows rather than on the bodies.
    """
    parsed = F.from_json("body", schemas.WEATHER_BODY)
    times = _hourly(F.col("p"), "time")
    n = F.coalesce(F.size(times), F.lit(0))
    n = F.when(n < 0, F.lit(0)).otherwise(n)
    positions = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    kept = F.size(F.filter(positions, lambda i: row_valid(F.col("p"), i)))
    stats = fetches.select("fetch_id", "location", parsed.alias("p")).select(
        "fetch_id",
        "location",
        n.cast("int").alias("records_fetched"),
        F.when(times.isNull(), F.lit(0)).otherwise(kept).cast("int").alias("points_written"),
    ).dropDuplicates(["fetch_id"])
    return stats.withColumn(
        "status", F.when(F.col("points_written") > 0, F.lit("success")).otherwise(F.lit("failed"))
    )


def weather_points(parsed: DataFrame, measurement: str, city: str, source: str, keep: Sequence[str] = ()) -> DataFrame:
    """One tagged point per parsed row and present field, the time truncated to the second.

    ``keep`` names further columns of ``parsed`` to carry along.
    """
    unpivoted = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in FIELDS])
    return (
        parsed.select(
            F.lit(measurement).alias("measurement"),
            F.lit(city).alias("city"),
            F.lit(source).alias("source"),
            "location",
            "fetch_id",
            *keep,
            F.date_trunc("second", "ts").alias("ts"),
            F.inline(unpivoted),
        )
        .filter(F.col("value").isNotNull())
    )


# --- The hourly series ----------------------------------------------------

VERSION = T.StructType([T.StructField("fetched_at", T.TimestampType()), T.StructField("fetch_id", T.LongType())])


def versioned_rows(parsed: DataFrame, fetch_times: DataFrame | None = None) -> DataFrame:
    """Parsed rows in the stored series layout: each field with the version it came from.

    ``parsed`` needs fetch_id, location, ts, the fields and fetched_at; when
    ``fetch_times`` is given, fetched_at is joined from it by fetch_id.
    """
    rows = parsed
    if fetch_times is not None:
        rows = rows.join(fetch_times.select("fetch_id", "fetched_at").dropDuplicates(["fetch_id"]), "fetch_id")
    version = F.struct("fetched_at", "fetch_id")
    return rows.select(
        "location",
        "ts",
        *[F.col(f) for f in FIELDS],
        *[F.when(F.col(f).isNotNull(), version).alias(f"{f}__ver") for f in FIELDS],
    )


def merge_series(*versioned: DataFrame) -> DataFrame:
    """Merge versioned rows per (location, ts): each field keeps its newest non-null value.

    Partial aggregation combines rows on each partition first, so one site
    fetched many times over the same hours never gathers raw rows in one task.
    """
    rows = versioned[0]
    for v in versioned[1:]:
        rows = rows.unionByName(v)
    aggs = []
    for f in FIELDS:
        ver = F.col(f"{f}__ver")
        aggs.append(F.max_by(F.col(f), ver).alias(f))
        aggs.append(F.max(ver).alias(f"{f}__ver"))
    return rows.groupBy("location", "ts").agg(*aggs)


def series_view(series: DataFrame) -> DataFrame:
    """The published series columns: location, ts and the six fields."""
    return series.select("location", "ts", *FIELDS)


def upsert_series(parsed: DataFrame, fetch_times: DataFrame) -> DataFrame:
    """The hourly series of a set of fetches, the latest non-null value winning per field."""
    return series_view(merge_series(versioned_rows(parsed, fetch_times)))


# --- Dashboard queries ----------------------------------------------------


def _ts(value: str | datetime) -> Column:
    """A timestamp literal; a datetime without a zone is read as UTC."""
    if isinstance(value, datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")


def series_range(
    series: DataFrame,
    location: str,
    field: str,
    stop: datetime,
    start: datetime | None = None,
    days: int = 7,
) -> DataFrame:
    """One site's non-null values of one field with start <= ts < stop (default: the last 7 days)."""
    start = start if start is not None else stop - timedelta(days=days)
    return series.filter(
        (F.col("location") == location)
        & (F.col("ts") >= _ts(start))
        & (F.col("ts") < _ts(stop))
        & F.col(field).isNotNull()
    ).select("location", "ts", F.col(field).alias("value"))


HOURLY_FIELDS = ["temperature_c", "humidity_pct", "wind_speed_kmh"]


def hourly_mean(series: DataFrame, fields: Sequence[str] = HOURLY_FIELDS, every: str = "1 hour") -> DataFrame:
    """Means of the non-null values per site and tumbling window; empty windows do not appear."""
    return (
        series.groupBy("location", F.window("ts", every).alias("w"))
        .agg(*[F.avg(f).alias(f) for f in fields])
        .select("location", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *fields)
    )


def _long_form(df: DataFrame, fields: Sequence[str], keys: Sequence[str]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("value")) for f in fields])
    return df.select(*keys, F.inline(arr)).filter(F.col("value").isNotNull())


def series_stats(hourly: DataFrame) -> DataFrame:
    """Per site and field: mean, maximum and minimum of the hourly values (no minimum for wind)."""
    long = _long_form(hourly, HOURLY_FIELDS, ["location"])
    return long.groupBy("location", "field").agg(
        F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
        F.when(F.col("field") != "wind_speed_kmh", F.min("value")).alias("min_value"),
    )


LATEST_FIELDS = ["temperature_c", "humidity_pct"]


def latest_reading(series: DataFrame, as_of: datetime, window: timedelta = timedelta(hours=1)) -> DataFrame:
    """Per site and field, the non-null value with the greatest ts in [as_of - window, as_of)."""
    recent = series.filter((F.col("ts") >= _ts(as_of - window)) & (F.col("ts") < _ts(as_of)))
    long = _long_form(recent, LATEST_FIELDS, ["location", "ts"])
    return (
        long.groupBy("location", "field")
        .agg(F.max_by(F.struct("ts", "value"), "ts").alias("l"))
        .select("location", "field", "l.ts", "l.value")
    )


# Dashboard colour steps: below the first threshold the base colour applies,
# and each later (threshold, colour) applies from that value up.
THRESHOLD_STEPS = {
    "temperature_c": ("blue", [(0.0, "green"), (10.0, "yellow"), (20.0, "orange"), (30.0, "red")]),
    "humidity_pct": ("red", [(30.0, "orange"), (50.0, "green"), (80.0, "blue")]),
}


def band(value: Column, base: str, steps: Sequence[tuple[float, str]]) -> Column:
    """The colour of the highest step that ``value`` reaches; null for a null value."""
    out = F.when(value.isNull(), F.lit(None).cast("string"))
    for threshold, colour in sorted(steps, reverse=True):
        out = out.when(value >= threshold, F.lit(colour))
    return out.otherwise(F.lit(base))


def threshold_bands(latest: DataFrame, steps: dict = THRESHOLD_STEPS) -> DataFrame:
    """Colour-band each reading by its field's steps."""
    banded = None
    for field, (base, st) in steps.items():
        expr = band(F.col("value"), base, st)
        banded = F.when(F.col("field") == field, expr) if banded is None else banded.when(F.col("field") == field, expr)
    return latest.select("location", "field", "value", banded.alias("band"))


def dashboard(series: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """All panels per site: seven-day hourly statistics and the latest banded readings.

    One pass over the series: the hour of a site that holds its latest reading is
    among the hours that the statistics cover.
    """
    start = as_of - timedelta(days=days)
    hour = F.window("ts", "1 hour")
    latest = [
        F.max(F.when((F.col("ts") >= _ts(as_of - timedelta(hours=1))) & (F.col("ts") < _ts(as_of)) & F.col(f).isNotNull(),
                     F.struct("ts", F.col(f).cast("double").alias("value")))).alias(f"latest_{f}")
        for f in LATEST_FIELDS
    ]
    hourly = (
        series.where((F.col("ts") >= _ts(start)) & (F.col("ts") < _ts(as_of + timedelta(hours=1))))
        .groupBy("location", hour.alias("w"))
        .agg(*[F.avg(f).alias(f) for f in HOURLY_FIELDS], *latest)
    )
    shown = (F.col("w.start") >= _ts(start)) & (F.col("w.start") < _ts(as_of))
    site = hourly.where(shown).groupBy("location").agg(
        F.avg("temperature_c").alias("temp_mean"),
        F.max("temperature_c").alias("temp_max"),
        F.min("temperature_c").alias("temp_min"),
        F.avg("humidity_pct").alias("humidity_mean"),
        F.max("humidity_pct").alias("humidity_max"),
        F.min("humidity_pct").alias("humidity_min"),
        F.avg("wind_speed_kmh").alias("wind_mean"),
        F.max("wind_speed_kmh").alias("wind_max"),
        *[F.max(f"latest_{f}")["value"].alias(f) for f in LATEST_FIELDS],
    )
    bands = {f: band(F.col(f), *THRESHOLD_STEPS[f]) for f in LATEST_FIELDS}
    return site.select(
        "location", "temp_mean", "temp_max", "temp_min", "humidity_mean", "humidity_max", "humidity_min", "wind_mean", "wind_max",
        F.col("temperature_c").alias("latest_temperature"), bands["temperature_c"].alias("temperature_band"),
        F.col("humidity_pct").alias("latest_humidity"), bands["humidity_pct"].alias("humidity_band"),
    )


def forecast_error(parsed: DataFrame) -> DataFrame:
    """How far forecast hours lie from what was observed later, by field and hours ahead.

    ``parsed`` has fetch_id, fetched_at, location, ts and the fields. Values of
    hours after their fetch are forecasts; the actual value is the observation
    fetched last. Forecasts of hours that were never observed are left out.
    """
    ahead = F.coalesce(F.col("ts") > F.col("fetched_at"), F.lit(False))
    values = _long_form(parsed, FIELDS, ["location", "ts", "fetched_at", "fetch_id"])
    hour = ["location", "ts", "field"]
    actual = values.where(~ahead).groupBy(hour).agg(F.max_by("value", F.struct("fetched_at", "fetch_id")).alias("actual"))
    lead = F.ceil((F.unix_micros("ts") - F.unix_micros("fetched_at")) / 3_600_000_000).cast("int")
    error = F.abs(F.col("value") - F.col("actual"))
    return (
        values.where(ahead).join(actual, hour)
        .groupBy("field", lead.alias("lead_hours"))
        .agg(F.count("*").alias("forecasts"), F.avg(error).alias("mean_abs_error"), F.max(error).alias("max_abs_error"))
    )
