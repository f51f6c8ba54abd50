"""Parsing landed API responses and files on the executors.

Each landed row holds one response body. Bodies are parsed with declared
schemas (``from_json``, ``from_csv``), flattened with ``explode`` and reduced
to one row per natural key with ``max_by``/``min_by`` aggregates, which Spark
computes partially before the shuffle, so a key repeated by many copies or
re-fetches never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylake import schemas

# --- GDP indicator responses ---------------------------------------------


def gdp_records(payloads: DataFrame) -> DataFrame:
    """One row per record of every response: country_code, year, gdp_usd, landed_at, payload_id.

    A body is ``[metadata, [record, ...]]``; a response whose second element
    is missing or no array gives no rows.
    """
    second = F.get_json_object("body", "$[1]")
    records = F.from_json(F.when(second.startswith("["), second), schemas.GDP_RECORDS)
    value = F.col("r.value").try_cast(T.DoubleType())
    return (
        payloads.select("payload_id", "landed_at", F.explode(records).alias("r"))
        .select(
            F.col("r.country.id").alias("country_code"),
            F.col("r.date").try_cast(T.IntegerType()).alias("year"),
            F.when(F.isnan(value) | (F.abs(value) == float("inf")), None).otherwise(value).alias("gdp_usd"),
            "landed_at",
            "payload_id",
        )
    )


def parse_gdp(payloads: DataFrame) -> DataFrame:
    """Silver GDP: one row per (country_code, year); the latest landed record wins.

    Repeated pages count once; when copies disagree, the latest landed_at and
    then the larger payload_id decide. Null values are kept.
    """
    return (
        gdp_records(payloads)
        .groupBy("country_code", "year")
        .agg(F.max_by("gdp_usd", F.struct("landed_at", "payload_id")).alias("gdp_usd"))
    )


# --- Exchange-rate CSV files ---------------------------------------------

# A comma that lies outside double quotes separates two CSV fields.
CSV_FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _csv_fields(line_col) -> F.Column:
    """The fields of one CSV line, split on commas outside quotes."""
    return F.split(line_col, CSV_FIELD_SEPARATOR)


def _unquote(field: F.Column) -> F.Column:
    """A field without its surrounding quotes, with doubled quotes undone."""
    t = F.trim(field)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.regexp_replace(F.substring(t, 2, F.length(t) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(t)


def fx_lines(files: DataFrame, header_prefix: str = "KEY,", keep: Sequence[str] = ("file_id", "landed_at")) -> DataFrame:
    """Every data row of every rate file: the columns to ``keep``, header, line, period, obs, usd_eur_rate.

    Lines before the first line starting with ``header_prefix`` are metadata.
    Columns are found by header name; a rate that is not a finite number is null.
    """
    lines = F.split(F.col("body"), r"\r?\n")
    header_at = F.array_min(
        F.filter(
            F.transform(lines, lambda x, i: F.when(x.startswith(header_prefix), i)),
            lambda i: i.isNotNull(),
        )
    )
    with_header = files.select(
        *keep,
        lines.alias("lines"),
        header_at.alias("header_at"),
    ).filter(F.col("header_at").isNotNull())
    header_line = F.element_at("lines", F.col("header_at") + 1)
    header = F.transform(_csv_fields(header_line), _unquote)
    located = with_header.select(
        *keep,
        "lines",
        "header_at",
        header_line.alias("header"),
        F.array_position(header, "TIME_PERIOD").cast("int").alias("period_pos"),
        F.array_position(header, "OBS_VALUE").cast("int").alias("value_pos"),
    )
    # The explode keeps only scalar columns, so no row carries the whole file.
    framed = located.select(
        *keep,
        "header",
        "header_at",
        "period_pos",
        "value_pos",
        F.posexplode("lines").alias("pos", "line"),
    ).filter((F.col("pos") > F.col("header_at")) & (F.length(F.trim("line")) > 0))
    fields = _csv_fields(F.col("line"))
    rate = F.col("obs").try_cast(T.DoubleType())
    return framed.select(
        *keep,
        "header",
        "line",
        _unquote(F.get(fields, F.col("period_pos") - 1)).alias("period"),
        _unquote(F.get(fields, F.col("value_pos") - 1)).alias("obs"),
    ).withColumn("usd_eur_rate", F.when(F.isnan(rate) | (F.abs(rate) == float("inf")), None).otherwise(rate))


def fx_rows(files: DataFrame, header_prefix: str = "KEY,") -> DataFrame:
    """Rates of every file: date, usd_eur_rate, landed_at, file_id; rows with an empty OBS_VALUE are dropped."""
    return fx_lines(files, header_prefix).where("obs != ''").select(
        F.col("period").try_cast(T.DateType()).alias("date"), "usd_eur_rate", "landed_at", "file_id"
    )


def parse_fx(files: DataFrame) -> DataFrame:
    """Silver rates: one row per date; the latest landed file, then the larger file_id, wins."""
    return (
        fx_rows(files)
        .groupBy("date")
        .agg(F.max_by("usd_eur_rate", F.struct("landed_at", "file_id")).alias("usd_eur_rate"))
    )


# --- Air-quality station search pages -------------------------------------


def _distinct_pages(pages: DataFrame) -> DataFrame:
    # Rows equal in page_id are copies of one landed page.
    return pages.dropDuplicates(["page_id"])


def station_locations(pages: DataFrame, distinct: bool = True) -> DataFrame:
    """Every location occurrence in every distinct page, with or without sensors.

    Columns: page_id, landed_at, page, location_index, location_id,
    location_name ('Unknown' when null), latitude, longitude, sensors.
    ``distinct=False`` keeps landed copies of a page; first-occurrence
    reductions give the same result on them without shuffling the bodies.
    """
    parsed = F.from_json("body", schemas.AQ_LOCATION_PAGE)
    return (
        (_distinct_pages(pages) if distinct else pages)
        .select("page_id", "landed_at", "page", F.posexplode(parsed.getField("results")).alias("location_index", "loc"))
        .select(
            "page_id",
            "landed_at",
            "page",
            F.col("location_index").cast("int").alias("location_index"),
            F.col("loc.id").alias("location_id"),
            F.coalesce(F.col("loc.name"), F.lit("Unknown")).alias("location_name"),
            F.col("loc.coordinates.latitude").alias("latitude"),
            F.col("loc.coordinates.longitude").alias("longitude"),
            F.col("loc.sensors").alias("sensors"),
        )
    )


def station_sensor_rows(pages: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per location occurrence and sensor, with the page's landed_at and page number.

    A location with an empty or missing sensor list yields no row; a station
    repeated on another page yields rows again.
    """
    return station_locations(pages, distinct).select(
        "page_id",
        "landed_at",
        "page",
        "location_index",
        F.posexplode("sensors").alias("sensor_index", "s"),
        "location_id",
        "location_name",
        "latitude",
        "longitude",
    ).select(
        "page_id",
        "landed_at",
        "page",
        "location_index",
        F.col("sensor_index").cast("int").alias("sensor_index"),
        "location_id",
        "location_name",
        F.col("s.id").alias("sensor_id"),
        F.coalesce(F.col("s.parameter.name"), F.lit("unknown")).alias("parameter"),
        "latitude",
        "longitude",
    )


STATION_SENSOR_COLUMNS = [
    "page_id",
    "location_index",
    "sensor_index",
    "location_id",
    "location_name",
    "sensor_id",
    "parameter",
    "latitude",
    "longitude",
]


def station_sensors(pages: DataFrame) -> DataFrame:
    """The station-sensor table in its published column order."""
    return station_sensor_rows(pages).select(*STATION_SENSOR_COLUMNS)


def first_station_occurrence(locations: DataFrame) -> DataFrame:
    """One row per location_id from its first occurrence (landed_at, page, location_index)."""
    order = F.struct("landed_at", "page", "location_index")
    keep = F.struct("location_name", "latitude", "longitude")
    return (
        locations.groupBy("location_id")
        .agg(F.min_by(keep, order).alias("first"))
        .select("location_id", "first.location_name", "first.latitude", "first.longitude")
    )


# Pollutants the air-quality fact tracks, as their normalised parameter names.
TARGET_PARAMETERS = ("pm25", "pm2.5", "no2", "o3")


def normalise_parameter(col) -> F.Column:
    """Lower-case a parameter name and write 'pm2.5' as 'pm25'."""
    low = F.lower(col)
    return F.when(low == "pm2.5", F.lit("pm25")).otherwise(low)


def target_sensors(sensor_rows: DataFrame, max_sensors: int | None = None) -> DataFrame:
    """Sensors of PM2.5, NO2 and ozone, each from its first occurrence.

    ``sensor_rows`` is ``station_sensor_rows``. The order is landed_at of the
    page, page, location_index, sensor_index; ``max_sensors`` keeps only the
    first n in that order.
    """
    order = F.struct("landed_at", "page", "location_index", "sensor_index")
    firsts = (
        sensor_rows.filter(F.lower("parameter").isin(*TARGET_PARAMETERS))
        .groupBy("sensor_id")
        .agg(F.min_by(F.struct("location_id", "parameter"), order).alias("f"), F.min(order).alias("o"))
        .select(
            "sensor_id",
            F.col("f.location_id").alias("location_id"),
            normalise_parameter(F.col("f.parameter")).alias("parameter"),
            "o",
        )
    )
    if max_sensors is not None:
        firsts = firsts.orderBy("o", "sensor_id").limit(int(max_sensors))
    return firsts.select("sensor_id", "location_id", "parameter")


# --- Daily sensor responses ------------------------------------------------


def sensor_day_candidates(responses: DataFrame) -> DataFrame:
    """One candidate per result of every successful, parsable response.

    Columns: sensor_id, day (first 10 characters of the local period start),
    value (rounded to 2 places of the number as written, halves to even),
    fetched_at, fetch_id. Null values and null or empty days are dropped.
    """
    parsed = F.from_json("body", schemas.AQ_SENSOR_DAY_PAGE)
    exploded = responses.filter(F.col("http_status") == 200).select(
        "sensor_id", "fetched_at", "fetch_id", F.explode(parsed.getField("results")).alias("r")
    )
    day = F.substring(F.col("r.period.datetimeFrom.local"), 1, 10)
    value = F.bround(F.col("r.value").try_cast(T.DecimalType(38, 12)), 2).cast("double")
    return (
        exploded.select("sensor_id", day.alias("day"), value.alias("value"), "fetched_at", "fetch_id")
        .filter(F.col("value").isNotNull() & F.col("day").isNotNull() & (F.col("day") != ""))
    )


def latest_sensor_days(responses: DataFrame) -> DataFrame:
    """One value per (sensor_id, day): the latest fetched_at, then the larger fetch_id, wins."""
    return (
        sensor_day_candidates(responses)
        .groupBy("sensor_id", "day")
        .agg(F.max_by("value", F.struct("fetched_at", "fetch_id")).alias("value"))
    )


def enrich_readings(days: DataFrame, sensors: DataFrame, stations: DataFrame) -> DataFrame:
    """Give each sensor day its station, normalised parameter and the station's taxi zone.

    ``sensors`` is ``target_sensors`` (inner join); ``stations`` carries
    zone_id and taxi_zone_id (left join), such as the station dimension.
    """
    zones = stations.select(F.col("zone_id").alias("location_id"), "taxi_zone_id")
    return (
        days.join(sensors, "sensor_id")
        .join(zones, "location_id", "left")
        .select(
            F.col("day").alias("date"),
            "location_id",
            "sensor_id",
            "taxi_zone_id",
            "parameter",
            "value",
        )
    )


def lookback(readings: DataFrame, as_of: str, days: int, date_col: str = "date") -> DataFrame:
    """Rows whose date lies between ``as_of`` minus ``days`` and ``as_of``, both included."""
    d = F.col(date_col).try_cast(T.DateType())
    end = F.lit(as_of).cast(T.DateType())
    return readings.filter(d.between(F.date_sub(end, days), end))


def missing_ranges(readings: DataFrame, sensors: DataFrame, as_of: str, days: int) -> DataFrame:
    """The longest runs of days without a reading, per sensor, in the ``days`` before ``as_of`` and that day.

    ``readings`` has sensor_id and date, ``sensors`` sensor_id and location_id.
    ``date_to`` is the day after the range, as requests exclude their end. The
    days around the look-back close the first and last gap, so a sensor
    without any reading has one range.
    """
    end = F.lit(as_of).cast(T.DateType())
    edges = F.explode(F.array(F.date_sub(end, days + 1), F.date_add(end, 1)))
    known = lookback(readings, as_of, days).select("sensor_id", F.col("date").try_cast(T.DateType()).alias("day"))
    marks = known.join(sensors.select("sensor_id", "location_id"), "sensor_id").unionByName(
        sensors.select("sensor_id", edges.alias("day"), "location_id")
    )
    following = F.lead("day").over(Window.partitionBy("sensor_id").orderBy("day"))
    gap = (F.date_diff("following", "day") - 1).alias("missing_days")
    return (
        marks.withColumn("following", following)
        .select("sensor_id", "location_id", F.date_add("day", 1).alias("date_from"), F.col("following").alias("date_to"), gap)
        .where("missing_days > 0")
    )
