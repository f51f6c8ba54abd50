"""Business questions over the Gold facts: demand, pollution, currency and trends.

Every function takes Gold DataFrames and returns one lazy plan. Means of
money are exact (whole cents) and rounded halves away from zero; means of
``avg_fare`` are unweighted means of group means, as the dashboards show them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions.dates import date_key, date_key_text, date_key_to_date, date_key_year
from citylake.functions.formatting import dollars
from citylake.functions.numeric import round_ratio_half_away, sum_units

TRIP_FACT = "FactTaxiDaily"
AIR_FACT = "FactAirQualityDaily"


def exact_mean(units_col: str, count_col: str, scale: int) -> F.Column:
    """(units / 10**scale) / count as a correctly rounded double; null for no rows."""
    return F.expr(
        f"CASE WHEN `{count_col}` = 0 THEN NULL "
        f"ELSE CAST(`{units_col}` AS DOUBLE) / (CAST(`{count_col}` AS DOUBLE) * {10**scale}) END"
    )


def _mean_agg(col: str, scale: int, name: str) -> list[F.Column]:
    total, count = sum_units(col, scale)
    return [total.alias(f"{name}__u"), count.alias(f"{name}__n")]


def period_profile(facts: dict[str, DataFrame]) -> DataFrame:
    """First and last date key and the number of distinct days of each fact."""
    parts = [
        df.agg(
            F.min("date_key").alias("first_date_key"),
            F.max("date_key").alias("last_date_key"),
            F.count_distinct("date_key").alias("distinct_days"),
        ).select(F.lit(name).alias("fact"), "*")
        for name, df in facts.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_completeness(air_fact: DataFrame) -> DataFrame:
    """Rows of the air-quality fact, rows with PM2.5 and rows with a taxi zone."""
    return air_fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("pm25").alias("rows_with_pm25"),
        F.count("taxi_zone_id").alias("rows_with_zone"),
    )


def daily_trips(trip_fact: DataFrame) -> DataFrame:
    """Trips per date key."""
    return trip_fact.groupBy("date_key").agg(F.sum("total_trips").alias("total_trips"))


def daily_pm25(air_fact: DataFrame) -> DataFrame:
    """Mean PM2.5 per date key over station-days with PM2.5, with the day of week (Sunday = 1)."""
    return (
        air_fact.filter(F.col("pm25").isNotNull())
        .groupBy("date_key")
        .agg(*_mean_agg("pm25", 1, "pm25"))
        .select(
            "date_key",
            exact_mean("pm25__u", "pm25__n", 1).alias("avg_pm25"),
            F.dayofweek(date_key_to_date("date_key")).alias("day_of_week"),
        )
    )


def series_summary(series: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Period, days, mean, maximum and mean as a percentage of maximum per daily series.

    ``series`` maps a name to (frame with date_key, value column). The
    percentage is 0 when a series is empty or its maximum is not positive.
    """
    parts = []
    for name, (df, value) in series.items():
        v = F.col(value).cast("double")
        agg = df.agg(
            F.min("date_key").alias("first_date_key"),
            F.max("date_key").alias("last_date_key"),
            F.count(F.lit(1)).alias("days"),
            F.avg(v).alias("mean_value"),
            F.max(v).alias("max_value"),
        )
        parts.append(
            agg.select(
                F.lit(name).alias("series"),
                "first_date_key",
                "last_date_key",
                "days",
                "mean_value",
                "max_value",
                F.when(F.col("max_value") > 0, F.col("mean_value") * 100 / F.col("max_value"))
                .otherwise(F.lit(0.0))
                .alias("mean_pct_of_max"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def zone_pm25(air_fact: DataFrame) -> DataFrame:
    """Mean PM2.5 per taxi zone over station-days with PM2.5; a null zone is its own row."""
    return (
        air_fact.filter(F.col("pm25").isNotNull())
        .groupBy("taxi_zone_id")
        .agg(*_mean_agg("pm25", 1, "pm25"))
        .select("taxi_zone_id", exact_mean("pm25__u", "pm25__n", 1).alias("avg_pm25"))
    )


def fare_by_zone(trip_fact: DataFrame) -> DataFrame:
    """Trips and the unweighted mean of avg_fare per pickup zone, rounded to 2 places."""
    return (
        trip_fact.groupBy("pickup_zone_id")
        .agg(F.sum("total_trips").alias("trips"), *_mean_agg("avg_fare", 2, "fare"))
        .select("pickup_zone_id", "trips", round_ratio_half_away("fare__u", "fare__n", 2, 2).alias("avg_fare"))
    )


def top_n(df: DataFrame, n: int, order: list[F.Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` (which must end in a unique key), numbered 1..n.

    ``orderBy().limit()`` plans as a top-k per partition and a merge of n rows
    per partition, so only n rows per partition travel; the window then ranks
    at most n rows in one task.
    """
    top = df.orderBy(*order).limit(int(n))
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_zones_by_trips(zone_fares: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` pickup zones with the most trips; ties go to the smaller zone id."""
    ranked = top_n(zone_fares, n, [F.col("trips").desc(), F.col("pickup_zone_id").asc()])
    return ranked.select("rank", "pickup_zone_id", "trips", "avg_fare")


def zone_demand_vs_pollution(top_zones: DataFrame, zone_means: DataFrame) -> DataFrame:
    """The busiest zones joined to their PM2.5, each measure as a percentage of its maximum.

    The top-n is taken before the join, so fewer rows may remain; null zone
    ids never match.
    """
    joined = top_zones.join(
        zone_means.filter(F.col("taxi_zone_id").isNotNull()),
        top_zones["pickup_zone_id"] == zone_means["taxi_zone_id"],
    ).select("pickup_zone_id", "trips", "avg_fare", "avg_pm25")
    # At most n rows remain after the top-n, so one unpartitioned window is bounded.
    everything = Window.partitionBy()
    return joined.select(
        "pickup_zone_id",
        "trips",
        "avg_fare",
        "avg_pm25",
        F.try_divide(
            F.col("trips").cast("double") * 100, F.max("trips").over(everything).cast("double")
        ).alias("trips_pct"),
        F.try_divide(F.col("avg_pm25") * 100, F.max("avg_pm25").over(everything)).alias("pm25_pct"),
    )


def daily_fare_complete_days(trip_fact: DataFrame, min_trips: int = 10000) -> DataFrame:
    """Per day the unweighted mean avg_fare (2 places) and total trips, for days above ``min_trips``."""
    return (
        trip_fact.groupBy("date_key")
        .agg(F.sum("total_trips").alias("total_trips"), *_mean_agg("avg_fare", 2, "fare"))
        .filter(F.col("total_trips") > min_trips)
        .select(
            "date_key",
            round_ratio_half_away("fare__u", "fare__n", 2, 2).alias("avg_fare_usd"),
            "total_trips",
        )
    )


def fare_usd_eur(busy_days: DataFrame, fx_dim: DataFrame) -> DataFrame:
    """Busy days joined to the day's rate; EUR = USD / rate (USD per EUR). Days without a rate drop out.

    The rate dimension has one row per calendar day, a bounded size, so it is
    broadcast and the days are never shuffled.
    """
    fx = fx_dim.select(
        date_key("fx_date").alias("date_key"), F.col("usd_eur_rate").cast("double").alias("usd_eur_rate")
    )
    return (
        busy_days.join(F.broadcast(fx), "date_key")
        .select(
            "date_key",
            "avg_fare_usd",
            "total_trips",
            "usd_eur_rate",
            F.try_divide(F.col("avg_fare_usd"), F.col("usd_eur_rate")).alias("avg_fare_eur"),
        )
        .orderBy("date_key")
    )


def currency_summary(fares: DataFrame) -> DataFrame:
    """Days, and the unweighted means of the daily USD fare, EUR fare and rate."""
    return fares.agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("avg_fare_usd").alias("mean_fare_usd"),
        F.avg("avg_fare_eur").alias("mean_fare_eur"),
        F.avg("usd_eur_rate").alias("mean_rate"),
    )


def yearly_mobility(trip_fact: DataFrame) -> DataFrame:
    """Trips and fare revenue per year of the date key; revenue summed exactly in cents."""
    return (
        trip_fact.groupBy(date_key_year("date_key").alias("year"))
        .agg(F.sum("total_trips").alias("total_trips"), sum_units("total_fare", 2)[0].alias("rev_u"))
        .select("year", "total_trips", (F.col("rev_u").cast("double") / 100).alias("total_revenue"))
    )


def air_quality_means(air_fact: DataFrame) -> DataFrame:
    """Mean PM2.5 and mean AQI over station-days with PM2.5, as doubles."""
    return (
        air_fact.filter(F.col("pm25").isNotNull())
        .agg(*_mean_agg("pm25", 1, "pm25"), F.sum(F.col("aqi").cast("long")).alias("aqi_s"), F.count("aqi").alias("aqi_n"))
        .select(
            exact_mean("pm25__u", "pm25__n", 1).alias("avg_pm25"),
            F.try_divide(F.col("aqi_s").cast("double"), F.col("aqi_n").cast("double")).alias("avg_aqi"),
        )
    )


def key_metrics(yearly: DataFrame, aq_means: DataFrame) -> DataFrame:
    """One row: trips and revenue in millions, mean PM2.5 and mean AQI."""
    totals = yearly.agg(
        (F.sum("total_trips").cast("double") / 1e6).alias("trips_millions"),
        (sum_units("total_revenue", 2)[0].cast("double") / 1e8).alias("revenue_millions"),
    )
    # Two one-row results side by side: stack them and take each column's value.
    stacked = totals.unionByName(aq_means.select("avg_pm25", "avg_aqi"), allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in ("trips_millions", "revenue_millions", "avg_pm25", "avg_aqi")])


def gdp_trend(gdp_dim: DataFrame, country_code: str = "US", years: int = 20) -> DataFrame:
    """The latest ``years`` years of one country's GDP, ascending, in trillions of US dollars."""
    latest = (
        gdp_dim.filter(F.col("country_code") == country_code)
        .orderBy(F.col("year").desc())
        .limit(int(years))
    )
    return latest.select(
        "year", (F.col("gdp_usd").cast("double") / 1e12).alias("gdp_trillions")
    ).orderBy("year")


def distinct_keys(df: DataFrame, key: str = "date_key") -> DataFrame:
    """Sorted distinct non-null values of a key."""
    return df.select(key).filter(F.col(key).isNotNull()).distinct().orderBy(key)


def period_overlap(a: DataFrame, b: DataFrame, key: str = "date_key") -> DataFrame:
    """Keys present in both frames, each once (INTERSECT DISTINCT)."""
    return a.select(key).intersect(b.select(key))


def orphan_keys(facts: dict[str, DataFrame], dim: DataFrame, key: str = "date_key") -> DataFrame:
    """Distinct fact keys missing from the dimension (EXCEPT DISTINCT; a null matches a null)."""
    dim_keys = dim.select(key)
    parts = [
        df.select(key).subtract(dim_keys).select(F.lit(name).alias("fact"), F.col(key))
        for name, df in facts.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_key_labels(trip_fact: DataFrame) -> DataFrame:
    """Each distinct date key (null included) as ISO text, a date and a year."""
    keys = trip_fact.select("date_key").distinct()
    return keys.select(
        "date_key",
        date_key_text("date_key").alias("date_text"),
        date_key_to_date("date_key").alias("full_date"),
        date_key_year("date_key").alias("year"),
    )


def daily_trips_vs_pm25(trips_by_day: DataFrame, pm25_by_day: DataFrame) -> DataFrame:
    """Daily trips and daily PM2.5 on one date axis (full outer join on date_key)."""
    return trips_by_day.select("date_key", "total_trips").join(
        pm25_by_day.select("date_key", "avg_pm25"), "date_key", "full"
    )


def weekday_weekend(trip_fact: DataFrame, air_fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips and PM2.5 on weekdays against weekends, through the calendar dimension.

    The calendar has one row per day, a bounded size, so it is broadcast into
    both fact joins; fact rows outside the calendar drop out.
    """
    cal = F.broadcast(calendar.select("date_key", "is_weekend"))
    trips = (
        trip_fact.join(cal, "date_key")
        .groupBy("is_weekend")
        .agg(F.count_distinct("date_key").alias("trip_days"), F.sum("total_trips").alias("total_trips"))
    )
    air = (
        air_fact.filter(F.col("pm25").isNotNull())
        .join(cal, "date_key")
        .groupBy("is_weekend")
        .agg(*_mean_agg("pm25", 1, "pm25"))
        .select("is_weekend", exact_mean("pm25__u", "pm25__n", 1).alias("avg_pm25"))
    )
    joined = trips.join(air, "is_weekend", "full")
    return joined.select(
        "is_weekend",
        F.coalesce("trip_days", F.lit(0)).cast("long").alias("trip_days"),
        "total_trips",
        F.try_divide(F.col("total_trips").cast("double"), F.col("trip_days").cast("double")).alias("avg_daily_trips"),
        "avg_pm25",
    )


def top_revenue_records(trip_fact: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` fact rows with the largest fare revenue, formatted for an e-mail digest."""
    order = [
        F.col("total_fare").desc_nulls_last(),
        F.col("date_key").asc(),
        F.col("pickup_zone_id").asc(),
        F.col("dropoff_zone_id").asc(),
    ]
    ranked = top_n(trip_fact.filter(F.col("total_fare").isNotNull()), n, order)
    return ranked.select(
        "rank",
        "date_key",
        "pickup_zone_id",
        "total_trips",
        dollars("total_fare").alias("revenue"),
        dollars("avg_fare").alias("avg_fare"),
    )


def top_revenue_record(trip_fact: DataFrame) -> DataFrame:
    """The row with the largest total_fare; ties go to the smallest grain keys. No row when empty."""
    rec = F.struct("date_key", "pickup_zone_id", "dropoff_zone_id", "total_trips", "total_fare")
    order = F.struct(
        F.col("total_fare"),
        -F.col("date_key").cast("long"),
        -F.col("pickup_zone_id").cast("long"),
        -F.col("dropoff_zone_id").cast("long"),
    )
    best = trip_fact.filter(F.col("total_fare").isNotNull()).agg(F.max_by(rec, order).alias("r"))
    return best.filter(F.col("r").isNotNull()).select("r.*")

