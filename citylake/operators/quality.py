"""Data-quality checks: the Gold audit and column expectation suites.

Row-level checks on one table compile into a single aggregate over it: the
row count, null counts, ranges and conditional counts are all columns of one
``agg``. That one-row profile is persisted and every check row is read off
it, so each table is scanned once for all of its row-level checks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GOLD_TABLES = ("DimDate", "DimFX", "DimGDP", "DimZone", "FactTaxiDaily", "FactAirQualityDaily")

# Expected row-count bands of the Gold tables, inclusive.
ROW_COUNT_BANDS = {
    "DimDate": (365, 1000),
    "DimFX": (1000, 10000),
    "DimGDP": (50, 100),
    "DimZone": (10, 200),
    "FactTaxiDaily": (100000, 500000),
    "FactAirQualityDaily": (100, 5000),
}

# Columns of each Gold table that must never be null.
CRITICAL_COLUMNS = {
    "FactTaxiDaily": ("date_key", "pickup_zone_id", "total_trips", "total_fare"),
    "FactAirQualityDaily": ("date_key", "location_id"),
    "DimDate": ("date_key", "full_date", "year", "month"),
    "DimFX": ("fx_key", "fx_date", "usd_eur_rate"),
    "DimGDP": ("gdp_key", "year", "gdp_usd"),
    "DimZone": ("zone_key", "zone_id"),
}


@dataclass(frozen=True)
class RangeCheck:
    table: str
    column: str
    lower: float | None
    upper: float | None
    gating: bool
    lower_exclusive: bool = False


# Value ranges the audit compares minimum and maximum against.
VALUE_RANGES = (
    RangeCheck("FactTaxiDaily", "avg_fare", 0.0, 1000.0, True),
    RangeCheck("FactTaxiDaily", "total_trips", 0.0, None, False, lower_exclusive=True),
    RangeCheck("DimFX", "usd_eur_rate", 0.5, 2.0, True),
    RangeCheck("FactAirQualityDaily", "pm25", 0.0, 500.0, False),
)


@dataclass(frozen=True)
class Plausibility:
    mean_fare: tuple[float, float] = (15.0, 50.0)
    mean_rate: tuple[float, float] = (1.0, 1.25)
    rate_month: tuple[int, int] = (2025, 10)
    mean_pm25: tuple[float, float] = (2.0, 25.0)
    total_trips: tuple[float, float] = (2_000_000.0, 6_000_000.0)
    gdp: tuple[float, float] = (25e12, 32e12)
    gdp_country: str = "US"
    gdp_year: int = 2023


TableSource = DataFrame | Callable[[], DataFrame] | None


def _safe_count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _is_missing(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


@dataclass
class GoldProfiles:
    """One aggregate per Gold table, holding every row-level measure the audit uses."""

    sources: Mapping[str, TableSource]
    bands: Mapping[str, tuple[int, int]] = field(default_factory=lambda: dict(ROW_COUNT_BANDS))
    critical: Mapping[str, Sequence[str]] = field(default_factory=lambda: dict(CRITICAL_COLUMNS))
    ranges: Sequence[RangeCheck] = VALUE_RANGES
    plausibility: Plausibility = Plausibility()
    aqi_pm25_max: float = 12.0
    aqi_max: int = 50
    aqi_min_ratio: float = 0.9

    def __post_init__(self):
        self._frames: dict[str, DataFrame | None] = {}
        self._profiles: dict[str, DataFrame | None] = {}

    def frame(self, name: str) -> DataFrame | None:
        """The table, or None when it cannot be read."""
        if name not in self._frames:
            src = self.sources.get(name)
            try:
                df = src() if callable(src) else src
                if df is not None:
                    df.schema
            except (PySparkException, Py4JJavaError, OSError):
                df = None
            self._frames[name] = df
        return self._frames[name]

    def _measures(self, name: str, df: DataFrame) -> list[Column]:
        cols = set(df.columns)
        m = [F.count(F.lit(1)).alias("rows")]
        for c in self.critical.get(name, ()):
            if c in cols:
                m.append(F.count_if(_is_missing(df, c)).alias(f"nulls__{c}"))
        for r in self.ranges:
            if r.table == name and r.column in cols:
                v = F.col(r.column).cast("double")
                m += [F.min(v).alias(f"min__{r.column}"), F.max(v).alias(f"max__{r.column}"),
                      F.avg(v).alias(f"mean__{r.column}")]
        if "date_key" in cols:
            m += [F.min("date_key").alias("min__date_key"), F.max("date_key").alias("max__date_key")]
        p = self.plausibility
        if name == "FactTaxiDaily":
            if "avg_fare" in cols:
                m.append(F.avg(F.col("avg_fare").cast("double")).alias("plaus__mean_fare"))
            if "total_trips" in cols:
                m.append(F.sum(F.col("total_trips").cast("double")).alias("plaus__total_trips"))
        if name == "FactAirQualityDaily" and {"pm25", "aqi"} <= cols:
            pm = F.col("pm25").cast("double")
            eligible = pm <= self.aqi_pm25_max
            m += [
                _safe_count_if(eligible).alias("aqi__eligible"),
                _safe_count_if(eligible & (F.col("aqi") <= self.aqi_max)).alias("aqi__consistent"),
                F.avg(pm).alias("plaus__mean_pm25"),
            ]
        if name == "DimFX" and {"fx_date", "usd_eur_rate"} <= cols:
            y, mo = p.rate_month
            in_month = (F.year("fx_date") == y) & (F.month("fx_date") == mo)
            m.append(F.avg(F.when(in_month, F.col("usd_eur_rate").cast("double"))).alias("plaus__mean_rate"))
        if name == "DimGDP" and {"country_code", "year", "gdp_usd"} <= cols:
            hit = (F.col("country_code") == p.gdp_country) & (F.col("year") == p.gdp_year)
            m.append(F.max(F.when(hit, F.col("gdp_usd").cast("double"))).alias("plaus__gdp"))
        return m

    def profile(self, name: str) -> DataFrame | None:
        """The table's one-row profile, or None when the table cannot be read.

        Checks read different columns of the profile, and column pruning would
        give each its own aggregate; persisting the one-row result keeps it to
        a single pass over the table however many checks use it.
        """
        if name not in self._profiles:
            df = self.frame(name)
            self._profiles[name] = None if df is None else df.agg(*self._measures(name, df)).persist()
        return self._profiles[name]

    def has(self, name: str, measure: str) -> bool:
        p = self.profile(name)
        return p is not None and measure in p.columns


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _lit_row(spark, schema: T.StructType, values: dict) -> DataFrame:
    return spark.range(1).select(
        *[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def _spark(profiles: GoldProfiles):
    from pyspark.sql import SparkSession

    for df in profiles.sources.values():
        if isinstance(df, DataFrame):
            return df.sparkSession
    return SparkSession.getActiveSession()


ROW_COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("min_rows", T.LongType()), T.StructField("max_rows", T.LongType()),
    T.StructField("passed", T.BooleanType()), T.StructField("gating", T.BooleanType()),
])


def check_row_counts(g: GoldProfiles) -> DataFrame:
    """Each table's row count against its inclusive band; an unreadable table fails."""
    parts = []
    for name, (lo, hi) in g.bands.items():
        p = g.profile(name)
        if p is None:
            parts.append(_lit_row(_spark(g), ROW_COUNT_SCHEMA, {
                "table_name": name, "min_rows": lo, "max_rows": hi, "passed": False, "gating": True}))
            continue
        parts.append(p.select(
            F.lit(name).alias("table_name"),
            F.col("rows").cast("long").alias("row_count"),
            F.lit(lo).cast("long").alias("min_rows"),
            F.lit(hi).cast("long").alias("max_rows"),
            F.col("rows").between(lo, hi).alias("passed"),
            F.lit(True).alias("gating"),
        ))
    return _union(parts)


NULLS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("null_count", T.LongType()), T.StructField("passed", T.BooleanType()),
    T.StructField("gating", T.BooleanType()),
])


def check_critical_nulls(g: GoldProfiles) -> DataFrame:
    """Null count of every critical column; a missing column or unreadable table fails."""
    parts = []
    for name, columns in g.critical.items():
        p = g.profile(name)
        present = [c for c in columns if g.has(name, f"nulls__{c}")]
        if present:
            rows = F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"nulls__{c}").cast("long").alias("null_count"))
                for c in present
            ])
            parts.append(p.select(F.inline(rows)).select(
                F.lit(name).alias("table_name"), "column_name", "null_count",
                (F.col("null_count") == 0).alias("passed"), F.lit(True).alias("gating"),
            ))
        for c in columns:
            if c not in present:
                parts.append(_lit_row(_spark(g), NULLS_SCHEMA, {
                    "table_name": name, "column_name": c, "passed": False, "gating": True}))
    return _union(parts)


RANGES_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("min_value", T.DoubleType()), T.StructField("max_value", T.DoubleType()),
    T.StructField("mean_value", T.DoubleType()), T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()), T.StructField("passed", T.BooleanType()),
    T.StructField("gating", T.BooleanType()),
])


def check_value_ranges(g: GoldProfiles) -> DataFrame:
    """Minimum, maximum and mean of each range column against its bounds."""
    parts = []
    for r in g.ranges:
        if not g.has(r.table, f"min__{r.column}"):
            parts.append(_lit_row(_spark(g), RANGES_SCHEMA, {
                "table_name": r.table, "column_name": r.column, "lower": r.lower, "upper": r.upper,
                "passed": False, "gating": r.gating}))
            continue
        mn, mx = F.col(f"min__{r.column}"), F.col(f"max__{r.column}")
        ok = mn.isNotNull()
        if r.lower is not None:
            ok = ok & ((mn > r.lower) if r.lower_exclusive else (mn >= r.lower))
        if r.upper is not None:
            ok = ok & (mx <= r.upper)
        parts.append(g.profile(r.table).select(
            F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
            mn.alias("min_value"), mx.alias("max_value"), F.col(f"mean__{r.column}").alias("mean_value"),
            F.lit(r.lower).cast("double").alias("lower"), F.lit(r.upper).cast("double").alias("upper"),
            F.coalesce(ok, F.lit(False)).alias("passed"), F.lit(r.gating).alias("gating"),
        ))
    return _union(parts)


def check_key_overlap(g: GoldProfiles) -> DataFrame:
    """Distinct pickup zones, distinct air-quality zones and how many they share."""
    trips, air = g.frame("FactTaxiDaily"), g.frame("FactAirQualityDaily")
    if trips is None or air is None:
        return _lit_row(_spark(g), T.StructType([
            T.StructField("pickup_zones", T.LongType()), T.StructField("aq_zones", T.LongType()),
            T.StructField("shared_zones", T.LongType()), T.StructField("passed", T.BooleanType()),
            T.StructField("gating", T.BooleanType())]), {"passed": False, "gating": True})
    pz = trips.select(F.col("pickup_zone_id").alias("z")).filter(F.col("z").isNotNull()).distinct()
    az = air.select(F.col("taxi_zone_id").cast("int").alias("z")).filter(F.col("z").isNotNull()).distinct()
    tagged = pz.select("z", F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        az.select("z", F.lit(0).alias("a"), F.lit(1).alias("b")))
    per_zone = tagged.groupBy("z").agg(F.max("a").alias("a"), F.max("b").alias("b"))
    return per_zone.agg(
        F.sum("a").cast("long").alias("pickup_zones"),
        F.sum("b").cast("long").alias("aq_zones"),
        F.count_if((F.col("a") == 1) & (F.col("b") == 1)).alias("shared_zones"),
    ).select(
        F.coalesce("pickup_zones", F.lit(0).cast("long")).alias("pickup_zones"),
        F.coalesce("aq_zones", F.lit(0).cast("long")).alias("aq_zones"),
        "shared_zones",
        (F.col("shared_zones") > 0).alias("passed"),
        F.lit(True).alias("gating"),
    )


def orphan_date_keys(g: GoldProfiles, facts: Sequence[str] = ("FactTaxiDaily", "FactAirQualityDaily")) -> DataFrame:
    """Distinct fact date keys absent from the calendar (EXCEPT DISTINCT)."""
    cal = g.frame("DimDate").select("date_key")
    return _union([
        g.frame(f).select("date_key").subtract(cal).select(F.lit(f).alias("fact"), "date_key") for f in facts
    ])


def check_referential_integrity(g: GoldProfiles) -> DataFrame:
    """Orphan date keys per fact; gating for the trip fact only."""
    gating = {"FactTaxiDaily": True, "FactAirQualityDaily": False}
    parts = []
    for fact, gate in gating.items():
        if g.frame(fact) is None or g.frame("DimDate") is None:
            parts.append(_lit_row(_spark(g), T.StructType([
                T.StructField("fact", T.StringType()), T.StructField("orphan_keys", T.LongType()),
                T.StructField("passed", T.BooleanType()), T.StructField("gating", T.BooleanType())]),
                {"fact": fact, "passed": False, "gating": gate}))
            continue
        orphans = orphan_date_keys(g, (fact,))
        parts.append(orphans.agg(F.count(F.lit(1)).alias("orphan_keys")).select(
            F.lit(fact).alias("fact"), "orphan_keys", (F.col("orphan_keys") == 0).alias("passed"),
            F.lit(gate).alias("gating")))
    return _union(parts)


def check_period_coverage(g: GoldProfiles) -> DataFrame:
    """The calendar's date-key range encloses the trip fact's; not gating."""
    cal, fact = g.profile("DimDate"), g.profile("FactTaxiDaily")
    schema = T.StructType([
        T.StructField("calendar_min", T.IntegerType()), T.StructField("calendar_max", T.IntegerType()),
        T.StructField("fact_min", T.IntegerType()), T.StructField("fact_max", T.IntegerType()),
        T.StructField("passed", T.BooleanType()), T.StructField("gating", T.BooleanType())])
    if cal is None or fact is None:
        return _lit_row(_spark(g), schema, {"passed": False, "gating": False})
    both = cal.select(F.col("min__date_key").alias("calendar_min"), F.col("max__date_key").alias("calendar_max"),
                      F.lit(None).cast("int").alias("fact_min"), F.lit(None).cast("int").alias("fact_max")).unionByName(
        fact.select(F.lit(None).cast("int").alias("calendar_min"), F.lit(None).cast("int").alias("calendar_max"),
                    F.col("min__date_key").alias("fact_min"), F.col("max__date_key").alias("fact_max")))
    row = both.agg(*[F.max(c).alias(c) for c in ("calendar_min", "calendar_max", "fact_min", "fact_max")])
    ok = (F.col("calendar_min") <= F.col("fact_min")) & (F.col("fact_max") <= F.col("calendar_max"))
    return row.select("calendar_min", "calendar_max", "fact_min", "fact_max",
                      F.coalesce(ok, F.lit(False)).alias("passed"), F.lit(False).alias("gating"))


def check_aqi_consistency(g: GoldProfiles) -> DataFrame:
    """Of station-days with PM2.5 at most 12, the share with AQI at most 50; not gating."""
    p = g.profile("FactAirQualityDaily")
    schema = T.StructType([
        T.StructField("eligible", T.LongType()), T.StructField("consistent", T.LongType()),
        T.StructField("ratio", T.DoubleType()), T.StructField("skipped", T.BooleanType()),
        T.StructField("passed", T.BooleanType()), T.StructField("gating", T.BooleanType())])
    if p is None or "aqi__eligible" not in p.columns:
        return _lit_row(_spark(g), schema, {"passed": False, "gating": False})
    ratio = F.try_divide(F.col("aqi__consistent").cast("double"), F.col("aqi__eligible").cast("double"))
    return p.select(
        F.col("aqi__eligible").alias("eligible"), F.col("aqi__consistent").alias("consistent"),
        ratio.alias("ratio"), (F.col("aqi__eligible") == 0).alias("skipped"),
        ((F.col("aqi__eligible") == 0) | F.coalesce(ratio >= g.aqi_min_ratio, F.lit(False))).alias("passed"),
        F.lit(False).alias("gating"),
    )


PLAUS_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()), T.StructField("observed", T.DoubleType()),
    T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType()),
    T.StructField("passed", T.BooleanType()), T.StructField("gating", T.BooleanType())])


def check_plausibility(g: GoldProfiles) -> DataFrame:
    """Five headline aggregates against known ranges; a missing rate or GDP row only warns."""
    p = g.plausibility
    specs = [
        ("mean_fare", "FactTaxiDaily", "plaus__mean_fare", p.mean_fare, False),
        ("mean_rate_2025_10" if p.rate_month == (2025, 10) else f"mean_rate_{p.rate_month[0]}_{p.rate_month[1]:02d}",
         "DimFX", "plaus__mean_rate", p.mean_rate, True),
        ("mean_pm25", "FactAirQualityDaily", "plaus__mean_pm25", p.mean_pm25, False),
        ("total_trips", "FactTaxiDaily", "plaus__total_trips", p.total_trips, False),
        (f"gdp_{p.gdp_year}", "DimGDP", "plaus__gdp", p.gdp, True),
    ]
    parts = []
    for check, table, measure, (lo, hi), warn_only in specs:
        if not g.has(table, measure):
            parts.append(_lit_row(_spark(g), PLAUS_SCHEMA, {
                "check": check, "lower": lo, "upper": hi, "passed": False, "gating": True}))
            continue
        obs = F.col(measure).cast("double")
        inside = obs.between(lo, hi)
        passed = F.when(obs.isNull(), F.lit(warn_only)).otherwise(inside)
        parts.append(g.profile(table).select(
            F.lit(check).alias("check"), obs.alias("observed"), F.lit(float(lo)).alias("lower"),
            F.lit(float(hi)).alias("upper"), passed.alias("passed"), F.lit(True).alias("gating")))
    return _union(parts)


AUDIT_CHECKS: dict[str, Callable[[GoldProfiles], DataFrame]] = {
    "row_counts": check_row_counts,
    "critical_nulls": check_critical_nulls,
    "value_ranges": check_value_ranges,
    "key_overlap": check_key_overlap,
    "referential_integrity": check_referential_integrity,
    "period_coverage": check_period_coverage,
    "aqi_consistency": check_aqi_consistency,
    "plausibility": check_plausibility,
}


def audit_check_rows(g: GoldProfiles) -> DataFrame:
    """Every audit check as (check_group, passed, gating)."""
    return _union([fn(g).select(F.lit(k).alias("check_group"), "passed", "gating") for k, fn in AUDIT_CHECKS.items()])


def gold_audit(g: GoldProfiles) -> DataFrame:
    """One verdict over all audit checks; only failing gating checks make it false."""
    return audit_verdict(audit_check_rows(g))


def audit_verdict(rows: DataFrame) -> DataFrame:
    """Counts of checks, passes and failures from (passed, gating) rows, and the verdict."""
    return rows.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("passed")).alias("passed_checks"),
        F.count_if(~F.col("passed")).alias("failed_checks"),
        F.count_if(~F.col("passed") & F.col("gating")).alias("failed_gating"),
    ).withColumn("verdict", F.col("failed_gating") == 0)


# --- Column expectation suites --------------------------------------------


@dataclass(frozen=True)
class Rule:
    """One expectation: kind is exists, not_null, between, positive, greater_than or condition.

    A ``condition`` rule is the user's own: a name and a Boolean SQL expression
    over the table's columns, which every row has to meet.
    """

    kind: str
    column: str | None
    threshold: float = 0.0
    min_value: float | None = None
    max_value: float | None = None
    nulls: str = "fail"
    name: str | None = None
    condition: str | None = None


def own_rule(name: str, condition: str) -> Rule:
    """A rule of the user's own; rows where the condition is false or unknown violate it."""
    return Rule("condition", None, name=name, condition=condition)


def exists(c: str) -> Rule:
    return Rule("exists", c)


def not_null(c: str, threshold: float = 0.0) -> Rule:
    return Rule("not_null", c, threshold=threshold)


def between(c: str, lo: float | None = None, hi: float | None = None, nulls: str = "fail") -> Rule:
    return Rule("between", c, min_value=lo, max_value=hi, nulls=nulls)


def positive(c: str) -> Rule:
    return Rule("positive", c)


def greater_than(c: str, t: float = 0.0) -> Rule:
    return Rule("greater_than", c, threshold=t)


KINDS = ("exists", "not_null", "between", "positive", "greater_than")

SUITE_RESULT = T.StructType([
    T.StructField("suite", T.StringType()), T.StructField("ordinal", T.IntegerType()),
    T.StructField("rule", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("passed", T.BooleanType()), T.StructField("element_count", T.LongType()),
    T.StructField("unexpected_count", T.LongType()), T.StructField("unexpected_pct", T.DoubleType()),
    T.StructField("observed_min", T.DoubleType()), T.StructField("observed_max", T.DoubleType()),
])


def _rule_measures(df: DataFrame, rule: Rule, tag: str) -> tuple[list[Column], bool]:
    """Aggregates for one rule, and whether the rule can run at all."""
    if rule.kind == "condition":
        met = F.expr(rule.condition)
        try:
            df.select(met)
        except AnalysisException:
            return [], False
        return [_safe_count_if(~F.coalesce(met, F.lit(False))).alias(f"{tag}_bad")], True
    if rule.kind not in KINDS or rule.column not in df.columns:
        return [], False
    if rule.kind == "exists":
        return [], True
    c = F.col(rule.column)
    missing = _is_missing(df, rule.column)
    num = c.cast("double")
    if rule.kind == "not_null":
        bad = missing
    elif rule.kind == "between":
        inside = F.lit(True)
        if rule.min_value is not None:
            inside = inside & (num >= rule.min_value)
        if rule.max_value is not None:
            inside = inside & (num <= rule.max_value)
        bad = F.when(missing, F.lit(rule.nulls == "fail")).otherwise(~inside)
    elif rule.kind == "positive":
        bad = F.when(missing, F.lit(True)).otherwise(~(num > 0))
    else:
        bad = F.when(missing, F.lit(False)).otherwise(num <= rule.threshold)
    out = [_safe_count_if(bad).alias(f"{tag}_bad")]
    if rule.kind == "between":
        ok_vals = F.when(~missing, num)
        out += [F.min(ok_vals).alias(f"{tag}_min"), F.max(ok_vals).alias(f"{tag}_max")]
    return out, True


def run_suites(df: DataFrame, suites: Mapping[str, Sequence[Rule]], by: Sequence[str] = ()) -> DataFrame:
    """Run ordered rule lists on one table in a single aggregate; one row per suite and rule.

    With ``by``, the rules judge the rows of each group by themselves. A missing
    column or an unknown kind fails that rule alone, with null counts.
    """
    measures: list[Column] = [F.count(F.lit(1)).alias("__n")]
    rows: list[Column] = []
    n = F.col("__n")
    for suite, rules in suites.items():
        for i, rule in enumerate(rules, start=1):
            tag = f"r_{len(rows)}"
            ms, runnable = _rule_measures(df, rule, tag)
            measures += ms
            if not runnable:
                vals = dict(passed=F.lit(False), element_count=F.lit(None).cast("long"),
                            unexpected_count=F.lit(None).cast("long"), unexpected_pct=F.lit(None).cast("double"))
            elif rule.kind == "exists":
                vals = dict(passed=F.lit(True), element_count=n, unexpected_count=F.lit(0).cast("long"),
                            unexpected_pct=F.lit(0.0))
            else:
                bad = F.col(f"{tag}_bad")
                pct = F.when(n == 0, F.lit(0.0)).otherwise(bad.cast("double") * 100 / n)
                if rule.kind == "not_null":
                    share = F.when(n == 0, F.lit(0.0)).otherwise(bad.cast("double") / n)
                    passed = share <= rule.threshold
                else:
                    passed = bad == 0
                vals = dict(passed=passed, element_count=n, unexpected_count=bad, unexpected_pct=pct)
            is_between = runnable and rule.kind == "between"
            rows.append(F.struct(
                F.lit(suite).alias("suite"), F.lit(i).alias("ordinal"), F.lit(rule.name or rule.kind).alias("rule"),
                F.lit(rule.column).cast("string").alias("column_name"), vals["passed"].alias("passed"),
                vals["element_count"].cast("long").alias("element_count"),
                vals["unexpected_count"].cast("long").alias("unexpected_count"),
                vals["unexpected_pct"].cast("double").alias("unexpected_pct"),
                (F.col(f"{tag}_min") if is_between else F.lit(None)).cast("double").alias("observed_min"),
                (F.col(f"{tag}_max") if is_between else F.lit(None)).cast("double").alias("observed_max"),
            ))
    if not rows:
        return df.sparkSession.createDataFrame([], SUITE_RESULT)
    return df.groupBy(*by).agg(*measures).select(*by, F.inline(F.array(*rows)))


def run_expectation_suite(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One suite: one row per rule, without the suite column."""
    return run_suites(df, {"suite": rules}).drop("suite")


def _common(nulls: str) -> list[Rule]:
    return [
        not_null("date_key"), not_null("pickup_zone_id"), not_null("total_trips"),
        between("total_trips", 1, 1_000_000, nulls), between("avg_fare", 1, 500, nulls),
        between("pickup_zone_id", 1, 265, nulls),
    ]


_SIX = ["date_key", "pickup_zone_id", "dropoff_zone_id", "total_trips", "total_fare", "avg_fare"]

# The three preset suites on the daily trip fact, in rule order.
TAXI_SUITES: dict[str, list[Rule]] = {
    "service": [exists(c) for c in _SIX] + _common("fail") + [positive("total_fare")],
    "validator": [exists(c) for c in _SIX] + _common("ignore")
    + [between("date_key", 20250101, 20261231, "ignore"), greater_than("total_distance", 0)],
    "bot": [exists(c) for c in ("date_key", "pickup_zone_id", "total_trips", "total_fare")]
    + _common("fail") + [positive("total_distance"), positive("total_fare")],
}


def suite_summary(results: DataFrame, table: DataFrame, suites: Sequence[str]) -> DataFrame:
    """Per suite: rows checked, rules evaluated, passed and failed, success percentage and flag.

    Suites are listed explicitly so that a suite with no rules still gets a row
    (success at 0%).
    """
    per = results.groupBy("suite").agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.count_if(F.col("passed")).alias("passed_rules"),
        F.count_if(~F.col("passed")).alias("failed_rules"),
    )
    # One row per listed suite, read off the table's one-row count.
    counted = table.agg(F.count(F.lit(1)).alias("rows_checked")).select(
        F.inline(F.array(*[F.struct(F.lit(s).alias("suite"), F.col("rows_checked")) for s in suites]))
    )
    out = counted.join(per, "suite", "left")
    ev = F.coalesce("evaluated", F.lit(0).cast("long"))
    failed = F.coalesce("failed_rules", F.lit(0).cast("long"))
    return out.select(
        "suite", "rows_checked", ev.alias("evaluated"),
        F.coalesce("passed_rules", F.lit(0).cast("long")).alias("passed_rules"), failed.alias("failed_rules"),
        F.when(ev == 0, F.lit(0.0)).otherwise(F.coalesce("passed_rules", F.lit(0)).cast("double") * 100 / ev)
        .alias("success_pct"),
        (failed == 0).alias("success"),
    )


def failed_checks(results: DataFrame, max_per_suite: int | None = None) -> DataFrame:
    """Failed rules in suite order; ``max_per_suite`` keeps the first n per suite by ordinal."""
    failed = results.filter(~F.col("passed"))
    if max_per_suite is not None:
        from pyspark.sql import Window

        w = Window.partitionBy("suite").orderBy("ordinal")
        failed = failed.withColumn("__k", F.row_number().over(w)).filter(F.col("__k") <= max_per_suite).drop("__k")
    return failed.select("suite", "ordinal", "rule", "column_name", "unexpected_count").orderBy("suite", "ordinal")
