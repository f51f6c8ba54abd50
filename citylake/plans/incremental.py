"""Bringing the lake up to date with what a delivery holds, without redoing the rest.

A delivery is a set of newly landed rows by table name. Trips are added to the
Silver trips, and only the days that they touch are counted again. Responses and
files are parsed once and merged into the latest known value of each key, so it
doesn't matter in which order they arrive. Air-quality days are built again only
where a reading, its sensor or its station has changed.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake import config
from citylake.functions.dates import date_key
from citylake.functions.numeric import sum_units
from citylake.operators import clean, ingest, model
from citylake.operators.analytics import exact_mean
from citylake.sources.parts import PartTable, Version, key_changes

#: The Gold tables that deliveries change: columns that tell their rows apart, and numbers that are given anew.
GOLD_KEYS = {
    "DimFX": (["fx_date"], ["fx_key"]),
    "DimGDP": (["country_code", "year"], ["gdp_key"]),
    "DimZone": (["zone_id"], []),
    "FactTaxiDaily": (["date_key", "pickup_zone_id", "dropoff_zone_id"], []),
    "FactAirQualityDaily": (["date_key", "location_id"], []),
}
#: Columns that name the parts of the tables that grow.
PARTED = {"FactTaxiDaily": "date_key", "FactAirQualityDaily": "date_key", "sensor_days": "day"}


def merged(known: DataFrame | None, new: DataFrame, keys: list[str], version: list[str], latest: bool = True) -> DataFrame:
    """One row for each key, from its latest version (or its first)."""
    rows = new if known is None else known.unionByName(new)
    others = [c for c in new.columns if c not in keys]
    pick = F.max_by if latest else F.min_by
    return rows.groupBy(*keys).agg(pick(F.struct(*others), F.struct(*version)).alias("kept")).select(*keys, "kept.*").select(*new.columns)


def changed_rows(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that ``before`` doesn't hold."""
    return after if before is None else after.exceptAll(before)


def within_days(column: str, days: list[date]) -> Column:
    """Whether a timestamp lies on one of the days, as ranges that reach the scan; no day matches nothing."""
    ranges: list[list[date]] = []
    for day in sorted(days):
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] = day + timedelta(days=1)
        else:
            ranges.append([day, day + timedelta(days=1)])
    inside = F.lit(False)
    for start, end in ranges:
        inside = inside | ((F.col(column) >= F.lit(str(start)).cast("timestamp_ntz")) & (F.col(column) < F.lit(str(end)).cast("timestamp_ntz")))
    return inside


class IncrementalLake:
    """Silver and Gold tables under one root that deliveries bring up to date."""

    def __init__(
        self, spark: SparkSession, root: str, calendar_years: tuple[int, int] = (2025, 2026), readings_as_of: str = "2025-10-31", readings_days: int = 90
    ):
        self.spark = spark
        self.root = root
        self.calendar_years = calendar_years
        self.readings_as_of = readings_as_of
        self.readings_days = readings_days

    def part_table(self, name: str) -> PartTable:
        return PartTable(self.spark, f"{self.root}/{name}", PARTED.get(name))

    def table(self, name: str) -> DataFrame | None:
        """A table as the last delivery left it; None if none has filled it."""
        return self.part_table(name).read()

    def versions(self) -> dict[str, Version]:
        """The present version of each Gold table that deliveries change."""
        return {name: self.part_table(name).version() for name in GOLD_KEYS}

    def apply(self, delivery: str, landed: Mapping[str, DataFrame]) -> None:
        """Bring all tables up to date with a delivery; one already applied changes nothing.

        ``delivery`` is its name; tables that it doesn't bring stay as they are, where
        stations, their zones and their readings come together. A delivery that was interrupted can be applied again:
        steps that are done give the same result, and trips are added only once.
        """
        done = self.part_table("deliveries")
        if delivery in done.version().deliveries:
            return
        # These don't depend on each other, so their jobs share the cluster.
        with ThreadPoolExecutor(5) as pool:
            steps = {
                "aq_sensor_days": lambda: self._air_quality(landed),
                "taxi_trips": lambda: self._trips(delivery, landed["taxi_trips"]),
                "fx_rate_files": lambda: self._rates(landed["fx_rate_files"]),
                "gdp_payloads": lambda: self._gdp(landed["gdp_payloads"]),
            }
            for step in [pool.submit(self._calendar), *[pool.submit(step) for name, step in steps.items() if name in landed]]:
                step.result()
        done.append(done.stage(self.spark.createDataFrame([(delivery,)], "delivery string")), delivery)

    def _write(self, name: str, df: DataFrame, labels: list[str] | None = None, order: tuple[str, ...] = ()) -> None:
        table = self.part_table(name)
        table.replace(table.stage(df, order), labels)

    def _calendar(self) -> None:
        if self.table("DimDate") is None:
            self._write("DimDate", model.dim_date(self.spark, *self.calendar_years))

    def _trips(self, delivery: str, raw: DataFrame) -> None:
        trips, new = self.part_table("cleaned_taxi_trips"), clean.clean_trips(raw)
        trips.append(trips.stage(new, ["pickup_datetime"]), delivery)
        days = [row[0] for row in new.select(F.to_date("pickup_datetime").alias("day")).distinct().collect()]
        touched = trips.read().where(within_days("pickup_datetime", days))
        self._write("FactTaxiDaily", model.fact_taxi_daily(touched), [f"{day:%Y%m%d}" for day in days], ("pickup_zone_id", "dropoff_zone_id"))

    def _rates(self, files: DataFrame) -> None:
        rates = merged(self.table("rate_versions"), ingest.fx_rows(files), ["date"], ["landed_at", "file_id"])
        self._write("rate_versions", rates)
        self._write("cleaned_fx_rates", self.table("rate_versions").select("date", "usd_eur_rate"))
        self._write("DimFX", model.dim_fx(self.table("cleaned_fx_rates")))

    def _gdp(self, payloads: DataFrame) -> None:
        values = merged(self.table("gdp_versions"), ingest.gdp_records(payloads), ["country_code", "year"], ["landed_at", "payload_id"])
        self._write("gdp_versions", values)
        self._write("cleaned_gdp", self.table("gdp_versions").select("country_code", "year", "gdp_usd"))
        self._write("DimGDP", model.dim_gdp(self.table("cleaned_gdp")))

    def _air_quality(self, landed: Mapping[str, DataFrame]) -> None:
        order = ["landed_at", "page", "location_index", "sensor_index"]
        place = ["location_id", "location_name", "latitude", "longitude"]
        rows = ingest.station_sensor_rows(landed["aq_locations"], distinct=False)
        self._write("stations", merged(self.table("stations"), rows.select(*place, *order), ["location_id"], order, latest=False))
        self._write("taxi_zones", merged(self.table("taxi_zones"), landed["taxi_zones"], ["zone_id"], ["list_position"], latest=False))
        stations = self.table("stations").select(*place)
        if stations.isEmpty():
            return

        # New centroids can move every station to another zone; otherwise only changed stations are placed.
        zones, known = self.part_table("DimZone"), self.table("DimZone")
        placed = None if known is None or not landed["taxi_zones"].isEmpty() else known.toDF("zone_key", "location_id", "location_name", *known.columns[3:])
        moved = changed_rows(None if placed is None else placed.select(*place), stations)
        new_zones = model.zoned_stations(moved, self.table("taxi_zones"))
        if placed is not None:
            new_zones = new_zones.unionByName(known.join(moved.select(F.col("location_id").alias("zone_id")), "zone_id", "left_anti"))
        staged_zones = zones.stage(new_zones)

        sensors = self.part_table("sensors")
        wanted = rows.where(F.lower("parameter").isin(*ingest.TARGET_PARAMETERS)).select("sensor_id", "location_id", "parameter", *order)
        staged_sensors = sensors.stage(merged(sensors.read(), wanted, ["sensor_id"], order, latest=False))

        candidates = ingest.sensor_day_candidates(landed["aq_sensor_days"])
        new_days = [row[0] for row in candidates.select("day").distinct().collect()]
        known_days = self.part_table("sensor_days").read(labels=new_days)
        self._write("sensor_days", merged(known_days, candidates, ["sensor_id", "day"], ["fetched_at", "fetch_id"]), new_days, ("sensor_id",))

        # Sensors and stations are published after the days that follow from them, so
        # that an interrupted delivery finds the same changes when it is applied again.
        assigned = assigned_sensors(sensors.staged_rows(staged_sensors), zones.staged_rows(staged_zones))
        before = None if known is None or sensors.read() is None else assigned_sensors(sensors.read(), known)
        changed = changed_rows(before, assigned).select("sensor_id")
        moved_days = self.table("sensor_days").join(changed, "sensor_id", "left_semi").select("day").distinct()
        self._air_quality_days({*new_days, *[row[0] for row in moved_days.collect()]}, assigned)
        zones.replace(staged_zones)
        sensors.replace(staged_sensors)

    def _air_quality_days(self, days: set[str], assigned: DataFrame) -> None:
        """Build the days again from their readings."""
        readings = self.part_table("sensor_days").read(labels=days).join(assigned, "sensor_id").withColumnRenamed("day", "date")
        recent = ingest.lookback(readings, self.readings_as_of, self.readings_days)
        fact = model.fact_air_quality_daily(model.pivot_pollutants(recent))
        self._write("FactAirQualityDaily", fact, [day.replace("-", "") for day in days], ("location_id",))


def assigned_sensors(sensors: DataFrame, zones: DataFrame) -> DataFrame:
    """Each sensor with its pollutant, its station and the station's taxi zone."""
    parameter = ingest.normalise_parameter(F.col("parameter")).alias("parameter")
    zone = zones.select(F.col("zone_id").alias("location_id"), "taxi_zone_id")
    return sensors.select("sensor_id", "location_id", parameter).join(zone, "location_id", "left").select("sensor_id", "location_id", "parameter", "taxi_zone_id")


def gold_changes(lake: IncrementalLake, before: Mapping[str, Version]) -> DataFrame:
    """What became of each Gold table since the versions ``before``: row counts, and keys added, removed and changed.

    Only parts that were written since are compared.
    """
    found = None
    for name, (keys, ignore) in GOLD_KEYS.items():
        table, old = lake.part_table(name), before[name]
        new = table.version()
        if not new.number:
            continue
        differ = {label for label in {*old.parts, *new.parts} if old.parts.get(label) != new.parts.get(label)}
        changes = key_changes(table.read(old, differ), table.read(new, differ), keys, ignore).select(
            F.lit(name).alias("table_name"), F.lit(old.rows).cast("long").alias("rows_before"), F.lit(new.rows).cast("long").alias("rows_after"),
            "added", "removed", "changed",
        )
        found = changes if found is None else found.unionByName(changes)
    return found


def air_quality_versions(lake: IncrementalLake, runs: Mapping[int, date]) -> DataFrame:
    """What the air-quality fact held after each run, read back from its kept versions.

    ``runs`` names the run that left each version. ``revised_rows`` counts station-days
    that the version before holds with another pollutant value or AQI.
    """
    table, before, found = lake.part_table("FactAirQualityDaily"), Version(), None
    for order, (number, run_date) in enumerate(sorted(runs.items()), 1):
        version = table.version(number)
        total, count = sum_units("pm25", 1)
        means = table.read(version).agg(total.alias("pm_u"), count.alias("pm_n")).select(exact_mean("pm_u", "pm_n", 1).alias("avg_pm25"))
        differ = {label for label in {*before.parts, *version.parts} if before.parts.get(label) != version.parts.get(label)}
        changes = key_changes(table.read(before, differ), table.read(version, differ), ["date_key", "location_id"], ["taxi_zone_id"])
        row = means.join(changes.select(F.col("changed").alias("revised_rows"))).select(
            F.lit(order).alias("version"), F.lit(run_date).alias("run_date"), F.lit(version.rows).cast("long").alias("fact_rows"), "avg_pm25", "revised_rows"
        )
        found, before = row if found is None else found.unionByName(row), version
    return found


def lake_at(spark: SparkSession, landed_dir: str, name: str) -> IncrementalLake:
    """A lake of its own, called ``name``, beside the other tables made from ``landed_dir``."""
    return IncrementalLake(spark, f"{config.lake_root(spark, landed_dir)}/{name}")
