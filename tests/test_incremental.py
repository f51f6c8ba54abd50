"""Tables of parts, and the incremental refresh built on them."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql import functions as F

from citylake.plans.incremental import GOLD_KEYS, IncrementalLake, gold_changes, within_days
from citylake.plans.lake import LandedLake
from citylake.sources import read_landed
from citylake.sources.parts import PartTable, key_changes

LANDED = ("taxi_trips", "gdp_payloads", "fx_rate_files", "aq_locations", "aq_sensor_days", "taxi_zones")


def numbers(spark, start, end):
    return spark.range(start, end).select((F.col("id") % 3).alias("part"), "id")


def test_parts_versions_and_removal(spark, tmp_path):
    table = PartTable(spark, f"{tmp_path}/t", "part")
    assert table.read() is None and table.version().rows == 0
    table.replace(table.stage(numbers(spark, 0, 30)))
    opened = table.read()
    table.replace(table.stage(numbers(spark, 0, 90).where("part = 1")), ["1", "2"])
    assert (opened.count(), table.read().count(), table.version().rows) == (30, 40, 40)
    assert table.read(labels=["1"]).count() == 30
    assert table.read(table.version(1)).count() == 30
    # The first part's files serve both versions and stay when the first is forgotten.
    assert table.remove_versions(keep=[]) == [1]
    assert table.versions() == [2] and table.read().count() == 40
    # Any Parquet reader can open the folders of a version.
    assert spark.read.parquet(*{folder for folder, _ in table.version().parts.values()}).count() == 40


def test_an_append_counts_once_and_writers_meet(spark, tmp_path):
    table = PartTable(spark, f"{tmp_path}/t")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda n: table.append(table.stage(numbers(spark, 0, 10)), f"delivery {n % 3}"), range(6)))
    assert table.read().count() == 30


def test_key_changes(spark):
    names = "k int, v int, n int"
    before = spark.createDataFrame([(1, 1, 0), (2, None, 0), (3, 3, 0), (4, 4, 0)], names)
    after = spark.createDataFrame([(1, 1, 9), (2, None, 0), (3, None, 0), (None, 1, 0)], names)
    assert tuple(key_changes(before, after, ["k"], ["n"]).first()) == (1, 1, 1)
    assert tuple(key_changes(None, after, ["k"]).first()) == (4, 0, 0)


def test_ranges_of_days(spark):
    days = [date(2025, 10, 2), date(2025, 10, 1), date(2025, 11, 1)]
    times = spark.sql("SELECT explode(array('2025-09-30T23:59:59', '2025-10-01', '2025-10-02T23:59', '2025-10-03', '2025-11-01T12:00')) AS t").select(F.col("t").cast("timestamp_ntz"))
    assert times.where(within_days("t", days)).count() == 3
    assert times.where(within_days("t", [])).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_deliveries_in_any_cut_give_the_tables_of_a_full_refresh(spark, data_root, tmp_path, scale):
    folder = f"{data_root}/{scale}"
    landed = {name: read_landed(spark, folder, name) for name in LANDED}
    part = {name: F.pmod(F.xxhash64(*df.columns), F.lit(2)) for name, df in landed.items()}
    lake = IncrementalLake(spark, f"{tmp_path}/lake")
    lake.apply("odd", {name: df.where(part[name] == 1) for name, df in landed.items()})
    before = lake.versions()
    lake.apply("even", {name: df.where(part[name] == 0) for name, df in landed.items()})
    full, present = LandedLake(spark, folder), lake.versions()
    for name in (*GOLD_KEYS, "DimDate", "cleaned_taxi_trips", "cleaned_gdp", "cleaned_fx_rates"):
        found, wanted = lake.table(name), full.table(name)
        assert found.count() == wanted.count(), name
        assert found.exceptAll(wanted.select(*found.columns)).count() == 0, name
    for row in gold_changes(lake, before).collect():
        assert row["rows_after"] == row["rows_before"] + row["added"] - row["removed"] == present[row["table_name"]].rows
    lake.apply("even", {})
    assert lake.versions() == present
