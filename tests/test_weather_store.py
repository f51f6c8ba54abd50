"""The weather store equals one merge of all fetches, whatever arrives when."""

import pytest
from pyspark.sql import functions as F

from citylake.operators.weather import FIELDS
from citylake.plans import jobs
from citylake.sources import read_landed
from citylake.sources.parts import PartTable
from citylake.streaming.weather_store import WeatherStore, start_weather_runs, upsert_points


@pytest.fixture(scope="module")
def fetches(spark, data_root):
    return read_landed(spark, f"{data_root}/odd", "weather_fetches")


def test_runs_in_any_order_give_one_series(spark, fetches, tmp_path):
    whole = WeatherStore(spark, f"{tmp_path}/whole")
    whole.add("all", fetches)
    store = WeatherStore(spark, f"{tmp_path}/store", most_parts=2)
    assert store.series() is None
    third = F.pmod(F.xxhash64("fetch_id"), F.lit(3))
    for n in (2, 0, 0, 1):
        store.add(f"run {n}", fetches.where(third == n))
    assert store.series().exceptAll(whole.series()).isEmpty() and whole.series().exceptAll(store.series()).isEmpty()
    assert len(store.changes.version().parts) == 1
    runs = {row["run"]: row for row in store.runs.read().collect()}
    assert len(runs) == 3
    assert sum(row["new_hours"] for row in runs.values()) == whole.series().count()
    assert runs["run 2"]["revised_hours"] == 0 and sum(row["revised_hours"] for row in runs.values()) > 0
    # The same fetches under a new name bring nothing new.
    store.add("again", fetches)
    again = store.runs.read().where("run = 'again'").first()
    assert (again["new_hours"], again["revised_hours"], again["fetches"]) == (0, 0, fetches.select("fetch_id").distinct().count())


def test_a_run_without_points_is_recorded_and_a_stream_resumes(spark, fetches, tmp_path):
    store = WeatherStore(spark, f"{tmp_path}/store")
    # A made-up error body.
    fetches.limit(2).withColumn("body", F.lit('{"error": true}')).coalesce(1).write.parquet(f"{tmp_path}/landing/0")
    start_weather_runs(spark, f"{tmp_path}/landing/*", store, f"{tmp_path}/progress").awaitTermination()
    fetches.limit(5).coalesce(1).write.parquet(f"{tmp_path}/landing/1")
    start_weather_runs(spark, f"{tmp_path}/landing/*", store, f"{tmp_path}/progress").awaitTermination()
    rows = store.runs.read().orderBy("run").collect()
    assert [row["status"] for row in rows] == ["failed", "success"]
    assert rows[0]["new_hours"] == 0 and rows[1]["new_hours"] == store.series().count() > 0


def test_long_points_are_the_values_of_the_wide_series(spark, fetches, tmp_path):
    table = PartTable(spark, f"{tmp_path}/points", "day")
    half = F.pmod(F.xxhash64("fetch_id"), F.lit(2))
    for n in (1, 0, 1):
        found = upsert_points(table, fetches.where(half == n), *jobs.WEATHER_POINT_TAGS)
    store = WeatherStore(spark, f"{tmp_path}/store")
    store.add("all", fetches)
    wide = store.series().unpivot(["location", "ts"], FIELDS, "field", "value").where("value is not null")
    narrow = found.select("location", "ts", "field", "value")
    assert narrow.count() == wide.count() and narrow.exceptAll(wide).isEmpty()
