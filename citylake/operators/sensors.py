"""Checks of air-quality sensors against each other."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.config import checkpoint_root
from citylake.functions.geo import EARTH_RADIUS_KM
from citylake.operators.geo import by_cube

#: Sensors compared with as many others at a time, which bounds the memory of a task.
SIDE = 4096
#: Sensors whose distances from the others are held at once.
BLOCK = 256


def neighbour_differences(readings: DataFrame, stations: DataFrame, radius_km: float = 10.0, side: int = SIDE) -> DataFrame:
    """How far each sensor reads from the mean of the sensors around it.

    ``readings`` has one finite value for each sensor_id and date, with its location_id;
    ``stations`` is the station dimension. Neighbours are sensors of other stations
    within ``radius_km``. Only dates on which a sensor and a neighbour have a reading
    count; sensors without any are absent.

    Each sensor's readings travel as one row to the cubes of space around it. There
    the sums over neighbours are products of matrices, so no row is made for a pair
    of sensors. Crowded cubes are cut into parts of some ``side`` sensors, which meet
    two by two.
    """
    key = ["sensor_id", "location_id"]
    places = stations.select(F.col("zone_id").alias("location_id"), "latitude", "longitude").dropna()
    days = F.collect_list(F.struct(F.xxhash64("date").alias("day"), "value")).alias("days")
    checkpoint_root(readings.sparkSession)
    series = (
        readings.where("value is not null").groupBy(*key).agg(days).join(places, "location_id")
        .select(*key, "latitude", "longitude", F.col("days.day").alias("day"), F.col("days.value").alias("value"))
        .checkpoint()
    )

    own, around = by_cube(series.select(*key, "latitude", "longitude"), radius_km)
    around = around.join(own.select("cube").distinct(), "cube")
    parts = around.groupBy("cube").agg(F.ceil(F.count("*") / side).alias("parts"))
    part, each = F.expr("pmod(xxhash64(sensor_id), parts)"), F.explode(F.expr("sequence(0, parts - 1)"))
    own = own.join(parts, "cube").select(*key, "cube", part.alias("part"), each.alias("other_part")).join(series, key)
    around = around.join(parts, "cube").select(*key, "cube", each.alias("part"), part.alias("other_part")).join(series, key)
    around = around.toDF(*own.columns)  # new columns, as both sides come from one table

    def compare(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return compared(own, others, radius_km)

    types = {name: readings.schema[name].dataType.simpleString() for name in key}
    group = ["cube", "part", "other_part"]
    difference = F.col("value") - F.col("total") / F.col("n")
    return (
        own.groupBy(*group).cogroup(around.groupBy(*group))
        .applyInPandas(compare, f"sensor_id {types['sensor_id']}, location_id {types['location_id']}, day long, value double, total double, n long, met long")
        .groupBy(*key, "day", "value").agg(F.sum("total").alias("total"), F.sum("n").alias("n"), F.sum("met").alias("met"))
        .groupBy(*key).agg(
            F.sum("met").cast("int").alias("neighbours"),
            F.count("*").cast("int").alias("days"),
            F.avg(difference).alias("mean_difference"),
            F.avg(F.abs(difference)).alias("mean_abs_difference"),
        )
    )


def compared(own: pd.DataFrame, others: pd.DataFrame, radius_km: float) -> pd.DataFrame:
    """For each reading of ``own`` the sum and number of its neighbours' readings of that day among ``others``.

    ``met`` counts the neighbours that share a day with the sensor; it stands on the
    sensor's first row and is 0 on its others.
    """
    days = np.unique(np.concatenate([np.empty(0, np.int64), *own["day"]]))
    has, values = _by_day(own, days)
    others_have, others_values = _by_day(others, days)
    found = []
    for at in range(0, len(own), BLOCK):
        some, mine = own.iloc[at : at + BLOCK], has[at : at + BLOCK]
        near = _km(some, others) <= radius_km
        near = (near & (some["location_id"].to_numpy()[:, None] != others["location_id"].to_numpy())).astype(float)
        total, n = near @ others_values, near @ others_have
        met = (near * (mine @ others_have.T > 0)).sum(axis=1)
        row, day = np.nonzero(mine * n)
        first = np.diff(row, prepend=-1) > 0
        found.append(pd.DataFrame({
            "sensor_id": some["sensor_id"].to_numpy()[row], "location_id": some["location_id"].to_numpy()[row], "day": days[day],
            "value": values[at + row, day], "total": total[row, day], "n": n[row, day].astype(int), "met": (met[row] * first).astype(int),
        }))
    columns = ["sensor_id", "location_id", "day", "value", "total", "n", "met"]
    return pd.concat(found) if found else pd.DataFrame(columns=columns)


def _by_day(series: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the days each sensor has a reading of, as 0 and 1, and its values, 0 where it has none."""
    has, values = np.zeros((2, len(series), len(days)))
    for row, (day, value) in enumerate(zip(series["day"], series["value"])):
        known = np.isin(day, days)
        at = np.searchsorted(days, day[known])
        has[row, at], values[row, at] = 1, value[known]
    return has, values


def _km(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Haversine distances of all places of ``a`` from all of ``b``."""
    lat_a, lon_a = np.radians(a[["latitude", "longitude"]].to_numpy(float)).T[:, :, None]
    lat_b, lon_b = np.radians(b[["latitude", "longitude"]].to_numpy(float)).T
    h = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(np.sqrt(h), 1))
