"""Distance filters and the nearest-centroid join.

The centroid list is a small reference table (one row per taxi zone). The
nearest-zone join reads it once, checks its size, and embeds it in the plan
as a constant array, so each station is matched in place with no shuffle of
the stations. Larger centroid lists take an exact grid-cell equi-join
instead, which pairs a point only with centroids in nearby cells.
"""

from __future__ import annotations

import functools
import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylake.config import checkpoint_root
from citylake.functions.geo import EARTH_RADIUS_KM, haversine_km

# Centroid lists up to this size are embedded in the plan; beyond it the
# grid join runs.
MAX_EMBEDDED_CENTROIDS = 5000

# Distances are ranked after rounding to this many places, so that points on
# a regular grid that are equally far from two centroids tie exactly.
RANK_DECIMALS = 9

UNKNOWN = "Unknown"


def within_radius(
    points: DataFrame,
    centre_lat: float,
    centre_lon: float,
    radius_km: float,
    lat_col: str = "latitude",
    lon_col: str = "longitude",
) -> DataFrame:
    """Rows within ``radius_km`` of a centre by haversine distance, with ``distance_km`` added.

    A latitude band that contains the circle is tested first; it is a plain
    range predicate that a Parquet scan can use.
    """
    band = radius_km / (math.pi * EARTH_RADIUS_KM / 180.0)
    lat = F.col(lat_col)
    dist = haversine_km(F.lit(centre_lat), F.lit(centre_lon), lat, F.col(lon_col))
    return (
        points.filter(lat.between(centre_lat - band, centre_lat + band) & F.col(lon_col).isNotNull())
        .withColumn("distance_km", dist)
        .filter(F.col("distance_km") <= radius_km)
    )


def _centroid_rows(centroids: DataFrame, limit: int) -> list:
    rows = (
        centroids.select("zone_id", "zone_name", "borough", "lat", "lon", "list_position")
        .limit(limit + 1)
        .collect()
    )
    return rows


def _sql_string(v) -> str:
    if v is None:
        return "CAST(NULL AS STRING)"
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(v) -> str:
    return "CAST(NULL AS DOUBLE)" if v is None else f"{float(v)!r}D"


def _sql_int(v) -> str:
    return "CAST(NULL AS INT)" if v is None else f"CAST({int(v)} AS INT)"


def _embedded(rows: list) -> Column:
    """The centroid rows as one constant array of structs, built as a single SQL expression."""
    structs = [
        "named_struct("
        f"'zone_id', {_sql_int(r['zone_id'])}, 'zone_name', {_sql_string(r['zone_name'])}, "
        f"'borough', {_sql_string(r['borough'])}, 'lat', {_sql_double(r['lat'])}, "
        f"'lon', {_sql_double(r['lon'])}, 'list_position', {_sql_int(r['list_position'])})"
        for r in rows
    ]
    return F.expr("array(" + ", ".join(structs) + ")")


def _nearest_from_array(lat: Column, lon: Column, zones: Column) -> Column:
    """The best centroid as a struct (rank distance, list position, zone fields, distance)."""

    def candidate(z):
        d = haversine_km(lat, lon, z["lat"], z["lon"])
        return F.struct(
            F.round(d, RANK_DECIMALS).alias("rank_km"),
            z["list_position"].alias("list_position"),
            z["zone_id"].alias("zone_id"),
            z["zone_name"].alias("zone_name"),
            z["borough"].alias("borough"),
            d.alias("distance_km"),
        )

    scored = F.filter(F.transform(zones, candidate), lambda c: c["rank_km"].isNotNull())
    return F.array_min(scored)


def nearest_zone(
    points: DataFrame,
    centroids: DataFrame,
    lat_col: str = "latitude",
    lon_col: str = "longitude",
    max_embedded: int = MAX_EMBEDDED_CENTROIDS,
    cube_width: float = 2.0**-11,
) -> DataFrame:
    """Add taxi_zone_id, taxi_zone_name, borough and distance_km of the nearest centroid.

    ``centroids`` has zone_id, zone_name, borough, lat, lon and list_position.
    Distance is haversine; the smallest distance rounded to 9 places wins and
    ties go to the smaller list_position. A point with a null coordinate, or
    no centroids at all, gets null id and distance and 'Unknown' name and
    borough. There is no distance cut-off. The size of the centroid list decides
    how the search runs, not what it finds.
    """
    rows = _centroid_rows(centroids, max_embedded)
    if len(rows) <= max_embedded:
        best = _nearest_from_array(F.col(lat_col), F.col(lon_col), _embedded(rows)) if rows else None
        return _attach(points, best)
    return _nearest_by_grid(points, centroids, lat_col, lon_col, cube_width)


def _attach(points: DataFrame, best: Column | None) -> DataFrame:
    if best is None:
        return points.select(
            "*",
            F.lit(None).cast("int").alias("taxi_zone_id"),
            F.lit(UNKNOWN).alias("taxi_zone_name"),
            F.lit(UNKNOWN).alias("borough"),
            F.lit(None).cast("double").alias("distance_km"),
        )
    return _with_zone(points.columns, points.withColumn("__nearest", best), "__nearest")


def _nearest_by_grid(points: DataFrame, centroids: DataFrame, lat_col: str, lon_col: str, width: float) -> DataFrame:
    """Exact nearest centroid for centroid lists too large to embed in the plan.

    Places are points of a unit sphere in space, so nothing special happens at
    the poles or where longitudes wrap. Each point is joined (an equi-join on the
    cell) to the centroids of its own cube of ``width`` and the 26 around it. The
    best of those is exact if it is closer than ``width``, for all others are
    farther. Points not settled repeat with cubes four times as wide, until the
    cubes hold the whole sphere. Each level is checkpointed, so the plan stays
    flat however many levels run.
    """
    checkpoint_root(points.sparkSession)
    pts = points.withColumn("__pid", F.monotonically_increasing_id()).checkpoint()
    cents = centroids.select("zone_id", "zone_name", "borough", "lat", "lon", "list_position").dropna(subset=["lat", "lon"])
    pending = pts.select("__pid", F.col(lat_col).alias("__lat"), F.col(lon_col).alias("__lon")).dropna()
    found = []
    while True:
        last = width >= 2.0
        around = F.explode(F.array(*[F.struct(*map(F.lit, step)) for step in itertools.product((-1, 0, 1), repeat=3)]))
        probes = pending.withColumn("__own", _cube("__lat", "__lon", width)).select("*", around.alias("__step")).select(
            "__pid", "__lat", "__lon",
            F.struct(*[(F.col(f"__own.{axis}") + F.col(f"__step.col{k}")).alias(axis) for k, axis in enumerate("xyz", 1)]).alias("__cube"),
        )
        distance = haversine_km("__lat", "__lon", "lat", "lon")
        best = (
            probes.join(cents.withColumn("__cube", _cube("lat", "lon", width)), "__cube")
            .withColumn("distance_km", distance)
            .groupBy("__pid")
            .agg(F.min_by(
                F.struct("zone_id", "zone_name", "borough", "distance_km"),
                F.struct(F.round("distance_km", RANK_DECIMALS), "list_position"),
            ).alias("b"))
        )
        if not last:
            reach_km = 2 * EARTH_RADIUS_KM * math.asin(width / 2)
            best = best.filter(F.col("b.distance_km") < reach_km * (1 - 1e-6))
        level = best.checkpoint()
        found.append(level)
        if last:
            break
        pending = pending.join(level.select("__pid"), "__pid", "left_anti").checkpoint()
        if pending.isEmpty():
            break
        width *= 4
    settled = functools.reduce(DataFrame.unionByName, found)
    return _with_zone(points.columns, pts.join(settled, "__pid", "left"), "b")


def by_cube(points: DataFrame, radius_km: float, lat_col: str = "latitude", lon_col: str = "longitude") -> tuple[DataFrame, DataFrame]:
    """The points with the ``cube`` of space that holds them, and again with each cube that may hold a point within ``radius_km``.

    Cubes are as wide as the radius, so these are a point's own cube and the 26 around
    it. Points without coordinates are left out.
    """
    width = 2 * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2)) * (1 + 1e-9) + 1e-12
    own = points.dropna(subset=[lat_col, lon_col]).withColumn("cube", _cube(lat_col, lon_col, width))
    steps = F.array(*[F.struct(*map(F.lit, step)) for step in itertools.product((-1, 0, 1), repeat=3)])
    around = own.withColumn("step", F.explode(steps)).select(
        *points.columns,
        F.struct(*[(F.col(f"cube.{axis}") + F.col(f"step.col{k}")).alias(axis) for k, axis in enumerate("xyz", 1)]).alias("cube"),
    )
    return own, around


def pairs_within(points: DataFrame, id_col: str, radius_km: float, lat_col: str = "latitude", lon_col: str = "longitude") -> DataFrame:
    """Every ordered pair of different points at most ``radius_km`` apart, as ``<id>`` and ``other``.

    Points meet only those of the cubes around them. Points without coordinates have no partners.
    """
    places = points.select(id_col, F.col(lat_col).alias("lat"), F.col(lon_col).alias("lon"))
    others, own = by_cube(places, radius_km, "lat", "lon")
    others = others.select(F.col(id_col).alias("other"), F.col("lat").alias("lat_2"), F.col("lon").alias("lon_2"), "cube")
    return (
        own.join(others, "cube")
        .where((F.col(id_col) != F.col("other")) & (haversine_km("lat", "lon", "lat_2", "lon_2") <= radius_km))
        .select(id_col, "other")
    )


def _cube(lat_col: str, lon_col: str, width: float) -> Column:
    """The cube of space that holds a place on the unit sphere."""
    lat, lon = F.radians(lat_col), F.radians(lon_col)
    places = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return F.struct(*[F.floor((place + 1) / width).alias(axis) for axis, place in places.items()])


def _with_zone(columns: list[str], matched: DataFrame, best: str) -> DataFrame:
    """The points' own columns and those of the struct column ``best``, null where nothing matched."""
    unknown = F.when(F.col(best).isNull(), F.lit(UNKNOWN))
    return matched.select(
        *columns,
        F.col(f"{best}.zone_id").alias("taxi_zone_id"),
        F.coalesce(F.col(f"{best}.zone_name"), unknown).alias("taxi_zone_name"),
        F.coalesce(F.col(f"{best}.borough"), unknown).alias("borough"),
        F.col(f"{best}.distance_km").alias("distance_km"),
    )
