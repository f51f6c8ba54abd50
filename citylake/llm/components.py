"""Connected components of a link table, as repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.common import durable


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of node ids in any direction and order; repeated
    links, self-links and nulls are harmless. Returns ``node, component`` for
    every node with a link to another one; other nodes are their own component.

    Alternating large-star and small-star steps hang every node on a smaller
    neighbour until each component is one star around its smallest node. Minima
    combine before the shuffle, and only two numbers a round reach the driver.
    """
    a, b = links.columns
    stars = durable(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    )
    seen = _fingerprint(stars)
    while seen[0]:
        stars = durable(_small_star(_large_star(stars)))
        now = _fingerprint(stars)
        if now == seen:
            break
        seen = now
    centres = stars.select(F.col("low").alias("node")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        centres.select("node", F.col("node").alias("component"))
    )


def _large_star(stars: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node on the smallest of them and itself."""
    both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(stars: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of these."""
    least = stars.groupBy("high").agg(F.min("low").alias("least"))
    moved = stars.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def _fingerprint(stars: DataFrame) -> tuple[int, int]:
    row = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    return row[0], row[1]
