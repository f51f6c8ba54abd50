"""Where the lake lives and where durable progress is kept.

Both come from the Spark session so that a cluster points them at shared
storage. ``citylake.lake.dir`` names the lake root; without it the tables go
under ``spark.sql.warehouse.dir``. Checkpoints use ``spark.checkpoint.dir``
and fall back to a folder inside the lake only when that setting is unset.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

LAKE_DIR_CONF = "citylake.lake.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

SILVER = "silver"
GOLD = "gold"


def _strip(path: str) -> str:
    return path[:-1] if path.endswith("/") and len(path) > 1 else path


def lake_root(spark: SparkSession, landed_dir: str | None = None) -> str:
    """Root folder of the lake's layers.

    Each landed zone gets its own lake under the root, named after the
    landed folder and a hash of its whole path, so lakes built from different
    landed data never mix.
    """
    root = spark.conf.get(LAKE_DIR_CONF, None)
    if not root:
        root = _strip(spark.conf.get("spark.sql.warehouse.dir")) + "/citylake"
    root = _strip(root)
    if landed_dir:
        landed = _strip(landed_dir)
        tag = f"{landed.rsplit('/', 1)[-1] or 'landed'}-{hashlib.sha256(landed.encode()).hexdigest()[:12]}"
        root = f"{root}/{tag}"
    return root


def table_path(spark: SparkSession, layer: str, name: str, landed_dir: str | None = None) -> str:
    """Location of one layer table, such as ``gold/FactTaxiDaily``."""
    return f"{lake_root(spark, landed_dir)}/{layer}/{name}"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints; set on the session when it was unset."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = lake_root(spark) + "/_checkpoints"
    root = _strip(root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root + "/rdd")
    return root
