"""Reading landed tables and reading and writing layer tables.

Layer tables are Parquet by default; the format is a parameter so a cluster
with a table format such as Delta can use it unchanged.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylake import schemas

DEFAULT_FORMAT = "parquet"
#: Start of the folder names of a table's versions, which sort by time.
VERSION = "version-"


def landed_path(base_dir: str, name: str) -> str:
    """A landed table is one Parquet file (or folder) named after the table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema (``schemas.LANDED``)."""
    return spark.read.schema(schemas.LANDED[name]).parquet(landed_path(base_dir, name))


def published_version(spark: SparkSession, path: str) -> str:
    """The newest complete version of a table, or ``path`` itself if it has no versions.

    A write's completion marker is the last file it makes, so a version is seen
    whole or not at all.
    """
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{VERSION}*/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers)
    return max((marker.getPath().getParent().toString() for marker in found or ()), default=path)


def read_table(
    spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT, schema: T.StructType | None = None
) -> DataFrame:
    """Read a layer table; with a schema, the stored one must be compatible with it.

    A DataFrame stays on the version it opened, whatever is written meanwhile.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(published_version(spark, path) if fmt == DEFAULT_FORMAT else path)


def overwrite_table(
    df: DataFrame,
    path: str,
    fmt: str = DEFAULT_FORMAT,
    name: str = "rows",
) -> int:
    """Replace a table's data and schema and return the rows written.

    Parquet tables get a new version beside the earlier ones, which readers may
    still use; formats with versions of their own are overwritten in place. The
    count is observed during the write itself, so the plan runs once.
    """
    obs = Observation(f"write_{name}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").format(fmt).save(f"{path}/{VERSION}{time.time_ns():020d}-{uuid.uuid4().hex}" if fmt == DEFAULT_FORMAT else path)
    return int(obs.get["rows"])


def open_table(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame | None:
    """The table, or None if it is missing or its files cannot be read as such."""
    try:
        df = read_table(spark, path, fmt)
        df.schema
        return df
    except (PySparkException, Py4JJavaError):
        return None


class SourceNotFound(RuntimeError):
    """No listed location could be read, or a named source is missing."""


def scan_first_available(
    spark: SparkSession,
    locations: Sequence[str] | dict[str, str],
    source: str | None = None,
    fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Read the first readable location of an ordered list.

    ``locations`` is a list of paths or an ordered mapping of source names to
    paths. A named ``source`` must be readable, or this fails; it never falls
    back to other data in that case. When nothing can be read it fails too.
    """
    named = dict(locations) if isinstance(locations, dict) else {p: p for p in locations}
    if source is not None:
        if source not in named:
            raise SourceNotFound(f"unknown source {source!r}")
        candidates = [named[source]]
    else:
        candidates = list(named.values())
    for path in candidates:
        df = open_table(spark, path, fmt)
        if df is not None:
            return df
    raise SourceNotFound(f"no readable source among {candidates}")
