"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from citylake.config import checkpoint_root

#: ASCII white space, the only characters that separate words here.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table of a folder that holds ``<name>.parquet`` for each."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def durable(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    Later jobs read them from there, so they neither repeat the work nor
    depend on an executor that may be gone.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` less the rows whose id stands in ``dropped.dropped_id``.

    All columns of ``docs`` stay as they are. Rows without an id stay.
    """
    return docs.join(dropped, docs[id_col] == dropped["dropped_id"], "left_anti")


def stored(df: DataFrame) -> DataFrame:
    """The same rows as a Parquet table of its own in the shared checkpoint folder."""
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
