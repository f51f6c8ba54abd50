"""Exact deduplication by progressive refinement: length, prefix hash, full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.llm.common import SPACE, durable, without

#: Characters of the normalised text that the second level hashes.
PREFIX_CHARS = 256


def bare_text(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE + "+", "")


def text_levels(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What the levels compare of each text: ``id, chars, length, prefix, text_sha256``.

    One scan reads the texts; everything after it works on these short rows.
    """
    text = F.col(text_col)
    return durable(
        docs.select(F.col(id_col).alias("id"), F.length(text).alias("chars"), bare_text(text).alias("bare")).select(
            "id", "chars", F.length("bare").alias("length"),
            F.xxhash64(F.substring("bare", 1, PREFIX_CHARS)).alias("prefix"), F.sha2("bare", 256).alias("text_sha256"),
        )
    )


def copy_groups(levels: DataFrame) -> DataFrame:
    """One row for each text that two or more rows of ``text_levels`` share, white space aside.

    Returns ``text_sha256, keep_id, group_size``. The row with the most code
    points in its original text stays, then the one with the smallest id; a row
    without an id stays only where no row of its group has one. Null texts
    count as empty, and repeated rows as copies.

    Each level looks only at what the one before left over: first the length of
    the normalised text with a hash of its beginning, then the full hash of those
    that agree in both.
    """
    level = F.xxhash64("length", "prefix")
    met = levels.groupBy("length", "prefix").count().where("count > 1").select(level.alias("level"))
    first = F.min(F.struct((-F.coalesce("chars", F.lit(0))).alias("c"), F.col("id").isNull().alias("n"), "id"))
    return (
        levels.withColumn("level", level).join(met, "level", "left_semi")
        .groupBy("length", "text_sha256")
        .agg(first.alias("first"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("text_sha256", F.col("first.id").alias("keep_id"), "group_size")
    )


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: the row that stays for its text, and how many share it.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row for each
    input row. Rows that repeat an id are one document and share its fate.
    """
    levels = text_levels(docs, id_col, text_col)
    joined = levels.select(F.col("id").alias("doc_id"), "text_sha256").join(copy_groups(levels), "text_sha256", "left")
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of copies; columns unchanged."""
    dropped = exact_copies(docs, id_col, text_col).where("not kept").select(F.col("doc_id").alias("dropped_id"))
    return without(docs, dropped, id_col)
