"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.llm.common import WORD, durable

#: A source gives at most this many times its own size.
MAX_EPOCHS = 3
#: Slices of a source's key range for each unit of the key. They spread the
#: prefix sum of a large source over many tasks.
SLICES = 1024


def quality_weight(words: Column) -> Column:
    """Sampling weight of a text, from 0.25 to 1: lower where it repeats its words.

    Distinct words over the square root of all words do not fall with the
    length of ordinary prose; text that repeats a few words scores near zero.
    """
    variety = F.size(F.array_distinct(words)) / F.sqrt(F.greatest(F.size(words), F.lit(1)))
    return F.greatest(F.lit(0.25), F.least(F.lit(1.0), variety))


def source_targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source, given ``source, source_size``.

    Sources in code-point order, null last, weigh 1, 2, 3 and so on again, and
    share the total size by weight. A share above ``max_epochs`` times its
    source's size stops there and the others share the excess: each source gets
    the smaller of its limit and its weight times one common level. Going
    through the sources by limit over weight, that level is the highest that
    results from closing those passed so far. One row a source is all that the
    windows hold.
    """
    ranked = sizes.withColumn(
        "weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1
    ).withColumn("most", F.col("source_size") * max_epochs)
    everything = Window.partitionBy()
    closed = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(closed), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(closed), F.lit(0))
    return (
        ranked.withColumn("level", left / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_epochs: int = MAX_EPOCHS,
    seed: int = 42,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, size, source_size, target, copies, taken``, one row
    for each input row. ``size`` counts words (null text: none), ``taken`` is
    ``copies`` times that. Whole epochs of a source come first; the rest of its
    target takes documents in the order of ``-ln(u) / weight``, where ``u`` is a
    hash of the id, until the next one would leave the target further off. So
    reruns agree, ties go to the smaller id, and rows without an id share one key.
    """
    words = F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(WORD), F.lit(0))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    rows = durable(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), words.alias("words"))
        .select("doc_id", "source", F.size("words").cast("long").alias("size"), (-F.ln(uniform) / quality_weight(F.col("words"))).alias("key"))
        .withColumn("slice", F.floor(F.col("key") * SLICES))
    )
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(
        "source", "slice", F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("start"),
    )
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), max_epochs)
    plan = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("from"), F.col("slice").alias("part"), "start", "source_size", "target"
    )
    inside = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    return (
        rows.withColumn("ahead", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(plan, F.col("source").eqNullSafe(F.col("from")) & (F.col("slice") == F.col("part")))
        .withColumn("epochs", epochs)
        .withColumn("copies", F.col("epochs") + (F.col("start") + F.col("ahead") + F.col("size") / 2 < rest).cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: each document as often as it is taken; columns unchanged.

    Rows that repeat an id are one document. Rows without an id are left out,
    since no decision can be looked up for them.
    """
    taken = mix_sources(docs, id_col, **options).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("times"))
    repeats = F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))
    chosen = taken.where("times > 0").select("taken_id", repeats.alias("copy"))
    return docs.join(chosen, docs[id_col] == chosen["taken_id"]).select(*[docs[c] for c in docs.columns])
