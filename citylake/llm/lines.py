"""Line deduplication by log templates: a fixed-depth tree over token count and first tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.common import SPACE, stored

#: First tokens of a line that lead to its leaf, after the number of tokens.
DEPTH = 3
#: Share of equal tokens from which a line belongs to its leaf's template.
SIMILAR = 0.75
#: Documents from which on a template counts as recurring.
MIN_DOCS = 5
ANY = "<*>"


def masked_patterns(kinds: DataFrame, similar: float, least: int) -> DataFrame:
    """Patterns ``kind, template`` that distinct lines share with others of their leaf.

    ``kinds`` has ``kind, leaf, tokens, times``. A line is masked in two ways: at
    each single place after the first tokens, which finds every template with one
    variable word, and at all places whose word stands there in fewer than ``least``
    lines of the leaf, which finds templates with several. At least ``similar`` of
    the tokens stay. Patterns of one line only, or of fewer than ``least``, are left out.
    A pattern is known by the combined hashes of its places and words.

    With the free places cut into one run more than may be masked, the lines of a
    pattern agree in a whole run. Lines without a run that ``least`` lines have are
    passed over first.
    """
    hashes = F.transform("tokens", lambda token, at: F.xxhash64(at, token))
    whole = F.aggregate("hashes", F.lit(0).cast("long"), lambda total, h: total.bitwiseXOR(h))
    n = F.size("tokens")
    hashed = kinds.where((n > DEPTH) & (n - 1 >= similar * n)).select("kind", "leaf", "times", n.alias("n"), hashes.alias("hashes"))
    cuts = F.floor(F.col("n") * (1 - similar) + 1e-9).cast("int") + 1
    border = lambda i: F.floor(i * (F.col("n") - DEPTH) / cuts).cast("int")
    run = lambda i: F.xxhash64("leaf", i, F.slice("hashes", DEPTH + 1 + border(i), border(i + 1) - border(i)))
    runs = hashed.select("kind", "times", F.explode(F.transform(F.sequence(F.lit(0), cuts - 1), run)).alias("run"))
    common = runs.groupBy("run").agg(F.sum("times").alias("lines")).where(F.col("lines") >= least).select("run")
    likely = runs.join(common, "run", "left_semi").select("kind").distinct()
    words = (
        hashed.join(likely, "kind", "left_semi")
        .select("kind", "leaf", "times", "n", whole.alias("whole"), F.explode(F.slice("hashes", DEPTH + 1, F.col("n"))).alias("word"))
    )
    place = F.xxhash64("leaf", "word")
    rare = words.groupBy(place.alias("place")).agg(F.sum("times").alias("lines")).where(F.col("lines") < least).select("place")
    several = (
        words.withColumn("place", place).join(rare, "place", "left_semi")
        .groupBy("kind", "leaf", "times", "n", "whole").agg(F.bit_xor("word").alias("masked"), F.count("*").alias("open"))
        .where((F.col("open") > 1) & (F.col("n") - F.col("open") >= similar * F.col("n")))
    )
    single = words.select("kind", "leaf", "times", "whole", F.col("word").alias("masked"))
    patterns = single.unionByName(several.select(*single.columns)).select(
        "kind", "times", F.xxhash64("leaf", F.col("whole").bitwiseXOR(F.col("masked"))).alias("template")
    )
    shared = (
        patterns.groupBy("template").agg(F.sum("times").alias("lines"), F.min("kind").alias("a"), F.max("kind").alias("b"))
        .where((F.col("lines") >= least) & (F.col("a") != F.col("b"))).select("template")
    )
    return patterns.join(shared, "template", "left_semi").select("kind", "template")


def drop_recurring_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similar: float = SIMILAR,
    min_docs: int = MIN_DOCS,
) -> DataFrame:
    """Each text without the lines whose template recurs across documents.

    Returns ``doc_id, n_lines, n_dropped, kept``, one row for each input row. Null
    texts count as empty; empty lines always stay. Rows that repeat id and text
    are one document.

    Tokens with a digit are variable fields. The number of tokens and the first
    three lead a line to its leaf, which holds any number of templates. A line has
    the template of the leaf's most frequent line if both agree in ``similar`` of all
    tokens, else one of its own, and besides those of ``masked_patterns``. It goes
    if any of them recurs.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.split(F.coalesce(text_col, F.lit("")), "\n").alias("lines")).withColumn(
        "row", F.xxhash64("doc_id", "lines")
    )
    line = F.trim("line")
    masked = F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"[^\x20\x09-\x0D]*[0-9][^\x20\x09-\x0D]*", ANY)).otherwise(line)
    tokens = lambda line: F.split(line, SPACE + "+")
    lines = (
        rows.select("row", F.posexplode("lines").alias("at", "line"))
        .select("row", "at", masked.alias("line"))
        .where("line != ''")
        .withColumn("tokens", tokens("line"))
        .select("row", "at", "line", F.xxhash64(F.size("tokens"), F.slice("tokens", 1, DEPTH)).alias("leaf"))
    )
    busy = lines.groupBy("leaf").count().where(F.col("count") >= min_docs).select(F.xxhash64("leaf").alias("mark"))
    lines = stored(
        lines.withColumn("mark", F.xxhash64("leaf")).join(busy, "mark", "left_semi")
        .select("row", "at", "leaf", "line", F.xxhash64("leaf", "line").alias("kind"))
    )
    kinds = stored(lines.groupBy("kind").agg(F.min("leaf").alias("leaf"), F.min("line").alias("line"), F.count("*").alias("times")))
    leading = kinds.groupBy("leaf").agg(F.max(F.struct("times", "line")).alias("top")).select("leaf", F.col("top.line").alias("top"))
    equal = F.size(F.filter(F.zip_with(tokens("line"), tokens("top"), lambda a, b: a == b), lambda same: same))
    shared = equal >= similar * F.size(tokens("line"))
    templates = kinds.join(leading, "leaf").select("kind", F.when(shared, F.col("leaf")).otherwise(F.col("kind")).alias("template"))
    templates = templates.unionByName(masked_patterns(kinds.withColumn("tokens", tokens("line")), similar, min_docs))
    placed = lines.select("row", "at", "kind").join(templates, "kind").select("row", "at", "template")
    recurring = (
        placed.select("row", "template").distinct().groupBy("template").count().where(F.col("count") >= min_docs)
        .select(F.xxhash64("template").alias("mark"))
    )
    dropped = (
        placed.withColumn("mark", F.xxhash64("template")).join(recurring, "mark", "left_semi")
        .groupBy("row").agg(F.collect_set("at").alias("dropped"))
    )
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    left = F.filter("lines", lambda line, at: ~F.array_contains("dropped", at))
    return rows.join(dropped, "row", "left").withColumn("dropped", gone).select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.array_join(left, "\n").alias("kept"),
    )
