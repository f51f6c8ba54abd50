"""Phrase collocations: word sequences that stand together more often than their parts would."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylake.llm.common import durable

#: Words of the longest phrase, and so the depth of the suffix trees.
DEPTH = 5
#: Occurrences that make a phrase a candidate.
LEAST = 100
#: Suffixes that a group of prefixes may hold in memory. Groups are filled by hash to
#: half of it on average, with prefixes of at most a quarter.
GROUP = 1 << 20
#: Bytes of text whose suffixes a task sorts at a time.
SLICE = 1 << 22
#: Words of all languages that have the same number in every task; others travel as text.
COMMON = 1 << 18
#: Phrases given for each language.
BEST = 2_000

#: Bytes with A-Z in lower case, the characters that end a piece as a full stop, and tabs as spaces.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")
CUT = re.compile(rb"[ .]")


def word_slices(texts: list[str], size: int = SLICE) -> Iterator[tuple[list[bytes], int]]:
    """The words of many texts in slices, with ``.`` between pieces, and how many of them start a suffix here.

    The last words of a slice are repeated in the next one, where their suffixes are whole.
    """
    data, at, left = b".".join([text.encode() for text in texts]).translate(FOLDED), 0, []
    while at < len(data):
        cut = CUT.search(data, at + size)
        end = cut.start() if cut else len(data)
        words = left + data[at:end].replace(b".", b" . ").split()
        starts = max(len(words) - DEPTH + 1, 0) if cut else len(words)
        yield words, starts
        left, at = words[starts:], end


def changes(codes: np.ndarray, depth: int) -> np.ndarray:
    """Where the first ``depth`` columns of sorted rows take new values."""
    new = (codes[1:, :depth] != codes[:-1, :depth]).any(axis=1)
    return np.append(0, np.flatnonzero(new) + 1)[: len(codes)]


def sorted_order(codes: np.ndarray) -> np.ndarray:
    """The order of rows of small numbers; as many columns as fit are compared at once."""
    bits = int(codes.max(initial=1)).bit_length()
    each = 63 // bits
    keys = []
    for at in range(0, codes.shape[1], each):
        key = np.zeros(len(codes), np.int64)
        for column in codes[:, at : at + each].T:
            key = key << bits | column
        keys.append(key)
    order = np.argsort(keys[0])
    first = keys[0][order]
    same = first[1:] == first[:-1]
    tied = np.flatnonzero(np.append(same, False) | np.append(False, same)[: len(order)]) if len(order) else order
    order[tied] = order[tied][np.lexsort([key[order[tied]] for key in reversed(keys)])]
    return order


def leaves(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows in order, and the total count of each."""
    order = sorted_order(codes)
    codes, counts = codes[order], counts[order]
    first = changes(codes, codes.shape[1])
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts


def slice_leaves(
    words: list[bytes], starts: int, depth: int, common: dict[bytes, int] | None = None, only: bool = False
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The known words, and the suffixes of a slice cut at ``depth`` words, as numbers of these; 0 ends a piece.

    Words of ``common`` keep their numbers. With ``only``, all others end a piece.
    """
    number = defaultdict(None, common or {b".": 0})
    number.default_factory = number.__len__
    shared = len(number)
    line = np.zeros(len(words) + depth, np.int32)
    line[: len(words)] = np.fromiter(map(number.__getitem__, words), np.int32, len(words))
    if only:
        line[line >= shared] = 0
    codes = np.lib.stride_tricks.sliding_window_view(line, depth)[:starts]
    codes = codes[codes[:, 0] > 0]
    codes = codes * np.logical_and.accumulate(codes > 0, axis=1)
    return list(number), *leaves(codes, np.ones(len(codes), np.int64))


def continued(words: list[bytes], starts: int, heavy: list[set[bytes]]) -> Counter[bytes]:
    """How often each prefix follows in a slice that is one word longer than the longest in ``heavy``, where all shorter ones are."""
    at, texts = range(starts), words[:starts]
    for depth, level in enumerate(heavy, 1):
        kept = [(i, text) for i, text in zip(at, texts) if text in level and i + depth < len(words) and words[i + depth] != b"."]
        at, texts = [i for i, _ in kept], [text + b" " + words[i + depth] for i, text in kept]
    found = Counter(texts)
    del found[b"."]
    return found


def prefixes(words: list[bytes], codes: np.ndarray, heavy: list[set[bytes]]) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[bytes]]]:
    """The shortest prefixes of sorted suffixes that are not in ``heavy``: length, first and last rows, and texts."""
    within = np.ones(len(codes), bool)
    for depth in range(1, codes.shape[1] + 1):
        within &= codes[:, depth - 1] > 0
        first = changes(codes, depth)
        ends = np.append(first[1:], len(codes))[: len(first)]
        own = within[first]
        first, ends = first[own], ends[own]
        texts = [b" ".join([words[code] for code in row]) for row in codes[first, :depth].tolist()]
        if depth <= len(heavy):
            light = np.array([text not in heavy[depth - 1] for text in texts], bool)
            texts = [text for text, alone in zip(texts, light) if alone]
        else:
            light = np.ones(len(first), bool)
        first, ends = first[light], ends[light]
        yield depth, first, ends, texts
        change = np.zeros(len(codes) + 1, np.int8)
        change[first] += 1
        change[ends] -= 1
        within &= change[:-1].cumsum() == 0


def heavy_prefixes(docs: DataFrame, most: int) -> tuple[DataFrame, dict[str, int], dict[str, list[dict[bytes, int]]]]:
    """The count of each word, and for each language the number of words, and by length the prefixes of more than ``most`` suffixes.

    A pass over the texts for each length counts only what continues heavy prefixes.
    There are at most ``words / most`` of these for each length; only they reach
    Spark's driver.
    """
    total: dict[str, int] = {}
    heavy: dict[str, list[dict[bytes, int]]] = {}
    for depth in range(1, DEPTH + 1):
        above = {lang: [set(level) for level in levels] for lang, levels in heavy.items() if len(levels) == depth - 1}

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for lang, words, starts in _slices(batches):
                if depth == 1 or lang in above:
                    found = continued(words, starts, above.get(lang, []))
                    yield pd.DataFrame({"lang": lang, "prefix": list(found), "n": np.fromiter(found.values(), np.int64, len(found))})

        counted = docs.mapInPandas(count, "lang string, prefix binary, n long").groupBy("lang", "prefix").agg(F.sum("n").alias("n"))
        if depth == 1:
            counted = single = durable(counted)
            total = {row["lang"]: row["n"] for row in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
        found = counted.where(F.col("n") > most).collect()
        for row in found:
            levels = heavy.setdefault(row["lang"], [])
            levels += [{} for _ in range(depth - len(levels))]
            levels[-1][bytes(row["prefix"])] = row["n"]
        if not found:
            break
    return single, total, heavy


def common_words(counted: DataFrame, words: int, least: int, most: int = COMMON) -> tuple[dict[str, dict[bytes, int]], bool]:
    """Numbers from 1 for fewer than ``most`` frequent words, by language, and whether they are all that occur ``least`` times.

    If so, no other word can stand in a phrase that does.
    """
    every = counted.where(F.col("n") >= least).count() < most
    known: dict[str, dict[bytes, int]] = {}
    for row in counted.where(F.col("n") >= least if every else F.col("n") > words // most).select("lang", "prefix").collect():
        own = known.setdefault(row["lang"], {b".": 0})
        own[bytes(row["prefix"])] = len(own)
    return known, every


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes], int]]:
    for batch in batches:
        for lang, own in batch.groupby("lang")["text"]:
            for words, starts in word_slices(own.tolist()):
                yield lang, words, starts


def packed(table: np.ndarray) -> bytes:
    """A table of small numbers, by column and byte, compressed."""
    return zstandard.compress(np.ascontiguousarray(table.T, np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes())


def unpacked(data: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.int32).reshape(columns, -1).T


def subtree_phrases(pieces: pd.DataFrame, least: int, common: dict[bytes, int]) -> pd.DataFrame:
    """Phrases of one group of prefixes, from the leaves of its suffix tree, with how often they occur."""
    number = defaultdict(None, common)
    number.default_factory = number.__len__
    tables = []
    for words, data in zip(pieces["words"], pieces["leaves"]):
        table = unpacked(data, DEPTH + 2)
        if words:
            own = np.array([number[word] for word in bytes(words).split(b" ")], np.int32)
            codes = table[:, :DEPTH]
            others = codes >= len(common)
            table = table.copy()
            table[:, :DEPTH][others] = own[codes[others] - len(common)]
        tables.append(table)
    table, known = np.concatenate(tables), list(number)
    # The length of the group's prefix stands behind the words, so equal suffixes agree in it.
    codes, counts = leaves(table[:, : DEPTH + 1], table[:, DEPTH + 1].astype(np.int64))
    found = []
    for depth in range(1, DEPTH + 1):
        first = changes(codes, depth)
        sums = np.add.reduceat(counts, first)
        own = (codes[first, depth - 1] > 0) & (codes[first, DEPTH] <= depth) & (sums >= least)
        found += [(b" ".join([known[c] for c in codes[at, :depth]]).decode(), depth, n) for at, n in zip(first[own], sums[own])]
    return pd.DataFrame(found, columns=["phrase", "size", "f"]).assign(lang=pieces["lang"].iloc[0])


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, group: int = GROUP) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``DEPTH`` words that occur ``least`` times or more, and the number of words, by language.

    The first table has ``lang, phrase, size, f``, the second ``lang, n``. Suffixes
    are partitioned by their first words: prefixes of too many suffixes are split by
    the next word, and the others are dealt to groups that fit in memory. Each group's
    suffix tree is built by itself and gives the counts of all phrases below its
    prefixes; those of split prefixes are known from the partitioning.

    Frequent words, at most ``COMMON``, have numbers that Spark's driver gives to all
    tasks. If these are all words that occur ``least`` times, phrases end at any other.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    counted, total, heavy = heavy_prefixes(docs, group // 4)
    common, every = common_words(counted, sum(total.values()), least)
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * sum(total.values()) // group)
    above = {lang: [set(level) for level in levels] for lang, levels in heavy.items()}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words, starts in _slices(batches):
            shared = common.get(lang, {b".": 0})
            known, codes, counts = slice_leaves(words, starts, DEPTH, shared, every)
            place = np.full(len(codes), -1, np.int32)
            size = np.zeros(len(codes), np.int32)
            for depth, first, ends, texts in prefixes(known, codes, above.get(lang, [])):
                dealt = np.array([crc32(text) % groups for text in texts], np.int64)
                sizes = ends - first
                rows = np.repeat(ends - sizes.cumsum(), sizes) + np.arange(sizes.sum())
                place[rows], size[rows] = np.repeat(dealt, sizes), depth
            # Rows without a place are whole heavy prefixes, which are counted already.
            order = np.argsort(place, kind="stable")[np.count_nonzero(place < 0) :]
            table, place = np.column_stack([codes, size, counts.astype(np.int32)])[order], place[order]
            pieces = []
            edges = np.append(changes(place[:, None], 1), len(order))
            for start, end in pairwise(edges.tolist()):
                own = table[start:end]
                others = own[:, :DEPTH] >= len(shared)
                used, codes = np.unique(own[:, :DEPTH][others], return_inverse=True)
                own[:, :DEPTH][others] = len(shared) + codes
                pieces.append((lang, place[start], b" ".join([known[code] for code in used]), packed(own)))
            yield pd.DataFrame(pieces, columns=["lang", "group", "words", "leaves"])

    def subtree(pieces: pd.DataFrame) -> pd.DataFrame:
        return subtree_phrases(pieces, least, common.get(pieces["lang"].iloc[0], {b".": 0}))

    found = (
        docs.mapInPandas(deal, "lang string, group int, words binary, leaves binary")
        .groupBy("lang", "group")
        .applyInPandas(subtree, "phrase string, size int, f long, lang string")
        .select("lang", "phrase", "size", "f")
    )
    split = [
        (lang, prefix.decode(), size, n)
        for lang, levels in heavy.items() for size, level in enumerate(levels, 1) for prefix, n in level.items() if n >= least
    ]
    phrases = found.unionByName(spark.createDataFrame(split, found.schema))
    return phrases, spark.createDataFrame(list(total.items()), "lang string, n long")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, best: int = BEST, group: int = GROUP) -> DataFrame:
    """The strongest collocations of each language.

    Returns ``lang, rank, phrase, a, l, r, n, score``. A phrase of 2 to ``DEPTH``
    words that occurs ``a >= least`` times scores ``1000 a n / (l r)``, rounded down, at
    its weakest cut: ``l`` and ``r`` count the parts, ``n`` all words of the language. A
    phrase inside a longer one that is as frequent is left out. Phrases don't cross
    punctuation or lines; A-Z count as lower-case. Null texts are empty, a null
    language is ``und``, repeated rows count again, and an empty table gives no row.
    """
    phrases, total = phrase_counts(docs, text_col, lang_col, least, group)
    phrases = durable(phrases)
    whole = T.DecimalType(38, 0)
    part = lambda name: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(name[0]))
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    weakest = (
        phrases.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), cut)
        .withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - size)"))
        .join(part("left"), ["lang", "left"]).join(part("right"), ["lang", "right"]).join(F.broadcast(total), "lang")
        .withColumn("score", F.expr("(CAST(a AS DECIMAL(18,0)) * n * 1000) div (CAST(l AS DECIMAL(18,0)) * r)"))
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    words = F.split("phrase", " ")
    inner = F.expr("flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), i -> array_join(slice(words, i, s), ' '))))")
    longer = (
        phrases.where("size > 2").select("lang", "size", "f", words.alias("words")).select("lang", "f", F.explode(inner).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("f").alias("within"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        weakest.join(longer, ["lang", "phrase"], "left").where("within is null or within < a")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
