"""SimHash near-deduplication: BK-trees over shards of the fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.llm.common import durable, without
from citylake.llm.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
#: Shingles whose bits are counted at a time.
BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes.

    A text of fewer words than a shingle is one shingle; one without words has
    fingerprint zero. Only A-Z are lower-cased, and only ASCII white space splits.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BLOCK):
        octets = hashes[start : start + BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each whole text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        bits = np.array([text_fingerprint(text, shingle_words) for text in texts], np.uint64)
        return pd.Series(bits.view(np.int64))

    return fingerprints(text)


def tree_groups(values: list[int], radius: int) -> list[int]:
    """For each value, the index of the first one it is linked to, over any steps.

    The BK-tree keys each child by its distance to the parent, so a search within
    the radius follows only the edges whose key lies within the radius of the
    node's own distance. A value leaves the search once it is found, and
    subtrees with none left are skipped: a dense group costs little more than
    one visit for each member.
    """
    edges: list[dict[int, int]] = [{} for _ in values]
    parent = [-1] * len(values)
    for i in range(1, len(values)):
        at = 0
        while (child := edges[at].setdefault((values[at] ^ values[i]).bit_count(), i)) != i:
            at = child
        parent[i] = at
    left = [1] * len(values)
    for i in range(len(values) - 1, 0, -1):
        left[parent[i]] += left[i]
    group = [-1] * len(values)

    def take(i: int, first: int) -> None:
        group[i] = first
        while i >= 0:
            left[i] -= 1
            i = parent[i]

    for first in range(len(values)):
        if group[first] >= 0:
            continue
        take(first, first)
        queries = [first]
        while queries:
            value, nodes = values[queries.pop()], [0]
            while nodes:
                at = nodes.pop()
                if not left[at]:
                    continue
                distance = (values[at] ^ value).bit_count()
                if distance <= radius and group[at] < 0:
                    take(at, first)
                    queries.append(at)
                nodes += [child for key, child in edges[at].items() if abs(key - distance) <= radius]
    return group


def shard_keys(bits: Column) -> Column:
    """The 16 shards of a fingerprint; any two within 3 bits share at least one.

    Of four 16-bit parts, 3 differing bits leave one equal; of the other 48 bits,
    four 12-bit parts, they leave one equal again. A shard is such a choice
    together with the 28 bits at it.
    """
    keys = []
    for i in range(4):
        turned = F.shiftrightunsigned(bits, 16 * i).bitwiseOR(F.shiftleft(bits, 64 - 16 * i))
        for j in range(4):
            part = F.shiftrightunsigned(turned, 16 + 12 * j).bitwiseAND(F.lit(0xFFF))
            same = turned.bitwiseAND(F.lit(0xFFFF)).bitwiseOR(F.shiftleft(part, 16))
            keys.append(same.bitwiseOR(F.lit((4 * i + j) << 28)))
    return F.array(*keys)


def near_links(points: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``node, other`` that connect all fingerprints within ``radius`` bits.

    ``points`` has ``node`` and ``bits``, with distinct bits. Each shard's tree
    gives a star for each of its groups, not all pairs: the links reach the same
    nodes, and there are never more than 16 for each fingerprint. Shards of one
    fingerprint end before Python sees them.
    """
    if not 0 <= radius <= 3:
        raise ValueError("shards are exact for a radius of up to 3 bits")
    shards = (
        points.select("node", "bits", F.explode(shard_keys(F.col("bits"))).alias("shard"))
        .withColumn("members", F.count("*").over(Window.partitionBy("shard")))
        .where("members > 1")
        .sortWithinPartitions("shard")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in _whole_groups(batches, "shard"):
            starts = np.flatnonzero(np.diff(shard["shard"].to_numpy(), prepend=-1))
            bits, nodes = shard["bits"].to_numpy().view(np.uint64).tolist(), shard["node"].to_numpy()
            first = np.concatenate(
                [a + np.array(tree_groups(bits[a:b], radius)) for a, b in zip(starts, [*starts[1:], len(bits)])]
            )
            linked = first != np.arange(len(first))
            yield pd.DataFrame({"node": nodes[linked], "other": nodes[first[linked]]})

    return shards.select("shard", "node", "bits").mapInPandas(search, "node long, other long")


def _whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The same sorted rows, cut only where the key changes."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = batch[key].iloc[-1]
        cut = int(batch[key].searchsorted(last))
        if cut or (held and held[-1][key].iloc[-1] != last):
            done = pd.concat([*held, batch.iloc[:cut]])
            held = []
            if len(done):
                yield done
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held)


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """The group of near copies of each document.

    Returns ``doc_id, bits, component_id`` for each input row; ``component_id`` is
    the smallest id reachable over fingerprints within ``radius`` bits. Texts
    without words, null ones included, share fingerprint zero and link like any
    other. A row without an id joins the group of its fingerprint and is null
    if no row there has an id.
    """
    rows = durable(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("bits")))
    points = durable(rows.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node is not null"))
    groups = connected_components(near_links(points, radius))
    named = points.join(groups, "node", "left").select(
        F.col("bits").alias("point"), F.coalesce("component", "node").alias("component_id")
    )
    return rows.join(named, F.col("bits") == F.col("point"), "left").select("doc_id", "bits", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the first document of each group of near copies; columns unchanged."""
    dropped = near_copies(docs, id_col, text_col, **options).where("doc_id != component_id")
    return without(docs, dropped.select(F.col("doc_id").alias("dropped_id")), id_col)
