"""The prefix trie of conversations: which openings they share, and what sharing them saves."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import md5, sha256
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.common import WORD, durable
from citylake.llm.suffix_merge import shared_length

#: Bytes of a turn in a path: a digest of role and text, and the number of words.
TURN = 20
#: Different conversations that a container may hold; larger ones burst.
CONTAINER = 2_000
#: Ids that travel as one row to the task that digests them.
IDS = 4_096
#: Rows that leave a task together.
SLICE = 10_000
NOBODY = sha256(b"").hexdigest()
NODES = (
    "key binary, above binary, conv_id long, depth long, words long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


@dataclass
class Node:
    """One opening. ``key`` names it only above the containers; ``above`` names a parent there."""

    depth: int
    words: int
    parent: Node | None = None
    key: bytes = b""
    above: bytes | None = None
    first: int | None = None
    members: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str = NOBODY

    def row(self) -> tuple:
        """The columns of ``NODES``."""
        parent = self.parent.first if self.parent else None
        return (
            self.key or None, self.above, self.first, self.depth, self.words, parent,
            self.members, self.children, self.leaves, self.saved, self.ends,
        )

    def joined_by(self, first: int, members: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.members += members


def turn_paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: ``conv_id`` and its turns in order, ``TURN`` bytes each."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    record = F.concat(digest, F.lpad(F.hex(F.regexp_count(text, F.lit(WORD))), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct("turn", record.alias("record")).alias("own"))
    if members is not None:
        rows = rows.unionByName(members.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    return (
        rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("own")).alias("own"))
        .select("conv_id", F.unhex(F.array_join("own.record", "")).alias("path"))
    )


def id_digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of the ids of each ``item``, ascending and comma-joined.

    A digest needs its ids one after the other. They are first sorted and joined in
    evenly sized parts, so that a common item costs its task few rows and no memory.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [group.iloc[at : at + IDS] for _, group in batch.groupby("item", sort=False) for at in range(0, len(group), IDS)]
            found = [(part["item"].iloc[0], part["conv_id"].iloc[0], ",".join(map(str, part["conv_id"]))) for part in parts]
            yield pd.DataFrame(found, columns=["item", "at", "ids"])

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        item, own, done = None, None, []
        for batch in batches:
            for key, ids in zip(batch["item"], batch["ids"]):
                if key != item:
                    if own:
                        done.append((item, own.hexdigest()))
                    item, own = key, sha256(ids.encode())
                else:
                    own.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["item", "ends"])
            done = []
        if own:
            yield pd.DataFrame([(item, own.hexdigest())], columns=["item", "ends"])

    return (
        rows.repartitionByRange("item", "conv_id").sortWithinPartitions("item", "conv_id")
        .mapInPandas(join, "item string, at long, ids string")
        .repartition("item").sortWithinPartitions("item", "at").select("item", "ids")
        .mapInPandas(digest, "item string, ends string")
    )


def head(path: bytes, depth: int) -> bytes:
    """Name of a path's first ``depth`` turns."""
    return md5(path[: depth * TURN]).digest()


def burst_heads(items: DataFrame, container: int) -> list[set[bytes]]:
    """By depth, the heads shared by more than ``container`` different conversations.

    Each round looks only below the heads that burst in the one before. A depth has
    at most one such head for each ``container`` conversations, so all fit the driver.
    """
    burst: list[set[bytes]] = []
    while not burst or burst[-1]:
        depth, within = len(burst), burst[-1] if burst else None

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = Counter(
                    head(path, depth)
                    for path in batch["path"]
                    if len(path) >= depth * TURN and (within is None or head(path, depth - 1) in within)
                )
                yield pd.DataFrame({"head": list(found), "n": list(found.values())})

        sizes = items.select("path").mapInPandas(count, "head binary, n long").groupBy("head").agg(F.sum("n").alias("n"))
        burst.append({bytes(row["head"]) for row in sizes.where(F.col("n") > container).collect()})
    return burst[:-1]


def opened(path: bytes, burst: list[set[bytes]]) -> int:
    """Depth of the container that a path belongs to; one more than its turns if it ends above all containers."""
    depth = 0
    while depth < len(burst) and depth * TURN <= len(path) and head(path, depth) in burst[depth]:
        depth += 1
    return depth


def _words(path: bytes, depth: int) -> int:
    return int.from_bytes(path[depth * TURN - 4 : depth * TURN], "big")


def settle(nodes: list[Node]) -> None:
    """Add up children, leaves and savings from the bottom; parents stand before their children."""
    for node in reversed(nodes):
        node.leaves = node.leaves or 1
        node.saved += (node.members - 1) * node.words
        if node.parent:
            node.parent.children += 1
            node.parent.leaves += node.leaves
            node.parent.saved += node.saved


def swept(items: Iterable[tuple[bytes, int, int, str]], depth: int) -> list[Node]:
    """The nodes of one container from ``depth`` on, from its paths in order."""
    nodes: list[Node] = []
    line: list[Node] = []
    before = b""
    for path, first, members, ends in items:
        del line[max(shared_length(before, path) // TURN - depth + 1, 0) :]
        for at in range(depth + len(line), len(path) // TURN + 1):
            line.append(Node(at, _words(path, at), line[-1] if line else None))
            nodes.append(line[-1])
        for node in line:
            node.joined_by(first, members)
        line[-1].ends = ends
        before = path
    settle(nodes)
    return nodes


def _frame(nodes: list[Node]) -> pd.DataFrame:
    found = pd.DataFrame([node.row() for node in nodes], columns=[part.split()[0] for part in NODES.split(", ")])
    return found.astype({"parent_conv_id": "Int64"})


def conversation_trie(turns: DataFrame, members: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """One row for each different opening of the conversations, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; ``members`` may name conversations
    that belong to the trie even without a turn. Returns ``conv_id`` (the smallest
    that starts so), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (words that the opening and all longer ones repeat)
    and ``ends_sha256`` (of the ids of conversations that end there). Turns go by
    number, those without one first; ties by a digest of role and text. Null roles
    and texts are empty. Rows without ``conv_id`` are left out, repeated rows are
    turns of their own, and no conversation gives no row.

    A burst trie: containers hold the conversations under one head, and those with
    too many are burst by the next turn. Tasks sort the paths of what remains and
    sweep over them. Equal conversations are one path with a count, so a common one
    never fills a container. Nodes above the containers, at most one for each
    ``container`` conversations and depth, are summed up by Spark and completed on
    its driver.
    """
    spark = turns.sparkSession
    paths = durable(turn_paths(turns, members).select("conv_id", "path", F.md5("path").alias("item")))
    items = paths.groupBy("item").agg(F.min("path").alias("path"), F.min("conv_id").alias("first"), F.count("*").alias("members"))
    items = durable(items.join(id_digests(paths.select("item", "conv_id")), "item").select("path", "first", "members", "ends"))
    burst = burst_heads(items, container)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            depths = [opened(path, burst) for path in batch["path"]]
            yield batch.assign(depth=depths, head=[head(path, depth) for path, depth in zip(batch["path"], depths)])

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        upper: dict[bytes, Node] = {}
        ready: list[Node] = []
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for (_, depth), group in groupby(rows, itemgetter(0, 1)):
            own = [row[2:] for row in group]
            path = own[0][0]
            ended = depth * TURN > len(path)
            nodes = [] if ended else swept(own, depth)
            for at in range(depth):
                node = upper.setdefault(head(path, at), Node(at, _words(path, at), key=head(path, at), above=head(path, at - 1) if at else None))
                node.joined_by(min(first for _, first, *_ in own), sum(count for _, _, count, _ in own))
                if ended and at == depth - 1:
                    node.ends = own[0][3]
            if nodes and depth:
                nodes[0].above = head(path, depth - 1)
                node.children += 1
                node.leaves += nodes[0].leaves
                node.saved += nodes[0].saved
            ready += nodes
            if len(ready) >= SLICE:
                yield _frame(ready)
                ready = []
        yield _frame(ready + list(upper.values()))

    found = durable(
        items.mapInPandas(place, "path binary, first long, members long, ends string, depth int, head binary")
        .select("head", "depth", "path", "first", "members", "ends")
        .repartition("head", "depth").sortWithinPartitions("head", "depth", "path")
        .mapInPandas(sweep, NODES)
    )
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    ends = F.coalesce(F.max(F.when(F.col("ends_sha256") != NOBODY, F.col("ends_sha256"))), F.lit(NOBODY)).alias("ends_sha256")
    parts = found.where("key is not null").groupBy("key", "above", "depth", "words").agg(F.min("conv_id").alias("conv_id"), *sums, ends)
    upper: dict[bytes, Node] = {}
    for row in parts.orderBy("depth").collect():
        key, above = bytes(row["key"]), row["above"] and bytes(row["above"])
        upper[key] = Node(
            row["depth"], row["words"], upper.get(above), key, above, row["conv_id"],
            row["n_convs"], row["n_children"], row["n_leaves"], row["saved_tokens"], row["ends_sha256"],
        )
    settle(list(upper.values()))
    top = spark.createDataFrame([node.row() for node in upper.values()], NODES)
    parents = F.broadcast(top.select(F.col("key").alias("parent"), F.col("conv_id").alias("upper_id")))
    every = found.where("key is null").unionByName(top).join(parents, F.col("above") == F.col("parent"), "left")
    return every.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "upper_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    )
