"""Removal of long passages that stand more than once in the corpus, byte by byte."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.llm.common import stored
from citylake.llm.suffix_merge import decoded, front_coded, merge_runs

#: Bytes that must stand elsewhere in one piece.
MATCH = 400
#: Bytes of the pieces that anchors are chosen from. Longer ones make more
#: anchors, shorter ones leave more windows to compare around the ends of a passage.
GRAM = 250
#: Window starts handled at a time, which bounds the memory that a long text needs.
BLOCK = 1 << 18
#: Suffixes that a task sorts in memory at a time, and those merged in one range of keys.
RUN = 100_000
RANGE = 500_000
#: One in so many different suffixes is a sample for the bounds of the ranges.
SAMPLED = 64
PLACE = np.dtype([("row", np.int64), ("at", np.int32), ("windows", np.int32), ("copied", np.bool_)])
BASE = 0x9E3779B97F4A7C15


@cache
def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value for each byte, and the powers of the base and of its inverse."""
    values = np.random.default_rng(42).integers(1, 1 << 63, 256, dtype=np.uint64)
    powers = [np.full(size, x, np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64))]
    for power in powers:
        power[0] = 1
        np.multiply.accumulate(power, out=power)
    return values, *powers


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class RollingHash:
    """Hashes of any stretch of one block of bytes, from running sums."""

    def __init__(self, block: np.ndarray) -> None:
        values, powers, self.inverse = _tables(1 << (len(block) + 1).bit_length())
        self.sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(values[block] * powers[: len(block)], out=self.sums[1:])

    def of(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return _mixed((self.sums[starts + sizes] - self.sums[starts]) * self.inverse[starts])

    def all(self, size: int) -> np.ndarray:
        return _mixed((self.sums[size:] - self.sums[:-size]) * self.inverse[: len(self.sums) - size])


def _blocks(text: bytes, match: int, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces of a text that together hold each window of ``match`` bytes once."""
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(data) - match + 1, size):
        yield start, data[start : start + size + match - 1]


def stretches(text: bytes, match: int, gram: int, block_size: int) -> Iterator[tuple]:
    """Runs of neighbouring windows that share an anchor.

    The anchor of a window is the leftmost of its pieces of ``gram`` bytes with
    the smallest hash, so equal windows have equal anchors at equal places.
    Gives the first window, the number of windows, the bytes from there to the
    anchor, the anchor's hash, and for one in ``SAMPLED`` kinds of surroundings
    the text from the anchor on.
    """
    for offset, block in _blocks(text, match, block_size):
        hashes = RollingHash(block)
        grams = hashes.all(gram)
        least, width, span = grams, 1, match - gram + 1
        while width < span:
            step = min(width, span - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        new = (grams[: len(least) - 1] == least[:-1]) | (least[1:] != least[:-1])
        at = np.append(0, np.flatnonzero(new) + 1)
        windows = np.diff(at, append=len(least))
        left = np.lib.stride_tricks.sliding_window_view(grams, span)[at].argmin(axis=1)
        sample = np.full(len(at), None, object)
        for i in np.flatnonzero(hashes.of(at, windows + match - 1) % np.uint64(SAMPLED) == 0):
            start = at[i] + left[i]
            sample[i] = block[start : start + match].tobytes()
        yield at + offset, windows, left, least[at].view(np.int64), sample


def _table(parts: list[tuple], columns: list[str]) -> pd.DataFrame:
    """One frame from tuples of a row's key and arrays of one length."""
    rows = np.repeat([part[0] for part in parts], [len(part[1]) for part in parts])
    return pd.DataFrame({"row": rows} | {name: np.concatenate([part[i] for part in parts]) for i, name in enumerate(columns, 1)})


def suffix_key(text: bytes, at: int, windows: int, left: int, match: int) -> bytes:
    """The text of a run of windows from its anchor on, then what stands before the anchor, backwards."""
    anchor = at + left
    return text[anchor : at + windows + match - 1] + text[at:anchor][::-1] + left.to_bytes(4, "big")


def key_text(key: bytes) -> bytes:
    """The text of a run of windows, from its key."""
    end = len(key) - 4 - int.from_bytes(key[-4:], "big")
    return key[end:-4][::-1] + key[:end]


def sorted_pieces(suffixes: list[tuple], splitters: list[bytes]) -> pd.DataFrame:
    """One sorted run of (key, row, at, windows), front-coded, in a piece for each range of keys.

    Each key stands in it once, with its first place; ``copies`` are its other places.
    """
    suffixes.sort()
    kinds = [(key, list(group)) for key, group in groupby(suffixes, itemgetter(0))]
    keys = [key for key, _ in kinds]
    edges = [0, *[bisect_left(keys, splitter) for splitter in splitters], len(keys)]
    pieces = []
    for part, (start, end) in enumerate(pairwise(edges)):
        if start < end:
            places = np.array([(*group[0][1:], len(group) > 1) for _, group in kinds[start:end]], PLACE)
            copies = np.array([(*copy[1:], True) for _, group in kinds[start:end] for copy in group[1:]], PLACE)
            pieces.append((part, *front_coded(keys[start:end]), places.tobytes(), copies.tobytes()))
    return pd.DataFrame(pieces, columns=["part", "lengths", "tails", "places", "copies"])


def merged_places(pieces: pd.DataFrame, match: int, gram: int) -> pd.DataFrame:
    """What the sorted suffixes of one range of keys tell about their places.

    Equal neighbours repeat as a whole. Where neighbours share the anchor but not
    all surroundings, their windows are compared one by one. For all of these,
    ``repeated`` is true. The first and the last anchor of the range may go on in the
    next one, so their different windows are given with their hashes: ``repeated``
    is null for those still in question and false for those that are only partners.
    """
    runs = [decoded(*piece) for piece in zip(pieces["lengths"], pieces["tails"])]
    places = [np.frombuffer(piece, PLACE) for piece in pieces["places"]]
    whole = [np.frombuffer(b"".join(pieces["copies"]), PLACE)]
    single = []
    kind, key, before, anchor = [], b"", gram, 0

    def close(after: int) -> None:
        own = np.array([places[run][at] for run, at in kind], PLACE)
        copied = len(own) > 1 or bool(own["copied"][0])
        if copied:
            whole.append(own)
        if max(before, after) >= gram:
            hashes = RollingHash(np.frombuffer(key_text(key), np.uint8)).all(match).view(np.int64)
            same = [np.full(len(hashes), value) for value in (copied, anchor)]
            single.append((own["row"][0], own["at"][0] + np.arange(len(hashes)), hashes, *same))

    for shared, found, run, at in merge_runs(runs):
        if kind and shared == len(found) == len(key):
            kind.append((run, at))
            continue
        if kind:
            close(shared)
            before = shared
            anchor += shared < gram
        kind, key = [(run, at)], found
    close(gram)
    whole = np.concatenate(whole)
    out = [pd.DataFrame({"row": whole["row"], "at": whole["at"], "windows": whole["windows"]}).assign(repeated=True, window=0)]
    if single:
        ends = _table(single, ["at", "window", "copied", "anchor"])
        met = ends["window"].duplicated(keep=False)
        out.append(neighbours_joined(ends[met & ~ends["copied"]]).assign(repeated=True, window=0))
        ends["repeated"] = (met | ends["copied"]).map({True: False, False: None})
        out.append(ends[ends["anchor"].isin([0, anchor])].drop_duplicates("window").assign(windows=1))
    found = pd.concat([part.astype({"repeated": object}) for part in out])
    place = _mixed(found["row"].to_numpy(np.int64).view(np.uint64) + found["at"].to_numpy(np.uint64)).view(np.int64)
    found["window"] = np.where(found["repeated"].eq(True), place, found["window"])
    return found[["row", "at", "windows", "window", "repeated"]]


def neighbours_joined(places: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows that follow each other in one text, from single windows in order."""
    row, at = places["row"].to_numpy(), places["at"].to_numpy()
    starts = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1))[: len(row)])
    return pd.DataFrame({"row": row[starts], "at": at[starts], "windows": np.diff(starts, append=len(row))})


def cut_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", match: int = MATCH, gram: int = GRAM, block: int = BLOCK
) -> DataFrame:
    """Each text without the bytes covered by a string of ``match`` bytes that also starts elsewhere.

    Returns ``doc_id, spans, kept``, one row for each input row: ``spans`` are the
    removed runs as ``start, end`` in UTF-8 bytes, ``kept`` the other bytes. Both
    places may lie in one text and overlap; strings never cross texts. All
    copies of a passage go. Null texts count as empty, repeated rows as copies.

    A distributed merge sort of suffixes finds them. Only suffixes at anchors take
    part, which equal strings have at equal places, and of these only anchors that
    stand more than once. Tasks sort their suffixes and exchange them front-coded,
    by ranges of keys; each range is merged by a loser tree that knows the prefixes
    its keys share. Equal neighbours repeat as a whole. Neighbours that part after
    the anchor lie around the ends of passages, where each window is compared by
    itself, by hash. Rows are told apart by a 64-bit hash of id and text.

    Spark's driver holds one key of ``match`` bytes for each range of some
    ``RANGE`` suffixes.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn(
        "row", F.xxhash64("doc_id", "text")
    )

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (row, *part)
                for text, row in batch.itertuples(index=False)
                for part in stretches(text.encode(), match, gram, block)
            ]
            if found:
                yield _table(found, ["at", "windows", "left", "anchor", "sample"])

    runs = (
        rows.where(F.octet_length("text") >= match)
        .select("text", "row")
        .mapInPandas(find, "row long, at int, windows int, left int, anchor long, sample binary")
        .withColumn("mark", F.xxhash64("anchor"))
    )
    shared = runs.groupBy("anchor").count().where("count > 1").select(F.xxhash64("anchor").alias("mark"))
    runs = stored(runs.join(shared, "mark", "left_semi").drop("mark", "anchor"))
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), runs.count() // RANGE)
    splitters = range_splitters(runs.where("sample is not null").select("sample").distinct(), ranges)

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        suffixes = []
        for batch in batches:
            for row, text, own in batch.itertuples(index=False):
                text = text.encode()
                for run in own:
                    at, windows, left = run["at"], run["windows"], run["left"]
                    suffixes.append((suffix_key(text, at, windows, left, match), row, at, windows))
                    if len(suffixes) == RUN:
                        yield sorted_pieces(suffixes, splitters)
                        suffixes = []
        if suffixes:
            yield sorted_pieces(suffixes, splitters)

    def merge(pieces: pd.DataFrame) -> pd.DataFrame:
        return merged_places(pieces, match, gram)

    own = runs.groupBy("row").agg(F.collect_set(F.struct("at", "windows", "left")).alias("own"))
    repeats = (
        rows.join(own, "row")
        .select("row", "text", "own")
        .mapInPandas(sort, "part int, lengths binary, tails binary, places binary, copies binary")
        .groupBy("part")
        .applyInPandas(merge, "row long, at int, windows int, window long, repeated boolean")
        .withColumn("same", F.count("*").over(Window.partitionBy("window")))
        .where("repeated or (repeated is null and same > 1)")
        .groupBy("row")
        .agg(F.collect_list("at").alias("at"), F.collect_list("windows").alias("windows"))
    )

    @F.pandas_udf("spans array<struct<start:int,end:int>>, kept binary")
    def cut(texts: pd.Series, at: pd.Series, windows: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without_windows(*row, match) for row in zip(texts, at, windows)], columns=["spans", "kept"])

    return (
        rows.join(repeats, "row", "left")
        .select("doc_id", cut("text", "at", "windows").alias("cut"))
        .select("doc_id", "cut.spans", "cut.kept")
    )


def range_splitters(samples: DataFrame, ranges: int) -> list[bytes]:
    """Keys that part the sampled ones into ranges of about equal size, from some 50 samples a range."""
    every = max(1, samples.count() // (50 * ranges))
    found = sorted(bytes(row[0]) for row in samples.where(F.pmod(F.xxhash64("sample"), F.lit(every)) == 0).collect())
    return sorted({found[len(found) * i // ranges] for i in range(1, ranges)}) if found else []


def without_windows(text: str, at: np.ndarray | None, windows: np.ndarray | None, match: int) -> tuple[list, bytes]:
    """The runs of bytes that the windows cover, and the bytes outside them."""
    data = text.encode()
    if at is None:
        return [], data
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, at, 1)
    np.add.at(change, at + windows + match - 1, -1)
    covered = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(-1, 2)
    spans = [{"start": int(a), "end": int(b)} for a, b in edges]
    return spans, np.frombuffer(data, np.uint8)[~covered].tobytes()
