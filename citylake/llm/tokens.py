"""Byte-level BPE: texts to token ids and back, long texts in overlapping chunks."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How texts split into pre-tokens; merges never cross their boundaries.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 15
OVERLAP = 1 << 10
#: Characters after a boundary that can still move it: a contraction has up to three.
LOOKAHEAD = 2


@dataclass(frozen=True)
class Vocabulary:
    """The merge ranks of a ``.tiktoken`` file, which travel to the tasks as they are."""

    ranks_file: bytes

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, "rb") as file:
            return cls(file.read())

    @classmethod
    def multilingual(cls, folder: str | None = None) -> Vocabulary:
        """The 50k multilingual ranks of ``folder``, by default ``$TOKENIZER_DIR``."""
        return cls.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks_file.splitlines())}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def pieces(self) -> list[bytes]:
        return [token for token, _ in sorted(self.ranks.items(), key=lambda item: item[1])]

    def __getstate__(self) -> dict:
        return {"ranks_file": self.ranks_file}


#: Texts whose results leave a task together, which keeps its memory small.
SLICE = 256


def _slices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            yield batch.iloc[start : start + SLICE]


def encoded(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids as little-endian unsigned 32-bit integers; null counts as empty."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = vocabulary.encoding
        for texts in _slices(batches):
            yield texts.map(lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes())

    return encode(text)


def decoded(ids: Column, vocabulary: Vocabulary) -> Column:
    """The raw bytes of the tokens, one after the other."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        piece = vocabulary.pieces.__getitem__
        for packed in _slices(batches):
            yield packed.map(lambda ids: b"".join(map(piece, np.frombuffer(ids, "<u4").tolist())))

    return decode(ids)


def chunk_boundaries(chunk: str, size: int) -> tuple[list[int], list[int]]:
    """Pre-token boundaries in the overlaps with the chunk before and the one after.

    The first list counts from the chunk's start, the second from ``size``, where
    the next chunk starts. Only boundaries after a character that is not white
    space count, since text cut there splits on either side as it does whole, and
    only those whose following characters are in the chunk.
    """
    ends = [m.end() for m in regex.finditer(PATTERN, chunk) if not chunk[m.end() - 1].isspace()]
    ends = [end for end in ends if end <= len(chunk) - LOOKAHEAD]
    return [end for end in ends if end <= OVERLAP], [end - size for end in ends if end > size]


def _boundaries(size: int) -> Column:
    @F.pandas_udf("head array<int>, tail array<int>")
    def found(chunks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([chunk_boundaries(chunk, size) for chunk in chunks], columns=["head", "tail"])

    return found("chunk")


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk: int = CHUNK,
) -> DataFrame:
    """Token ids of each whole text, without special tokens.

    Returns ``doc_id, ids, n_tokens``, one row for each input row, repeated rows
    and rows without an id included; a null text has no tokens. ``ids`` packs
    little-endian unsigned 32-bit integers.

    Texts of up to ``chunk`` characters are encoded where they are. Longer ones
    are cut into chunks that overlap, and tasks pre-tokenise these in parallel.
    A chunk's splits need not be the text's at first, but from one shared boundary
    on, two neighbours split alike. They are stitched at the first boundary that
    both have in their overlap, and each piece is encoded by itself. A text
    with an overlap that has no shared boundary, such as one endless word, is
    put together again and encoded whole.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = F.length("text")
    short = rows.where(size <= chunk).select("doc_id", encoded(F.col("text"), vocabulary).alias("ids"))

    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0))
    cuts = rows.where(size > chunk).select("doc_id", F.monotonically_increasing_id().alias("row"), cut.alias("cuts"))
    following = lambda part, i: F.concat(part, F.coalesce(F.substring(F.get("cuts", i + 1), 1, OVERLAP), F.lit("")))
    chunks = cuts.select("doc_id", "row", F.posexplode(F.transform("cuts", following)).alias("at", "chunk"))
    in_text = Window.partitionBy("row").orderBy("at")
    whole = Window.partitionBy("row")
    stitched = (
        chunks.withColumn("found", _boundaries(chunk))
        .select("doc_id", "row", "at", "chunk", "found.head", "found.tail")
        .withColumn("next", F.lead("head").over(in_text))
        .withColumn("end", F.array_min(F.array_intersect("tail", "next")))
        .withColumn("start", F.coalesce(F.lag("end").over(in_text), F.lit(0)))
        .withColumn("agree", F.min(F.col("next").isNull() | F.col("end").isNotNull()).over(whole))
    )
    piece = F.when(
        F.col("agree"), F.expr(f"substring(chunk, start + 1, {chunk} + coalesce(end, 0) - start)")
    ).otherwise(F.substring("chunk", 1, chunk))
    pieces = (
        stitched.select("doc_id", "row", "at", F.when(F.col("agree"), F.col("at")).otherwise(0).alias("part"), piece.alias("text"))
        .groupBy("row", "part")
        .agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("at", "text"))).alias("texts"))
        .select("row", "part", "doc_id", encoded(F.array_join("texts.text", ""), vocabulary).alias("ids"))
    )
    in_order = F.array_sort(F.collect_list(F.struct("part", F.hex("ids").alias("ids"))))
    long = pieces.groupBy("row").agg(F.first("doc_id").alias("doc_id"), in_order.alias("parts")).select(
        "doc_id", F.unhex(F.array_join("parts.ids", "")).alias("ids")
    )
    both = short.unionByName(long)
    return both.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
