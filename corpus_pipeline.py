"""From raw documents to tokenised training data, stage by stage.

``STAGES`` names the stages in order. Each function takes the session, the
documents that the stage before kept, and the folder of the corpus tables, and
returns documents again; the last returns token ids. ``run`` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citylake.llm import exact_copies, language, mixing, simhash, tokens
from citylake.llm.common import corpus_table, stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: those without text or letters."""
    return language.drop_undetermined(docs, language.train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return exact_copies.drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's share of the mix asks for."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return tokens.encode_documents(docs, tokens.Vocabulary.multilingual())


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", remove_exact_copies),
    ("near deduplication", remove_near_copies),
    ("source mixing", mix_sources),
    ("tokenisation", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each result stored before the next stage reads it."""
    docs = corpus_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
