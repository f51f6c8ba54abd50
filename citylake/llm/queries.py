"""The corpus operators over the corpus tables of a folder.

Each function takes a session and the folder that holds ``documents.parquet``
and the other tables, and returns the operator's result for the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.llm import (
    collocations, credentials, exact_copies, language, licenses, lines, mixing, quality, repeats, simhash, tokens, vectors,
)
from citylake.llm.common import corpus_table


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text, decode the ids again, and give a digest of both."""
    vocabulary = tokens.Vocabulary.multilingual()
    encoded = tokens.encode_documents(corpus_table(spark, folder, "documents"), vocabulary)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(tokens.decoded(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language; every fourth document by hash is held out of training."""
    docs = corpus_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.train_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the group of near copies of each document."""
    groups = simhash.near_copies(corpus_table(spark, folder, "documents"))
    bits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return groups.select("doc_id", bits.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mixing.mix_sources(corpus_table(spark, folder, "documents"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one that stays of all with the same text."""
    return exact_copies.exact_copies(corpus_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the secrets in each document."""
    found = credentials.find_secrets(corpus_table(spark, folder, "documents"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, credentials.KNOWN), F.sha2(places(F.col("known")), 256).alias("base_sha256"), places(F.col("spans")).alias("spans")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that each document loses to passages standing elsewhere, and the rest with its digest.

    ``kept_text`` is the rest as text; a character cut in two shows as a replacement character.
    """
    cut = repeats.cut_repeats(corpus_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of each document, learned from the rated ones.

    Toxic documents have grade 0, others 1, or 2 if rated good. ``selected`` marks
    documents whose expected grade is no lower than that of an ordinary one.
    """
    docs = corpus_table(spark, folder, "documents")
    grade = F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality"))
    rated = corpus_table(spark, folder, "labels").groupBy("doc_id").agg(F.min(grade).alias("grade"))
    # The sample is drawn before the join and bounded, so only its ids travel, not the texts.
    sample = quality.balanced_sample(rated, "doc_id")
    model = quality.train_grade_model(docs.join(F.broadcast(sample), "doc_id").select("text", "grade"))
    graded = docs.select("doc_id", quality.grade_of(F.col("text"), model).alias("found"))
    selected = F.coalesce(F.col("found.expected") >= 1, F.lit(False))
    return graded.select("doc_id", "found.expected", F.col("found.at_least").alias("at_least"), selected.alias("selected"))


def recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses because their template recurs, and what is left."""
    return lines.drop_recurring_lines(corpus_table(spark, folder, "documents"))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of the corpus embeddings."""
    return vectors.near_vectors(corpus_table(spark, folder, "embeddings"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes, and where the named ones stand."""
    found = licenses.find_licenses(corpus_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.get("places", F.lit(0)).cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join("named", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest word sequences of each language."""
    return collocations.collocations(corpus_table(spark, folder, "documents"))
