"""License scans: named licences, and text blocks that hold most of a licence's words."""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of a text in which A-Z are lower-case: digits, letters and all beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a licence, with their labels.
NAMED = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices and grants, each with its label. A label may have several.
TEMPLATES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
               "on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for "
               "the specific language governing permissions and limitations under the License."),
    ("gpl", "Licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
            "later version."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
)
#: Share of a template's different words that a block must hold.
CONTAINED = 0.8
#: Blocks have twice as many words as the template, rounded up to a power of two of
#: at least this, and start at every half, so that each place of a template lies in one.
SHORTEST = 8


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-case; null counts as empty."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def _literals(words: list[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def phrase_places(words: Column, phrase: str) -> Column:
    """Starts of all places where the phrase's words stand one after the other, counted from 0."""
    parts = phrase.split(" ")
    # A lambda variable holds the words, so that they are not made again at each place.
    found = lambda own: F.filter(
        F.sequence(F.lit(0), F.size(own) - 1),
        lambda i: reduce(and_, [F.get(own, i + k) == part for k, part in enumerate(parts)]),
    )
    none = F.array().cast("array<int>")
    return F.transform(F.array(words), lambda own: F.when(F.array_contains(own, parts[0]), found(own)).otherwise(none))[0]


def template_index(docs: DataFrame, text_col: str, templates: tuple[tuple[str, str], ...], contained: float) -> tuple[list[str], DataFrame]:
    """All words of the templates, rarest first, and one row for each word in a template's prefix.

    Rarity is the number of documents with the word, over all documents. Only counts
    of template words reach Spark's driver.
    """
    spark = docs.sparkSession
    sets = spark.createDataFrame(list(templates), "label string, text string").select("label", words_of(F.col("text")).alias("words")).collect()
    known = sorted({word for row in sets for word in row["words"]})
    held = docs.select(F.explode(F.array_intersect(_literals(known), words_of(F.col(text_col)))).alias("word"))
    counts = {row["word"]: row["count"] for row in held.groupBy("word").count().collect()}
    order = sorted(known, key=lambda word: (counts.get(word, 0), word))
    rank = {word: i for i, word in enumerate(order)}
    rows = []
    for template, row in enumerate(sets):
        own = sorted(set(row["words"]), key=rank.get)
        need = ceil(contained * len(own) - 1e-9)
        half = max(SHORTEST, 1 << (len(row["words"]) - 1).bit_length())
        rows += [(template, row["label"], half, own, need, word, at) for at, word in enumerate(own[: len(own) - need + 1])]
    names = "template int, label string, half int, own array<string>, need int, word string, own_at int"
    return order, spark.createDataFrame(rows, names)


def licensed_blocks(
    docs: DataFrame, text_col: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES, contained: float = CONTAINED
) -> DataFrame:
    """Every block of words that holds at least ``contained`` of a template's different words.

    Returns the columns of ``docs`` but for the text, and ``first_word, label, share``.

    An exact set-similarity join. Words stand in order of their frequency in the
    corpus, rarest first. A block and a template that share enough words then share
    one of the first few of both, so only blocks with such a word are looked at, and
    only pairs whose sizes and places of that word leave room for enough others are
    compared. The templates are broadcast; their number does not depend on the corpus.
    """
    order, index = template_index(docs, text_col, templates, contained)
    prefixes = {}
    for row in index.select("half", "word", "need").collect():
        words, need = prefixes.setdefault(row["half"], (set(), []))
        words.add(row["word"])
        need.append(row["need"])
    kept = [c for c in docs.columns if c != text_col]
    # Sizes of the blocks that can match, from the rare words that the text has at all.
    sizes = lambda own: F.array_compact(F.array(*[F.when(F.arrays_overlap(own, _literals(sorted(words))), half) for half, (words, _) in prefixes.items()]))
    spread = docs.select(*kept, words_of(F.col(text_col)).alias("words")).select("*", F.explode(sizes(F.col("words"))).alias("half"))
    starts = F.sequence(F.lit(0), F.size("words") - 1, F.col("half"))
    block = lambda at: F.struct(at.alias("first_word"), F.array_intersect(_literals(order), F.slice("words", at + 1, 2 * F.col("half"))).alias("held"))
    blocks = spread.select(*kept, "half", F.explode(F.transform(starts, block)).alias("block")).select(*kept, "half", "block.*")
    least = F.coalesce(*[F.when(F.col("half") == half, min(need)) for half, (_, need) in prefixes.items()])
    prefix = F.slice("held", F.lit(1), F.greatest(F.size("held") - least + 1, F.lit(0)))
    pairs = blocks.select("*", F.posexplode(prefix).alias("held_at", "word")).join(F.broadcast(index), ["half", "word"])
    room = F.least(F.size("own") - F.col("own_at"), F.size("held") - F.col("held_at"))
    shared = F.size(F.array_intersect("own", "held"))
    return (
        pairs.where((F.size("held") >= F.col("need")) & (room >= F.col("need")))
        .select(*kept, "first_word", "label", "need", F.size("own").alias("size"), shared.alias("shared"))
        .where("shared >= need")
        .select(*kept, "first_word", "label", (F.col("shared") / F.col("size")).alias("share"))
    )


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences of each whole text, one row for each input row.

    Returns ``doc_id, n_words, places, named, labels, score``: ``places`` are the
    words at which a phrase of ``NAMED`` starts, in order; ``named`` their labels;
    ``labels`` these and those of the blocks found; ``score`` is 1 for a named licence,
    else the greatest share of a template that a block holds, or 0 without any. Null
    and empty texts have no words. Repeated rows have equal results. Other columns
    are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    key = F.xxhash64("doc_id", "text").alias("row")
    none = F.array().cast("array<string>")
    found = (
        licensed_blocks(rows.select(key, "text"))
        .groupBy("row").agg(F.collect_set("label").alias("found"), F.max("share").alias("share"))
        .withColumnRenamed("row", "found_row")
    )
    phrases = [phrase_places(F.col("words"), phrase).alias(f"places_{i}") for i, phrase in enumerate(NAMED)]
    places = [F.col(f"places_{i}") for i in range(len(NAMED))]
    named = F.array_compact(F.array(*[F.when(F.size(p) > 0, label) for p, label in zip(places, NAMED.values())]))
    own = rows.select("doc_id", key, words_of(F.col("text")).alias("words")).select("doc_id", "row", F.size("words").cast("long").alias("n_words"), *phrases)
    return (
        own.select("doc_id", "row", "n_words", F.array_sort(F.concat(*places)).alias("places"), F.array_sort(F.array_distinct(named)).alias("named"))
        .join(found, F.col("row") == F.col("found_row"), "left")
        .select(
            "doc_id", "n_words", "places", "named",
            F.array_sort(F.array_union("named", F.coalesce("found", none))).alias("labels"),
            F.when(F.size("named") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
        )
    )
