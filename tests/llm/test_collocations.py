import random
import re
from collections import Counter
from functools import partial

import pytest

from citylake.llm import collocations as module
from citylake.llm.collocations import DEPTH, collocations, common_words, packed, slice_leaves, unpacked, word_slices


def brute_force(rows, least, best):
    total, f = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, DEPTH + 1):
                f.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    hidden = set()
    for (lang, *words), n in f.items():
        if n >= least:
            spans = [(i, j) for i in range(len(words)) for j in range(i + 2, len(words) + 1) if j - i < len(words)]
            hidden.update((lang, *words[i:j]) for i, j in spans if n >= f[lang, *words[i:j]])
    found = {}
    for (lang, *words), a in f.items():
        if len(words) > 1 and a >= least and (lang, *words) not in hidden:
            n = total[lang]
            cuts = [(f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words))]
            score, k = min((1000 * a * n // (l * r), k) for k, (l, r) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *cuts[k], n))
    return {
        (lang, rank, phrase.decode(), -a, l, r, n, -score)
        for lang, own in found.items() for rank, (score, a, phrase, l, r, n) in enumerate(sorted(own)[:best], 1)
    }


@pytest.mark.parametrize("group", [1 << 21, 400])
def test_equals_a_count_of_all_phrases(make_docs, odd_texts, group):
    rng = random.Random(5)
    words = ["the", "The", "of", "new", "york", "é", "İx", "a\t", "end.", "x,y", "a:", "\n", "ma\x01n", "日本"]
    texts = [" ".join(rng.choices(words, [9, 1, 8, 5, 5, 3, 1, 1, 1, 1, 1, 1, 1, 1], k=rng.randint(1, 80))) for _ in range(150)]
    # One passage that a third of all texts share, and one word repeated.
    texts += ["a passage that many texts share word for word"] * 80 + ["go " * 300, *odd_texts]
    langs = [rng.choice(["en", "fr", None]) for _ in texts]
    found = collocations(make_docs(texts, langs=langs), least=12, best=60, group=group)
    rows = [tuple(row) for row in found.collect()]
    wanted = brute_force(list(zip(langs, texts)), 12, 60)
    assert len(wanted) > 60 and len(rows) == len(wanted)
    assert set(rows) == wanted


def test_words_too_many_to_number_travel_as_text(make_docs, monkeypatch):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["a", "b", "c", "dd", "é", "f.", "g"], [9, 7, 5, 3, 2, 1, 1], k=40)) for _ in range(60)]
    langs = [rng.choice(["en", "fr"]) for _ in texts]
    monkeypatch.setattr(module, "common_words", partial(common_words, most=5))
    found = collocations(make_docs(texts, langs=langs), least=12, best=60, group=400)
    assert {tuple(row) for row in found.collect()} == brute_force(list(zip(langs, texts)), 12, 60)


def test_words_too_rare_for_a_phrase_end_a_piece(spark):
    counts = spark.createDataFrame([("en", b"a", 9), ("en", b"b", 5), ("en", b"c", 2), ("fr", b"a", 1)], "lang string, prefix binary, n long")
    known, every = common_words(counts, 17, 3)
    assert every and {lang: set(own) for lang, own in known.items()} == {"en": {b".", b"a", b"b"}}
    words, codes, n = slice_leaves(b"a c b a b".split(), 5, 3, known["en"], every)
    rows = [[words[code] for code in row] for row in codes]
    assert sorted(zip(rows, n)) == [([b"a", b".", b"."], 1), ([b"a", b"b", b"."], 1), ([b"b", b".", b"."], 1), ([b"b", b"a", b"b"], 1)]
    assert common_words(counts, 17, 3, most=1) == ({}, False)
    assert common_words(counts, 17, 3, most=2)[0] == {"en": {b".": 0, b"a": 1}}


def test_an_empty_table_has_no_phrases(make_docs):
    assert collocations(make_docs(["a b"]).where("false")).count() == 0


def test_slices_hold_each_suffix_once():
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["a", "bb", "c.", ",d", "x" * 30], k=rng.randint(0, 40))) for _ in range(40)]

    def suffixes(size):
        found = Counter()
        for words, starts in word_slices(texts, size):
            known, codes, counts = slice_leaves(words, starts, DEPTH)
            for row, n in zip(codes, counts):
                found[tuple(known[c] for c in row)] += n
        return found

    assert suffixes(1) == suffixes(50) == suffixes(1 << 22)


def test_packed_tables_come_back():
    import numpy as np

    table = np.random.default_rng(3).integers(0, 1 << 31, (50, 7))
    assert (unpacked(packed(table), 7) == table).all()
