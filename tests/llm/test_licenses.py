import random
import re
import string

from pyspark.sql import functions as F

from citylake.llm.licenses import CONTAINED, NAMED, SHORTEST, TEMPLATES, WORD, find_licenses, licensed_blocks

MIT = TEMPLATES[1][1]


def words(text):
    lower = (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    return re.findall(WORD, lower)


def blocks(text):
    """Every block that holds enough of a template, by comparing all blocks with all templates."""
    own, found = words(text), set()
    for label, template in TEMPLATES:
        wanted = set(words(template))
        half = SHORTEST
        while half < len(words(template)):
            half *= 2
        for at in range(0, len(own), half):
            share = len(wanted & set(own[at : at + 2 * half])) / len(wanted)
            if share >= CONTAINED:
                found.add((at, label, round(share, 9)))
    return found


def sample_texts(odd_texts):
    rng = random.Random(21)
    parts = ["MIT License", "mit", "license.", "the Apache", "General\nPublic", "é", "x-1", "İ", "under", "the"]
    mixed = [" ".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(60)]
    quoted = []
    for _, template in TEMPLATES:
        own = template.split()
        for gone in (0.0, 0.1, 0.25):
            kept = [w for w in own if rng.random() >= gone]
            before = rng.choices(["stone", "river", "the", "of"], k=rng.randint(0, 90))
            quoted.append(" ".join(before + kept + before[:20]))
    return odd_texts + mixed + quoted + ["mit license " * 500, MIT.upper() + " tail" * 5000]


def test_blocks_equal_a_comparison_of_all_pairs(make_docs, odd_texts):
    texts = sample_texts(odd_texts)
    found = {}
    for row in licensed_blocks(make_docs(texts).select("doc_id", "text")).collect():
        found.setdefault(row["doc_id"], set()).add((row["first_word"], row["label"], round(row["share"], 9)))
    assert sum(map(len, found.values())) > 40
    assert found == {i: b for i, text in enumerate(texts) if (b := blocks(text))}


def test_named_licences_and_labels(make_docs, odd_texts):
    texts = sample_texts(odd_texts)
    rows = find_licenses(make_docs(texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = words(texts[row["doc_id"]])
        assert row["n_words"] == len(own)
        places = {p: [i for i in range(len(own)) if own[i : i + len(p.split())] == p.split()] for p in NAMED}
        assert row["places"] == sorted(sum(places.values(), []))
        assert row["named"] == sorted({NAMED[p] for p in places if places[p]})
        near = blocks(texts[row["doc_id"]])
        assert row["labels"] == sorted(set(row["named"]) | {label for _, label, _ in near})
        assert abs(row["score"] - (1.0 if row["named"] else max((s for *_, s in near), default=0.0))) < 1e-6


def test_repeated_rows_and_an_empty_table(make_docs):
    docs = make_docs([MIT, MIT, None], ids=[7, 7, None])
    assert sorted(r["labels"] for r in find_licenses(docs).collect()) == [[], ["mit"], ["mit"]]
    assert find_licenses(docs.where(F.lit(False))).count() == 0
