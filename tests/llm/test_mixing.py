import random

import pytest

from citylake.llm.mixing import mix_sources, mixed_documents


def shared_out(sizes):
    """Targets by resharing the excess again and again; ``sizes`` in source order."""
    weights = [i % 3 + 1 for i in range(len(sizes))]
    closed, total = set(), sum(sizes)
    while True:
        left = total - sum(3 * sizes[i] for i in closed)
        open_weight = sum(w for i, w in enumerate(weights) if i not in closed)
        targets = [3.0 * s if i in closed else left * weights[i] / open_weight for i, s in enumerate(sizes)]
        over = {i for i, t in enumerate(targets) if t > 3 * sizes[i]} - closed
        if not over:
            return targets
        closed |= over


def test_targets_and_taken_words(make_docs):
    rng = random.Random(3)
    names = ["a", "b", "c", "z", "é", None]
    sources = rng.choices(names, weights=[40, 1, 20, 2, 9, 5], k=3000)
    texts = [" ".join(rng.choices(["x", "yy", "zz", "w", "v"], k=rng.randint(0, 60))) for _ in sources]
    rows = mix_sources(make_docs(texts, sources=sources)).collect()
    assert len(rows) == 3000
    size = {s: sum(len(t.split()) for t, of in zip(texts, sources) if of == s) for s in names}
    for name, target in zip(names, shared_out([size[s] for s in names])):
        own = [r for r in rows if r["source"] == name]
        assert {r["source_size"] for r in own} == {size[name]}
        assert own[0]["target"] == pytest.approx(target)
        assert abs(sum(r["taken"] for r in own) - target) <= 60
    assert all(r["taken"] == r["copies"] * r["size"] <= 3 * r["size"] for r in rows)
    again = mix_sources(make_docs(texts, sources=sources).repartition(5)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_better_texts_are_taken_more_often(make_docs):
    good = [" ".join(f"w{i}{j}" for j in range(50)) for i in range(400)]
    texts = good + ["spam " * 50] * 400 + ["other " * 10]
    rows = mix_sources(make_docs(texts, sources=["a"] * 800 + ["b"])).collect()
    # Source b can give only 30 words, so a has nearly all of its own size taken once.
    assert sum(r["taken"] for r in rows if r["doc_id"] < 800) > 39_000
    rows = mix_sources(make_docs(texts[:800] + ["other " * 60_000], sources=["a"] * 800 + ["b"])).collect()
    taken = [sum(r["copies"] for r in rows if r["doc_id"] in part) for part in (range(400), range(400, 800))]
    assert taken[0] > taken[1]


def test_odd_rows_and_the_mixed_table(make_docs, odd_texts):
    docs = make_docs(odd_texts + ["one two"] * 3, ids=[*range(len(odd_texts)), 50, 50, None])
    assert mix_sources(docs).count() == len(odd_texts) + 3
    mixed = mixed_documents(docs)
    assert mixed.schema == docs.schema
    assert mix_sources(docs.where("false")).count() == mixed_documents(docs.where("false")).count() == 0
    empty = mix_sources(make_docs([None, ""])).collect()
    assert [r["taken"] for r in empty] == [0, 0]
