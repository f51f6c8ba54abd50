import random

import xxhash
from pyspark.sql import functions as F

from citylake.llm.components import connected_components
from citylake.llm.simhash import drop_near_copies, near_copies, near_links, text_fingerprint, tree_groups


def closure(n, linked):
    group = list(range(n))
    for _ in range(n):
        changed = False
        for i in range(n):
            for j in range(n):
                if linked(i, j) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
        if not changed:
            return group
    return group


def scattered(rng, centres, each):
    values = []
    for _ in range(centres):
        at = rng.getrandbits(64)
        for _ in range(each):
            values.append(at)
            at ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5])))
    return list(dict.fromkeys(values))


def test_fingerprint_by_its_definition():
    text = "One two THREE four five É six"
    words = ["one", "two", "three", "four five", "É", "six"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(4)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 4)
    assert text_fingerprint(text) == bits
    assert text_fingerprint("Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert text_fingerprint(None) == text_fingerprint(" \n") == 0


def test_tree_reaches_what_all_pairs_reach():
    values = scattered(random.Random(1), 12, 8)
    near = lambda i, j: (values[i] ^ values[j]).bit_count() <= 3
    assert tree_groups(values, 3) == closure(len(values), near)


def test_shards_lose_no_link(spark):
    values = scattered(random.Random(2), 30, 6)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    points = spark.createDataFrame(list(enumerate(signed)), "node long, bits long")
    found = {r["node"]: r["component"] for r in connected_components(near_links(points)).collect()}
    near = lambda i, j: (values[i] ^ values[j]).bit_count() <= 3
    assert [found.get(i, i) for i in range(len(values))] == closure(len(values), near)


def test_components_of_chains_and_odd_links(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 200), (200, 100), (300, 300), (None, 5), (7, 7), (200, 150)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(61), 0) | {100: 100, 150: 100, 200: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_of_documents(make_docs, odd_texts):
    body = " ".join(f"word{i}" for i in range(400))
    texts = odd_texts + [body, body + " end", body.replace("word7 ", "other "), body] + ["again and again"] * 20
    docs = make_docs(texts)
    out = near_copies(docs).collect()
    prints = [text_fingerprint(t) for t in texts]
    near = lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3
    groups = closure(len(texts), near)
    assert {r["doc_id"]: r["component_id"] for r in out} == dict(enumerate(groups)) and len(out) == len(texts)
    left = drop_near_copies(docs)
    assert left.schema == docs.schema
    assert {r["doc_id"] for r in left.collect()} == set(groups)
    assert drop_near_copies(docs.where(F.lit(False))).count() == 0
    assert {r["component_id"] for r in near_copies(make_docs(["q", "q"], ids=[None, 3])).collect()} == {3}
