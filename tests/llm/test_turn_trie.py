import random
from hashlib import sha256

import pytest

from citylake.llm.turn_trie import conversation_trie, id_digests

SCHEMA = "conv_id long, turn int, role string, text string, path string, item string"


def brute_force(conversations):
    """All openings of {id: [(role, text), ...]}, by listing each of them."""
    prefixes = {tuple(turns[:d]) for turns in conversations.values() for d in range(len(turns) + 1)}
    members = {p: [c for c, turns in conversations.items() if tuple(turns[: len(p)]) == p] for p in prefixes}
    found = set()
    for p in prefixes:
        below = [q for q in prefixes if q[: len(p)] == p]
        children = [q for q in below if len(q) == len(p) + 1]
        leaves = [q for q in below if not any(r[:-1] == q for r in prefixes if r)]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].split()) for q in below if q)
        ends = ",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p))
        parent = min(members[p[:-1]]) if p else None
        found.add((min(members[p]), len(p), parent, len(members[p]), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return found


def made_up(rng, n):
    """Made-up chats: few different turns, so that many openings are shared; some chats are equal or empty."""
    turns = [("user", "hi there"), ("user", ""), ("", "a b c"), ("assistant", "well  then"), ("user1", ":x")]
    chats = {c: rng.choices(turns, [8, 2, 1, 1, 1], k=rng.randint(0, 6)) for c in range(n)}
    return chats | {n + c: [("user", "hi there")] * 4 for c in range(n // 2)}


@pytest.mark.parametrize("container", [1, 5, 1000])
def test_equals_a_listing_of_all_openings(spark, container):
    chats = made_up(random.Random(container), 120)
    rows = [(c, t, role or None, text or None, "x", "y") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    members = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = [tuple(row) for row in conversation_trie(spark.createDataFrame(rows, SCHEMA), members, container).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(chats)


def test_order_of_turns_and_rows_without_id(spark):
    rows = [(1, 2, "b", "two", "", ""), (1, None, "a", "one", "", ""), (None, 1, "a", "one", "", ""), (2, 0, "a", "one", "", ""), (2, 0, "a", "one", "", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {tuple(row) for row in conversation_trie(turns).collect()}
    assert found == brute_force({1: [("a", "one"), ("b", "two")], 2: [("a", "one")] * 2})
    assert conversation_trie(turns.where("false")).count() == 0


def test_digest_of_more_ids_than_one_row_holds(spark):
    ids = spark.range(30_000).selectExpr("if(id % 3 = 0, 'few', 'many') AS item", "id AS conv_id")
    found = {row["item"]: row["ends"] for row in id_digests(ids).collect()}
    for item, own in (("few", range(0, 30_000, 3)), ("many", (i for i in range(30_000) if i % 3))):
        assert found[item] == sha256(",".join(map(str, own)).encode()).hexdigest()
