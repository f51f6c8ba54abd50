import random
from collections import Counter

import pytest

from citylake.llm.repeats import BLOCK, cut_repeats


def expected(texts, match):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + match] for d in data for i in range(len(d) - match + 1))
    out = []
    for d in data:
        covered = bytearray(len(d))
        for i in range(len(d) - match + 1):
            if seen[d[i : i + match]] > 1:
                covered[i : i + match] = b"\1" * match
        out.append(bytes(b for b, c in zip(d, covered) if not c))
    return out


@pytest.mark.parametrize("block", [BLOCK, 64])
def test_equals_a_comparison_of_all_windows(make_docs, odd_texts, block):
    rng = random.Random(21)
    noise = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    passages = [noise(rng.randint(30, 200)) for _ in range(12)]
    texts = list(odd_texts)
    for _ in range(150):
        pieces = [noise(rng.randint(0, 80)) for _ in range(3)]
        for _ in range(rng.randint(0, 2)):
            p = rng.choice(passages)
            a = rng.randint(0, len(p) // 2)
            pieces.insert(rng.randint(0, 3), p[a : rng.randint(a, len(p))])
        texts.append("".join(pieces))
    texts += [texts[20], texts[20], "ab" * 300, "abc" * 100 + noise(50)]
    rows = cut_repeats(make_docs(texts), match=40, gram=25, block=block).collect()
    assert len(rows) == len(texts)
    want = expected(texts, 40)
    for row in rows:
        assert bytes(row["kept"]) == want[row["doc_id"]]
        removed = sum(s["end"] - s["start"] for s in row["spans"])
        assert removed == len((texts[row["doc_id"]] or "").encode()) - len(row["kept"])


def test_no_rows_and_missing_ids(make_docs):
    assert cut_repeats(make_docs(["x"]).where("false")).count() == 0
    rows = cut_repeats(make_docs(["long text " * 60, "long text " * 60, "short"], ids=[None, 1, 1])).collect()
    assert sorted(len(r["kept"]) for r in rows) == [0, 0, 5]
