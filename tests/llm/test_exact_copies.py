import hashlib
import re

from citylake.llm.exact_copies import drop_exact_copies, exact_copies


def expected(texts):
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    out = {}
    for i, b in enumerate(bare):
        same = [j for j, other in enumerate(bare) if other == b]
        keep = min(same, key=lambda j: (-len(texts[j] or ""), j))
        out[i] = (keep, len(same), keep == i, hashlib.sha256(b.encode()).hexdigest())
    return out


def test_groups_equal_a_comparison_of_all_texts(make_docs, odd_texts):
    start = "same beginning " * 40
    texts = odd_texts + ["a\n b", "x y", "xy", "yx", start + "1", start + "2", start + " 1", start + "1"] + ["many copies"] * 50
    out = exact_copies(make_docs(texts)).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in out} == expected(texts)
    assert len(out) == len(texts)


def test_one_document_of_each_text_stays_with_its_columns(make_docs, odd_texts):
    docs = make_docs(odd_texts + ["a b c", "abc", "abc"])
    left = drop_exact_copies(docs)
    assert left.schema == docs.schema
    assert {r["doc_id"] for r in left.collect()} == {i for i, row in expected(odd_texts + ["a b c", "abc", "abc"]).items() if row[2]}


def test_missing_and_repeated_ids(make_docs):
    out = exact_copies(make_docs(["t", "t", "t", "u"], ids=[None, 5, 5, None])).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["kept"]) for r in out) == [
        ("5", "5", 3, True), ("5", "5", 3, True), ("None", "5", 3, False), ("None", "None", 1, True),
    ]
    assert drop_exact_copies(make_docs(["t"]).where("false")).count() == 0
