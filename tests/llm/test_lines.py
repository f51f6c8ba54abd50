import random

from citylake.llm.lines import drop_recurring_lines

#: Made-up log lines and notices with variable fields.
NOTICES = ["Session opened for user {} from 10.0.0.{} at noon", "All rights reserved", "Copyright 20{1} by the authors of this page"]


def test_recurring_templates_go_and_prose_stays(make_docs, odd_texts):
    rng = random.Random(41)
    prose = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(12))
    texts, kept = list(odd_texts), [t or "" for t in odd_texts]
    for i in range(40):
        own = [prose(), "", prose()]
        kept.append("\n".join(own))
        notice = rng.choice(NOTICES).format(rng.choice(["anna", "bob", "carl"]) if i % 2 else i, i)
        texts.append("\n".join([own[0], notice, *own[1:]]))
    texts += ["only in four documents"] * 4 + ["in five documents\nand more"] * 5
    kept += ["only in four documents"] * 4 + [""] * 5
    rows = drop_recurring_lines(make_docs(texts)).collect()
    assert {r["doc_id"]: r["kept"] for r in rows} == dict(enumerate(kept)) and len(rows) == len(texts)
    assert all(r["n_lines"] == (texts[r["doc_id"]] or "").count("\n") + 1 for r in rows)


def test_a_leaf_holds_any_number_of_templates(make_docs):
    rng = random.Random(42)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    shapes = [
        "Please contact us at {} for more details",
        "Please contact us if {} has any problems",
        "Please contact us when {} or {} breaks",
    ]
    names = [word() for _ in range(12)]
    texts = ["Please contact us by phone before noon today"] * 20
    texts += [shape.format(word(), word()) for shape in shapes for _ in range(10)]
    # Names that both templates share are frequent in the leaf, but rare in each template.
    texts += [shape.format(name) for shape in shapes[:2] for name in names for _ in range(3)]
    alone = "Please contact us only after reading everything above"
    rows = drop_recurring_lines(make_docs([*texts, alone])).collect()
    assert [r["kept"] for r in sorted(rows, key=lambda r: r["doc_id"])] == [""] * len(texts) + [alone]


def test_a_line_repeated_in_one_document_does_not_recur(make_docs):
    rows = drop_recurring_lines(make_docs(["same line here\n" * 50, "other text"])).collect()
    assert sum(r["n_dropped"] for r in rows) == 0
    assert drop_recurring_lines(make_docs(["x"]).where("false")).count() == 0
