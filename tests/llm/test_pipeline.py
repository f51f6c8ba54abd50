import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_columns_and_act_on_what_is_left(spark, make_docs, odd_texts, tmp_path):
    prose = [f"document {i} tells of " + " ".join(f"thing{i * j % 97}" for j in range(80)) for i in range(30)]
    texts = odd_texts + prose + [prose[0], prose[1].replace(" ", "\n")]
    sources = ["a", "b"] * (len(texts) // 2)
    docs = make_docs(texts, sources=sources, langs=["en"] * len(texts))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.schema == docs.schema
    out = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r["doc_id"] for r in out.collect()}
    start = len(odd_texts)
    assert ids and ids <= set(range(len(texts)))
    assert not ids & {0, 1, 2} and not ids & {start + 30, start + 31}


def test_documents_without_language_labels_stay(spark, make_docs, tmp_path):
    texts = [f"document {i} tells of " + " ".join(f"thing{i * j % 97}" for j in range(80)) for i in range(9)] + [None, "12 !?"]
    docs = make_docs(texts, sources=["a"] * len(texts))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    _, identify = corpus_pipeline.STAGES[0]
    assert {r["doc_id"] for r in identify(spark, docs, str(tmp_path)).collect()} == set(range(9))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_no_documents(spark, make_docs, tmp_path):
    make_docs(["x"]).where("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
