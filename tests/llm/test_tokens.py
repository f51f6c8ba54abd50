import os
import random

import numpy as np
from pyspark.sql import functions as F

from citylake.llm.tokens import Vocabulary, decoded, encode_documents


def check(frame, vocabulary, texts, chunk):
    out = encode_documents(frame, vocabulary, chunk=chunk).withColumn("bytes", decoded(F.col("ids"), vocabulary)).collect()
    assert len(out) == len(texts)
    for row in out:
        text = texts[row["doc_id"]] or ""
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == vocabulary.encoding.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert bytes(row["bytes"]) == text.encode()


def test_ids_equal_those_of_the_whole_text_and_round_trip(make_docs, odd_texts):
    vocabulary = Vocabulary.multilingual()
    rng = random.Random(7)
    parts = ["we're", "'", "'ll", " ", "  ", "\n", "\n\n", "word", "été", "42", "!?", "日本", "\t", "don't"]
    texts = odd_texts + ["".join(rng.choices(parts, k=3000)) for _ in range(40)]
    texts += ["x" * 9000, "tail " * 900 + " " * 5000 + "end", "word " * 500 + "y" * 5000 + " word" * 2000]
    check(make_docs(texts), vocabulary, texts, chunk=2048)


def test_no_rows_and_repeated_rows(make_docs):
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert encode_documents(make_docs(["a"]).where("false"), vocabulary).count() == 0
    long = "some words " * 1000
    out = encode_documents(make_docs([long, long, long], ids=[1, 1, None]), vocabulary, chunk=4096).collect()
    assert sorted(str(r["doc_id"]) for r in out) == ["1", "1", "None"]
    assert {bytes(r["ids"]) for r in out} == {np.array(vocabulary.encoding.encode_ordinary(long), "<u4").tobytes()}
