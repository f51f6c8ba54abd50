import pytest

#: Made-up texts for the tests: no text, white space only, ties, repeats and other scripts.
ODD_TEXTS = [None, "", " \t\n", "a", "A", "a b", "ab", "don't  stop\n\n\nnow", "été über 12,5%", "日本語 テキスト", "a" * 3000, " " * 3000]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table, with columns whose names the operators use themselves."""

    def make(texts, ids=None, sources=None, langs=None):
        n = len(texts)
        rows = zip(ids or range(n), texts, langs or [None] * n, sources or [None] * n, [0] * n, ["kept"] * n, ["x"] * n)
        names = "doc_id long, text string, lang string, source string, size long, component string, id string"
        return spark.createDataFrame(list(rows), names)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS
