import random

from pyspark.sql import functions as F

from citylake.llm.language import language_of, letter_profile, train_language_model

#: Syllables for made-up words of each language.
SYLLABLES = {
    "en": "th ing ed the wh ough and ly sh er".split(),
    "de": "sch ung ein der ich cht und zu ge ür".split(),
    "fr": "eau oux que les ment ère aux dans tion é".split(),
    "es": "ción los ñas que ado ez rr ía mente osa".split(),
}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_held_out_texts_and_odd_texts(make_docs, odd_texts):
    rng = random.Random(5)
    langs = rng.choices(list(SYLLABLES), weights=[6, 2, 2, 1], k=400)
    texts = [prose(rng, lang, rng.randint(5, 60)) for lang in langs]
    model = train_language_model(make_docs(texts[:300], langs=langs[:300]))
    assert sorted(map(sorted, model.families)) == [["de", "en"], ["es", "fr"]]
    out = make_docs(texts[300:]).select("doc_id", language_of(F.col("text"), model).alias("found")).collect()
    right = sum(r["found"]["lang"] == langs[300 + r["doc_id"]] for r in out)
    assert right >= 97 and all(0 <= r["found"]["score"] <= 1 for r in out)
    odd = make_docs([*odd_texts, "12 !?"]).select("text", language_of(F.col("text"), model).alias("found")).collect()
    assert all((r["found"]["lang"] == "und") == (not any(map(str.isalpha, r["text"] or ""))) for r in odd)


def test_one_label_and_none(make_docs):
    only = train_language_model(make_docs(["words here", "more words"], langs=["en", "en"]))
    assert only.predict("anything")[0] == "en"
    none = train_language_model(make_docs(["words", None], langs=[None, "en"]))
    assert none.predict("anything") == ("und", 0.0)


def test_copies_do_not_crowd_out_other_texts(make_docs):
    for word in ("one text", "another text", "a third text"):
        docs = make_docs([word] * 5000, langs=["en"] * 5000)
        assert train_language_model(docs, per_language=10).predict("anything")[0] == "en"


def test_profile_of_a_long_text_is_that_of_its_blocks():
    assert abs((letter_profile("ab cd " * 400_000) ** 2).sum() - 1) < 1e-9
