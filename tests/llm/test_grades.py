import random

import numpy as np
from pyspark.sql import functions as F

from citylake.llm.quality import balanced_sample, fit_grades, grade_of, train_grade_model

#: Made-up words that stand more often in texts of a higher grade.
WORDS = ["bad", "poor", "plain", "fair", "fine", "good", "great"]


def rated_text(rng, grade):
    return " ".join(rng.choices(WORDS, weights=[1 + 6 * (abs(i / 2 - grade) < 1) for i in range(7)], k=40))


def test_held_out_grades(spark, make_docs, odd_texts):
    rng = random.Random(31)
    grades = rng.choices([0, 1, 2, 3], weights=[1, 5, 3, 1], k=600)
    texts = [rated_text(rng, g) for g in grades]
    rated = spark.createDataFrame(list(zip(texts[:400], grades[:400])) + [(None, 1), ("x", None)], "text string, grade int")
    model = train_grade_model(rated)
    assert list(model.grades) == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    out = make_docs(texts[400:]).select("doc_id", grade_of(F.col("text"), model).alias("found")).collect()
    error = [abs(r["found"]["expected"] - grades[400 + r["doc_id"]]) for r in out]
    assert np.mean(error) < 0.35
    for r in out + make_docs(odd_texts).select(grade_of(F.col("text"), model).alias("found")).collect():
        tail = r["found"]["at_least"]
        assert len(tail) == 3 and 1 >= tail[0] >= tail[1] >= tail[2] >= 0
        assert abs(sum(tail) - r["found"]["expected"]) < 1e-9


def test_one_grade_and_none(spark, make_docs):
    one = fit_grades(np.eye(3, 4096, dtype=np.float32), np.array([5.0, 5.0, 5.0]))
    assert one.predict("anything") == (5.0, [])
    none = train_grade_model(spark.createDataFrame([], "text string, grade int"))
    assert make_docs(["a"]).select(grade_of(F.col("text"), none).alias("g")).first()["g"]["expected"] is None


def test_samples_are_bounded_for_each_grade(spark):
    rated = spark.range(20000).selectExpr("id", "if(id % 100 = 0, 0, if(id % 100 = 1, null, 1)) AS grade")
    found = {r["grade"]: r["count"] for r in balanced_sample(rated, "id", per_grade=500).groupBy("grade").count().collect()}
    assert found[0] == 200 and 400 < found[1] < 600 and set(found) == {0, 1}
    assert balanced_sample(rated.limit(0), "id").count() == 0
