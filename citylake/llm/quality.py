"""Quality grades by ordinal regression: one weight for each hashed word, ordered thresholds."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

DIMENSIONS = 4096


def word_profile(text: str | None) -> np.ndarray:
    """Unit vector of log counts of hashed words and of their last two characters.

    The endings keep their case, so they also show shouting and stray symbols.
    A text without words is all zero.
    """
    words = (text or "").split()
    profile = np.zeros(DIMENSIONS, np.float32)
    for counts in (Counter(word.lower() for word in words), Counter("-" + word[-2:] for word in words)):
        places = np.fromiter((zlib.crc32(word.encode("utf-8", "replace")) for word in counts), np.int64, len(counts))
        np.add.at(profile, places % DIMENSIONS, np.fromiter(counts.values(), np.float32, len(counts)))
    profile = np.log1p(profile)
    return profile / max(float(np.linalg.norm(profile)), 1e-9)


@F.pandas_udf(BinaryType())
def _profiles(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: word_profile(text).tobytes())


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class GradeModel:
    """Cumulative-link model: P(grade > k) is the logistic of the score less the k-th threshold.

    ``grades`` are the rated grades in order, one more than ``thresholds``.
    """

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def predict(self, text: str | None) -> tuple[float | None, list[float]]:
        """The expected grade, and the chance of each grade above the lowest or more."""
        if not len(self.grades):
            return None, []
        above = _logistic(float(self.weights @ word_profile(text)) - self.thresholds)
        return float(self.grades[0] + np.diff(self.grades) @ above), above.tolist()


def fit_grades(profiles: np.ndarray, grades: np.ndarray, penalty: float = 1e-4, steps: int = 300, rate: float = 0.1) -> GradeModel:
    """Maximum likelihood by Adam steps; each grade has the same total weight.

    Thresholds keep their order because the steps move the first one and the
    logarithms of the gaps between them.
    """
    levels, y = np.unique(grades, return_inverse=True)
    if len(levels) < 2:
        return GradeModel(levels, np.zeros(DIMENSIONS, np.float32), np.zeros(0))
    x = np.asarray(profiles, np.float32)
    share = 1 / (len(levels) * np.bincount(y)[y])
    below = np.arange(1, len(levels)) / len(levels)
    start = np.log(below / (1 - below))
    state = np.concatenate([start[:1], np.log(np.diff(start)), np.zeros(x.shape[1])])
    cuts = len(levels) - 1
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        gaps = np.exp(state[1:cuts])
        thresholds = state[0] + np.append(0, np.cumsum(gaps))
        score = x @ state[cuts:].astype(np.float32)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = _logistic(edges[y + 1] - score), _logistic(edges[y] - score)
        chance = np.maximum(upper - lower, 1e-9)
        up, low = share * upper * (1 - upper) / chance, share * lower * (1 - lower) / chance
        pull = (np.bincount(y, low, len(levels))[1:] - np.bincount(y, up, len(levels))[:-1])
        later = np.cumsum(pull[::-1])[::-1]
        slope = np.concatenate([later[:1], later[1:] * gaps, (up - low).astype(np.float32) @ x + penalty * state[cuts:]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        state = state - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    thresholds = state[0] + np.append(0, np.cumsum(np.exp(state[1:cuts])))
    return GradeModel(levels, state[cuts:].astype(np.float32), thresholds)


def balanced_sample(rated: DataFrame, by: str, grade_col: str = "grade", per_grade: int = 2000, seed: int = 42) -> DataFrame:
    """At most about ``per_grade`` rows of each grade, drawn by a hash of column ``by``."""
    found = {row[0]: row[1] for row in rated.where(F.col(grade_col).isNotNull()).groupBy(grade_col).count().collect()}
    if not found:
        return rated.where(F.lit(False))
    rates = F.create_map(*[F.lit(x) for grade, n in found.items() for x in (grade, min(1.0, per_grade / n))])
    draw = F.pmod(F.xxhash64(F.lit(seed), by), F.lit(1_000_000)) / 1_000_000
    return rated.where(draw < rates[F.col(grade_col)])


def train_grade_model(
    rated: DataFrame, text_col: str = "text", grade_col: str = "grade", per_grade: int = 2000, seed: int = 42
) -> GradeModel:
    """Learn from at most about ``per_grade`` rated texts of each grade.

    The sample takes texts by a hash of their content, each once; only their
    profiles reach the driver. Rows without text or grade are left out. With no
    rated text the model has no grades and predicts null.
    """
    rows = rated.select(F.col(text_col).alias("text"), F.col(grade_col).cast("double").alias("grade")).dropna()
    texts = balanced_sample(rows, "text", per_grade=per_grade, seed=seed).distinct()
    sample = texts.select("grade", _profiles("text").alias("profile")).toPandas()
    return fit_grades(np.frombuffer(b"".join(sample["profile"]), np.float32).reshape(len(sample), DIMENSIONS), sample["grade"].to_numpy())


def grade_of(text: Column, model: GradeModel) -> Column:
    """A struct ``expected, at_least`` for each whole text; null texts count as empty."""

    @F.pandas_udf("expected double, at_least array<double>")
    def graded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(text) for text in texts], columns=["expected", "at_least"])

    return graded(text)
