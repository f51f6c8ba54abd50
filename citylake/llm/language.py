"""Language identification: the language family first, then pairwise SVMs within it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

#: Families of closely related languages by ISO 639-1 code. A language that no
#: family lists is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "indic": ("bn", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "tr", "uz"),
}
UNDETERMINED = "und"
DIMENSIONS = 2048
#: How fast a score nears 1 with the distance from the separating plane.
STEEPNESS = 4.0
#: Characters hashed at a time, which bounds the memory that a long text needs.
BLOCK = 1 << 20


def letter_profile(text: str) -> np.ndarray:
    """Square roots of the shares of hashed letter pairs and triples: a unit vector."""
    counts = np.zeros(DIMENSIONS)
    for start in range(0, len(text), BLOCK):
        block = text[max(0, start - 2) : start + BLOCK].lower()
        codes = np.frombuffer(f" {block} ".encode("utf-32-le", "replace"), np.uint32)
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
        for grams in (pairs, triples):
            counts += np.bincount(grams >> np.uint32(21), minlength=DIMENSIONS)
    return np.sqrt(counts / max(counts.sum(), 1))


@F.pandas_udf(BinaryType())
def _profiles(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: letter_profile(text).astype(np.float32).tobytes())


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the family model and of each pair of languages within a family.

    Every row of weights ends with its intercept. ``pairs`` maps two languages to
    the row that is positive for the second.
    """

    families: list[list[str]]
    family_weights: np.ndarray
    pairs: dict[tuple[str, str], np.ndarray]

    def predict(self, text: str) -> tuple[str, float]:
        """The language and a score from 0 to 1; ``und`` for a text without letters."""
        if not self.families or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        x = np.append(letter_profile(text), 1.0)
        logits = STEEPNESS * (self.family_weights @ x)
        chances = np.exp(logits - logits.max())
        best = int(chances.argmax())
        score = float(chances[best] / chances.sum())
        languages = self.families[best]
        wins = dict.fromkeys(languages, 0)
        margins = dict.fromkeys(languages, np.inf)
        for a, b in combinations(languages, 2):
            margin = float(self.pairs[a, b] @ x)
            winner = b if margin > 0 else a
            wins[winner] += 1
            margins[winner] = min(margins[winner], abs(margin))
        language = max(languages, key=lambda name: (wins[name], margins[name]))
        return language, score / (1 + float(np.exp(-STEEPNESS * min(margins[language], 50.0))))


def separating_plane(profiles: np.ndarray, second: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """A linear support vector machine: positive where ``second`` is true.

    Minimises the squared hinge loss by accelerated gradient steps. Profiles are
    unit vectors, which bounds the curvature and so fixes the step. The result
    ends with the intercept.
    """
    x = np.column_stack([profiles, np.ones(len(profiles))]).astype(np.float32)
    sign = np.where(second, 1, -1).astype(np.float32)
    share = np.where(second, 0.5 / max(second.sum(), 1), 0.5 / max((~second).sum(), 1)).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        moved = ahead - 0.25 * (penalty * ahead - 2 * ((share * sign * slack) @ x))
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 1000,
    seed: int = 42,
) -> LanguageModel:
    """Learn from at most about ``per_language`` labelled texts of each language.

    The sample takes texts by a hash of their content, at a rate that brings the
    different texts of each language to that bound, and each text once; only the profiles of these reach the driver. Rows
    without text, letters or label are left out; with no labelled row the model
    answers ``und``.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    texts = labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts"))
    found = {row["lang"]: row["texts"] for row in texts.collect()}
    if not found:
        return LanguageModel([], np.zeros((0, DIMENSIONS + 1)), {})
    rates = F.create_map(*[F.lit(x) for lang, n in found.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_000)) / 1_000_000
    drawn = labelled.where(draw < rates[F.col("lang")]).distinct()
    sample = drawn.select("lang", _profiles("text").alias("profile")).toPandas()
    lang, profiles = sample["lang"].to_numpy(), np.frombuffer(b"".join(sample["profile"]), np.float32).reshape(len(sample), DIMENSIONS)

    listed = {name: family for family, members in FAMILIES.items() for name in members}
    kin: dict[str, list[str]] = {}
    for name in sorted(set(lang)):
        kin.setdefault(listed.get(name, name), []).append(name)
    families = list(kin.values())
    pairs = {}
    for a, b in (pair for names in families for pair in combinations(names, 2)):
        both = np.isin(lang, (a, b))
        pairs[a, b] = separating_plane(profiles[both], lang[both] == b)
    return LanguageModel(families, np.stack([separating_plane(profiles, np.isin(lang, names)) for names in families]), pairs)


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct ``lang, score`` for each whole text; null and empty texts are ``und``."""

    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(text) for text in texts], columns=["lang", "score"])

    return predicted(text)


def drop_undetermined(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text is null or has no letter; columns unchanged.

    A model that has learned no language answers ``und`` for every text, so the
    letters alone decide then.
    """
    if not model.families:
        return docs.where(docs[text_col].rlike(r"\p{L}"))
    return docs.where(language_of(docs[text_col], model)["lang"] != UNDETERMINED)
