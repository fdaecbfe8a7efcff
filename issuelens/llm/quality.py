"""Document quality from pairwise preferences (Bradley-Terry).

Every document has a strength, a weighted sum of surface features of its whole
text. The weights are learnt from preference pairs, a good document over a bad
one, by logistic loss on the difference of their features. The cut between
good and bad is the quantile of the training strengths at the share of bad
documents, and scores are shifted so that this cut lies at ``THRESHOLD``.

Null and empty texts get a score like any other (all features zero); repeated
rows are scored alike; columns other than ``text`` play no part.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.llm.labels import held_out, training_sample
from issuelens.sources.tables import read_table

THRESHOLD = 0.7

_UPPER = np.zeros(256, bool)
_UPPER[ord("A") : ord("Z") + 1] = True
_LETTER = _UPPER.copy()
_LETTER[ord("a") : ord("z") + 1] = True
_LETTER[128:] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0") : ord("9") + 1] = True
_PROSE_MARK = np.isin(np.arange(256), [*b".,;:'\"-()?"])
_SYMBOL = (np.arange(256) > 32) & ~_LETTER & ~_DIGIT & ~_PROSE_MARK


def text_features(text: bytes | None) -> list[float]:
    """Shares of capitals, digits, marks and symbols, word length, and how much the wording repeats."""
    counts = np.bincount(np.frombuffer(text or b"", np.uint8), minlength=256)
    size, letters = max(1, counts.sum()), max(1, counts[_LETTER].sum())
    words = (text or b"").split()
    n = max(1, len(words))
    pairs = set(zip(words, words[1:]))
    return [
        counts[_UPPER].sum() / letters,
        counts[_DIGIT].sum() / size,
        counts[_PROSE_MARK].sum() / size,
        min(0.2, counts[_SYMBOL].sum() / size),
        min(20.0, (size - n) / n) / 20,
        1 - len(pairs) / max(1, len(words) - 1) if len(words) > 1 else 0.0,
        sum(a == b for a, b in pairs) / max(1, len(pairs)),
        np.log1p(len(words)) / 10,
    ]


@dataclass(frozen=True)
class PreferenceModel:
    """Weights on standardised features and the strength at which documents pass."""

    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores in (0, 1); ``THRESHOLD`` exactly at the cut."""
        strength = (features - self.center) / self.spread @ self.weights
        logit = strength - self.cut + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_preferences(features: np.ndarray, labels: np.ndarray, pairs: int = 50_000, steps: int = 300) -> PreferenceModel:
    """Learn from up to ``pairs`` random (good, bad) pairs.

    With only one class there are no pairs: all weights are zero and every
    document gets the same score, a pass unless all labels are bad.
    """
    width = features.shape[1] if features.ndim == 2 else len(text_features(b""))
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(bad):
        return PreferenceModel(np.zeros(width), np.ones(width), np.zeros(width), 1.0 if len(bad) else -1.0)
    center, spread = features.mean(0), features.std(0) + 1e-6
    x = (features - center) / spread
    draw = np.random.default_rng(7)
    difference = x[draw.choice(good, pairs)] - x[draw.choice(bad, pairs)]
    weights = np.zeros(width)
    for _ in range(steps):
        lost = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        weights += 0.5 * (difference.T @ lost / pairs - 1e-3 * weights)
    strength = np.sort(x @ weights)
    cut = strength[len(bad) - 1 : len(bad) + 1].mean()
    return PreferenceModel(center, spread, weights, float(cut))


def train_quality(documents: DataFrame, labels: DataFrame, rows: int = 10_000, max_bytes: int = 50_000) -> PreferenceModel:
    """Fit on at most ``rows`` labelled documents of at most ``max_bytes`` each, never on held-out ones."""
    sample = training_sample(documents, labels, "quality", rows, max_bytes)
    features = np.array([text_features(t) for t in sample["text"]])
    return fit_preferences(features, sample["label"].to_numpy())


def quality_score(model: PreferenceModel) -> Callable[[Column], Column]:
    """A column function from text to its quality score."""

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([text_features(t) for t in text]).reshape(len(text), -1)))

    return lambda text: score(text.cast("binary"))


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and predicted (1 from ``THRESHOLD`` up)."""
    documents = read_table(spark, tables, "documents")
    model = train_quality(documents, read_table(spark, tables, "labels"))
    scored = documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model)(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
