"""A resolution-class model that knows the classes are ordered from fast to slow.

One weight vector scores how slow an issue is, and a threshold per class cuts
the scores: P(class <= k) = 1 / (1 + exp(w.x - t_k)). The fit minimises the mean
log loss plus |w|^2 / (2 C n).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame

from issuelens.constants import REG_C
from issuelens.model.classifier import FEATURES
from issuelens.model.descent import RARE, fit, weighted_squares

GRADIENT = 1e-8


def log_loss(weights: np.ndarray, thresholds: np.ndarray, place, size, position, value) -> tuple[float, np.ndarray]:
    """Summed log loss of rows and its gradient by weights, then thresholds; ``place`` counts classes from 0."""
    row = np.repeat(np.arange(len(size)), size)
    slow = np.bincount(row, value * weights[position], len(size))
    cuts = np.concatenate(([-np.inf], thresholds, [np.inf]))
    low, high = cuts[place] - slow, cuts[place + 1] - slow
    with np.errstate(over="ignore"):
        loss = np.logaddexp(0, -high) + np.logaddexp(0, low) - np.log(-np.expm1(low - high))
        between = 1 / np.expm1(high - low)
        by_high = -1 / (1 + np.exp(high)) - between
        by_low = 1 / (1 + np.exp(-low)) + between
    by_weight = np.bincount(position, value * -(by_high + by_low)[row], len(weights))
    by_cut = np.bincount(place + 1, by_high, len(cuts)) + np.bincount(place, by_low, len(cuts))
    return loss.sum(), np.concatenate((by_weight, by_cut[1:-1]))


def _steering(width: int, penalty: np.ndarray) -> Callable:
    """Steps by the curvature of the mean log loss around a point."""

    def steering(point: np.ndarray, place, size, position, value) -> Callable[[np.ndarray], np.ndarray]:
        row = np.repeat(np.arange(len(size)), size)
        slow = np.bincount(row, value * point[:width][position], len(size))
        cuts = np.concatenate(([-np.inf], point[width:], [np.inf]))
        low, high = cuts[place] - slow, cuts[place + 1] - slow
        by_low, by_high = (np.exp(-np.abs(c)) / (1 + np.exp(-np.abs(c))) ** 2 for c in (low, high))
        between = 1 / (4 * np.sinh(np.minimum(high - low, 700) / 2) ** 2)
        total = np.zeros((width + len(cuts),) * 2)
        total[:width, :width] = weighted_squares(by_low + by_high, width, size, position, value)
        for cut, by in ((place, by_low), (place + 1, by_high)):
            np.add.at(total, (position, width + cut[row]), -value * by[row])
            np.add.at(total, (width + cut, width + cut), by + between)
        np.add.at(total, (width + place, width + place + 1), -between)
        total[width:, :width] = total[:width, width:].T
        total[width:, width:] = np.triu(total[width:, width:]) + np.triu(total[width:, width:], 1).T
        known = np.r_[:width, width + 1 : len(total) - 1]
        inverse = np.linalg.inv(total[np.ix_(known, known)] / len(size) + np.diag(penalty + RARE / len(size)))
        return lambda slope: inverse @ slope

    return steering


def fit_ordinal(rows: DataFrame, c: float = REG_C) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Classes, thresholds and weights fitted to ``rows`` (features, duration_class)."""
    counts = sorted((r["duration_class"], r["count"]) for r in rows.groupBy("duration_class").count().collect())
    if len(counts) < 2:
        raise ValueError("training needs issues of two classes or more")
    classes, n = [k for k, _ in counts], sum(m for _, m in counts)
    width = rows.first()[FEATURES].size
    places = "CASE duration_class " + " ".join(f"WHEN {k} THEN {i}" for i, k in enumerate(classes)) + " END AS place"

    def loss(point: np.ndarray, *packed: np.ndarray) -> tuple[float, np.ndarray]:
        if (np.diff(point[width:]) <= 0).any():
            return np.inf, np.zeros(len(point))
        return log_loss(point[:width], point[width:], *packed)

    below = np.cumsum([m for _, m in counts])[:-1] / n
    start = np.concatenate((np.zeros(width), np.log(below / (1 - below))))
    penalty = np.concatenate((np.full(width, 1 / (c * n)), np.zeros(len(below))))
    found = fit(rows.selectExpr(FEATURES, places), n, loss, penalty, start, _steering(width, penalty), GRADIENT)
    return classes, found[width:], found[:width]


def ordinal_pipeline(features: list, classes: list[int], thresholds: np.ndarray, weights: np.ndarray) -> PipelineModel:
    """The feature stages, the score and the most probable class as one model that can be saved and loaded."""
    from pyspark.sql import SparkSession

    sc = SparkSession.active().sparkContext
    linear = sc._jvm.org.apache.spark.ml.regression.LinearRegressionModel("slowness", _py2java(sc, Vectors.dense(weights)), 0.0)
    score = LinearRegressionModel(linear).setFeaturesCol(FEATURES).setPredictionCol("slowness")
    upto = ["0D", *[f"1 / (1 + exp(slowness - {float(t)!r}D))" for t in thresholds], "1D"]
    shares = "array(" + ", ".join(f"{b} - {a}" for a, b in zip(upto, upto[1:])) + ")"
    named = f"array({', '.join(map(str, classes))})"
    chosen = f"element_at({named}, cast(array_position({shares}, array_max({shares})) as int)) AS predicted_class"
    return PipelineModel(stages=[*features, score, SQLTransformer(statement=f"SELECT *, {chosen} FROM __THIS__")])
