"""The model of ordered classes: its gradient, its optimum, and its saved form."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors

from issuelens.model import classifier as CL
from issuelens.model import descent
from issuelens.model.ordinal import fit_ordinal, log_loss
from issuelens.plans import model as plans
from issuelens.plans import selection
from issuelens.workspace import new_workspace


def plain_loss(weights, thresholds, x, place) -> float:
    """The mean log loss as the model states it."""
    upto = np.column_stack([np.zeros(len(x)), 1 / (1 + np.exp((x @ weights)[:, None] - thresholds)), np.ones(len(x))])
    rows = np.arange(len(x))
    return -np.log(upto[rows, place + 1] - upto[rows, place]).mean()


def test_the_gradient_is_that_of_the_stated_loss():
    rng = np.random.default_rng(5)
    x, place = rng.normal(size=(40, 3)), rng.integers(0, 4, 40)
    point = np.array([0.3, -1.0, 0.2, -1.0, 0.1, 2.0])
    packed = (place, np.full(40, 3), np.tile(np.arange(3), 40), x.ravel())
    loss, slope = log_loss(point[:3], point[3:], *packed)
    assert loss / 40 == pytest.approx(plain_loss(point[:3], point[3:], x, place))
    for i, step in enumerate(np.eye(6) * 1e-6):
        up, down = (plain_loss(p[:3], p[3:], x, place) for p in (point + step, point - step))
        assert slope[i] / 40 == pytest.approx((up - down) / 2e-6, abs=1e-6)


def test_the_fit_is_optimal_and_scores_after_loading(spark, small):
    location = new_workspace(spark, "ordinal-test")
    found = selection.train_ordinal_classifier(spark, small, location).toPandas()
    thresholds = found[found["kind"] == "threshold"]["value"].to_numpy()
    weights = found[found["kind"] == "weight"].sort_values("number")["value"].to_numpy()
    assert (np.diff(thresholds) > 0).all()

    present = CL.load(plans.trained_model(spark, small))
    features = PipelineModel(stages=present.stages[:-2])
    rows = features.transform(plans.split_frame(spark, small).where("split = 'train'")).select("features", "duration_class").collect()
    x, place = np.array([r.features.toArray() for r in rows]), np.array([r.duration_class for r in rows])
    place = np.unique(place, return_inverse=True)[1]
    width = x.shape[1]
    _, slope = log_loss(weights, thresholds, place, np.full(len(x), width), np.tile(np.arange(width), len(x)), x.ravel())
    slope[:width] += weights
    assert np.abs(slope / len(x)).max() <= 1e-4

    scored = plans.score_issues(spark, small, f"{location}/model")
    assert scored.where("valid and predicted_class not between 1 and 5").count() == 0
    assert scored.where("valid and predicted_class is null").count() == 0
    compared = [json.loads(r.value) for r in spark.read.text(f"{location}/comparison").collect()]
    assert {r["model"] for r in compared} == {"present", "ordinal"}
    assert all(0 <= r["accuracy"] <= 1 and 0 <= r["distance"] <= 4 for r in compared)


def test_few_passes_over_all_rows_reach_their_optimum(spark, monkeypatch):
    monkeypatch.setattr(descent, "FIRST_ROWS", 600, raising=False)
    rng = np.random.default_rng(3)
    x = rng.random((3000, 12)) * np.logspace(0, -2, 12)  # entries of very different size
    slow = x @ (3 / np.logspace(0, -2, 12) * rng.choice([-1, 1], 12)) + rng.logistic(size=3000)
    place = np.digitize(slow, np.quantile(slow, [0.2, 0.6, 0.9]))
    rows = spark.createDataFrame([(Vectors.dense(v), int(k)) for v, k in zip(x, place)], ["features", "duration_class"])
    spark.sparkContext.setJobGroup("ordinal-fit", "fit")
    _, thresholds, weights = fit_ordinal(rows)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("ordinal-fit"))
    spark.sparkContext.setJobGroup("other", "other")
    _, slope = log_loss(weights, thresholds, place, np.full(3000, 12), np.tile(np.arange(12), 3000), x.ravel())
    slope[:12] += weights
    assert np.abs(slope / 3000).max() <= 1e-7
    assert jobs <= 25


def test_one_class_cannot_be_ordered(spark):
    with pytest.raises(ValueError, match="two classes"):
        fit_ordinal(spark.createDataFrame([], "features array<double>, duration_class int"))
