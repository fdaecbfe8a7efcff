"""Calibrated probabilities: laws of the reliability table, and the fit against its definition."""

from __future__ import annotations

import json

import numpy as np
import pytest

from issuelens.model import calibration as CB
from issuelens.model import classifier as CL
from issuelens.model.split import stratified_split
from issuelens.plans import selection
from issuelens.workspace import new_workspace


def best_non_decreasing(scores: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Least squares by definition: the greatest over all starts of the least mean over all ends."""
    points, place, n = np.unique(scores, return_inverse=True, return_counts=True)
    sums, counts = (np.concatenate(([0], np.cumsum(v))) for v in (np.bincount(place, hits), n))
    with np.errstate(invalid="ignore", divide="ignore"):
        means = (sums[None, 1:] - sums[:-1, None]) / (counts[None, 1:] - counts[:-1, None])
    return np.array([means[: i + 1, i:].min(axis=1).max() for i in range(len(points))])[place]


def test_calibration_matches_its_definition_and_later_issues(spark, tables):
    location = new_workspace(spark, "calibration-test")
    table = selection.calibrate_classifier(spark, tables, location=location).collect()
    earlier, later = selection.rows_around(spark, tables, selection.CUT_OFF)
    kept_out = stratified_split(earlier).where("split = 'test'").drop("split")
    sizes = {"calibration": kept_out.count(), "test": later.count()}
    for row_set, size in sizes.items():
        for k in CB.CLASSES:
            assert sum(r.n for r in table if r.row_set == row_set and r.duration_class == k) == size
    for r in table:
        assert r.bin == min(int(r.mean_probability * 10 + 1e-9), 9)
        if r.row_set == "calibration":
            assert r.mean_probability == pytest.approx(r.observed_share, abs=1e-6)

    scored = CB.probabilities(CL.load(f"{location}/model"), kept_out).toPandas()
    for _, rows in scored.groupby("duration_class"):
        expected = best_non_decreasing(rows["raw"].to_numpy(), rows["is_class"].to_numpy())
        assert np.allclose(rows["calibrated"], expected, atol=1e-9)
    errors = {r["of"]: r["error"] for r in map(json.loads, (t.value for t in spark.read.text(f"{location}/errors").collect()))}
    assert set(errors) == {"raw", "calibrated"} and all(0 <= e <= 1 for e in errors.values())


def test_training_without_labels_is_refused(spark):
    rows = spark.createDataFrame([], "issue_id long, text string, language string, duration_class int")
    with pytest.raises(ValueError, match="no labelled issues"):
        CL.fit_classifier(rows)
