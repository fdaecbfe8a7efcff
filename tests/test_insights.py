"""Further profiles against SQL on DuckDB and a brute-force mix."""

from __future__ import annotations

import pytest

from issuelens.plans import insights


def test_prediction_mix(spark):
    import datetime as dt

    rows = [(1, True, 2), (2, True, 2), (3, True, 5), (4, False, None), (5, True, 1)]
    scored = spark.createDataFrame(
        [(dt.datetime(2025, 7, 1 + (i > 3), 12), valid, c) for i, valid, c in rows],
        "submitted_at timestamp, valid boolean, predicted_class int",
    )
    got = {(r.day.day, r.predicted_class): (r.n, round(r.pct, 6)) for r in insights.prediction_mix(scored).collect()}
    assert got == {(1, 2): (2, 66.666667), (1, 5): (1, 33.333333), (2, 1): (1, 100.0)}
