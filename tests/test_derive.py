"""Per-entry derivations and simple model inputs against SQL on DuckDB, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from issuelens.functions.dates import duration_class, parse_iso_date
from issuelens.functions.labels import class_label
from issuelens.plans import derive, model
from tests.helpers import assert_same, duck

CASES = [
    (derive.parse_dates, derive.PARSE_DATES_SQL),
    (derive.resolution_days_job, derive.RESOLUTION_DAYS_SQL),
    (derive.duration_class_job, derive.DURATION_CLASS_SQL),
    (derive.issue_text_job, derive.ISSUE_TEXT_SQL),
    (model.labelled_only, model.LABELLED_ONLY_SQL),
    (model.training_frame, model.TRAINING_FRAME_SQL),
    (model.valid_requests, model.VALID_REQUESTS_SQL),
    (model.language_one_hot, model.LANGUAGE_ONE_HOT_SQL),
    (model.class_labels, model.CLASS_LABELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), duck(tables, sql))


def test_class_examples(spark):
    vals = [-1, 0, 1, 2, 3, 5, 6, 8, 9, None]
    df = spark.createDataFrame([(v,) for v in vals], "d int")
    got = [r.c for r in df.select(duration_class(F.col("d")).alias("c")).collect()]
    assert got == [5, 1, 2, 2, 3, 3, 4, 4, 5, None]


def test_date_edges_in_another_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        vals = ["2024-01-01T23:30:00Z", "", "x", None, "2024-02-30", "2024/03/05 10:00", "2024-03-05 10:00", " 2024-01-01"]
        df = spark.createDataFrame([(v,) for v in vals], "s string")
        got = [r.d for r in df.select(parse_iso_date("s").alias("d")).collect()]
        assert got == [dt.date(2024, 1, 1), None, None, None, None, None, dt.date(2024, 3, 5), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_labels(spark):
    df = spark.createDataFrame([(9,), (None,), (2,)], "c int")
    got = [r.l for r in df.select(class_label("c").alias("l")).collect()]
    assert got == ["Inconnu", "Inconnu", "1-2 jours (Rapide)"]


def test_valid_request_edges(spark):
    # Made-up requests for the test.
    df = spark.createDataFrame(
        [(1, "", "b", "Go"), (2, " ", "b", "Go"), (3, None, "b", "Go"), (4, "t", " ", None)],
        "request_id long, title string, body string, language string",
    )
    from issuelens.plans.model import is_valid

    got = {r.request_id: r.v for r in df.select("request_id", is_valid().alias("v")).collect()}
    assert got == {1: False, 2: True, 3: False, 4: True}
