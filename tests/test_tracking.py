"""Crawl plans, issue histories, survival and similar issues: SQL, worked examples and laws."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from issuelens.plans import crawl, history
from issuelens.schemas import PAGE_LOG, STORE_BATCHES
from issuelens.sources.tables import read_table
from tests.helpers import assert_same, duck, rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (crawl.crawl_plan, crawl.CRAWL_PLAN_SQL),
        (history.issue_history, history.ISSUE_HISTORY_SQL),
        (history.resolution_survival, history.RESOLUTION_SURVIVAL_SQL),
    ],
)
def test_job_matches_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), duck(tables, sql))


def test_a_crawl_plan_asks_for_gaps_ends_and_narrower_searches(spark):
    """Made-up page logs: (crawl, kind, target, page, status, entries), fetched in this order."""
    cut = "language:go created:2024-01-01..2024-01-04"
    pages = [
        (1, "issues", "a/held", 1, 200, 100), (1, "issues", "a/held", 2, 200, 0),
        (2, "issues", "a/gaps", 1, 500, None), (2, "issues", "a/gaps", 2, 200, 100), (2, "issues", "a/gaps", 5, 200, 7),
        (3, "issues", "a/gaps", 0, 200, 1),  # no page of a listing
        (4, "issues", "a/failed", 1, 502, None),
        (5, "issues", "a/again", 1, 200, 0), (6, "issues", "a/again", 1, 429, None), (6, "issues", "a/again", 1, 200, 3),
        *((7, "search", cut, page, 200, 100) for page in range(1, 11)),
        (8, "search", "language:go created:2024-01-01..2024-01-02", 1, 200, 0),
    ]
    log = [(i, crawl_id, *page, datetime(2025, 1, 1, 0, i)) for i, (crawl_id, *page) in enumerate(pages)]
    repositories = spark.createDataFrame([("a/held",), ("b/new",), ("b/new",)], "full_name string")
    plan = crawl.plan_crawl(spark.createDataFrame(log, PAGE_LOG), repositories)
    assert sorted(map(tuple, plan.collect())) == [
        ("issues", "a/again", 2, 2),
        ("issues", "a/failed", 1, 1),
        ("issues", "a/gaps", 1, 1),
        ("issues", "a/gaps", 3, 4),
        ("issues", "a/gaps", 6, 6),
        ("issues", "b/new", 1, 1),
        ("search", "language:go created:2024-01-03..2024-01-04", 1, 1),
    ]


def test_survival_of_a_worked_example(spark):
    """Closed after 1, 1 and 3 days, one open for 2; a second group that never closes."""
    durations = spark.createDataFrame([("a", 1, True), ("a", 1, True), ("a", 3, True), ("a", 2, False), ("b", 9, False)], "g string, days int, ended boolean")
    assert sorted(map(tuple, history.survival(durations, "g").collect())) == [("a", 1, 4, 2, 0.5), ("a", 3, 1, 1, 0.0)]


def test_histories_hold_every_issue_once_at_any_time(spark, tables):
    versions = read_table(spark, tables, "store_batches").cache()
    kept = history.version_history(versions).cache()
    times = sorted(r[0] for r in versions.select("landed_at").distinct().collect())
    for moment in (times[0], times[len(times) // 2], times[-1]):
        stood = history.issues_as_of(kept, moment)
        latest = F.max_by(F.struct(*stood.columns), F.struct("landed_at", "batch_id", "row_no")).alias("r")
        assert rows(stood) == rows(versions.where(F.col("landed_at") <= moment).groupBy("issue_id").agg(latest).select("r.*"))


def test_an_issue_that_returns_to_a_state_gets_a_further_row(spark):
    def version(batch: int, row: int, hour: int, title: str | None) -> tuple:
        return (batch, row, "p", datetime(2025, 1, 1, hour), 1, title, "", "closed", date(2025, 1, 1), None, "Go", 1, None, None)

    made_up = [version(3, 1, 1, "a"), version(1, 1, 2, "b"), version(1, 2, 2, None), version(2, 1, 3, None), version(4, 1, 4, "a")]
    kept = history.version_history(spark.createDataFrame(made_up, STORE_BATCHES)).orderBy("valid_from").collect()
    assert [(r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour, r["title"]) for r in kept] == [(1, 2, "a"), (2, 4, None), (4, None, "a")]
