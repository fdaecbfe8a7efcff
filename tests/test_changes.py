"""Profiles kept current from merges, and the stream of current issues: SQL, worked examples and laws."""

from __future__ import annotations

from datetime import datetime

import pytest

from issuelens.plans import changes
from issuelens.schemas import ISSUE_COLUMNS, STORE_BATCHES
from issuelens.streaming import versions
from issuelens.workspace import new_workspace
from tests.helpers import assert_same, duck


@pytest.mark.parametrize(
    "job, sql",
    [
        (changes.incremental_issue_profile, changes.INCREMENTAL_ISSUE_PROFILE_SQL),
        (changes.incremental_language_counts, changes.INCREMENTAL_LANGUAGE_COUNTS_SQL),
    ],
)
def test_job_matches_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), duck(tables, sql))


def version(batch: int, row: int, day: int, issue: int, duration: int | None, title: str = "t"):
    """A made-up version of an issue that landed on a day of January."""
    kind = None if duration is None else 1 if duration == 0 else 5
    landed = datetime(2025, 1, day)
    return (batch, row, f"f{batch}", landed, issue, title, "b", "closed", None, None, "Go", 3, duration, kind)


def test_a_profile_forgets_replaced_versions(spark):
    merged = [
        version(1, 1, 1, 10, 90), version(1, 2, 1, 11, None),
        version(2, 1, 3, 10, 0),  # the longest duration goes
        version(3, 1, 2, 10, 70),  # late: changes nothing
        version(4, 1, 4, 10, None), version(4, 2, 4, 10, None),
    ]
    rows = spark.createDataFrame(merged, STORE_BATCHES)
    counts = changes.signed_counts(changes.merge_changes(rows))
    expected = [
        (1, 2, 1, 0, 0, 0, 0, 1, 90, 90), (2, 2, 1, 1, 0, 0, 0, 0, 0, 0),
        (3, 2, 1, 1, 0, 0, 0, 0, 0, 0), (4, 2, 2, 0, 0, 0, 0, 0, None, None),
    ]
    assert_same(changes.profile_after_merges(counts, rows.select("batch_id")), expected)
    assert changes.profile_after_merges(counts.limit(0), rows.select("batch_id").limit(0)).count() == 0


def test_the_stream_of_current_issues_survives_late_and_repeated_batches(spark):
    folder = new_workspace(spark, "versions-test")
    large = 2**60 + 1
    waves = [
        [version(1, 1, 5, 10, 1, "first"), version(1, 2, 5, large, None, 'quo"te\n\\ é')],
        [version(2, 1, 2, 10, 2, "late"), version(1, 1, 5, 10, 1, "first")],  # older, and sent twice
        [version(3, 1, 5, 10, 3, "same moment"), version(3, 2, 5, 10, None, "last row")],
    ]
    passed = []
    for wave in waves:  # each starts the query again from its checkpoint
        spark.createDataFrame(wave, STORE_BATCHES).write.mode("append").parquet(f"{folder}/batches")
        stream = spark.readStream.schema(STORE_BATCHES).parquet(f"{folder}/batches")
        versions.start_current_issues(stream, f"{folder}/feed", f"{folder}/state", available_now=True).awaitTermination()
        passed.append(spark.read.parquet(f"{folder}/feed").count())
    assert passed == [2, 2, 3]
    got = versions.read_current_issues(spark, f"{folder}/feed")
    assert got.columns == ["landed_at", *ISSUE_COLUMNS]
    assert_same(got, [(v[3], *v[4:]) for v in (waves[0][1], waves[2][1])])
