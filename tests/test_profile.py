"""Profiling reports against the same reports written in SQL and run on DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from issuelens.plans import profile as plans
from issuelens.operators import profile as P
from tests.helpers import assert_same, duck

CASES = [
    (plans.issue_count, plans.ISSUE_COUNT_SQL),
    (plans.count_by_language, plans.COUNT_BY_LANGUAGE_SQL),
    (plans.count_by_class, plans.COUNT_BY_CLASS_SQL),
    (plans.duration_frequency, plans.DURATION_FREQUENCY_SQL),
    (plans.duration_range, plans.DURATION_RANGE_SQL),
    (plans.missing_label_count, plans.MISSING_LABEL_COUNT_SQL),
    (plans.profile_issue_table, plans.PROFILE_ISSUE_TABLE_SQL),
    (plans.class_share, plans.CLASS_SHARE_SQL),
    (plans.format_share, plans.FORMAT_SHARE_SQL),
    (plans.class_share_by_language, plans.CLASS_SHARE_BY_LANGUAGE_SQL),
    (plans.ordered_counts, plans.ORDERED_COUNTS_SQL),
    (plans.preview, plans.PREVIEW_SQL),
    (plans.duration_histogram, plans.DURATION_HISTOGRAM_SQL),
    (plans.stars_vs_duration, plans.STARS_VS_DURATION_SQL),
    (plans.stars_duration_correlation, plans.STARS_DURATION_CORRELATION_SQL),
    (plans.box_stars_by_language, plans.BOX_STARS_BY_LANGUAGE_SQL),
    (plans.box_duration_by_class, plans.BOX_DURATION_BY_CLASS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), duck(tables, sql))


def _issues(spark, durations=None, stars=None, classes=None):
    n = max(len(x) for x in (durations or [], stars or [], classes or []))
    rows = []
    for i in range(n):
        rows.append(
            (
                i,
                (durations or [None] * n)[i],
                (stars or [None] * n)[i],
                (classes or [None] * n)[i],
            )
        )
    return spark.createDataFrame(rows, "issue_id long, duration int, stars long, duration_class int").withColumn(
        "language", F.lit("Go")
    )


def test_histogram_edges(spark):
    df = _issues(spark, durations=[0, 1, 10, 20])
    got = {r["bin"]: r["n"] for r in P.duration_histogram(df).collect()}
    assert len(got) == 20
    assert {b for b, n in got.items() if n} == {1, 2, 11, 20}


def test_histogram_constant_and_empty(spark):
    df = _issues(spark, durations=[4, 4, 4])
    got = {r["bin"]: (r["bin_lo"], r["n"]) for r in P.duration_histogram(df).collect()}
    assert got[11][1] == 3 and sum(v[1] for v in got.values()) == 3
    assert got[1][0] == pytest.approx(3.5)
    assert P.duration_histogram(_issues(spark, durations=[None, None])).count() == 0


def test_box_example(spark):
    df = _issues(spark, stars=[1, 2, 3, 4, 7, 100])
    r = P.box_stars_by_language(df).collect()[0]
    assert (r.q1, r.median, r.q3) == (2.25, 3.5, 6.25)
    assert (r.whisker_lo, r.whisker_hi, r.n_outliers) == (1, 7, 1)


def test_shares_with_null_class(spark):
    df = _issues(spark, classes=[1, 1, 2, None])
    got = {r.duration_class: r.pct for r in P.class_share(df).collect()}
    assert got == {1: 50.0, 2: 25.0, None: 25.0}
    txt = {r.duration_class: r.pct_text for r in P.format_share(df).collect()}
    assert txt == {1: "50.00%", 2: "25.00%", None: "25.00%"}


def test_format_share_rounds_half_up(spark):
    # 1 of 8 rows is 12.5% -> '12.50%'; 1 of 1600 rows is 0.0625% -> '0.06%'; 1 of 800 is 0.125% -> '0.13%'.
    df = _issues(spark, classes=[1] + [2] * 799)
    txt = {r.duration_class: r.pct_text for r in P.format_share(df).collect()}
    assert txt[1] == "0.13%" and txt[2] == "99.88%"


def test_correlation_constant_is_null(spark):
    df = _issues(spark, durations=[1, 2, 3], stars=[5, 5, 5])
    r = P.stars_duration_correlation(df).collect()[0]
    assert r.n == 3 and r.r is None


def test_approx_quantiles_rank_error(spark, tables):
    from issuelens.sources.tables import read_table

    issues = read_table(spark, tables, "issue_store")
    got = P.approx_duration_quantiles(issues).collect()
    vals = {}
    for r in issues.where("duration_class is not null and duration is not null").select(
        "duration_class", "duration"
    ).collect():
        vals.setdefault(r[0], []).append(r[1])
    import math

    for r in got:
        xs = sorted(vals[r.duration_class])
        assert r.n == len(xs) and r.value in xs
        below = sum(1 for x in xs if x < r.value)
        tol = math.ceil(0.01 * len(xs))
        at_or_below = sum(1 for x in xs if x <= r.value)
        assert below - tol <= r.p * len(xs) <= at_or_below + tol
