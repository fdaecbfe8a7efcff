"""Profiling jobs over the stored issue table (one function per report).

Each job takes the session and the folder holding the stored tables, reads
``issue_store`` with its declared schema (only the columns a report needs
reach the scan, thanks to column pruning) and returns the report DataFrame.
The ``*_SQL`` constants state the same reports in plain SQL over a view named
``issue_store``; tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issuelens.operators import profile as P
from issuelens.sources.tables import read_table


def _issues(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "issue_store")


def issue_count(spark: SparkSession, root: str) -> DataFrame:
    return P.issue_count(_issues(spark, root))


def count_by_language(spark: SparkSession, root: str) -> DataFrame:
    return P.count_by_language(_issues(spark, root))


def count_by_class(spark: SparkSession, root: str) -> DataFrame:
    return P.count_by_class(_issues(spark, root))


def duration_frequency(spark: SparkSession, root: str) -> DataFrame:
    return P.duration_frequency(_issues(spark, root))


def duration_range(spark: SparkSession, root: str) -> DataFrame:
    return P.duration_range(_issues(spark, root))


def missing_label_count(spark: SparkSession, root: str) -> DataFrame:
    return P.missing_label_count(_issues(spark, root))


def profile_issue_table(spark: SparkSession, root: str) -> DataFrame:
    return P.profile_issue_table(_issues(spark, root))


def class_share(spark: SparkSession, root: str) -> DataFrame:
    return P.class_share(_issues(spark, root))


def format_share(spark: SparkSession, root: str) -> DataFrame:
    return P.format_share(_issues(spark, root))


def class_share_by_language(spark: SparkSession, root: str) -> DataFrame:
    return P.class_share_by_language(_issues(spark, root))


def ordered_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.ordered_counts(_issues(spark, root))


def preview(spark: SparkSession, root: str) -> DataFrame:
    return P.preview(_issues(spark, root))


def duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    return P.duration_histogram(_issues(spark, root))


def stars_vs_duration(spark: SparkSession, root: str) -> DataFrame:
    return P.stars_vs_duration(_issues(spark, root))


def stars_duration_correlation(spark: SparkSession, root: str) -> DataFrame:
    return P.stars_duration_correlation(_issues(spark, root))


def box_stars_by_language(spark: SparkSession, root: str) -> DataFrame:
    return P.box_stars_by_language(_issues(spark, root))


def box_duration_by_class(spark: SparkSession, root: str) -> DataFrame:
    return P.box_duration_by_class(_issues(spark, root))


def approx_box_stars_by_language(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_box_stars_by_language(_issues(spark, root))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_duration_quantiles(_issues(spark, root))


ISSUE_COUNT_SQL = "SELECT count(*) AS n FROM issue_store"

COUNT_BY_LANGUAGE_SQL = """
SELECT language, count(*) AS n FROM issue_store WHERE language IS NOT NULL GROUP BY language
"""

COUNT_BY_CLASS_SQL = """
SELECT duration_class, count(*) AS n FROM issue_store
WHERE duration_class IS NOT NULL GROUP BY duration_class
"""

DURATION_FREQUENCY_SQL = "SELECT duration, count(*) AS n FROM issue_store GROUP BY duration"

DURATION_RANGE_SQL = "SELECT min(duration) AS min_duration, max(duration) AS max_duration FROM issue_store"

MISSING_LABEL_COUNT_SQL = "SELECT count(*) FILTER (WHERE duration_class IS NULL) AS n FROM issue_store"

PROFILE_ISSUE_TABLE_SQL = """
SELECT count(*) AS issue_count, min(duration) AS min_duration, max(duration) AS max_duration,
       count(*) FILTER (WHERE duration_class IS NULL) AS missing_label_count,
       count(*) FILTER (WHERE duration_class IS NOT NULL) AS labelled_count
FROM issue_store
"""

CLASS_SHARE_SQL = """
SELECT duration_class, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM issue_store GROUP BY duration_class
"""

FORMAT_SHARE_SQL = """
WITH g AS (SELECT duration_class, count(*) AS n, sum(count(*)) OVER () AS total
           FROM issue_store GROUP BY duration_class),
q AS (SELECT duration_class, (20000 * n + total) // (2 * total) AS q FROM g)
SELECT duration_class, CAST(q // 100 AS VARCHAR) || '.' || lpad(CAST(q % 100 AS VARCHAR), 2, '0') || '%' AS pct_text
FROM q
"""

CLASS_SHARE_BY_LANGUAGE_SQL = """
SELECT language, duration_class, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY language) AS pct
FROM issue_store WHERE language IS NOT NULL GROUP BY language, duration_class
"""

ORDERED_COUNTS_SQL = """
WITH l AS (SELECT language AS k, count(*) AS n FROM issue_store WHERE language IS NOT NULL GROUP BY language),
d AS (SELECT duration AS k, count(*) AS n FROM issue_store GROUP BY duration),
c AS (SELECT duration_class AS k, count(*) AS n FROM issue_store WHERE duration_class IS NOT NULL GROUP BY duration_class)
SELECT 'language' AS measure, k AS key, n,
       CAST(row_number() OVER (ORDER BY n DESC, k COLLATE "C" ASC) AS INTEGER) AS position FROM l
UNION ALL
SELECT 'duration', CAST(k AS VARCHAR), n, CAST(row_number() OVER (ORDER BY k ASC NULLS FIRST) AS INTEGER) FROM d
UNION ALL
SELECT 'class', CAST(k AS VARCHAR), n, CAST(row_number() OVER (ORDER BY n DESC, k ASC) AS INTEGER) FROM c
"""

PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY issue_id NULLS FIRST, title COLLATE "C" NULLS FIRST,
         body COLLATE "C" NULLS FIRST, state COLLATE "C" NULLS FIRST, created_at NULLS FIRST,
         closed_at NULLS FIRST, language COLLATE "C" NULLS FIRST, stars NULLS FIRST,
         duration NULLS FIRST, duration_class NULLS FIRST) AS INTEGER) AS position, *
FROM issue_store
QUALIFY position <= 20
"""

DURATION_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(duration AS BIGINT) AS x FROM issue_store WHERE duration IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v HAVING count(*) > 0),
b AS (SELECT CASE WHEN r.hi > r.lo THEN least(20, (20 * (v.x - r.lo)) // (r.hi - r.lo) + 1) ELSE 11 END AS bin
      FROM v, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
g AS (SELECT CAST(s.bin AS INTEGER) AS bin, r.lo, r.hi FROM r, (SELECT range AS bin FROM range(1, 21)) s)
SELECT g.bin,
       CASE WHEN hi > lo THEN lo + (g.bin - 1) * (hi - lo) / 20.0 ELSE lo - 0.5 + (g.bin - 1) / 20.0 END AS bin_lo,
       CASE WHEN hi > lo THEN lo + g.bin * (hi - lo) / 20.0 ELSE lo - 0.5 + g.bin / 20.0 END AS bin_hi,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON g.bin = c.bin
"""

STARS_VS_DURATION_SQL = """
SELECT stars, duration, count(*) AS n FROM issue_store
WHERE stars IS NOT NULL AND duration IS NOT NULL GROUP BY stars, duration
"""

STARS_DURATION_CORRELATION_SQL = """
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(stars) > 0 AND stddev_samp(duration) > 0
            THEN covar_samp(stars, duration) / (stddev_samp(stars) * stddev_samp(duration)) END AS r
FROM issue_store WHERE stars IS NOT NULL AND duration IS NOT NULL
"""


def _box_sql(group: str, value: str, value_type: str) -> str:
    return f"""
WITH v AS (SELECT {group} AS g, {value} AS x FROM issue_store WHERE {group} IS NOT NULL AND {value} IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY g),
f AS (SELECT g, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT q.g AS {group}, q.n, q.q1, q.median, q.q3,
       CAST(min(x) FILTER (WHERE x >= f.lo AND x <= f.hi) AS {value_type}) AS whisker_lo,
       CAST(max(x) FILTER (WHERE x >= f.lo AND x <= f.hi) AS {value_type}) AS whisker_hi,
       count(*) FILTER (WHERE x < f.lo OR x > f.hi) AS n_outliers
FROM q JOIN f USING (g) JOIN v USING (g)
GROUP BY q.g, q.n, q.q1, q.median, q.q3
"""


BOX_STARS_BY_LANGUAGE_SQL = _box_sql("language", "stars", "BIGINT")
BOX_DURATION_BY_CLASS_SQL = _box_sql("duration_class", "duration", "INTEGER")
