"""Further profiles: per-repository resolution times, per-language durations, prediction mix.

- ``repository_resolution_profile``: from the recorded issue listing, each
  repository's closed issues (pull requests left out, each issue id once, its
  latest fetch kept), how many have a resolution time, their median and 90th
  percentile days, and the share taking 9 days or more (class 5).
- ``language_duration_quartiles``: box statistics of resolution days per
  language of the issue table.
- ``daily_prediction_mix``: per submission day, the share of valid scoring
  requests predicted in each class, to watch the deployed model's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuelens.functions.dates import duration_class, parse_iso_date, resolution_days
from issuelens.model import classifier as CL
from issuelens.operators.collect import closed_issue_entries
from issuelens.operators.profile import box_stats
from issuelens.plans.model import score_requests, trained_model
from issuelens.sources.tables import read_table


def latest_entries(issue_items: DataFrame) -> DataFrame:
    """Closed, non-pull-request entries, one per (repository, issue id): the latest fetch.

    ``max_by`` over the fetch id is a partial aggregate, so a repository with
    most of the entries is reduced map-side before the shuffle.
    """
    entries = closed_issue_entries(issue_items)
    value = F.struct("created_at", "closed_at")
    return entries.groupBy("repo_full_name", "issue_id").agg(F.max_by(value, F.col("fetch_id")).alias("e")).select(
        "repo_full_name", "issue_id", "e.created_at", "e.closed_at"
    )


def resolution_profile(issue_items: DataFrame) -> DataFrame:
    days = resolution_days(parse_iso_date("created_at"), parse_iso_date("closed_at"))
    d = latest_entries(issue_items).withColumn("days", days)
    return d.groupBy("repo_full_name").agg(
        F.count(F.lit(1)).alias("n_issues"),
        F.count("days").alias("n_resolved"),
        F.percentile(F.col("days"), F.lit(0.5)).alias("median_days"),
        F.percentile(F.col("days"), F.lit(0.9)).alias("p90_days"),
        F.try_divide(F.count_if(duration_class(F.col("days")) == 5), F.count("days")).alias("slow_share"),
    )


def repository_resolution_profile(spark: SparkSession, root: str) -> DataFrame:
    return resolution_profile(read_table(spark, root, "issue_items"))


def language_duration_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return box_stats(read_table(spark, root, "issue_store"), "language", "duration")


def prediction_mix(scored: DataFrame) -> DataFrame:
    """(day, predicted_class, n, pct) over valid scored requests, pct within each day of ``submitted_at``."""
    day = F.to_date("submitted_at").alias("day")
    counts = scored.where("valid").groupBy(day, "predicted_class").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("pct", F.col("n") * 100.0 / F.sum("n").over(Window.partitionBy("day")))


def daily_prediction_mix(spark: SparkSession, root: str) -> DataFrame:
    model = CL.load(trained_model(spark, root))
    return prediction_mix(score_requests(model, read_table(spark, root, "score_requests"), ("submitted_at",)))


_DATE = r"try_strptime(regexp_extract({c}, '^(\d{{4}}-\d{{2}}-\d{{2}})(?:$|[T ])', 1), '%Y-%m-%d')::DATE"

REPOSITORY_RESOLUTION_PROFILE_SQL = f"""
WITH e AS (
  SELECT repo_full_name, issue_id, arg_max(created_at, fetch_id) AS created_at, arg_max(closed_at, fetch_id) AS closed_at
  FROM issue_items WHERE state = 'closed' AND pull_request IS NULL GROUP BY repo_full_name, issue_id),
d AS (SELECT repo_full_name, date_diff('day', {_DATE.format(c='created_at')}, {_DATE.format(c='closed_at')}) AS days FROM e)
SELECT repo_full_name, count(*) AS n_issues, count(days) AS n_resolved,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days,
       CASE WHEN count(days) > 0 THEN (count(*) FILTER (WHERE days < 0 OR days >= 9)) / count(days) END AS slow_share
FROM d GROUP BY repo_full_name
"""

LANGUAGE_DURATION_QUARTILES_SQL = """
WITH v AS (SELECT language AS g, duration AS x FROM issue_store WHERE language IS NOT NULL AND duration IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY g),
f AS (SELECT g, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT q.g AS language, q.n, q.q1, q.median, q.q3,
       CAST(min(x) FILTER (WHERE x >= f.lo AND x <= f.hi) AS INTEGER) AS whisker_lo,
       CAST(max(x) FILTER (WHERE x >= f.lo AND x <= f.hi) AS INTEGER) AS whisker_hi,
       count(*) FILTER (WHERE x < f.lo OR x > f.hi) AS n_outliers
FROM q JOIN f USING (g) JOIN v USING (g)
GROUP BY q.g, q.n, q.q1, q.median, q.q3
"""
