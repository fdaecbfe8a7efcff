"""Issues over time: the history of their stored states, and how long they stay open."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuelens.functions.dates import parse_iso_date
from issuelens.plans.tracking import CURRENT_SQL, current_issues, current_repositories, is_closed
from issuelens.schemas import ISSUE_COLUMNS
from issuelens.sources.tables import read_table


def version_history(versions: DataFrame) -> DataFrame:
    """When each issue held which state: issue_id, valid_from, valid_to, and the issue table's other columns.

    ``versions`` are rows of the issue table with the time they landed and their
    place (landed_at, batch_id, row_no). Of an issue's versions from one moment
    the last counts. A version that changes nothing gives no row.
    """
    columns = [c for c in ISSUE_COLUMNS if c != "issue_id"]
    last = F.max_by(F.struct(*columns), F.struct("batch_id", "row_no")).alias("version")
    counted = versions.groupBy("issue_id", "landed_at").agg(last)
    in_time = Window.partitionBy("issue_id").orderBy("landed_at")
    new = F.row_number().over(in_time) == 1
    changed = counted.withColumn("changed", new | ~F.col("version").eqNullSafe(F.lag("version").over(in_time))).where("changed")
    until = F.lead("landed_at").over(in_time).alias("valid_to")
    return changed.select("issue_id", F.col("landed_at").alias("valid_from"), until, "version.*")


def issues_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The issue table as it stood at ``moment``, one row per issue."""
    held = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return history.where(held).select(*ISSUE_COLUMNS)


def issue_history(spark: SparkSession, root: str) -> DataFrame:
    """The history of all issues that ingests appended batch by batch."""
    return version_history(read_table(spark, root, "store_batches"))


def survival(durations: DataFrame, group: str) -> DataFrame:
    """Kaplan-Meier estimate per ``group`` from (days, ended) rows; unended ones are known to last at least ``days``.

    Rows are counted per group and day first, so the running sums see few of them.
    """
    per_day = durations.groupBy(group, "days").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("closed")
    )
    by_day = Window.partitionBy(group).orderBy("days")
    at_risk = F.sum("n").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ends = per_day.withColumn("at_risk", at_risk).where("closed > 0")
    return ends.select(group, "days", "at_risk", "closed", F.product(1 - F.col("closed") / F.col("at_risk")).over(by_day).alias("still_open"))


def resolution_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of each language's listed issues still open after each number of days, open issues included."""
    issues = current_issues(spark, root, "repo_full_name", "state", "created_at", "closed_at", "fetched_at")
    languages = current_repositories(spark, root).drop("stars")
    end = F.when(is_closed(), parse_iso_date("closed_at")).otherwise(F.to_date("fetched_at"))
    days = F.greatest(F.datediff(end, parse_iso_date("created_at")), F.lit(0))
    known = issues.join(languages, "repo_full_name", "left").select(
        F.coalesce("language", F.lit("")).alias("language"), days.alias("days"), is_closed().alias("ended"),
        (end.isNotNull() & parse_iso_date("created_at").isNotNull()).alias("known"),
    )
    return survival(known.where("known"), "language")


ISSUE_HISTORY_SQL = """
WITH c AS (SELECT * FROM store_batches
           QUALIFY row_number() OVER (PARTITION BY issue_id, landed_at ORDER BY batch_id DESC, row_no DESC) = 1),
v AS (SELECT *, row(title, body, state, created_at, closed_at, language, stars, duration, duration_class) AS s FROM c),
k AS (SELECT *, row_number() OVER w AS n, lag(s) OVER w AS before FROM v WINDOW w AS (PARTITION BY issue_id ORDER BY landed_at))
SELECT issue_id, landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY issue_id ORDER BY landed_at) AS valid_to,
       title, body, state, created_at, closed_at, language, stars, duration, duration_class
FROM k WHERE n = 1 OR s IS DISTINCT FROM before
"""

RESOLUTION_SURVIVAL_SQL = f"""
WITH {CURRENT_SQL},
r AS (SELECT full_name, language FROM repo_hits JOIN page_log USING (fetch_id)
      QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY fetched_at DESC, fetch_id DESC, rank) = 1),
i AS (SELECT coalesce(language, '') AS language, done,
             greatest(date_diff('day', opened, CASE WHEN done THEN closed ELSE fetched_at::DATE END), 0) AS days
      FROM c LEFT JOIN r ON full_name = repo_full_name
      WHERE opened IS NOT NULL AND (NOT done OR closed IS NOT NULL)),
e AS (SELECT language, days, count(*) AS closed FROM i WHERE done GROUP BY ALL),
a AS (SELECT e.*, (SELECT count(*) FROM i WHERE i.language = e.language AND i.days >= e.days) AS at_risk FROM e)
SELECT language, days::INTEGER AS days, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY language ORDER BY days) AS still_open
FROM a
"""
