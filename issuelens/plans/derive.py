"""Per-entry derivations over the recorded issue entries and the issue table.

Calendar dates, resolution days and resolution classes of issue entries, and
the joined text of stored issues: narrow projections that fuse into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.functions.dates import duration_class, parse_iso_date, resolution_days
from issuelens.functions.text import issue_text
from issuelens.sources.tables import read_table


def _items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "issue_items")


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    return _items(spark, root).select(
        "issue_id",
        "fetch_id",
        parse_iso_date("created_at").alias("created_date"),
        parse_iso_date("closed_at").alias("closed_date"),
    )


def _durations(spark: SparkSession, root: str) -> DataFrame:
    days = resolution_days(parse_iso_date("created_at"), parse_iso_date("closed_at"))
    return _items(spark, root).select("issue_id", "fetch_id", days.cast("int").alias("duration"))


def resolution_days_job(spark: SparkSession, root: str) -> DataFrame:
    return _durations(spark, root)


def duration_class_job(spark: SparkSession, root: str) -> DataFrame:
    return _durations(spark, root).withColumn("duration_class", duration_class(F.col("duration")))


def issue_text_job(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "issue_store").select("issue_id", issue_text("title", "body").alias("text"))


_DATE = r"try_strptime(regexp_extract({c}, '^(\d{{4}}-\d{{2}}-\d{{2}})(?:$|[T ])', 1), '%Y-%m-%d')::DATE"

PARSE_DATES_SQL = f"""
SELECT issue_id, fetch_id, {_DATE.format(c='created_at')} AS created_date,
       {_DATE.format(c='closed_at')} AS closed_date
FROM issue_items
"""

RESOLUTION_DAYS_SQL = f"""
SELECT issue_id, fetch_id,
       CAST(date_diff('day', {_DATE.format(c='created_at')}, {_DATE.format(c='closed_at')}) AS INTEGER) AS duration
FROM issue_items
"""

DURATION_CLASS_SQL = f"""
SELECT issue_id, fetch_id, duration,
       CASE WHEN duration IS NULL THEN NULL WHEN duration < 0 THEN 5 WHEN duration = 0 THEN 1
            WHEN duration <= 2 THEN 2 WHEN duration <= 5 THEN 3 WHEN duration <= 8 THEN 4 ELSE 5 END AS duration_class
FROM ({RESOLUTION_DAYS_SQL})
"""

ISSUE_TEXT_SQL = "SELECT issue_id, coalesce(title, '') || ' ' || coalesce(body, '') AS text FROM issue_store"
