"""Landing-zone jobs over the stored table of landing lines and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.constants import LANDING_YEAR
from issuelens.fs import exists
from issuelens.operators import flatten as FL
from issuelens.operators.fields import message_fields
from issuelens.sources import landing as L
from issuelens.sources.tables import read_table, table_path
from issuelens.workspace import stored

FEED = "topics/issue_feed/"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_lines")


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The stored ledger; one that does not exist yet has no rows."""
    if not exists(spark, table_path(root, "seen_paths")):
        return spark.createDataFrame([], "path string")
    return read_table(spark, root, "seen_paths")


def list_landing_files(spark: SparkSession, root: str) -> DataFrame:
    return L.list_landing_files(_lines(spark, root), LANDING_YEAR)


def distinct_files(spark: SparkSession, root: str) -> DataFrame:
    return L.distinct_files(_lines(spark, root), LANDING_YEAR)


def file_ledger(spark: SparkSession, root: str) -> DataFrame:
    return L.ledger_paths(read_ledger(spark, root))


def new_files(spark: SparkSession, root: str) -> DataFrame:
    return L.new_files(L.list_landing_files(_lines(spark, root), LANDING_YEAR), read_ledger(spark, root))


def json_auto_scan(spark: SparkSession, root: str) -> DataFrame:
    return L.json_auto_scan(_lines(spark, root), LANDING_YEAR)


def json_lines_scan(spark: SparkSession, root: str) -> DataFrame:
    return L.json_lines_scan(_lines(spark, root), LANDING_YEAR)


def decode_message(spark: SparkSession, root: str) -> DataFrame:
    return L.decode_lines(_lines(spark, root))


def landing_messages(spark: SparkSession, root: str) -> DataFrame:
    """Parsed messages of every listed file (ledger ignored)."""
    lines = _lines(spark, root)
    _, messages = L.scan_lines(lines.where(L.is_listed(F.col("path"), LANDING_YEAR)))
    return messages


def flatten_issues(spark: SparkSession, root: str) -> DataFrame:
    return FL.flatten_issues(landing_messages(spark, root)).select(*FL.FLAT_COLUMNS)


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    return FL.fill_defaults(FL.flatten_issues(landing_messages(spark, root))).select(*FL.FLAT_COLUMNS)


def rejected_files(spark: SparkSession, root: str) -> DataFrame:
    """New landing files that some invalid JSON rejects whole, computed without writing anything."""
    lines = _lines(spark, root)
    eligible = stored(L.new_files(L.list_landing_files(lines, LANDING_YEAR), read_ledger(spark, root)))
    files, _ = L.scan_lines(lines.join(eligible, "path", "left_semi"))
    return files.where(~F.col("valid")).select("path", "n_lines")


def quarantine_bad_files(spark: SparkSession, root: str) -> DataFrame:
    """Run an ingest, which loads the valid files and writes the rejected files' lines to
    the quarantine table, and list the quarantined files with their line counts."""
    from issuelens.plans.ingest import run_ingest

    store = run_ingest(spark, root)
    return store.quarantine().groupBy("path").agg(F.count_distinct("line_no").cast("int").alias("n_lines"))


def schema_drift(documents: DataFrame) -> DataFrame:
    """Per field and type in JSON ``documents`` of landing files: first and last landing hour, and messages that have it.

    A new field has a late first hour, one that vanished an early last hour, and
    one that changed type has several rows.
    """
    found = documents.select(L.hour_of_path(F.col("path")).alias("hour"), F.inline(message_fields("document", "is_array")))
    return found.groupBy("field", "type").agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"), F.sum("messages").alias("messages")
    )


def landing_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields of all landed messages, any year, also those that the ingest does not know."""
    return schema_drift(L.json_documents(_lines(spark, root).where(L.is_listed(F.col("path"), None, FEED))))


_LISTED = "starts_with(path, 'topics/issue_feed/year=2025/') AND suffix(path, '.json')"

LIST_LANDING_FILES_SQL = f"SELECT DISTINCT path FROM landing_lines WHERE {_LISTED}"

DISTINCT_FILES_SQL = f"SELECT count(DISTINCT path) AS n_files FROM landing_lines WHERE {_LISTED}"

FILE_LEDGER_SQL = r"""
SELECT DISTINCT p AS path FROM (
  SELECT regexp_replace(path, '^[\s\x1c-\x1f\x85\xa0]+|[\s\x1c-\x1f\x85\xa0]+$', '', 'g') AS p FROM seen_paths)
WHERE p <> ''
"""

NEW_FILES_SQL = f"""
SELECT DISTINCT path FROM landing_lines WHERE {_LISTED}
EXCEPT
SELECT path FROM ({FILE_LEDGER_SQL})
"""

# Files of the year's prefix as text; a file's trimmed text decides its framing.
_FILES_CTE_TEMPLATE = r"""
l AS (
  SELECT path, line_no, line FROM landing_lines
  WHERE starts_with(path, '@PREFIX@') AND suffix(path, '.json')),
f AS (
  SELECT path, count(*) AS n_lines,
         trim(string_agg(line, chr(10) ORDER BY line_no), ' ' || chr(9) || chr(10) || chr(13)) AS t
  FROM l GROUP BY path),
nb AS (
  SELECT l.path, l.line_no, l.line FROM l JOIN f USING (path)
  WHERE NOT (starts_with(f.t, '[') AND suffix(f.t, ']')) AND trim(l.line, ' ' || chr(9) || chr(13)) <> ''),
bad AS (
  SELECT path FROM f WHERE starts_with(t, '[') AND suffix(t, ']') AND NOT json_valid(t)
  UNION
  SELECT DISTINCT path FROM nb WHERE NOT json_valid(line))
"""


def landing_files_cte(prefix: str = "topics/issue_feed/year=2025/") -> str:
    """SQL CTEs over the landing files under ``prefix``: lines, file texts, blank-free lines, bad files."""
    return _FILES_CTE_TEMPLATE.replace("@PREFIX@", prefix)


LANDING_FILES_CTE = landing_files_cte()

JSON_AUTO_SCAN_SQL = rf"""
WITH {LANDING_FILES_CTE},
arr_ok AS (
  SELECT path, t FROM f
  WHERE starts_with(t, '[') AND suffix(t, ']') AND json_valid(t) AND path NOT IN (SELECT path FROM bad)),
arr_msgs AS (
  SELECT path, CAST(i + 1 AS INTEGER) AS message_no, json_extract(t, '$[' || i || ']') AS m
  FROM arr_ok, range(0, CAST(json_array_length(t) AS BIGINT)) r(i)),
line_msgs AS (
  SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY line_no) AS INTEGER) AS message_no,
         CAST(line AS JSON) AS m
  FROM nb WHERE path NOT IN (SELECT path FROM bad)),
msgs AS (SELECT * FROM arr_msgs UNION ALL SELECT * FROM line_msgs)
SELECT path, message_no, CAST(json_extract(m, '$.id') AS BIGINT) AS repo_id,
       json_extract_string(m, '$.full_name') AS full_name, json_extract_string(m, '$.language') AS language,
       CAST(json_extract(m, '$.stars') AS BIGINT) AS stars,
       CAST(CASE WHEN json_type(json_extract(m, '$.closed_issues')) = 'ARRAY'
                 THEN json_array_length(m, '$.closed_issues') END AS INTEGER) AS n_issues
FROM msgs
"""

QUARANTINE_BAD_FILES_SQL = rf"""
WITH {LANDING_FILES_CTE},
seen AS ({FILE_LEDGER_SQL})
SELECT path, CAST(n_lines AS INTEGER) AS n_lines FROM f
WHERE path IN (SELECT path FROM bad) AND path NOT IN (SELECT path FROM seen)
"""

def landing_messages_cte(prefix: str = "topics/issue_feed/year=2025/") -> str:
    """SQL CTEs adding the messages of valid files (``msgs``) and their nested issues (``issues``)."""
    return _MESSAGES_TEMPLATE.replace("@FILES@", landing_files_cte(prefix))


_MESSAGES_TEMPLATE = r"""
@FILES@,
arr_ok AS (
  SELECT path, t FROM f
  WHERE starts_with(t, '[') AND suffix(t, ']') AND json_valid(t) AND path NOT IN (SELECT path FROM bad)),
arr_msgs AS (
  SELECT path, CAST(i + 1 AS INTEGER) AS message_no, json_extract(t, '$[' || i || ']') AS m
  FROM arr_ok, range(0, CAST(json_array_length(t) AS BIGINT)) r(i)),
line_msgs AS (
  SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY line_no) AS INTEGER) AS message_no,
         CAST(line AS JSON) AS m
  FROM nb WHERE path NOT IN (SELECT path FROM bad)),
msgs AS (SELECT * FROM arr_msgs UNION ALL SELECT * FROM line_msgs),
issues AS (
  SELECT path, message_no, CAST(i + 1 AS INTEGER) AS element_no, json_extract(m, '$.closed_issues[' || i || ']') AS e,
         json_extract_string(m, '$.language') AS language, CAST(json_extract(m, '$.stars') AS BIGINT) AS stars
  FROM (SELECT * FROM msgs WHERE json_type(json_extract(m, '$.closed_issues')) = 'ARRAY') x,
       range(0, CAST(json_array_length(m, '$.closed_issues') AS BIGINT)) r(i))
"""

LANDING_MESSAGES_CTE = landing_messages_cte()

JSON_LINES_SCAN_SQL = rf"""
WITH {LANDING_FILES_CTE}
SELECT path, line_no, CAST(json_extract(line, '$.id') AS BIGINT) AS repo_id,
       json_extract_string(line, '$.full_name') AS full_name, json_extract_string(line, '$.language') AS language,
       CAST(json_extract(line, '$.stars') AS BIGINT) AS stars,
       CAST(CASE WHEN json_type(json_extract(line, '$.closed_issues')) = 'ARRAY'
                 THEN json_array_length(line, '$.closed_issues') END AS INTEGER) AS n_issues
FROM nb WHERE path NOT IN (SELECT path FROM bad)
"""

FLATTEN_ISSUES_SQL = rf"""
WITH {LANDING_MESSAGES_CTE}
SELECT path, message_no, CAST(json_extract(e, '$.id') AS BIGINT) AS issue_id,
       json_extract_string(e, '$.title') AS title, json_extract_string(e, '$.body') AS body,
       json_extract_string(e, '$.state') AS state, json_extract_string(e, '$.created_at') AS created_at,
       json_extract_string(e, '$.closed_at') AS closed_at, language, stars
FROM issues
"""

FILL_DEFAULTS_SQL = rf"""
WITH {LANDING_MESSAGES_CTE}
SELECT path, message_no, CAST(json_extract(e, '$.id') AS BIGINT) AS issue_id,
       coalesce(json_extract_string(e, '$.title'), '') AS title, coalesce(json_extract_string(e, '$.body'), '') AS body,
       coalesce(json_extract_string(e, '$.state'), '') AS state, json_extract_string(e, '$.created_at') AS created_at,
       json_extract_string(e, '$.closed_at') AS closed_at, coalesce(language, '') AS language,
       coalesce(stars, 0) AS stars
FROM issues
"""

DECODE_MESSAGE_SQL = r"""
WITH c AS (
  SELECT path, line_no, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM landing_lines),
d AS (SELECT path, line_no, t, json_valid(t) AND starts_with(t, '{') AS valid FROM c WHERE starts_with(t, '{"'))
SELECT path, line_no, valid,
       CASE WHEN valid THEN CAST(json_extract(t, '$.id') AS BIGINT) END AS repo_id,
       CASE WHEN valid THEN json_extract_string(t, '$.full_name') END AS full_name,
       CASE WHEN valid THEN json_extract_string(t, '$.language') END AS language,
       CASE WHEN valid THEN CAST(json_extract(t, '$.stars') AS BIGINT) END AS stars,
       CASE WHEN valid AND json_type(json_extract(t, '$.closed_issues')) = 'ARRAY'
            THEN CAST(json_array_length(t, '$.closed_issues') AS INTEGER) END AS n_issues
FROM d
"""

LANDING_SCHEMA_DRIFT_SQL = rf"""
WITH {landing_messages_cte("topics/issue_feed/")},
o AS (SELECT row_number() OVER () AS id, m, path FROM msgs WHERE json_type(m) = 'OBJECT'),
h AS (SELECT id, m, strptime(regexp_extract(path, 'year=\d+/month=\d+/day=\d+/hour=\d+'), 'year=%Y/month=%m/day=%d/hour=%H') AS hour
      FROM o),
e AS (SELECT DISTINCT h.id, hour, regexp_replace(substr(fullkey, 3), '\[\d+\]', '[]', 'g') AS field,
             CASE t.type WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                         WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
      FROM h, json_tree(h.m) t WHERE fullkey <> '$')
SELECT field, kind, min(hour), max(hour), count(*) FROM e GROUP BY ALL
"""
