"""Ingest: landing files -> typed issue rows appended to the issue table.

One ingest batch (``ingest_lines`` for a table of lines, ``ingest_files``
for whole files) does, in this order:

1. list the landing files under the year's prefix and drop those the ledger
   already holds (an anti join against the ledger);
2. parse only those eligible files, detecting framing and rejecting any file
   with invalid JSON (``scan_lines`` parses line-framed files in place;
   ``parse_files`` parses whole files);
3. flatten the valid files' messages into typed issue rows (dates, days,
   class; bodies shortened to their most telling sentences);
4. write the rows, then the rejected files' lines (quarantine), then the
   batch's ledger entry, which commits the batch (see ``IngestStore``).

A run stopped anywhere leaves no visible rows; the next run computes the
same eligible set and writes it under a fresh attempt, so every file's rows
land exactly once. A run with no new files writes nothing. ``ingest_files``
also serves Structured Streaming through ``foreachBatch`` (see
``issuelens.streaming.jobs``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.constants import LANDING_YEAR
from issuelens.functions.summary import summarize_body
from issuelens.operators import flatten as FL
from issuelens.plans import landing as landing_plans
from issuelens.schemas import LANDING_LINES
from issuelens.sources import landing as L
from issuelens.sources.issue_store import Batch, IngestStore, MergedIssueTable, append_issues, read_issues
from issuelens.sources.tables import read_table, table_path
from issuelens.workspace import new_workspace, stored

Summarizer = Callable[[Column], Column]


def eligible_paths(files_or_lines: DataFrame, ledger: DataFrame, year: int | None = None) -> DataFrame:
    """Listed landing paths that the ledger does not hold yet, stored so that later joins know their size."""
    listed = files_or_lines.where(L.is_listed(F.col("path"), year)).select("path").distinct()
    return stored(L.new_files(listed, ledger), "eligible-files")


def issue_rows_with_source(messages: DataFrame, summarize: Summarizer | None = summarize_body) -> DataFrame:
    """Typed issue rows of parsed messages, with their source position.

    ``messages`` has path, landed_at, seq (order within the file) and the
    parsed message ``m``. Keeps ``landed_at``, ``path``, ``seq`` and
    ``element_no`` so that merges can tell which version of an issue is the latest.
    """
    flat = FL.flatten_issues(messages, keep=("landed_at", "seq"))
    return FL.to_issue_rows(flat, summarize, keep=("landed_at", "path", "seq", "element_no"))


def ingest_files(
    store: IngestStore,
    files: DataFrame,
    seed_ledger: DataFrame | None = None,
    year: int | None = None,
    summarize: Summarizer | None = summarize_body,
    side_outputs: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> Batch | None:
    """Ingest the new files among ``files`` (file rows, e.g. a stream's micro-batch) as one batch.

    ``side_outputs`` maps a name to a function of the batch's issue rows whose
    result is committed together with the batch (for running aggregates).
    Returns the committed batch, or None when no file was new.
    """
    ledger = store.ledger(seed_ledger)
    eligible = eligible_paths(files, ledger, year)
    parsed = L.parse_files(files.join(eligible, "path", "left_semi")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad_lines = L.lines_of(parsed.where(~F.col("valid")).select("path", "landed_at", "lines"))
        status = parsed.select("path", "valid")
        return _commit(store, status, L.messages_of(parsed), bad_lines, summarize, side_outputs)
    finally:
        parsed.unpersist()


def ingest_lines(
    store: IngestStore,
    lines: DataFrame,
    seed_ledger: DataFrame | None = None,
    year: int | None = None,
    summarize: Summarizer | None = summarize_body,
    side_outputs: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> Batch | None:
    """Ingest from a table of landing lines; line-framed files are parsed without gathering."""
    ledger = store.ledger(seed_ledger)
    eligible = eligible_paths(lines, ledger, year)
    new_lines = lines.join(eligible, "path", "left_semi")
    files, messages = L.scan_lines(new_lines)
    files = files.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad_lines = new_lines.join(files.where(~F.col("valid")).select("path"), "path", "left_semi")
        return _commit(store, files.select("path", "valid"), messages, bad_lines, summarize, side_outputs)
    finally:
        files.unpersist()


def _commit(
    store: IngestStore,
    files: DataFrame,
    messages: DataFrame,
    bad_lines: DataFrame,
    summarize: Summarizer | None,
    side_outputs: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> Batch | None:
    """Write one batch: issue rows of the valid files, quarantined lines, then the ledger entry.

    ``files`` (path, valid) lists every eligible file; it is small (one row per
    file) and is computed once before the writes.
    """
    if files.isEmpty():
        return None
    batch = store.next_batch()
    rows = FL.issue_columns(issue_rows_with_source(messages, summarize))
    extras = {name: fn(rows) for name, fn in (side_outputs or {}).items()}
    store.write_batch(batch, rows, bad_lines, files.select("path"), extras)
    return batch


# ---------------------------------------------------------------- merge


def latest_updates(rows: DataFrame) -> DataFrame:
    """One row per issue_id: the update from the latest file, then message, then element.

    "Latest" orders by landed_at, then path, then the message's place in its
    file, then the element's place in the message. ``max_by`` over a struct
    key is a partial aggregate, so each issue's candidates are reduced
    map-side before the shuffle. The order columns are kept.
    """
    order = F.struct("landed_at", "path", "seq", "element_no")
    value = F.struct(*[F.col(c) for c in FL.ISSUE_COLUMNS], "landed_at", "path", "seq", "element_no")
    return rows.groupBy("issue_id").agg(F.max_by(value, order).alias("u")).select("u.*")


def merge_issues(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace every target row of an updated issue_id by its one update; insert new ids.

    Rows of ids without an update pass through unchanged, repeats kept.
    Merging the same updates again changes nothing.
    """
    keep = target.join(updates.select("issue_id"), target["issue_id"].eqNullSafe(updates["issue_id"]), "left_anti")
    return keep.select(*FL.ISSUE_COLUMNS).unionByName(updates.select(*FL.ISSUE_COLUMNS))


def upsert_landing(
    table: MergedIssueTable,
    lines: DataFrame,
    seed_ledger: DataFrame | None = None,
    year: int | None = None,
    summarize: Summarizer | None = summarize_body,
    compact_after: int | None = 20,
) -> Batch | None:
    """Merge the new landing files' issues into ``table`` by issue id, as one commit.

    Only the chosen updates are written; they replace the table's rows of the
    same ids when it is read, from the moment the batch commits, and the
    merged files enter the ledger in that same commit. Once ``compact_after``
    merges have piled up over the base, a new base is written after the
    commit, so reads stay one anti join with a bounded update set. Returns
    the batch, or None with no new files.
    """
    ledger = table.ledger(seed_ledger)
    eligible = eligible_paths(lines, ledger, year)
    new_lines = lines.join(eligible, "path", "left_semi")
    files, messages = L.scan_lines(new_lines)
    files = files.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if files.isEmpty():
            return None
        updates = latest_updates(issue_rows_with_source(messages, summarize))
        bad_lines = new_lines.join(files.where(~F.col("valid")).select("path"), "path", "left_semi")
        batch = table.merge(updates, files.select("path"), bad_lines)
    finally:
        files.unpersist()
    if compact_after and table.batches_since_base() >= compact_after:
        table.compact()
    return batch


def dedupe_issues(issues: DataFrame) -> DataFrame:
    """One row per issue_id (null ids form one group); the kept row is one of the originals."""
    return issues.dropDuplicates(["issue_id"])


# ---------------------------------------------------------------- jobs over stored tables


def run_ingest(spark: SparkSession, root: str, state: str | None = None, summarize: Summarizer | None = summarize_body) -> IngestStore:
    """Ingest the stored landing lines into an issue table under ``state`` (new if omitted)."""
    store = IngestStore(spark, state or new_workspace(spark, "ingest"))
    ingest_lines(store, read_table(spark, root, "landing_lines"), landing_plans.read_ledger(spark, root), LANDING_YEAR, summarize)
    return store


def ingest_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Issue rows appended by one ingest run over the stored landing lines."""
    return run_ingest(spark, root).issues()


def ledger_after_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The ledger's distinct paths after one ingest run."""
    store = run_ingest(spark, root)
    return L.ledger_paths(store.ledger(landing_plans.read_ledger(spark, root)))


def upsert_issue_table(spark: SparkSession, root: str, summarize: Summarizer | None = summarize_body) -> DataFrame:
    """The stored issue table after merging the new landing files' issues by issue id."""
    table = MergedIssueTable(spark, new_workspace(spark, "upsert"), read_table(spark, root, "issue_store"))
    upsert_landing(table, read_table(spark, root, "landing_lines"), landing_plans.read_ledger(spark, root), LANDING_YEAR, summarize)
    return table.read()


def issue_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The summary that the issue table would store for every listed issue."""
    items = read_table(spark, root, "issue_items")
    return items.select("issue_id", "fetch_id", summarize_body(F.col("body")).alias("summary"))


def dedupe_issue_table(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_issues(read_table(spark, root, "issue_store"))


def issue_sink(spark: SparkSession, root: str, table_format: str = "parquet") -> DataFrame:
    """Append the stored issue table twice to a new table and read it back."""
    location = f"{new_workspace(spark, 'sink')}/issues"
    batch = read_table(spark, root, "issue_store")
    append_issues(batch, location, table_format)
    append_issues(batch, location, table_format)
    return read_issues(spark, location, table_format)


def issue_scan(spark: SparkSession, root: str) -> DataFrame:
    """The stored issue table with its declared schema."""
    return read_issues(spark, table_path(root, "issue_store"))


def new_issue_rows(spark: SparkSession, root: str, summarize: Summarizer | None = summarize_body) -> DataFrame:
    """Issue rows the next ingest would append, computed without writing anything."""
    lines = read_table(spark, root, "landing_lines")
    eligible = eligible_paths(lines, landing_plans.read_ledger(spark, root), LANDING_YEAR)
    _, messages = L.scan_lines(lines.join(eligible, "path", "left_semi"))
    return FL.issue_columns(issue_rows_with_source(messages, summarize))


def ingested_class_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each resolution class among the issues of the new landing files.

    The whole path from nested JSON to the profile: list, skip ledgered
    files, parse any framing, flatten, derive dates, days and class, then
    count per class with each class's percentage of all rows.
    """
    from issuelens.operators.profile import class_share

    return class_share(new_issue_rows(spark, root))


def batch_audit(store: IngestStore) -> DataFrame:
    """Per committed ingest batch: files taken, files quarantined, issue rows and labelled rows.

    Each count is a grouped aggregate per batch over the committed outputs,
    joined on the batch number (one row per batch on every side).
    """
    from pyspark.sql.types import StringType, StructField, StructType

    ledger = store.per_batch("ledger", StructType([StructField("value", StringType())]), "text")
    files = ledger.groupBy("batch").agg(F.count(F.lit(1)).alias("n_files"))
    quarantined = store.per_batch("quarantine", LANDING_LINES).groupBy("batch").agg(
        F.count_distinct("path").alias("n_quarantined")
    )
    issues = store.per_batch("issues", FL.ISSUE_TABLE, store.table_format).groupBy("batch").agg(
        F.count(F.lit(1)).alias("n_issues"),
        F.count("duration_class").alias("n_labelled"),
    )
    out = files.join(quarantined, "batch", "left").join(issues, "batch", "left")
    return out.select(
        "batch",
        "n_files",
        F.coalesce("n_quarantined", F.lit(0)).alias("n_quarantined"),
        F.coalesce("n_issues", F.lit(0)).alias("n_issues"),
        F.coalesce("n_labelled", F.lit(0)).alias("n_labelled"),
    )


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Run an ingest over the stored landing lines, then a rerun, and audit both batches' outputs.

    The rerun finds no new files, so it commits nothing and the audit shows one batch.
    """
    store = run_ingest(spark, root)
    run_ingest(spark, root, state=store.root)
    return batch_audit(store)


_DAY = r"try_strptime(regexp_extract({c}, '^(\d{{4}}-\d{{2}}-\d{{2}})(?:$|[T ])', 1), '%Y-%m-%d')::DATE"

# Issue rows of the new landing files (the ledger applied), with their file time and positions.
INGEST_ROWS_CTE = rf"""
{landing_plans.LANDING_MESSAGES_CTE},
seen AS ({landing_plans.FILE_LEDGER_SQL}),
landed AS (SELECT path, max(landed_at) AS landed_at FROM landing_lines GROUP BY path),
typed AS (
  SELECT CAST(json_extract(e, '$.id') AS BIGINT) AS issue_id,
         coalesce(json_extract_string(e, '$.title'), '') AS title,
         coalesce(json_extract_string(e, '$.body'), '') AS body,
         coalesce(json_extract_string(e, '$.state'), '') AS state,
         {_DAY.format(c="json_extract_string(e, '$.created_at')")} AS created_at,
         {_DAY.format(c="json_extract_string(e, '$.closed_at')")} AS closed_at,
         coalesce(language, '') AS language, coalesce(stars, 0) AS stars,
         landed.landed_at, issues.path, message_no, element_no
  FROM issues JOIN landed USING (path) WHERE issues.path NOT IN (SELECT path FROM seen)),
ingest_rows AS (
  SELECT *, CAST(date_diff('day', created_at, closed_at) AS INTEGER) AS duration,
         CASE WHEN date_diff('day', created_at, closed_at) IS NULL THEN NULL
              WHEN date_diff('day', created_at, closed_at) < 0 THEN 5
              WHEN date_diff('day', created_at, closed_at) = 0 THEN 1
              WHEN date_diff('day', created_at, closed_at) <= 2 THEN 2
              WHEN date_diff('day', created_at, closed_at) <= 5 THEN 3
              WHEN date_diff('day', created_at, closed_at) <= 8 THEN 4 ELSE 5 END AS duration_class
  FROM typed)
"""

_ISSUE_COLS = "issue_id, title, body, state, created_at, closed_at, language, stars, duration, duration_class"

INGEST_LANDING_FILES_SQL = f"WITH {INGEST_ROWS_CTE} SELECT {_ISSUE_COLS} FROM ingest_rows"

INGESTED_CLASS_SHARE_SQL = f"""
WITH {INGEST_ROWS_CTE}
SELECT duration_class, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM ingest_rows GROUP BY duration_class
"""

UPSERT_ISSUE_TABLE_SQL = f"""
WITH {INGEST_ROWS_CTE},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY issue_id
                                 ORDER BY landed_at DESC, path COLLATE "C" DESC, message_no DESC, element_no DESC) AS rn
    FROM ingest_rows) WHERE rn = 1)
SELECT {_ISSUE_COLS} FROM issue_store t
WHERE NOT EXISTS (SELECT 1 FROM latest u WHERE u.issue_id IS NOT DISTINCT FROM t.issue_id)
UNION ALL
SELECT {_ISSUE_COLS} FROM latest
"""

INGEST_AUDIT_SQL = f"""
WITH {landing_plans.LANDING_FILES_CTE},
seen AS ({landing_plans.FILE_LEDGER_SQL}),
new AS (SELECT path FROM f WHERE path NOT IN (SELECT path FROM seen)),
rows AS ({INGEST_LANDING_FILES_SQL})
SELECT CAST(0 AS BIGINT) AS batch, count(*) AS n_files,
       count(*) FILTER (WHERE path IN (SELECT path FROM bad)) AS n_quarantined,
       (SELECT count(*) FROM rows) AS n_issues,
       (SELECT count(duration_class) FROM rows) AS n_labelled
FROM new
HAVING count(*) > 0
"""

LEDGER_AFTER_INGEST_SQL = f"""
SELECT path FROM ({landing_plans.FILE_LEDGER_SQL})
UNION
SELECT path FROM ({landing_plans.NEW_FILES_SQL})
"""
