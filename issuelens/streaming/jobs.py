"""Structured Streaming jobs over the landing zone and the scoring requests.

Every job takes a streaming DataFrame (landing *file rows*: path, landed_at,
lines; or request rows) and a state folder, starts a query with its own
checkpoint, and can be run continuously or with ``availableNow`` to drain
what has arrived. No watermark is set anywhere: late files and late requests
are never dropped.

- ``start_ingest``: each micro-batch is one ingest batch (``foreachBatch``),
  committed through the ingest store, so a restarted query never appends a
  file twice; running class counts are committed with each batch.
- ``start_hourly_volume``: per-file counts (stateless parsing of each whole
  file) feed a stateful aggregation by landing hour in update mode, so a late
  file updates its own, earlier hour; each update is merged into a snapshot.
- ``start_scoring``: requests are scored by the loaded pipeline (a stateless
  transformation) into a Parquet file sink, which records every committed
  file in its own log: exactly once per request across restarts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from issuelens.plans import ingest as IN
from issuelens.plans import landing as landing_sql
from issuelens.sources import landing as L
from issuelens.sources.issue_store import IngestStore, SnapshotTable

CLASS_COUNTS = "class_counts"
CLASS_COUNTS_SCHEMA = "duration_class int, n long"
HOURLY_SCHEMA = "hour timestamp, n_files long, n_messages long, n_issues long"


def _writer(stream: DataFrame, checkpoint: str, available_now: bool, processing_time: str | None):
    w = stream.writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        return w.trigger(availableNow=True)
    if processing_time:
        return w.trigger(processingTime=processing_time)
    return w


# ---------------------------------------------------------------- ingest


def _class_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("duration_class").agg(F.count(F.lit(1)).alias("n"))


def start_ingest(
    files: DataFrame,
    store: IngestStore,
    checkpoint: str,
    seed_ledger: DataFrame | None = None,
    year: int | None = None,
    summarize=IN.summarize_body,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Ingest landing files as they arrive; each micro-batch commits one ingest batch."""

    def each(batch: DataFrame, _batch_id: int) -> None:
        IN.ingest_files(store, batch, seed_ledger, year, summarize, {CLASS_COUNTS: _class_counts})

    return _writer(files, checkpoint, available_now, processing_time).foreachBatch(each).start()


def class_share(store: IngestStore) -> DataFrame:
    """Running class counts and shares over every committed ingest batch.

    Each batch committed its own per-class counts (a few rows), so this sums
    a table of batches x classes rows, never the issue rows themselves.
    """
    counts = store.extra(CLASS_COUNTS, CLASS_COUNTS_SCHEMA)
    total = counts.groupBy("duration_class").agg(F.sum("n").cast("long").alias("n"))
    return total.withColumn("pct", F.col("n") * 100.0 / F.sum("n").over(Window.partitionBy()))


# ---------------------------------------------------------------- hourly volume


def file_volume(files: DataFrame, topic_prefix: str = "topics/issue_feed/") -> DataFrame:
    """Per valid JSON file under the topic (any year): its hour, messages and issues."""
    listed = files.where(L.is_listed(F.col("path"), None, topic_prefix))
    parsed = L.parse_files(listed).where("valid")
    n_issues = F.aggregate(
        "messages",
        F.lit(0).cast("long"),
        lambda acc, m: acc + F.when(m["m"]["closed_issues"].isNull(), 0).otherwise(F.size(m["m"]["closed_issues"])),
    )
    return parsed.select(
        L.hour_of_path(F.col("path")).alias("hour"),
        F.size("messages").cast("long").alias("n_messages"),
        F.when(F.size("messages") > 0, n_issues).otherwise(F.lit(0).cast("long")).alias("n_issues"),
    )


def hourly_volume(files: DataFrame) -> DataFrame:
    """Files, messages and issues per landing hour (batch or streaming input)."""
    return (
        file_volume(files)
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("n_messages").cast("long").alias("n_messages"),
            F.sum("n_issues").cast("long").alias("n_issues"),
        )
    )


def start_hourly_volume(
    files: DataFrame,
    table: SnapshotTable,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep per-hour volumes current as files arrive, late ones included.

    The aggregation state (one row per hour seen) lives in the query's
    checkpoint; each micro-batch emits the hours it changed (update mode),
    which are merged into the current snapshot of the result table.
    """

    def each(updated: DataFrame, _batch_id: int) -> None:
        updated = updated.select("hour", "n_files", "n_messages", "n_issues").persist()
        try:
            keep = table.read().join(updated.select("hour"), "hour", "left_anti")
            table.commit(keep.unionByName(updated))
        finally:
            updated.unpersist()

    agg = hourly_volume(files)
    return _writer(agg, checkpoint, available_now, processing_time).outputMode("update").foreachBatch(each).start()


# ---------------------------------------------------------------- scoring


def start_scoring(
    requests: DataFrame,
    model: PipelineModel,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Score requests as they arrive with one loaded model, into an exactly-once Parquet sink."""
    from issuelens.plans.model import score_requests

    scored = score_requests(model, requests)
    w = _writer(scored, checkpoint, available_now, processing_time)
    return w.format("parquet").option("path", sink).outputMode("append").start()


def read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """Rows committed by a file sink (only files recorded in its log are read)."""
    return spark.read.schema(schema).parquet(sink)


SCORED_SCHEMA = "request_id long, valid boolean, predicted_class int, label string"


# Per landing hour: valid JSON files under the topic (any year), their messages and nested issues.
HOURLY_VOLUME_SQL = rf"""
WITH {landing_sql.landing_messages_cte("topics/issue_feed/")},
per_file AS (
  SELECT path, count(*) AS n_messages,
         sum(CASE WHEN json_type(json_extract(m, '$.closed_issues')) = 'ARRAY'
                  THEN json_array_length(m, '$.closed_issues') ELSE 0 END) AS n_issues
  FROM msgs GROUP BY path),
valid AS (SELECT path FROM f WHERE path NOT IN (SELECT path FROM bad)),
files AS (SELECT v.path, coalesce(p.n_messages, 0) AS n_messages, coalesce(p.n_issues, 0) AS n_issues
          FROM valid v LEFT JOIN per_file p USING (path)),
h AS (SELECT make_timestamp(CAST(regexp_extract(path, 'year=(\d{{4}})', 1) AS BIGINT),
                            CAST(regexp_extract(path, 'month=(\d{{1,2}})', 1) AS BIGINT),
                            CAST(regexp_extract(path, 'day=(\d{{1,2}})', 1) AS BIGINT),
                            CAST(regexp_extract(path, 'hour=(\d{{1,2}})', 1) AS BIGINT), 0, 0) AS hour, *
      FROM files)
SELECT hour, count(*) AS n_files, CAST(sum(n_messages) AS BIGINT) AS n_messages, CAST(sum(n_issues) AS BIGINT) AS n_issues
FROM h GROUP BY hour
"""
