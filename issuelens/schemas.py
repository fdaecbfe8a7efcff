"""Declared schemas of every table the jobs read or write.

Fixed ``StructType``s (rather than inferred ones) keep empty inputs, all-null
columns and evolving JSON readable with stable column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One issue as it is nested inside a repository message.
ISSUE_ENTRY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("closed_at", T.StringType()),
    ]
)

# One repository message: a repository and all its closed issues.
MESSAGE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("stars", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("closed_issues", T.ArrayType(ISSUE_ENTRY)),
    ]
)

# The typed, flat issue table that ingest appends to and profiling reads.
ISSUE_TABLE = T.StructType(
    [
        T.StructField("issue_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("created_at", T.DateType()),
        T.StructField("closed_at", T.DateType()),
        T.StructField("language", T.StringType()),
        T.StructField("stars", T.LongType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("duration_class", T.IntegerType()),
    ]
)
ISSUE_COLUMNS = [f.name for f in ISSUE_TABLE.fields]

# One line of a file in the landing zone.
LANDING_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

LEDGER = T.StructType([T.StructField("path", T.StringType())])

PAGE_LOG = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("n_items", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

REPO_HITS = T.StructType(
    [
        T.StructField("repo_id", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("stargazers_count", T.LongType()),
        T.StructField("created_at", T.StringType()),
    ]
)

PULL_REQUEST = T.StructType(
    [T.StructField("url", T.StringType()), T.StructField("merged_at", T.StringType())]
)

ISSUE_ITEMS = T.StructType(
    [
        T.StructField("issue_id", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("repo_full_name", T.StringType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("closed_at", T.StringType()),
        T.StructField("pull_request", PULL_REQUEST),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

# The issue table's rows with the batch that appended them and the landing file they came from.
STORE_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        *ISSUE_TABLE.fields,
    ]
)

TABLE_SCHEMAS = {
    "issue_store": ISSUE_TABLE,
    "landing_lines": LANDING_LINES,
    "seen_paths": LEDGER,
    "page_log": PAGE_LOG,
    "repo_hits": REPO_HITS,
    "issue_items": ISSUE_ITEMS,
    "score_requests": SCORE_REQUESTS,
    "store_batches": STORE_BATCHES,
}
