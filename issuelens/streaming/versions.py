"""The current version of every issue, kept up to date while ingested batches arrive.

The stream keeps one state per issue: when its current version landed, and in
which batch and row. A version that is newer replaces it and is passed on;
late or repeated ones are not, however late they come. The feed of passed-on
versions goes to a file sink that counts every row once across restarts, and
the latest one per issue is the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from issuelens.schemas import ISSUE_COLUMNS, STORE_BATCHES

PLACE = "landed long, batch_id long, row_no int"
PLACE_COLUMNS = ["landed", "batch_id", "row_no"]
VERSION = "struct<" + ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in STORE_BATCHES if f.name in ISSUE_COLUMNS) + ">"


def _newer_version(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The issue's newest version if it is newer than the state's, which it then replaces."""
    current = state.get if state.exists else None
    newest = None
    for frame in frames:
        last = frame.sort_values(PLACE_COLUMNS).iloc[-1]
        place = tuple(int(last[c]) for c in PLACE_COLUMNS)
        if current is None or place > tuple(current):
            current, newest = place, last["version"]
    if newest is not None:
        state.update(current)
        yield pd.DataFrame([(*key, *current, newest)], columns=["issue_id", *PLACE_COLUMNS, "version"])


def newer_versions(versions: DataFrame) -> DataFrame:
    """A stream of issue versions (issue_id, landed, batch_id, row_no, version) without those that came too late.

    Versions travel as JSON text, so nulls and large numbers stay as they are.
    """
    packed = versions.select(
        "issue_id", F.unix_micros("landed_at").alias("landed"), "batch_id", "row_no", F.to_json(F.struct(*ISSUE_COLUMNS)).alias("version")
    )
    return packed.groupBy("issue_id").applyInPandasWithState(
        _newer_version, f"issue_id long, {PLACE}, version string", PLACE, "append", GroupStateTimeout.NoTimeout
    )


def start_current_issues(
    versions: DataFrame, feed: str, checkpoint: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Pass every issue's new current version on to the folder ``feed`` as batches arrive."""
    writer = newer_versions(versions).writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.format("parquet").option("path", feed).start()


def read_current_issues(spark: SparkSession, feed: str) -> DataFrame:
    """The issue table as the feed leaves it, with the time each version landed."""
    passed = spark.read.schema(f"issue_id long, {PLACE}, version string").parquet(feed)
    latest = passed.groupBy("issue_id").agg(F.max(F.struct(*PLACE_COLUMNS, "version")).alias("last"))
    version = F.from_json("last.version", VERSION).alias("v")
    return latest.select(F.timestamp_micros("last.landed").alias("landed_at"), version).select("landed_at", "v.*").select(
        "landed_at", *ISSUE_COLUMNS
    )


CURRENT_ISSUES_SQL = """
SELECT landed_at, issue_id, title, body, state, created_at, closed_at, language, stars, duration, duration_class
FROM store_batches
QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY landed_at DESC, batch_id DESC, row_no DESC) = 1
"""
