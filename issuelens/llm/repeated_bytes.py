"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``WINDOW`` bytes that also starts anywhere
else, in the same text or another, goes. Strings are dealt out by minimiser so
that equal ones meet; each task then builds a suffix array by a difference
cover and compares neighbouring suffixes.

Texts are taken as UTF-8 bytes, a null text as empty. Every row is a text of
its own, so a repeated row is a copy. What is kept of a text may break in the
middle of a character.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.llm.passages import Units, covered_units, minimisers, ranges_of, repeated_windows
from issuelens.llm.suffixes import shares_prefix_with_next, suffix_array
from issuelens.sources.tables import read_table
from issuelens.workspace import stored

WINDOW = 400


class Bytes(Units):
    """Single bytes."""

    def split(self, text: bytes) -> bytes:
        return text

    def pack(self, units: bytes) -> bytes:
        return units

    def hashes(self, units: bytes) -> np.ndarray:
        return np.frombuffer(units, np.uint8).astype(np.uint64)


def _repeated_in_bucket(runs: pd.DataFrame, units: Units) -> pd.DataFrame:
    """Windows of whole buckets that start at two places or more, as ranges."""
    data, sizes = b"".join(runs["run"]), runs["run"].map(len).to_numpy()
    offsets = np.cumsum(sizes) - sizes
    complete = np.zeros(len(data) + 1, np.int64)
    np.add.at(complete, offsets, 1)
    np.add.at(complete, offsets + sizes - units.window + 1, -1)
    complete = np.cumsum(complete) > 0
    suffixes = suffix_array(np.frombuffer(data, np.uint8).astype(np.int64) + 1)
    starts = suffixes[complete[suffixes]]
    same = shares_prefix_with_next(data, starts, units.window)
    repeated = np.zeros(len(data), bool)
    repeated[starts[:-1][same]] = True
    repeated[starts[1:][same]] = True
    rows = []
    for key, start, at, size in zip(runs["text_key"], runs["start"], offsets, sizes):
        first, end = ranges_of(repeated[at : at + size])
        rows += [(key, start + a, start + b) for a, b in zip(first, end)]
    return pd.DataFrame(rows, columns=["text_key", "first", "end"])


def _repeated_by_row(windows: DataFrame) -> DataFrame:
    """The same for windows held as rows."""
    often = windows.groupBy("low", "high").agg(F.count("*").alias("places")).filter("places > 1")
    return windows.join(often, ["low", "high"])


def remove_repeated_bytes(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``documents``: doc_id, n_bytes, n_removed, n_spans, kept (null where nothing goes) and kept_sha256."""
    units = Bytes(window)

    @F.pandas_udf("array<long>")
    def examine(texts: pd.Series) -> pd.Series:
        return pd.Series([minimisers(units, units.hashes(t)) for t in texts])

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    keyed = documents.select("doc_id", F.sha2(text, 256).alias("text_key"), text.alias("text"))
    n_bytes = F.length("text").cast("long").alias("n_bytes")
    examined = stored(keyed.select("doc_id", "text_key", n_bytes, examine("text").alias("minimisers")))
    # A text with copies goes as a whole; one of them stands for all in the search.
    classes = examined.groupBy("text_key").agg(F.count("*").alias("copies"), F.first("minimisers").alias("minimisers"))
    classes = stored(classes)
    each = classes.select("text_key", F.explode("minimisers").alias("minimiser"))
    shared = each.groupBy("minimiser").agg(F.count("*").alias("runs")).filter("runs > 1").select("minimiser")
    suspects = each.join(shared, "minimiser").groupBy("text_key").agg(F.collect_set("minimiser").alias("shared"))
    owned = keyed.select("text_key", F.lit(0).cast("long").alias("owner"), "text")
    texts = stored(owned.join(suspects, "text_key").dropDuplicates(["text_key"]))
    found = repeated_windows(texts, units, _repeated_in_bucket, _repeated_by_row)

    @F.pandas_udf("n_removed long, n_spans long, kept binary, kept_sha256 string")
    def cut(text: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for t, r in zip(text, ranges):
            gone = covered_units([(x["first"], x["end"]) for x in r], window, len(t))
            kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
            rows.append((int(gone.sum()), len(ranges_of(gone)[0]), kept, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept", "kept_sha256"])

    ranges = found.groupBy("text_key").agg(F.collect_list(F.struct("first", "end")).alias("ranges"))
    changed = texts.join(ranges, "text_key").select("text_key", cut("text", "ranges").alias("c")).select("text_key", "c.*")
    result = examined.join(classes.select("text_key", "copies"), "text_key").join(changed, "text_key", "left")
    copied = (F.col("copies") > 1) & (F.col("n_bytes") >= window)
    return result.select(
        "doc_id",
        "n_bytes",
        F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copied, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copied, F.lit(b"")).otherwise(F.col("kept")).alias("kept"),
        F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "text_key")).alias("kept_sha256"),
    )


def remove_repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes each document loses to repeated strings, and a digest of what it keeps."""
    return remove_repeated_bytes(read_table(spark, tables, "documents")).drop("kept")
