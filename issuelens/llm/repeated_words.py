"""Removal of long word passages that an earlier document already has.

A window is ``WINDOW`` consecutive words. Every word in a window that also
occurs in a document with a smaller doc_id goes. Runs of windows travel to the
bucket of their minimiser, where sorting brings equal windows together.

A null or empty text has no words. Rows without a doc_id come after all others
and never count as earlier. Rows with one doc_id and different texts are judged
each by its own text, and none of them is earlier than the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.llm.passages import Units, covered_units, piece_hashes, ranges_of, repeated_windows
from issuelens.llm.shingles import WordHashes
from issuelens.sources.tables import read_table
from issuelens.workspace import stored

WINDOW = 50
LAST = (1 << 63) - 1  # stands for a missing doc_id


class Words(Units):
    """Words between ASCII white space, unchanged."""

    def __init__(self, window: int = WINDOW):
        super().__init__(window)
        self.known = WordHashes()

    def __reduce__(self) -> tuple:
        return Words, (self.window,)

    def split(self, text: bytes) -> list[bytes]:
        return text.split()

    def pack(self, units: list[bytes]) -> bytes:
        return b" ".join(units)

    def hashes(self, units: list[bytes]) -> np.ndarray:
        return self.known.of(units)


def _earlier_in_bucket(runs: pd.DataFrame, units: Units) -> pd.DataFrame:
    """Windows of whole buckets that a smaller owner has as well, as ranges."""
    windows = [piece_hashes(units.hashes(units.split(run)), units.window) for run in runs["run"]]
    sizes = np.array([len(w) for w in windows])
    window, owner = np.concatenate(windows), np.repeat(runs["owner"].to_numpy(), sizes)
    order = np.lexsort((owner, window))
    new = np.concatenate(([True], np.diff(window[order]) != 0))
    smallest = owner[order][new][np.cumsum(new) - 1]
    later = np.empty(len(window), bool)
    later[order] = smallest < owner[order]
    rows, at = [], 0
    for key, start, size in zip(runs["text_key"], runs["start"], sizes):
        first, end = ranges_of(later[at : at + size])
        rows += [(key, start + a, start + b) for a, b in zip(first, end)]
        at += size
    return pd.DataFrame(rows, columns=["text_key", "first", "end"])


def _earlier_by_row(windows: DataFrame) -> DataFrame:
    """The same for windows held as rows."""
    smallest = windows.groupBy("low", "high").agg(F.min("owner").alias("smallest"), F.max("owner").alias("largest"))
    return windows.join(smallest.filter("smallest < largest"), ["low", "high"]).filter("owner > smallest")


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def remove_repeated_words(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``documents``: doc_id, n_words, n_removed, kept_text (null where nothing goes) and kept_sha256."""
    units = Words(window)

    @F.pandas_udf("n_words long, digest string, minimisers array<long>")
    def examine(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = units.split(text)
                rows.append((len(words), _digest(words), np.unique(units.runs(units.hashes(words))[2]).view(np.int64)))
            yield pd.DataFrame(rows, columns=["n_words", "digest", "minimisers"])

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    owner = F.coalesce("doc_id", F.lit(LAST)).alias("owner")
    keyed = documents.select("doc_id", owner, F.sha2(text, 256).alias("text_key"), text.alias("text"))
    examined = stored(keyed.withColumn("e", examine("text")).select("doc_id", "owner", "text_key", "e.*"))
    # Copies of a text add no windows to those of the smallest owner.
    classes = examined.groupBy("text_key").agg(F.min("owner").alias("owner"), F.first("minimisers").alias("minimisers"))
    each = stored(classes.select("text_key", "owner", F.explode("minimisers").alias("minimiser")))
    shared = each.groupBy("minimiser").agg(F.count("*").alias("texts")).filter("texts > 1").select("minimiser")
    suspects = each.join(shared, "minimiser").groupBy("text_key", "owner").agg(F.collect_list("minimiser").alias("shared"))
    texts = stored(keyed.select("text_key", "owner", "text").join(suspects, ["text_key", "owner"]).dropDuplicates(["text_key"]))
    found = repeated_windows(texts, units, _earlier_in_bucket, _earlier_by_row)

    @F.pandas_udf("n_removed long, kept_text string, kept_sha256 string")
    def cut(text: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for t, r in zip(text, ranges):
            words = units.split(t)
            gone = covered_units([(x["first"], x["end"]) for x in r], window, len(words))
            kept = [w for w, g in zip(words, gone) if not g]
            rows.append((int(gone.sum()), b" ".join(kept).decode(), _digest(kept)))
        return pd.DataFrame(rows, columns=["n_removed", "kept_text", "kept_sha256"])

    ranges = found.groupBy("text_key").agg(F.collect_list(F.struct("first", "end")).alias("ranges"))
    changed = texts.join(ranges, "text_key").select("text_key", cut("text", "ranges").alias("c")).select("text_key", "c.*")
    copy = (F.col("owner") > F.col("first_owner")) & (F.col("n_words") >= window)
    first = classes.select("text_key", F.col("owner").alias("first_owner"))
    result = examined.join(first, "text_key").join(changed, "text_key", "left")
    return result.select(
        "doc_id",
        "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copy, "").otherwise(F.col("kept_text")).alias("kept_text"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"),
    )


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words each document loses to earlier ones, and a digest of what it keeps."""
    return remove_repeated_words(read_table(spark, tables, "documents")).drop("kept_text")
