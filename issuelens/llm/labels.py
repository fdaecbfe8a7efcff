"""Labelled documents: the held-out fold and a bounded, repeatable training sample."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_REMAINDER = 2


def held_out(doc_id: Column) -> Column:
    """True for the quarter of document ids kept for evaluation; a null id is never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == HELD_OUT_REMAINDER, F.lit(False))


def training_sample(documents: DataFrame, labels: DataFrame, target: str, rows: int, max_bytes: int) -> pd.DataFrame:
    """At most ``rows`` labelled texts outside the held-out fold, as columns ``text`` (bytes) and ``label``.

    The sample is the labelled documents with the smallest hashes of their ids,
    so a rerun learns from the same rows; texts over ``max_bytes`` are left out
    of the sample, which bounds what reaches the driver. Null labels, ids and
    texts are skipped; an id labelled twice counts with its larger label.
    """
    order = F.xxhash64("doc_id")
    chosen = (
        labels.filter(F.col(target).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(target).alias("label"))
        .orderBy(order, "doc_id")
        .limit(rows)
    )
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text")).filter(
        F.length("text") <= max_bytes
    )
    return (
        texts.join(F.broadcast(chosen), "doc_id")  # at most `rows` ids
        .orderBy(order, "doc_id", "text")
        .limit(rows)
        .select("text", "label")
        .toPandas()
    )
