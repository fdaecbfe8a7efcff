"""Exact stratified train/test split at any scale.

The test set holds T = ceil(f N) rows; class c gets floor(T n_c / N) of them
plus one more for the classes with the largest remainders (ties to the smaller
class value), so class proportions match as closely as integers allow.

Rows are ordered within their class by a seeded 64-bit hash of their content,
and each class is cut at the hash of its last test row. Counts per (class, hash
bucket) tell which bucket holds that row, and only this bucket is looked at
hash by hash. With one cut per class known, every row is labelled where it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from issuelens.constants import SPLIT_SEED, TEST_FRACTION
from issuelens.workspace import stored

BUCKET_BITS = 12


def class_quotas(counts: DataFrame, label: str, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """(label, n, quota) from per-class counts, by largest remainder.

    Works on the grouped table (one row per class) with windows over it.
    """
    num, den = _fraction(test_fraction)
    all_rows = Window.partitionBy()
    c = counts.withColumn("_total", F.sum("n").over(all_rows))
    # test rows = ceil(num * total / den), exactly in integers
    c = c.withColumn("_test", F.expr(f"(_total * {num} + {den} - 1) div {den}"))
    c = c.withColumn("_base", F.expr("(_test * n) div _total")).withColumn("_rem", F.expr("(_test * n) % _total"))
    c = c.withColumn("_left", F.col("_test") - F.sum("_base").over(all_rows))
    rank = F.row_number().over(Window.orderBy(F.desc("_rem"), F.asc(label)))
    c = c.withColumn("_r", rank)
    quota = F.col("_base") + F.when(F.col("_r") <= F.col("_left"), 1).otherwise(0)
    return c.select(label, "n", quota.cast("long").alias("quota"))


def _fraction(f: float) -> tuple[int, int]:
    from fractions import Fraction

    fr = Fraction(str(f)).limit_denominator(10**6)
    return fr.numerator, fr.denominator


def row_hash(df: DataFrame, seed: int = SPLIT_SEED) -> Column:
    """A seeded hash of the whole row: the same rows and seed give the same split."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def _cuts(rows: DataFrame, label: str, test_fraction: float, bucket_bits: int) -> list[Row]:
    """Per class with test rows: the hash of the last one, rows with that hash, and how many of them are test rows.

    ``rows`` holds the label and the hash ``_h``. One row per class is returned.
    """
    bucket = F.shiftright(F.col("_h"), 64 - bucket_bits)
    buckets = stored(rows.groupBy(label, bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_cnt")), "split-buckets")
    quotas = class_quotas(buckets.groupBy(label).agg(F.sum("_cnt").alias("n")), label, test_fraction)
    upto = Window.partitionBy(label).orderBy("_b")
    last = (
        buckets.withColumn("_before", F.sum("_cnt").over(upto) - F.col("_cnt"))
        .join(quotas.select(label, "quota"), label)
        .where("_before < quota and quota <= _before + _cnt")
        .select(label, F.col("_b").alias("_last"), (F.col("quota") - F.col("_before")).alias("_take"))
    )
    hashes = rows.join(F.broadcast(last), label).where(bucket == F.col("_last"))  # one bucket per class
    counted = hashes.groupBy(label, "_h", "_take").agg(F.count(F.lit(1)).alias("same"))
    before = F.sum("same").over(Window.partitionBy(label).orderBy("_h")) - F.col("same")
    return (
        counted.withColumn("_before", before)
        .where("_before < _take and _take <= _before + same")
        .select(F.col(label).alias("label"), F.col("_h").alias("hash"), "same", (F.col("_take") - F.col("_before")).alias("take"))
        .collect()
    )


def stratified_split(
    df: DataFrame,
    label: str = "duration_class",
    test_fraction: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """``df`` with a ``split`` column, 'train' or 'test'; rows with a null label are dropped."""
    rows = df.where(F.col(label).isNotNull()).withColumn("_h", row_hash(df, seed))
    test, shared, repeats = F.lit(False), F.lit(False), None
    for cut in _cuts(rows.select(label, "_h"), label, test_fraction, bucket_bits):
        of_class = F.col(label) == cut["label"]
        whole = cut["take"] == cut["same"]
        test |= of_class & ((F.col("_h") <= cut["hash"]) if whole else (F.col("_h") < cut["hash"]))
        if not whole:  # repeats of one row lie on both sides of the cut
            shared |= of_class & (F.col("_h") == cut["hash"])
            at_cut = rows.where(of_class & (F.col("_h") == cut["hash"]))
            rank = F.row_number().over(Window.partitionBy(label).orderBy("_h"))
            split = at_cut.withColumn("split", F.when(rank <= cut["take"], "test").otherwise("train"))
            repeats = split if repeats is None else repeats.unionByName(split)
    labelled = rows.where(~shared).withColumn("split", F.when(test, "test").otherwise("train"))
    return (labelled if repeats is None else labelled.unionByName(repeats)).drop("_h")
