"""Profiles of the issue table: counts, shares, ranges, histograms and box statistics.

Every profile is a grouped aggregation, so Spark combines partial aggregates
map-side and shuffles only one small row per group and partition. Grand
totals that a share divides by are computed as a second aggregate over the
already-grouped rows (a handful of groups), never by collecting to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuelens.constants import HISTOGRAM_BINS, WHISKER_IQR
from issuelens.functions.formatting import percent_text
from issuelens.workspace import stored


def issue_count(issues: DataFrame) -> DataFrame:
    """One row: n = rows of the table, repeated rows counted each time."""
    return issues.agg(F.count(F.lit(1)).alias("n"))


def count_by_language(issues: DataFrame) -> DataFrame:
    """Rows per non-null language; '' is a group of its own, values compared exactly."""
    return issues.where(F.col("language").isNotNull()).groupBy("language").agg(F.count(F.lit(1)).alias("n"))


def count_by_class(issues: DataFrame) -> DataFrame:
    """Rows per non-null resolution class."""
    return (
        issues.where(F.col("duration_class").isNotNull())
        .groupBy("duration_class")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def duration_frequency(issues: DataFrame) -> DataFrame:
    """Rows per duration in days; null durations form one group."""
    return issues.groupBy("duration").agg(F.count(F.lit(1)).alias("n"))


def duration_range(issues: DataFrame) -> DataFrame:
    """Least and greatest non-null duration, in one pass; both null when none."""
    return issues.agg(F.min("duration").alias("min_duration"), F.max("duration").alias("max_duration"))


def missing_label_count(issues: DataFrame) -> DataFrame:
    """Rows without a resolution class."""
    return issues.agg(F.count_if(F.col("duration_class").isNull()).alias("n"))


def profile_issue_table(issues: DataFrame) -> DataFrame:
    """Headline profile in one scan: rows, duration range, labelled and unlabelled rows."""
    return issues.agg(
        F.count(F.lit(1)).alias("issue_count"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
        F.count_if(F.col("duration_class").isNull()).alias("missing_label_count"),
        F.count_if(F.col("duration_class").isNotNull()).alias("labelled_count"),
    )


def _share(grouped: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Add pct = 100 x n / sum(n) within ``partition_cols`` over already-grouped rows."""
    w = Window.partitionBy(*partition_cols) if partition_cols else Window.partitionBy()
    return grouped.withColumn("pct", F.col("n") * F.lit(100.0) / F.sum("n").over(w))


def class_share(issues: DataFrame) -> DataFrame:
    """Each class's rows and percentage of all rows, null class included as a group.

    The window that supplies the total runs over the grouped result, at most
    one row per class, so its single partition is tiny at any scale.
    """
    grouped = issues.groupBy("duration_class").agg(F.count(F.lit(1)).alias("n"))
    return _share(grouped, [])


def format_share(issues: DataFrame, decimals: int = 2) -> DataFrame:
    """class_share's percentage as text, e.g. '45.00%', rounded half up on the exact fraction."""
    grouped = issues.groupBy("duration_class").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return grouped.select("duration_class", percent_text(F.col("n"), total, decimals).alias("pct_text"))


def class_share_by_language(issues: DataFrame) -> DataFrame:
    """Class mix within each non-null language; pct sums to 100 per language."""
    grouped = (
        issues.where(F.col("language").isNotNull())
        .groupBy("language", "duration_class")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _share(grouped, ["language"])


def ordered_counts(issues: DataFrame) -> DataFrame:
    """Language, duration and class counts with their display position.

    Languages and classes are ordered by count descending then key; durations by
    value with the null group first. Positions come from windows over the
    grouped counts, which hold one row per distinct key.
    """
    lang = count_by_language(issues).select(
        F.lit("language").alias("measure"),
        F.col("language").alias("key"),
        "n",
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("language"))).alias("position"),
    )
    dur = duration_frequency(issues).select(
        F.lit("duration").alias("measure"),
        F.col("duration").cast("string").alias("key"),
        "n",
        F.row_number().over(Window.orderBy(F.asc_nulls_first("duration"))).alias("position"),
    )
    cls = count_by_class(issues).select(
        F.lit("class").alias("measure"),
        F.col("duration_class").cast("string").alias("key"),
        "n",
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("duration_class"))).alias("position"),
    )
    return lang.unionByName(dur).unionByName(cls).withColumn("position", F.col("position").cast("int"))


def preview(issues: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows ordered by every column ascending, nulls first, with a position.

    ``orderBy(...).limit(n)`` plans as a top-k (TakeOrderedAndProject): each
    partition keeps only its n best rows, so no full sort or shuffle happens.
    """
    cols = issues.columns
    top = issues.orderBy(*[F.asc_nulls_first(c) for c in cols]).limit(n)
    w = Window.orderBy(*[F.asc_nulls_first(c) for c in cols])
    return top.select(F.row_number().over(w).cast("int").alias("position"), *cols)


def duration_histogram(issues: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts of non-null durations in ``bins`` equal-width bins from min to max.

    The bin of x is min(bins, floor(bins (x - lo) / (hi - lo)) + 1), computed in
    exact integer arithmetic; when lo = hi every value lands in the middle bin
    of width 1/bins around lo. Empty bins are kept with n = 0; no values gives no
    rows. The issues are read once, to count each duration.
    """
    counts = stored(
        issues.where(F.col("duration").isNotNull())
        .groupBy(F.col("duration").cast("long").alias("x"))
        .agg(F.count(F.lit(1)).alias("n")),
        "duration-counts",
    )
    rng = counts.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).where("lo is not null")
    spread = F.col("hi") > F.col("lo")
    place = F.when(spread, F.least(F.lit(bins), F.expr(f"{bins} * (x - lo) div (hi - lo)") + 1)).otherwise(bins // 2 + 1)
    counted = counts.crossJoin(F.broadcast(rng)).groupBy(place.cast("int").alias("bin")).agg(F.sum("n").alias("n"))

    def edge(k: Column) -> Column:
        wide = F.col("lo") + k * (F.col("hi") - F.col("lo")).cast("double") / F.lit(bins)
        return F.when(spread, wide).otherwise(F.col("lo") - 0.5 + k / F.lit(float(bins)))

    grid = rng.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(F.broadcast(counted), "bin", "left").select(  # one row per bin
        "bin",
        edge(F.col("bin") - 1).alias("bin_lo"),
        edge(F.col("bin")).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def stars_vs_duration(issues: DataFrame) -> DataFrame:
    """Rows per (stars, duration) pair where both are present: the scatter's points."""
    return (
        issues.where(F.col("stars").isNotNull() & F.col("duration").isNotNull())
        .groupBy("stars", "duration")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def stars_duration_correlation(issues: DataFrame) -> DataFrame:
    """Pearson r of stars and duration; null (never an error) for n < 2 or a constant column.

    Uses single-pass moment aggregates rather than ``corr``, which raises on a
    constant column under ANSI mode.
    """
    pairs = issues.where(F.col("stars").isNotNull() & F.col("duration").isNotNull()).select(
        F.col("stars").cast("double").alias("x"), F.col("duration").cast("double").alias("y")
    )
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("x", "y").alias("cxy"),
        F.stddev_samp("x").alias("sx"),
        F.stddev_samp("y").alias("sy"),
    )
    raw = F.try_divide(F.col("cxy"), F.col("sx") * F.col("sy"))
    r = F.when(
        (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), raw)),
    )
    return agg.select("n", r.alias("r"))


def box_stats(values: DataFrame, group: str, value: str, whisker: float = WHISKER_IQR) -> DataFrame:
    """Box-plot statistics of ``value`` per ``group``.

    Quartiles interpolate linearly at position p(n-1) of the sorted values
    (``percentile``); whiskers are the most extreme values inside the
    1.5 x IQR fences, and n_outliers counts values beyond them. The values are
    read once, to count each distinct one per group; all else comes from those
    counts, so a group with very many rows costs no more than its distinct values.
    """
    counts = stored(
        values.where(F.col(group).isNotNull() & F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("_n")),
        "value-counts",
    )
    quarters = F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_n"))
    quart = counts.groupBy(group).agg(F.sum("_n").alias("n"), quarters.alias("q"))
    quart = quart.select(group, "n", *(F.col("q")[k].alias(name) for k, name in enumerate(("q1", "median", "q3"))))
    reach = whisker * (F.col("q3") - F.col("q1"))
    inside = F.col(value).between(F.col("q1") - reach, F.col("q3") + reach)
    return (
        counts.join(quart, group)
        .groupBy(group, "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(inside, F.col(value))).alias("whisker_lo"),
            F.max(F.when(inside, F.col(value))).alias("whisker_hi"),
            F.sum(F.when(inside, 0).otherwise(F.col("_n"))).alias("n_outliers"),
        )
    )


def box_stars_by_language(issues: DataFrame) -> DataFrame:
    """Box statistics of stars per language, counting stars once per stored issue."""
    return box_stats(issues, "language", "stars")


def box_duration_by_class(issues: DataFrame) -> DataFrame:
    """Box statistics of resolution duration per resolution class."""
    return box_stats(issues, "duration_class", "duration")


def approx_quantiles(
    values: DataFrame, group: str, value: str, probs: list[float], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles per group with a bounded-memory sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group whose
    rank error is at most n / accuracy, merging partial summaries map-side;
    the result is always one of the group's values.
    """
    vals = values.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    return vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value), F.array(*[F.lit(p) for p in probs]), accuracy).alias("q"),
    )


def approx_box_stars_by_language(issues: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate star quartiles per language; n is exact."""
    q = approx_quantiles(issues, "language", "stars", [0.25, 0.5, 0.75], accuracy)
    return q.select(
        "language", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )


def approx_duration_quantiles(issues: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate duration deciles per resolution class; one row per (class, p)."""
    probs = [round(0.1 * k, 1) for k in range(1, 10)]
    q = approx_quantiles(issues, "duration_class", "duration", probs, accuracy)
    return q.select(
        "duration_class",
        F.posexplode("q").alias("i", "value"),
        "n",
    ).select(
        "duration_class",
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
        "n",
        F.col("value").cast("int").alias("value"),
    )
