"""What each merge changes in the issue table, and a profile kept current from these changes alone.

A merge replaces an issue's row if it brings a newer version. Its change feed
holds the row that came and the one that went; counted with opposite signs,
they are all a profile needs. The signed counts of a merge are few rows
however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuelens.sources.tables import read_table
from issuelens.workspace import stored

PROFILED = ["language", "duration_class", "duration"]
CLASSES = range(1, 6)


def merge_changes(versions: DataFrame) -> DataFrame:
    """Rows that merging ``versions`` batch by batch puts in and takes out: batch_id, issue_id, n and the profiled columns.

    n is 1 for the row that came, -1 for the one it replaced. An issue's newest
    version is the one that landed last, of these the last by batch and row. One
    that arrives after a newer one changes nothing.
    """
    version = F.struct("landed_at", "batch_id", "row_no", *PROFILED)
    merged = versions.groupBy("issue_id", "batch_id").agg(F.max(version).alias("new"))
    earlier = Window.partitionBy("issue_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    replaced = merged.withColumn("old", F.max("new").over(earlier)).where("old is null or new > old")

    def row(side: str, n: int):
        return F.struct(F.lit(n).alias("n"), *[F.col(f"{side}.{c}").alias(c) for c in PROFILED])

    both = F.when(F.col("old").isNull(), F.array(row("new", 1))).otherwise(F.array(row("new", 1), row("old", -1)))
    return replaced.select("batch_id", "issue_id", F.inline(both))


def signed_counts(changes: DataFrame) -> DataFrame:
    """Rows gained or lost per merge and combination of profiled columns."""
    return changes.groupBy("batch_id", *PROFILED).agg(F.sum("n").alias("n")).where("n != 0")


def _duration_bounds(counts: DataFrame, merges: DataFrame) -> DataFrame:
    """Least and greatest duration in the table after each merge: merge, min_duration, max_duration.

    A duration is present from a merge that leaves its count above zero to the
    next one that changes it. Each such stretch is cut into blocks of 1, 2, 4...
    merges that start at multiples of their length, and a merge looks up the one
    block of each length that holds it. So neither side grows with the length of
    a stretch.
    """
    in_time = Window.partitionBy("duration").orderBy("merge")
    changed = counts.where("duration is not null").join(merges, "batch_id").groupBy("duration", "merge", "merges").agg(F.sum("n").alias("n"))
    stretches = changed.select(
        "duration",
        F.sum("n").over(in_time).alias("present"),
        F.col("merge").alias("first"),
        F.coalesce(F.lead("merge").over(in_time), F.col("merges")).alias("end"),
    ).where("present > 0")
    fitting = F.expr("explode(sequence(0, cast(floor(log2(end - first)) as int)))")
    ends = stretches.select("duration", "first", "end", fitting.alias("level")).selectExpr(
        "duration", "level", "-((-first) >> level) as first", "end >> level as end"
    ).where("first < end")
    blocks = ends.selectExpr(
        "duration", "level", "explode(array(if(first % 2 = 1, first, null), if(end % 2 = 1, end - 1, null))) as block"
    )
    bounds = blocks.where("block is not null").groupBy("level", "block").agg(F.min("duration").alias("least"), F.max("duration").alias("most"))
    levels = merges.selectExpr("merge", "explode(sequence(0, cast(floor(log2(merges)) as int))) as level")
    return (
        levels.withColumn("block", F.expr("merge >> level"))
        .join(bounds, ["level", "block"])
        .groupBy("merge")
        .agg(F.min("least").alias("min_duration"), F.max("most").alias("max_duration"))
    )


def profile_after_merges(counts: DataFrame, batches: DataFrame) -> DataFrame:
    """The table's profile after each of ``batches`` (batch_id), from the signed counts of the merges.

    Only sums per merge are put in order, one row each.
    """
    merges = batches.distinct().select(
        "batch_id",
        (F.row_number().over(Window.orderBy("batch_id")) - 1).cast("long").alias("merge"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("merges"),
    )
    sums = {"issue_count": F.lit(True), "missing_label_count": F.col("duration_class").isNull()}
    sums |= {f"class_{k}": F.col("duration_class") == k for k in CLASSES}
    gained = counts.groupBy("batch_id").agg(*[F.sum(F.when(test, F.col("n"))).alias(name) for name, test in sums.items()])
    so_far = Window.orderBy("merge")
    totals = merges.join(gained, "batch_id", "left").select(
        "batch_id", "merge", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in sums]
    )
    return totals.join(_duration_bounds(counts, merges), "merge", "left").drop("merge")


def languages_after_merges(counts: DataFrame) -> DataFrame:
    """Issues per language after each merge that changed their number: batch_id, language, issue_count."""
    gained = counts.groupBy("language", "batch_id").agg(F.sum("n").alias("n")).where("n != 0")
    so_far = Window.partitionBy("language").orderBy("batch_id")
    return gained.select("batch_id", "language", F.sum("n").over(so_far).alias("issue_count"))


def _merged_counts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    versions = read_table(spark, root, "store_batches")
    return stored(signed_counts(merge_changes(versions)), "merge-counts"), versions.select("batch_id")


def incremental_issue_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, classes and duration range of the issue table after every merge of an ingested batch."""
    return profile_after_merges(*_merged_counts(spark, root))


def incremental_language_counts(spark: SparkSession, root: str) -> DataFrame:
    """Issues per language after every merge that changed their number."""
    return languages_after_merges(_merged_counts(spark, root)[0])


# The whole table as it stood after each merge.
_TABLES = """
t AS (SELECT b.batch_id AS merge, s.* FROM (SELECT DISTINCT batch_id FROM store_batches) b
      JOIN store_batches s ON s.batch_id <= b.batch_id
      QUALIFY row_number() OVER (PARTITION BY b.batch_id, issue_id ORDER BY landed_at DESC, s.batch_id DESC, row_no DESC) = 1)
"""

INCREMENTAL_ISSUE_PROFILE_SQL = f"""
WITH {_TABLES}
SELECT merge AS batch_id, count(*) AS issue_count, count(*) FILTER (duration_class IS NULL) AS missing_label_count,
       count(*) FILTER (duration_class = 1) AS class_1, count(*) FILTER (duration_class = 2) AS class_2,
       count(*) FILTER (duration_class = 3) AS class_3, count(*) FILTER (duration_class = 4) AS class_4,
       count(*) FILTER (duration_class = 5) AS class_5, min(duration) AS min_duration, max(duration) AS max_duration
FROM t GROUP BY merge
"""

INCREMENTAL_LANGUAGE_COUNTS_SQL = f"""
WITH {_TABLES},
c AS (SELECT merge, language, count(*) AS n FROM t GROUP BY ALL),
a AS (SELECT m.merge, l.language, coalesce(n, 0) AS n
      FROM (SELECT DISTINCT merge FROM t) m CROSS JOIN (SELECT DISTINCT language FROM c) l
      LEFT JOIN c ON c.merge = m.merge AND c.language IS NOT DISTINCT FROM l.language)
SELECT merge, language, n FROM a
QUALIFY n != coalesce(lag(n) OVER (PARTITION BY language ORDER BY merge), 0)
"""
