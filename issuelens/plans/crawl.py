"""What the next crawl of the forge must request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from issuelens.constants import SEARCH_PAGE_LIMIT
from issuelens.sources.tables import read_table

PAGE_SIZE = 100
DATED_SEARCH = r"^(.*) created:(\d{4}-\d{2}-\d{2})\.\.(\d{4}-\d{2}-\d{2})$"


def latest_crawls(log: DataFrame) -> DataFrame:
    """Pages of each target's crawl that fetched a page last."""
    newest = F.max_by("crawl_id", F.struct("fetched_at", "fetch_id")).alias("crawl_id")
    return log.join(log.groupBy("kind", "target").agg(newest), ["kind", "target", "crawl_id"])


def missing_pages(pages: DataFrame, search_limit: int = SEARCH_PAGE_LIMIT) -> DataFrame:
    """Runs of pages not held, up to the end of each target's listing: kind, target, first_page, last_page.

    A listing ends at its first empty page or, without one, at the page after the last held.
    """
    ok = F.col("status") == 200
    empty = F.min(F.when(ok & (F.col("n_items") == 0), F.col("page")))
    ends = pages.groupBy("kind", "target").agg(
        F.coalesce(empty, F.max(F.when(ok, F.col("page"))) + 1, F.lit(1)).alias("page")
    )
    held = pages.where(ok).select("kind", "target", "page").distinct().withColumn("held", F.lit(1))
    marks = held.unionByName(ends.withColumn("held", F.lit(0))).groupBy("kind", "target", "page").agg(
        F.max("held").alias("held"), F.max(F.col("held") == 0).alias("is_end")
    )
    in_order = Window.partitionBy("kind", "target").orderBy("page")
    before = F.coalesce(F.lag("page").over(in_order), F.lit(0))
    ended = F.coalesce(F.max("is_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    last = F.col("page") - F.col("held")  # the end itself is wanted unless held
    last = F.when(F.col("kind") == "search", F.least(last, F.lit(search_limit))).otherwise(last)
    runs = marks.select("kind", "target", (before + 1).alias("first_page"), last.alias("last_page"), ended.alias("ended"))
    return runs.where("not ended and first_page <= last_page").drop("ended")


def _first_page(kind: str, target: Column) -> list[Column]:
    return [F.lit(kind).alias("kind"), target.alias("target"), F.lit(1).alias("first_page"), F.lit(1).alias("last_page")]


def narrower_searches(pages: DataFrame, search_limit: int = SEARCH_PAGE_LIMIT) -> DataFrame:
    """Both halves of the dates of each search that was cut off at its last permitted page."""
    full = "kind = 'search' and status = 200"
    cut = pages.where(full).where((F.col("page") == search_limit) & (F.col("n_items") == PAGE_SIZE)).select("target").distinct()
    part = [F.regexp_extract("target", DATED_SEARCH, i) for i in (1, 2, 3)]
    dated = cut.select(part[0].alias("words"), part[1].try_cast("date").alias("start"), part[2].try_cast("date").alias("end"))
    dated = dated.where("start < end").withColumn("middle", F.expr("date_add(start, cast(datediff(end, start) div 2 as int))"))

    def search(start: Column, end: Column) -> Column:
        return F.concat("words", F.lit(" created:"), start.cast("string"), F.lit(".."), end.cast("string"))

    halves = F.array(search(F.col("start"), F.col("middle")), search(F.date_add("middle", 1), F.col("end")))
    return dated.select(F.explode(halves).alias("target")).distinct()


def plan_crawl(log: DataFrame, repositories: DataFrame) -> DataFrame:
    """Pages to request next, as runs: kind, target, first_page, last_page.

    Failed or missing pages of the latest crawls, the listing of ``repositories``
    (full_name) never crawled, and narrower searches for those with more hits than
    a search returns.
    """
    log = log.where("page >= 1")
    pages = latest_crawls(log)
    crawled = log.select("kind", "target").distinct()
    unlisted = repositories.select(*_first_page("issues", F.col("full_name"))).distinct()
    searches = narrower_searches(pages).select(*_first_page("search", F.col("target")))
    new = unlisted.unionByName(searches).join(crawled, ["kind", "target"], "left_anti")
    return missing_pages(pages).unionByName(new)


def crawl_plan(spark: SparkSession, root: str) -> DataFrame:
    """The plan for the recorded crawls and the repositories found by searches."""
    return plan_crawl(read_table(spark, root, "page_log"), read_table(spark, root, "repo_hits"))


CRAWL_PLAN_SQL = r"""
WITH log AS (SELECT * FROM page_log WHERE page >= 1),
newest AS (SELECT kind, target, crawl_id FROM log
           QUALIFY row_number() OVER (PARTITION BY kind, target ORDER BY fetched_at DESC, fetch_id DESC) = 1),
p AS (SELECT log.* FROM log JOIN newest USING (kind, target, crawl_id)),
e AS (SELECT kind, target,
             coalesce(min(page) FILTER (WHERE status = 200 AND n_items = 0),
                      max(page) FILTER (WHERE status = 200) + 1, 1) AS last FROM p GROUP BY ALL),
w AS (SELECT kind, target, unnest(range(1, last + 1)) AS page FROM e),
m AS (SELECT * FROM w WHERE (kind <> 'search' OR page <= 10)
      AND NOT EXISTS (SELECT 1 FROM p WHERE p.kind = w.kind AND p.target = w.target AND p.page = w.page AND status = 200)),
g AS (SELECT *, page - row_number() OVER (PARTITION BY kind, target ORDER BY page) AS run FROM m),
f AS (SELECT DISTINCT target, regexp_extract(target, '^(.*) created:\d{4}-\d{2}-\d{2}\.\.\d{4}-\d{2}-\d{2}$', 1) AS words,
             try_strptime(regexp_extract(target, 'created:([0-9-]{10})\.\.[0-9-]{10}$', 1), '%Y-%m-%d')::DATE AS a,
             try_strptime(regexp_extract(target, '\.\.([0-9-]{10})$', 1), '%Y-%m-%d')::DATE AS b
      FROM p WHERE kind = 'search' AND status = 200 AND page = 10 AND n_items = 100),
h AS (SELECT words, a, a + (date_diff('day', a, b) // 2)::INTEGER AS m, b FROM f WHERE a < b),
n AS (SELECT 'issues' AS kind, full_name AS target FROM repo_hits
      UNION SELECT 'search', words || ' created:' || a || '..' || m FROM h
      UNION SELECT 'search', words || ' created:' || (m + 1) || '..' || b FROM h)
SELECT kind, target, min(page)::INTEGER AS first_page, max(page)::INTEGER AS last_page FROM g GROUP BY kind, target, run
UNION ALL
SELECT kind, target, 1, 1 FROM n WHERE NOT EXISTS (SELECT 1 FROM log WHERE log.kind = n.kind AND log.target = n.target)
"""
