"""Connected components of a link table that may be larger than any machine."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelens.workspace import stored


def union_find(links: pd.DataFrame) -> pd.DataFrame:
    """Reduce links (``a``, ``b``) to one link from each node to the smallest node it reaches here."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(links["a"].tolist(), links["b"].tolist()):
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    nodes = list(parent)
    reduced = pd.DataFrame({"a": nodes, "b": [root(x) for x in nodes]}, dtype="int64")
    return reduced[reduced["a"] != reduced["b"]]


def _shrink(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for links in batches:
        yield union_find(links)


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Relink neighbours of each node to the smallest of them and the node itself."""
    both = links if not larger_only else links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    relinked = both.join(smallest, "a")
    if larger_only:
        return relinked.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    kept = relinked.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return kept.unionAll(smallest.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``id`` and ``component``, the smallest id it reaches.

    ``links`` holds undirected links as longs ``a`` and ``b``. Each batch is
    first reduced by union-find; then all nodes are relinked to their smallest
    neighbour, among larger and among smaller ones in turn, until every
    component is a star around its smallest node. The number of rounds grows
    with the logarithm of a component's diameter.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b")
    links = stored(links.mapInPandas(_shrink, "a long, b long").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = stored(_to_smallest(_to_smallest(links, True).distinct(), False).distinct())
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
