"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is fitted on a bounded sample of the vectors: each node splits its
vectors into ``BRANCHES`` clusters by direction, down to leaves of a few. Every
vector is then filed in its leaf. A query walks the tree best bin first: a
priority queue holds the branches not taken, and the closest one is always
opened next, so leaves come in the order of their promise. How many leaves a
query visits is calibrated: for some queries the true neighbours are looked up
among all vectors, and the visits widen until ``RECALL`` of them would be found.
Within the leaves visited, every vector is compared exactly.

Vectors that are null, empty, zero, or hold a null or non-finite component take
no part, neither do those with another number of components than most. Copies of
a vector are filed once, with the smallest of their ids. Equal cosines go by
ascending id. Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuelens.sources.tables import read_table
from issuelens.workspace import stored

LISTED = 5
SAMPLE = 20_000
SAMPLE_BYTES = 64_000_000
BRANCHES = 16
LEAF = 24
RECALL = 0.96
CALIBRATED = 200
#: Vectors and queries that one task compares at a time.
VECTORS_TOGETHER = 20_000
QUERIES_TOGETHER = 2_000
#: Neighbours looked up by fast arithmetic beyond those wanted, before exact cosines decide.
SPARE = 4


def _matrix(vectors: Iterable) -> np.ndarray:
    """Vectors as rows, in double precision."""
    return np.array([np.asarray(v, np.float64) for v in vectors])


def _directions(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the row of ``b`` beside it; equal pairs of rows give equal values."""
    norms = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
    return (a * b).sum(axis=1) / norms


def _clusters(rows: np.ndarray, draw: np.random.Generator, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """k-means by direction: the clusters' centres and each row's cluster."""
    centres = rows[draw.choice(len(rows), min(BRANCHES, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        used, nearest = np.unique(nearest, return_inverse=True)
        sums = np.zeros((len(used), rows.shape[1]))
        np.add.at(sums, nearest, rows)
        centres = sums / np.maximum(np.sqrt((sums * sums).sum(axis=1, keepdims=True)), 1e-300)
    used, nearest = np.unique((rows @ centres.T).argmax(axis=1), return_inverse=True)
    return centres[used], nearest


@dataclass
class Tree:
    """Nodes by number, the first being the root; a node without children is a leaf."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int = 5) -> Tree:
        """The tree of a sample of directions."""
        tree, draw = cls(), np.random.default_rng(seed)
        tree._grow(sample, draw)
        return tree

    def _grow(self, rows: np.ndarray, draw: np.random.Generator) -> int:
        node = len(self.centres)
        self.centres.append(rows[:0])
        self.children.append(np.empty(0, np.int64))
        if len(rows) > LEAF:
            centres, nearest = _clusters(rows, draw)
            if len(centres) > 1:
                self.centres[node] = centres
                self.children[node] = np.array([self._grow(rows[nearest == c], draw) for c in range(len(centres))])
        return node

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each direction: the closest branch at every node."""
        leaf = np.zeros(len(rows), np.int64)
        waiting = [(0, np.arange(len(rows)))]
        while waiting:
            node, members = waiting.pop()
            leaf[members] = node
            if len(self.children[node]) and len(members):
                nearest = (rows[members] @ self.centres[node].T).argmax(axis=1)
                waiting += [(int(child), members[nearest == c]) for c, child in enumerate(self.children[node])]
        return leaf

    def leaves(self, direction: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            node = heappop(queue)[1]
            if not len(self.children[node]):
                yield node
            for distance, child in zip((-self.centres[node] @ direction).tolist(), self.children[node].tolist()):
                heappush(queue, (distance, child))


def usable(vectors: DataFrame) -> DataFrame:
    """The vectors (vec_id, embedding) that can be compared, as doubles."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    typed = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    typed = typed.filter("vec_id is not null").filter(finite & F.exists("embedding", lambda x: x != 0))
    sizes = typed.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"))
    most = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    return typed.filter(F.size("embedding") == (most["size"] if most else 0))


def _lowest(vectors: DataFrame, rows: int) -> pd.DataFrame:
    """The ``rows`` vectors whose ids hash lowest."""
    return vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).toPandas()


def build_index(vectors: DataFrame, tree: Tree, copies: int) -> DataFrame:
    """Every distinct vector in its leaf: leaf, embedding and the ``copies`` smallest ids it has."""

    def file(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield rows.assign(leaf=tree.file(_directions(_matrix(rows["embedding"]))))

    filed = vectors.mapInPandas(file, "vec_id long, embedding array<double>, leaf long")
    same = Window.partitionBy("embedding").orderBy("vec_id")
    few = filed.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= copies)
    return stored(few.groupBy("embedding").agg(F.min("leaf").alias("leaf"), F.array_sort(F.collect_list("vec_id")).alias("ids")))


def _nearest(queries: pd.DataFrame, vectors: pd.DataFrame, limit: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """The ``limit`` nearest of ``vectors`` to each query, over blocks of (places of queries, places of vectors) to compare."""
    if not pairs:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "leaf": []})
    asked, filed = _matrix(queries["embedding"]), _matrix(vectors["embedding"])
    asked_directions, directions = _directions(asked), _directions(filed)
    found = []
    for q, v in pairs:
        close = asked_directions[q] @ directions[v].T
        width = min(limit + 1 + SPARE, len(v))
        top = np.argpartition(-close, width - 1, axis=1)[:, :width]
        found.append((np.repeat(q, width), v[top].ravel(), np.take_along_axis(close, top, axis=1).ravel()))
    q, v, close = map(np.concatenate, zip(*found))
    order = np.lexsort((-close, q))
    q, v = q[order], v[order]
    first = np.searchsorted(q, q)
    kept = np.arange(len(q)) - first < limit + 1 + SPARE
    q, v = q[kept], v[kept]
    named = pd.DataFrame(
        {
            "query_id": queries["query_id"].to_numpy()[q],
            "vec_id": vectors["ids"].to_numpy()[v],
            "score": cosines(asked[q], filed[v]),
            "leaf": vectors["leaf"].to_numpy()[v],
        }
    ).explode("vec_id")
    named = named[named["vec_id"] != named["query_id"]].astype({"vec_id": "int64"})
    named = named.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return named.groupby("query_id").head(limit)


FOUND = "query_id long, vec_id long, score double, leaf long"


def _first(found: DataFrame, limit: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= limit)


def true_neighbours(index: DataFrame, queries: pd.DataFrame, limit: int) -> DataFrame:
    """The nearest of all vectors to a bounded number of ``queries`` (query_id, embedding), without the tree."""

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        everyone = np.arange(len(queries))
        for rows in batches:
            if len(rows):
                yield _nearest(queries, rows, limit, [(everyone, np.arange(len(rows)))])

    return _first(index.mapInPandas(compare, FOUND), limit)


def calibrated_visits(tree: Tree, index: DataFrame, queries: pd.DataFrame, limit: int, recall: float) -> int:
    """The number of leaves to visit so that ``recall`` of the true neighbours of ``queries`` is found."""
    truth = true_neighbours(index, queries, limit).toPandas()
    order = {}
    for query, direction in zip(queries["query_id"], _directions(_matrix(queries["embedding"]))):
        order[query] = {leaf: place for place, leaf in enumerate(tree.leaves(direction))}
    needed = np.array([order[q][leaf] for q, leaf in zip(truth["query_id"], truth["leaf"])])
    visits = 1
    while (needed < visits).mean() < recall:
        visits += max(1, visits // 8)
    return visits


@dataclass
class Parts:
    """Leaves joined to parts of about ``VECTORS_TOGETHER`` vectors; a larger leaf is spread over several parts."""

    first: dict[int, int]
    number: dict[int, int]
    size: dict[int, int]

    @classmethod
    def of(cls, sizes: dict[int, int], together: int) -> Parts:
        first, number, part, filled = {}, {}, 0, 0
        for leaf, size in sorted(sizes.items()):
            if filled and filled + size > together:
                part, filled = part + 1, 0
            first[leaf], number[leaf] = part, -(-size // together)
            part, filled = part + number[leaf] - 1, filled + size if number[leaf] == 1 else together
        return cls(first, number, sizes)


def _lookup(values: dict[int, int], key: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), key)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, limit: int = LISTED, recall: float = RECALL, sample: int = SAMPLE
) -> DataFrame:
    """The ``limit`` nearest of ``vectors`` (vec_id, embedding) to each one that ``is_query`` marks.

    Returns query_id, rank, vec_id and score, the cosine.
    """
    vectors = stored(usable(vectors))
    size = vectors.select(F.size("embedding")).first()
    rows = min(sample, SAMPLE_BYTES // (8 * size[0])) if size else 0
    fitted = _lowest(vectors, rows)["embedding"]
    tree = Tree.fit(_directions(_matrix(fitted)) if len(fitted) else np.empty((0, 1)))
    index = build_index(vectors, tree, limit + 1)
    queries = vectors.filter(is_query).withColumnRenamed("vec_id", "query_id")
    trial = _lowest(vectors.filter(is_query), CALIBRATED).rename(columns={"vec_id": "query_id"})
    if not len(trial):
        return _first(vectors.sparkSession.createDataFrame([], FOUND), limit).select("query_id", "rank", "vec_id", "score")
    visits = calibrated_visits(tree, index, trial, limit, recall)
    parts = Parts.of({r["leaf"]: r["n"] for r in index.groupBy("leaf").agg(F.count("*").alias("n")).collect()}, VECTORS_TOGETHER)
    asked = stored(queries.mapInPandas(_visitor(tree, parts, visits, limit), "query_id long, embedding array<double>, part long, leaves array<long>"))
    return _first(_compare(asked, index, parts, limit), limit).select("query_id", "rank", "vec_id", "score")


def _visitor(tree: Tree, parts: Parts, visits: int, limit: int) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Rows of queries become one row for each part they visit, with the leaves to look into there."""

    def visit(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for query, vector in zip(rows["query_id"], rows["embedding"]):
                wanted: dict[int, list[int]] = {}
                seen = 0
                for place, leaf in enumerate(tree.leaves(_directions(vector[None])[0])):
                    if place >= visits and seen > limit:
                        break
                    seen += parts.size.get(leaf, 0)
                    for part in range(parts.number.get(leaf, 0)):
                        wanted.setdefault(parts.first[leaf] + part, []).append(leaf)
                out += [(query, vector, part, leaves) for part, leaves in wanted.items()]
            yield pd.DataFrame(out, columns=["query_id", "embedding", "part", "leaves"])

    return visit


def _compare(asked: DataFrame, index: DataFrame, parts: Parts, limit: int) -> DataFrame:
    """Compare the queries of each part with the vectors of the leaves they visit.

    A part that many queries visit is compared with them in several groups.
    """
    waiting = asked.groupBy("part").agg(F.count("*").alias("n")).collect()  # one row per VECTORS_TOGETHER vectors
    groups = {r["part"]: -(-r["n"] // QUERIES_TOGETHER) for r in waiting}
    spread = F.pmod(F.xxhash64("query_id"), _lookup(groups, F.col("part"))).cast("long").alias("group")
    part = _lookup(parts.first, F.col("leaf")) + F.pmod(F.xxhash64("embedding"), _lookup(parts.number, F.col("leaf")))
    part = part.cast("long")  # keys must have one type to meet
    filed = index.withColumn("part", part).withColumn("groups", _lookup(groups, F.col("part"))).filter("groups is not null")
    group = F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups").cast("long") - 1)).alias("group")
    filed = filed.select("leaf", "ids", "embedding", "part", group)

    def compare(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        members = vectors.groupby("leaf").indices
        visitors = queries["leaves"].explode().reset_index(drop=True).to_frame("leaf")
        visitors["query"] = np.repeat(np.arange(len(queries)), queries["leaves"].map(len))
        pairs = [(v["query"].to_numpy(), members[leaf]) for leaf, v in visitors.groupby("leaf") if leaf in members]
        return _nearest(queries, vectors, limit, pairs)

    return asked.select("*", spread).groupBy("part", "group").cogroup(filed.groupBy("part", "group")).applyInPandas(compare, FOUND)


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest neighbours of every fiftieth vector of the ``embeddings`` table among all others."""
    return nearest_neighbours(read_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)
