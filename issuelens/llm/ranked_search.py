"""Ranked lexical search over posting lists with range-maximum tables.

Every posting carries its impact, what its term adds to the document's score. A
sparse table over each posting list gives the largest impact within any range of
documents, and the sum over a query's terms bounds every score in that range.
The search takes the most promising range first, scores the document that holds
its largest impact and splits the range there. It ends once no range left can
hold a better document than those found. Ranges of a few documents are scored
outright.

The corpus is searched in shards of ``SHARD`` documents; each keeps its best, and
the best of all shards are the result. Queries are taken in blocks of
``QUERIES_AT_ONCE``, so tasks hold a bounded number of them.

Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z
lower-cased. Null texts have none; documents without terms do not count. Repeated
query rows count once, those sharing an id with different texts are answered each
on its own. Equal scores go by ascending ``doc_id``. Documents need a ``doc_id``;
those without one are counted in the statistics, but never found. Other columns
play no part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heappop, heappush
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuelens.sources.tables import read_table
from issuelens.workspace import stored

LISTED = 20
SHARD = 8192
QUERIES_AT_ONCE = 2000
#: Ranges of at most this many documents are scored outright, and so many ranges are looked at together.
SMALL = 256
TOGETHER = 16
CHARACTERS = 2_000_000

BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
FOUND = "query long, doc_id long, score long"


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of ``texts`` in order, and the place of the text that each is from."""
    lower = pc.replace_substring_regex(pc.ascii_lower(texts.cast(pa.large_string())), BETWEEN_TERMS, " ")
    split = pc.split_pattern(lower, " ")
    terms, text = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.not_equal(terms, "")
    return terms.filter(real), text.filter(real).to_numpy(zero_copy_only=False)


def index_documents(vocabulary: list[str], batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document with terms: doc_id, their number, and which of ``vocabulary`` it holds how often."""
    known = pa.array(vocabulary, pa.large_string())
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)) // CHARACTERS
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for start, end in zip(cuts, cuts[1:]):
            terms, text = split_terms(batch["text"].take(pa.array(range(start, end))))  # string functions misread slices
            sizes = np.bincount(text, minlength=end - start)
            found = pc.index_in(terms, value_set=known)
            hit = found.is_valid()
            pairs = text[hit.to_numpy(zero_copy_only=False)] * len(known) + found.filter(hit).to_numpy(zero_copy_only=False)
            pairs, times = np.unique(pairs.astype(np.int64), return_counts=True)
            offsets = pa.array(np.searchsorted(pairs, np.arange(end - start + 1) * len(known)), pa.int32())
            rows = pa.record_batch(
                {
                    "doc_id": batch["doc_id"][start:end],
                    "n": pa.array(sizes, pa.int64()),
                    "terms": pa.ListArray.from_arrays(offsets, pa.array(pairs % max(1, len(known)), pa.int32())),
                    "times": pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())),
                }
            )
            yield rows.filter(pa.array(sizes > 0))


@dataclass
class Statistics:
    """What scores need to know of the whole corpus: documents, terms in all, and each query term's weight."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, term: np.ndarray, times: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The addition of a term that occurs ``times`` in a document of ``size`` terms to its score."""
        length = 75 + 25 * size * self.documents // self.terms
        return self.weights[term] * (1_000_000_000 * times // (1000 * times + 12 * length))


class Shard:
    """Posting lists of some documents, by place, and the sparse tables of their impacts."""

    def __init__(self, size: int, term: np.ndarray, place: np.ndarray, impact: np.ndarray):
        order = np.lexsort((place, term))
        self.size = size
        self.key = term[order].astype(np.int64) * size + place[order]
        self.impact = impact[order]
        # Level k holds, for every posting, where the largest impact of the 2^k postings from there on is.
        self.largest = [np.arange(len(order), dtype=np.int32)]
        while (half := 1 << (len(self.largest) - 1)) * 2 <= min(size, len(order)):
            left, right = self.largest[-1][:-half], self.largest[-1][half:]
            self.largest.append(np.where(self.impact[right] > self.impact[left], right, left))

    def bounds(self, terms: np.ndarray, times: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each range of documents: the most that any can score, and the one holding the largest impact."""
        base = terms * self.size
        low = np.searchsorted(self.key, base + start[:, None])
        high = np.searchsorted(self.key, base + end[:, None])
        most = np.zeros(low.shape, np.int64)
        at = np.zeros(low.shape, np.int64)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level[high > low]):
            here = (level == k) & (high > low)
            left, right = self.largest[k][low[here]], self.largest[k][high[here] - (1 << k)]
            at[here] = np.where(self.impact[right] > self.impact[left], right, left)
        filled = high > low
        most[filled] = self.impact[at[filled]]
        most *= times
        peak = at[np.arange(len(at)), most.argmax(axis=1)]
        return most.sum(axis=1), self.key[peak] % self.size if len(self.key) else peak

    def scores(self, terms: np.ndarray, times: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Score of every document of the ranges, one after another."""
        first = np.cumsum(end - start) - (end - start)
        base = terms * self.size
        low, high = np.searchsorted(self.key, base + start[:, None]), np.searchsorted(self.key, base + end[:, None])
        count = (high - low).ravel()
        posting = np.repeat(low.ravel() - np.cumsum(count) + count, count) + np.arange(count.sum())
        shift = np.repeat(np.repeat(first - start, len(terms)), count)
        scores = np.zeros(int((end - start).sum()), np.int64)
        np.add.at(scores, self.key[posting] % self.size + shift, self.impact[posting] * np.repeat(np.tile(times, len(start)), count))
        return scores


class Best:
    """The ``limit`` best documents so far; of equal scores, those with the smaller ids."""

    def __init__(self, limit: int):
        self.limit = limit
        self.heap: list[tuple[int, int]] = []  # (score, -doc_id), the worst first

    def admits(self, score: int, doc_id: int) -> bool:
        return score > 0 and (len(self.heap) < self.limit or (score, -doc_id) > self.heap[0])

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        for i in np.lexsort((ids, -scores))[: self.limit].tolist():
            score, doc_id = int(scores[i]), int(ids[i])
            if not self.admits(score, doc_id):
                break
            heappush(self.heap, (score, -doc_id))
            if len(self.heap) > self.limit:
                heappop(self.heap)


def search(shard: Shard, ids: np.ndarray, terms: np.ndarray, times: np.ndarray, best: Best) -> None:
    """Add the documents of ``shard`` (ascending ``ids``) that belong to the best for a query."""
    ranges: list[tuple[int, int, int, int]] = []  # (-bound, start, end, document with the largest impact)

    def offer(start: np.ndarray, end: np.ndarray) -> None:
        bound, peak = shard.bounds(terms, times, start, end)
        for b, s, e, p in zip(bound.tolist(), start.tolist(), end.tolist(), peak.tolist()):
            if best.admits(b, int(ids[s])):
                heappush(ranges, (-b, s, e, p))

    offer(np.array([0]), np.array([len(ids)]))
    while ranges:
        small, split = [], []
        while ranges and len(small) + len(split) < TOGETHER:
            bound, start, end, peak = heappop(ranges)
            if not best.admits(-bound, int(ids[start])):
                continue
            if end - start <= SMALL:
                small.append((start, end))
            else:
                split.append((start, peak, end))
        scored = np.array(small + [(p, p + 1) for _, p, _ in split], np.int64).reshape(-1, 2)
        if len(scored):
            places = np.concatenate([np.arange(s, e) for s, e in scored.tolist()])
            best.add(shard.scores(terms, times, scored[:, 0], scored[:, 1]), ids[places])
        halves = np.array([r for s, p, e in split for r in ((s, p), (p + 1, e)) if r[0] < r[1]], np.int64).reshape(-1, 2)
        if len(halves):
            offer(halves[:, 0], halves[:, 1])


@dataclass
class Search:
    """A block of queries, each as (number, terms, how often each occurs in it), applied to indexed documents."""

    queries: list[tuple[int, np.ndarray, np.ndarray]]
    statistics: Statistics
    limit: int

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {number: Best(self.limit) for number, _, _ in self.queries}
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, len(batch), SHARD):
                held.append(batch[start : start + SHARD])
                if sum(map(len, held)) >= SHARD:
                    self._search(pa.Table.from_batches(held), best)
                    held = []
        if held:
            self._search(pa.Table.from_batches(held), best)
        found = [(number, -doc, score) for number, b in best.items() for score, doc in b.heap]
        yield pa.record_batch({name: pa.array([f[i] for f in found], pa.int64()) for i, name in enumerate(("query", "doc_id", "score"))})

    def _search(self, documents: pa.Table, best: dict[int, Best]) -> None:
        documents = documents.sort_by("doc_id").combine_chunks()
        held = pc.list_value_length(documents["terms"]).to_numpy()
        place = np.repeat(np.arange(len(held)), held)
        term, times = (pc.list_flatten(documents[c]).to_numpy().astype(np.int64) for c in ("terms", "times"))
        impact = self.statistics.impacts(term, times, documents["n"].to_numpy()[place])
        shard = Shard(len(held), term, place, impact)
        ids = documents["doc_id"].to_numpy()
        for number, terms, repeats in self.queries:
            if len(terms):
                search(shard, ids, terms, repeats, best[number])


def best_documents(documents: DataFrame, queries: dict[int, str], limit: int = LISTED) -> DataFrame:
    """The ``limit`` highest-scoring ``documents`` (doc_id, text) for each query: query, doc_id, score."""
    terms = {number: Counter(split_terms(pa.array([text]))[0].to_pylist()) for number, text in queries.items()}
    vocabulary = sorted(set().union(*terms.values()))
    texts = documents.filter("text is not null").select("doc_id", "text")
    schema = "doc_id long, n long, terms array<int>, times array<int>"
    index = stored(texts.mapInArrow(lambda batches: index_documents(vocabulary, batches), schema))
    total = index.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = {r["term"]: r["n"] for r in index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()}
    n = total["documents"]
    weights = [floor(1000 * log((2 * n + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))]
    number_of = {term: i for i, term in enumerate(vocabulary)}
    asked = [
        (number, np.array([number_of[t] for t in counts], np.int64), np.array(list(counts.values()), np.int64))
        for number, counts in terms.items()
    ]
    applied = Search(asked, Statistics(n, total["terms"], np.array(weights, np.int64)), limit)
    return stored(index.filter("doc_id is not null").mapInArrow(applied, FOUND))


def rank_documents(documents: DataFrame, queries: DataFrame, limit: int = LISTED) -> DataFrame:
    """The best ``documents`` for each of ``queries`` (item_id, text): item_id, rank, doc_id, score, query_text."""
    asked = queries.select("item_id", "text").distinct()
    blocks = max(1, ceil(asked.count() / QUERIES_AT_ONCE))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    asked = stored(asked.select("*", F.monotonically_increasing_id().alias("query"), block.alias("block")))
    found = []
    for number in range(blocks):
        rows = asked.filter(F.col("block") == number).select("query", "text").collect()  # about QUERIES_AT_ONCE
        found.append(best_documents(documents, {r["query"]: r["text"] or "" for r in rows}, limit))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    best = reduce(DataFrame.unionByName, found).withColumn("rank", rank).filter(F.col("rank") <= limit)
    return best.join(asked, "query").select("item_id", "rank", "doc_id", "score", F.col("text").alias("query_text"))


def search_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The documents nearest to each benchmark item by wording: item_id, rank, doc_id, score."""
    found = rank_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.drop("query_text")
