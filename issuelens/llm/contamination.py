"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

A benchmark item's windows are its runs of ``WINDOW`` consecutive words; an
item with fewer words is one window. The search slides a window over a
document and looks at its last two words: a shift table says how far the
window may jump without missing a pattern. Where the shift is zero, the
patterns ending in that block are compared directly.

Null texts have no words. Repeated benchmark rows count once; items without an
id mark words but are not listed. Benchmarks of any size work: patterns are
searched in blocks of at most ``BLOCK_WORDS`` item words, one narrow pass over
the documents each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.sources.tables import read_table

WINDOW = 10
BLOCK_WORDS = 2_000_000

_FOLD = bytes.maketrans(bytes(range(128)), bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)))


def words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII bytes, A-Z lower-cased."""
    return (text or b"").translate(_FOLD).split()


class PatternSearch:
    """Wu-Manber tables for word patterns of one length."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.jump = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.endings: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list[int]]] = defaultdict(dict)

    def add(self, pattern: tuple[bytes, ...], item: int) -> None:
        """Register ``pattern`` for ``item``."""
        for end in range(self.block, self.length + 1):
            block = pattern[end - self.block : end]
            self.shifts[block] = min(self.length - end, self.shifts.get(block, self.jump))
        owners = self.endings[pattern[-self.block :]].setdefault(pattern, [])
        if not owners or owners[-1] != item:
            owners.append(item)

    def find(self, text: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """Start of every occurrence in ``text`` and the items it belongs to."""
        end, size, width, jump, shifts = self.length, len(text), self.block, self.jump, self.shifts.get
        while end <= size:
            block = tuple(text[end - width : end])
            shift = shifts(block, jump)
            if not shift:
                start = end - self.length
                owners = self.endings[block].get(tuple(text[start:end]))
                if owners:
                    yield start, owners
                shift = 1
            end += shift


def build_searches(items: Iterable[bytes | None]) -> list[PatternSearch]:
    """One search per window length; all but the full length come from short items."""
    searches: dict[int, PatternSearch] = {}
    for number, text in enumerate(items):
        item = words(text)
        length = min(WINDOW, len(item))
        if length:
            search = searches.setdefault(length, PatternSearch(length))
            for start in range(len(item) - length + 1):
                search.add(tuple(item[start : start + length]), number)
    return list(searches.values())


def _item_blocks(benchmark: DataFrame) -> Iterator[pd.DataFrame]:
    """Distinct items, streamed to the driver and cut into blocks of bounded size."""
    block, held = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).distinct()
    for row in rows.toLocalIterator():
        block.append(tuple(row))
        held += len(words(row["text"]))
        if held >= BLOCK_WORDS:
            yield pd.DataFrame(block, columns=["item_id", "text"])
            block, held = [], 0
    yield pd.DataFrame(block, columns=["item_id", "text"])


def find_contamination(documents: DataFrame, benchmark: DataFrame, column: str = "contamination") -> DataFrame:
    """``documents`` with a struct ``column`` of ``hit_runs`` and ``items`` added.

    ``hit_runs`` lists the covered word ranges (start, end exclusive), apart
    and in order; ``items`` the ids of the items found, sorted.
    """
    nothing = F.struct(
        F.array().cast("array<array<int>>").alias("hit_runs"), F.array().cast("array<string>").alias("items")
    )
    found = documents.withColumn(column, nothing)
    for block in _item_blocks(benchmark):
        search = _search(documents.sparkSession, block)
        found = found.withColumn(column, search(F.col("text").cast("binary"), f"{column}.hit_runs", f"{column}.items"))
    return found


def _search(spark: SparkSession, block: pd.DataFrame) -> Callable[..., Column]:
    """A column function that adds what it finds of ``block`` to the runs and items known so far."""
    names = block["item_id"].tolist()
    patterns = spark.sparkContext.broadcast(block["text"].tolist())  # at most BLOCK_WORDS words

    @F.pandas_udf("hit_runs array<array<int>>, items array<string>")
    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        searches = build_searches(patterns.value)
        for texts, runs, items in batches:
            rows = []
            for text, known, listed in zip(texts, runs, items):
                text = words(text)
                hits, owners = [tuple(r) for r in known], set()
                for s in searches:
                    for start, found in s.find(text):
                        hits.append((start, start + s.length))
                        owners.update(found)
                rows.append((merge_runs(hits), sorted({*listed, *(names[o] for o in owners if names[o] is not None)})))
            yield pd.DataFrame(rows, columns=["hit_runs", "items"])

    return search


def merge_runs(runs: list[tuple[int, int]]) -> list[list[int]]:
    """Union of ranges as sorted ranges that do not touch."""
    merged: list[list[int]] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def word_count(text: pd.Series) -> pd.Series:
    """Number of words of each text."""
    return pd.Series([len(words(t)) for t in text], dtype="int64")


def decontaminate(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark overlap of every document: words, words hit, items found and their digest."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    found = find_contamination(documents, read_table(spark, tables, "benchmark"))
    items = F.col("contamination.items")
    n_hit = F.aggregate("contamination.hit_runs", F.lit(0).cast("long"), lambda n, r: n + r[1] - r[0])
    return found.select(
        "doc_id",
        F.pandas_udf(word_count, "long")(F.col("text").cast("binary")).alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
