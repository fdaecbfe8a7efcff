"""Context-triggered piecewise fingerprints of documents.

A rolling hash over the last seven bytes decides where a text is cut, so equal
passages are cut alike wherever they stand. Each chunk becomes one character.
A fingerprint ``size:signature:signature`` holds the signatures for one block
size and its double; two fingerprints are compared by edit distance at a block
size both have.

Null texts count as empty. Equal texts have equal fingerprints and likeness 1.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.sources.tables import read_table
from issuelens.workspace import stored

WINDOW = 7
SMALLEST_BLOCK = 3
LONGEST_SIGNATURE = 64
#: Consecutive characters two full signatures must share to count as alike at all.
COMMON_RUN = 7

_BASE64 = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def _rolling(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the last ``WINDOW`` bytes at every position."""
    rolled = data.astype(np.uint32) + np.uint32(1)
    single = rolled.copy()
    for back in range(1, min(WINDOW, len(data))):
        rolled[back:] += single[:-back] * np.uint32(pow(0x01000193, back, 1 << 32))
    rolled = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return rolled ^ (rolled >> np.uint32(13))


def _signature(rolled: np.ndarray, block: int) -> str:
    """One character per chunk; the last one covers all that is left."""
    ends = np.flatnonzero(rolled % np.uint32(block) == block - 1)[: LONGEST_SIGNATURE - 1] + 1
    starts = np.concatenate(([0], ends[ends < len(rolled)]))
    sums = np.add.reduceat(rolled * np.uint32(0x9E3779B1), starts, dtype=np.uint32)
    return _BASE64[(sums ^ (sums >> np.uint32(16))) & np.uint32(63)].tobytes().decode()


def fingerprint(text: bytes) -> str:
    """Fingerprint of a whole text, at the largest block size that gives half a signature or more."""
    if not text:
        return f"{SMALLEST_BLOCK}::"
    rolled = _rolling(np.frombuffer(text, np.uint8))
    block = SMALLEST_BLOCK
    while block * LONGEST_SIGNATURE < len(text):
        block *= 2
    signature, double = _signature(rolled, block), _signature(rolled, 2 * block)
    while len(signature) < LONGEST_SIGNATURE // 2 and block > SMALLEST_BLOCK:
        block //= 2
        signature, double = _signature(rolled, block), signature
    return f"{block}:{signature}:{double}"


def _alike(a: str, b: str) -> float:
    """1 less the edit distance (insertions and deletions) over the joint length; 0 without a common run."""
    if not a or not b:
        return float(a == b)
    run = min(COMMON_RUN, -(-min(len(a), len(b)) // 3))
    runs = {a[i : i + run] for i in range(len(a) - run + 1)}
    if not any(b[i : i + run] in runs for i in range(len(b) - run + 1)):
        return 0.0
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    open_bits = full  # zero bits mark the longest common subsequence so far
    for c in b:
        hit = open_bits & places.get(c, 0)
        open_bits = ((open_bits + hit) | (open_bits - hit)) & full
    return 2 * (len(a) - open_bits.bit_count()) / (len(a) + len(b))


def likeness(a: str, b: str) -> float:
    """Likeness of two fingerprints, from 0 to 1; 0 if they have no block size in common."""
    if a == b:
        return 1.0
    (size_a, *signs_a), (size_b, *signs_b) = a.split(":"), b.split(":")
    by_size = {int(size_a) << k: s for k, s in enumerate(signs_a)}
    shared = [(by_size[int(size_b) << k], s) for k, s in enumerate(signs_b) if int(size_b) << k in by_size]
    return max((_alike(x, y) for x, y in shared), default=0.0)


def half_replaced(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
EDGE = "part int, first_text string, last_text string"


def _compared(doc_id: int | None, text: str, mark: str, following: str, next_mark: str) -> tuple:
    edited = half_replaced(text, following).encode()
    edited_mark = fingerprint(edited)
    return (
        doc_id, len(text), hashlib.sha256(edited).hexdigest(), mark, edited_mark,
        likeness(mark, edited_mark), likeness(mark, next_mark),
    )


def _compare_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each document of a sorted partition with the next; leave the edges for later.

    The partition's last document has no successor here: it ends the output as
    a row with the partition's first and last text.
    """
    first = last = None
    columns = [c.split()[0] for c in f"{RESULT}, {EDGE}".split(", ")]
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            text = text or ""
            current = (None if pd.isna(doc_id) else int(doc_id), text, fingerprint(text.encode()))
            if last:
                rows.append((*_compared(*last, *current[1:]), None, None, None))
            else:
                first = text
            last = current
        yield pd.DataFrame(rows, columns=columns)
    if last:
        edge = (last[0], *[None] * 6, TaskContext.get().partitionId(), first, last[1])
        yield pd.DataFrame([edge], columns=columns)


def compare_neighbours(documents: DataFrame) -> DataFrame:
    """Fingerprint each document, its half-replaced text, and the likeness to that and to the next document.

    Documents follow each other by ascending doc_id (nulls first, equal ids by
    text); the last is followed by the first. Each range of ids is read in one
    go as a stream; only the texts at the edges of the ranges meet afterwards.
    """
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    compared = stored(ordered.mapInPandas(_compare_sorted, f"{RESULT}, {EDGE}"))
    edges = compared.filter("part is not null").select("doc_id", "part", "first_text", "last_text")
    parts = sorted(r["part"] for r in edges.select("part").collect())  # one number per task
    follower = F.create_map(*(F.lit(x) for pair in zip(parts, parts[1:] + parts[:1]) for x in pair)) if parts else F.lit(None)

    @F.pandas_udf(RESULT)
    def join_edges(doc_id: pd.Series, text: pd.Series, following: pd.Series) -> pd.DataFrame:
        rows = [
            _compared(None if pd.isna(d) else int(d), t, fingerprint(t.encode()), f, fingerprint(f.encode()))
            for d, t, f in zip(doc_id, text, following)
        ]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])

    following = edges.select(F.col("part").alias("next_part"), F.col("first_text").alias("following"))
    at_edges = edges.withColumn("next_part", follower[F.col("part")] if parts else F.lit(0)).join(following, "next_part")
    at_edges = at_edges.select(join_edges("doc_id", "last_text", "following").alias("r")).select("r.*")
    return compared.filter("part is null").select(at_edges.columns).unionAll(at_edges)


def fingerprint_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited version and with the next document."""
    return compare_neighbours(read_table(spark, tables, "documents"))
