"""Packing documents into training sequences of several permitted lengths.

Best-fit decreasing with variable capacities: pieces go, longest first, into
the open sequence they fill best. Where none has room, a new one opens at the
capacity with the least cost per token, counting the pieces still to come that
would fit beside it and that no open sequence waits for. In the end each sequence shrinks to the smallest permitted
length that holds its contents.

Documents longer than the largest capacity are cut into pieces of that size,
so every token is packed exactly once. Documents of length 0 or null need no
room and appear in no sequence. Documents sharing an id are packed separately.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.sources.tables import read_table
from issuelens.workspace import stored

CAPACITIES = (2048, 4096, 8192, 16384)
#: Pieces packed in one go.
PACKED_TOGETHER = 50_000
SEQUENCES = "sequence_id string, capacity long, n_tokens long, pieces array<struct<doc_id:long,start:long,length:long>>"


def sequence_cost(capacity: int) -> float:
    """Relative cost of one training sequence: a fixed part, its tokens, and attention over their pairs."""
    return 64 + capacity + capacity**2 / 65536


class Awaited:
    """Lengths still to be packed: those an open sequence waits for, and the spare ones."""

    def __init__(self, lengths: Sequence[int]):
        self.spare = Counter(lengths)
        self.sizes = sorted(self.spare)
        self.expected: Counter[int] = Counter()

    def _take(self, size: int, number: int) -> None:
        self.spare[size] -= number
        if not self.spare[size]:
            del self.sizes[bisect_left(self.sizes, size)]

    def fill(self, room: int) -> dict[int, int]:
        """Spare lengths that fit into ``room``, longest first, and how many of each."""
        taken = {}
        at = bisect_right(self.sizes, room)
        while at:
            size = self.sizes[at - 1]
            taken[size] = min(self.spare[size], room // size)
            room -= size * taken[size]
            at = bisect_right(self.sizes, room, 0, at - 1)
        return taken

    def place(self, size: int) -> None:
        """A piece went into an open sequence."""
        if self.expected[size]:
            self.expected[size] -= 1
        else:
            self._take(size, 1)

    def open(self, size: int, capacities: Sequence[int]) -> int:
        """The cheapest capacity per token for a sequence that starts with a piece of ``size``."""
        if self.spare[size]:
            self._take(size, 1)
        else:
            self.expected[size] -= 1
        choices = []
        for capacity in capacities[bisect_left(capacities, size) :]:
            beside = self.fill(capacity - size)
            filled = size + sum(s * n for s, n in beside.items())
            final = capacities[bisect_left(capacities, filled)]
            choices.append((sequence_cost(final) / filled, capacity, beside))
        _, capacity, beside = min(choices, key=lambda c: c[:2])
        for s, n in beside.items():
            self._take(s, n)
            self.expected[s] += n
        return capacity


def best_fit(lengths: Sequence[int], capacities: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Sequence number and offset of each piece, and the final capacity of each sequence.

    ``lengths`` must lie between 1 and the largest capacity.
    """
    capacities = sorted(capacities)
    order = np.argsort(-np.asarray(lengths), kind="stable").tolist()
    awaited = Awaited([int(n) for n in lengths])
    room: list[tuple[int, int]] = []  # (free tokens, sequence), sorted
    used: list[int] = []
    sequence, offset = [0] * len(lengths), [0] * len(lengths)
    for piece in order:
        length = int(lengths[piece])
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, chosen = room.pop(at)
            awaited.place(length)
        else:
            free = awaited.open(length, capacities)
            chosen = len(used)
            used.append(0)
        sequence[piece], offset[piece] = chosen, used[chosen]
        used[chosen] += length
        if free > length:
            insort(room, (free - length, chosen))
    return sequence, offset, [capacities[bisect_left(capacities, u)] for u in used]


def pack(documents: DataFrame, length: str, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Pack the rows of ``documents`` (``doc_id`` and a token count ``length``) into sequences.

    Returns one row per sequence: sequence_id, capacity, n_tokens and pieces,
    an array of (doc_id, start, length) in the order they are laid out. Pieces
    are dealt out evenly, whatever their ids, and packed ``PACKED_TOGETHER`` at
    a time, so memory stays bounded; only the last few sequences of each such
    batch can be worse filled than in one global packing.
    """
    largest = max(capacities)
    pieces = (
        documents.select("doc_id", F.col(length).cast("long").alias("size"))
        .filter("size > 0")
        .select("doc_id", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(largest))).alias("start"))
        .select("doc_id", "start", F.least(F.lit(largest), F.col("size") - F.col("start")).alias("length"))
    )
    tasks = max(1, round(pieces.count() / PACKED_TOGETHER))

    def pack_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, packed = [], 0
        for rows in batches:
            held.append(rows)
            if sum(map(len, held)) >= PACKED_TOGETHER:
                yield _sequences(pd.concat(held), capacities, packed)
                held, packed = [], packed + 1
        if held:
            yield _sequences(pd.concat(held), capacities, packed)

    return pieces.repartition(tasks).mapInPandas(pack_task, SEQUENCES)


def _sequences(rows: pd.DataFrame, capacities: Sequence[int], batch: int) -> pd.DataFrame:
    rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
    sequence, offset, final = best_fit(rows["length"].tolist(), capacities)
    laid = rows.assign(sequence=sequence, offset=offset).sort_values(["sequence", "offset"])
    laid["piece"] = [
        {"doc_id": None if pd.isna(d) else int(d), "start": s, "length": n}
        for d, s, n in zip(laid["doc_id"], laid["start"], laid["length"])
    ]
    out = laid.groupby("sequence").agg(n_tokens=("length", "sum"), pieces=("piece", list)).reset_index()
    prefix = f"{TaskContext.get().partitionId()}-{batch}"
    return pd.DataFrame(
        {
            "sequence_id": [f"{prefix}-{s}" for s in out["sequence"]],
            "capacity": [final[s] for s in out["sequence"]],
            "n_tokens": out["n_tokens"],
            "pieces": out["pieces"],
        }
    )


def pack_texts(documents: DataFrame, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Pack the UTF-8 bytes of ``documents`` (doc_id, text); every piece carries its bytes as ``content``."""
    row = F.monotonically_increasing_id().alias("row")  # ids may be missing or repeated
    texts = stored(documents.select(row, F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("bytes")))
    packed = stored(pack(texts.select(F.col("row").alias("doc_id"), F.octet_length("bytes").alias("size")), "size", capacities))
    pieces = packed.select("sequence_id", "capacity", "n_tokens", F.posexplode("pieces").alias("place", "piece"))
    content = F.substring("bytes", (F.col("piece.start") + 1).cast("int"), F.col("piece.length").cast("int"))
    piece = F.struct("place", F.col("id").alias("doc_id"), "piece.start", "piece.length", content.alias("content"))
    filled = pieces.join(texts, F.col("piece.doc_id") == F.col("row")).select("sequence_id", "capacity", "n_tokens", piece.alias("piece"))
    laid = F.array_sort(F.collect_list("piece"))  # at most a sequence's capacity
    whole = filled.groupBy("sequence_id", "capacity", "n_tokens").agg(laid.alias("pieces"))
    return whole.withColumn("pieces", F.transform("pieces", lambda p: p.dropFields("place")))


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed as byte tokens (one token per UTF-8 byte, as byte-level models read text)."""
    documents = read_table(spark, tables, "documents")
    return pack(documents.select("doc_id", F.octet_length("text").alias("n_tokens")), "n_tokens")
