"""Passages that occur more than once, found by dealing windows out by their minimisers.

A text is a row of units, words or bytes. Of all short pieces in a window, the
one that hashes lowest is the window's minimiser. Equal windows have equal
minimisers, and consecutive windows mostly share theirs, so a run of windows
travels as one packed string to the bucket of its minimiser. Windows whose
minimiser occurs nowhere else cannot repeat and never travel.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelens.llm.shingles import scramble
from issuelens.workspace import stored

_TURN = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of runs sorted together; buckets over ``LARGEST_BUCKET`` bytes are dealt out window by window instead.
SORTED_TOGETHER = 1_000_000
LARGEST_BUCKET = 1_000_000


def piece_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of every piece of ``length`` units, by doubling; the last step overlaps."""
    hashes, covered = scramble(units + _TURN), 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = scramble(hashes[:-step] * _TURN + hashes[step:]) if len(hashes) > step else hashes[:0]
        covered += step
    return hashes


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


class Units(ABC):
    """How texts split into units, and the size of windows and minimisers.

    A minimiser is a third of a window: long enough to be rare by chance, short
    enough for many windows in a row to share it.
    """

    def __init__(self, window: int):
        self.window = window
        self.piece = max(1, window // 3)

    @abstractmethod
    def split(self, text: bytes) -> list[bytes] | bytes:
        """The units of a text."""

    @abstractmethod
    def pack(self, units: list[bytes] | bytes) -> bytes:
        """A text made of ``units``; ``split`` undoes it."""

    @abstractmethod
    def hashes(self, units: list[bytes] | bytes) -> np.ndarray:
        """One 64-bit number per unit."""

    def runs(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of windows with one minimiser: first window, end (exclusive), minimiser, piece hashes."""
        pieces = piece_hashes(numbers, self.piece)
        if len(numbers) < self.window:
            none = np.zeros(0, np.int64)
            return none, none, none.astype(np.uint64), pieces
        minima = _window_minima(pieces, self.window - self.piece + 1)
        first = np.flatnonzero(np.concatenate(([True], minima[1:] != minima[:-1])))
        return first, np.append(first[1:], len(minima)), minima[first], pieces


def minimisers(units: Units, numbers: np.ndarray) -> np.ndarray:
    """Minimisers of a text, once per run, and twice where the run may hold equal windows itself."""
    first, end, minima, pieces = units.runs(numbers)
    reach = units.window - units.piece
    again = [m for a, b, m in zip(first, end, minima) if np.count_nonzero(pieces[a : b + reach] == m) > 1]
    return np.concatenate((minima, np.array(again, np.uint64))).view(np.int64)


def _packed_runs(units: Units) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, owner, text, shared in zip(batch["text_key"], batch["owner"], batch["text"], batch["shared"]):
                parts = units.split(text)
                first, end, minima, _ = units.runs(units.hashes(parts))
                minima = minima.view(np.int64)
                for k in np.flatnonzero(np.isin(minima, shared)):
                    run = units.pack(parts[first[k] : end[k] + units.window - 1])
                    rows.append((minima[k], key, owner, first[k], run))
            yield pd.DataFrame(rows, columns=["minimiser", "text_key", "owner", "start", "run"])

    return pack


def repeated_windows(
    texts: DataFrame, units: Units, judge: Callable[[pd.DataFrame, Units], pd.DataFrame], judged: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Ranges of windows in ``texts`` that repeat: text_key, first and end (exclusive).

    ``texts`` holds suspects only: text_key, owner, text and the array
    ``shared`` of minimisers found elsewhere too. ``judge`` sorts the windows
    of whole buckets in memory. Buckets of very common minimisers are dealt
    out window by window instead, as rows that ``judged`` compares.
    """
    runs = stored(
        texts.mapInPandas(_packed_runs(units), "minimiser long, text_key string, owner long, start long, run binary")
    )
    size = F.sum(F.length("run")).alias("size")
    hot = runs.groupBy("minimiser").agg(size).filter(F.col("size") > LARGEST_BUCKET).select("minimiser")

    def by_bucket(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = int((rows["minimiser"] == rows["minimiser"].iloc[-1]).argmax())
            held = rows[last:]
            yield from _judged_together(rows[:last], units, judge)
        if held is not None:
            yield judge(held, units)

    ranges = "text_key string, first long, end long"
    usual = runs.join(hot, "minimiser", "left_anti").repartition("minimiser").sortWithinPartitions("minimiser")
    found = usual.mapInPandas(by_bucket, ranges)
    if hot.isEmpty():
        return found

    def by_window(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, owner, start, run in zip(batch["text_key"], batch["owner"], batch["start"], batch["run"]):
                numbers = units.hashes(units.split(run))
                low, high = piece_hashes(numbers, units.window), piece_hashes(~numbers, units.window)
                yield pd.DataFrame(
                    {"low": low.view(np.int64), "high": high.view(np.int64), "text_key": key, "owner": owner,
                     "first": start + np.arange(len(low))}
                )

    windows = runs.join(hot, "minimiser", "left_semi").select("text_key", "owner", "start", "run")
    each = windows.mapInPandas(by_window, "low long, high long, text_key string, owner long, first long")
    return found.unionAll(judged(stored(each)).select("text_key", "first", (F.col("first") + 1).alias("end")))


def _judged_together(runs: pd.DataFrame, units: Units, judge: Callable) -> Iterator[pd.DataFrame]:
    """Judge whole buckets, about ``SORTED_TOGETHER`` bytes at a time."""
    before = runs["run"].map(len).cumsum().groupby(runs["minimiser"]).transform("min")
    for _, together in runs.groupby(before // SORTED_TOGETHER):
        yield judge(together, units)


def ranges_of(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate(([0], chosen.astype(np.int8), [0]))))
    return edge[::2], edge[1::2]


def covered_units(ranges: list, window: int, size: int) -> np.ndarray:
    """Which of ``size`` units lie in a window starting in one of ``ranges``."""
    change = np.zeros(size + 1, np.int64)
    for first, end in ranges:
        change[first] += 1
        change[end + window - 1] -= 1
    return np.cumsum(change[:-1]) > 0
