"""Fits a model with a convex loss to feature rows of any number, in few passes over them.

Most of a fit's steps only find the neighbourhood of the optimum. They are taken
on the driver, with a bounded part of the rows, which also gives the curvature
there. From that point on L-BFGS, steered by this curvature, works with all rows
until no entry of their gradient exceeds the tolerance: the part of the rows
decides how many steps the fit takes, not where it ends. Each of these steps is
a Spark job over packed features; a task returns one gradient.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from issuelens.workspace import stored

#: Rows that the first steps are taken with, about.
FIRST_ROWS = 20_000
#: Curvature, as that of so many rows, that features which these rows hardly have are given.
RARE = 0.01

#: (point, place, size, position, value) -> summed loss of the rows and its gradient
Loss = Callable[..., tuple[float, np.ndarray]]


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of a batch as four arrays: classes, entries per row, and the positions and values of all entries."""
    for batch in batches:
        if batch.empty:
            continue
        vectors = batch["features"]  # as dictionaries; dense ones have no indices
        entries = [(np.arange(len(v["values"])) if v["indices"] is None else v["indices"], v["values"]) for v in vectors]
        where, values = (np.concatenate([e[i] for e in entries]) for i in (0, 1))
        sizes = np.array([len(e[0]) for e in entries])
        packed = (*(a.astype(np.int32) for a in (batch["place"].to_numpy(), sizes, where)), values.astype(float))
        yield pd.DataFrame([[a.tobytes() for a in packed]], columns=["place", "size", "position", "value"])


def _arrays(block: tuple) -> tuple[np.ndarray, ...]:
    return (*(np.frombuffer(b, np.int32) for b in block[:3]), np.frombuffer(block[3]))


def pack(rows: DataFrame) -> DataFrame:
    """``rows`` (features, place) in blocks of many rows each; ``place`` counts classes from 0."""
    return rows.select("features", "place").mapInPandas(_packed, "place binary, size binary, position binary, value binary")


def weighted_squares(weight: np.ndarray, width: int, size, position, value) -> np.ndarray:
    """The sum of ``weight`` times x x' over the rows x."""
    total, ends = np.zeros((width, width)), np.cumsum(size)
    for w, start, end in zip(weight, ends - size, ends):
        where, x = position[start:end], value[start:end]
        total[np.ix_(where, where)] += np.outer(w * x, x)
    return total


def minimise(
    objective: Callable,
    start: np.ndarray,
    tolerance: float,
    steered: Callable[[np.ndarray], np.ndarray] = np.copy,
    memory: int = 20,
    steps: int = 1000,
) -> np.ndarray:
    """L-BFGS for a convex objective that gives value and gradient, until no entry of the gradient exceeds ``tolerance``.

    ``steered`` turns a gradient into a step, by an estimate of the curvature.
    """
    point, (value, slope) = start, objective(start)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        if np.abs(slope).max() <= tolerance:
            return point
        way, shares = slope.copy(), []
        for moved, change in reversed(moves):
            shares.append(moved @ way / (moved @ change))
            way -= shares[-1] * change
        way = steered(way)
        if moves:
            way *= moves[-1][0] @ moves[-1][1] / (moves[-1][1] @ steered(moves[-1][1]))
        for (moved, change), share in zip(moves, reversed(shares)):
            way += (share - change @ way / (moved @ change)) * moved
        length = 1.0
        while True:
            tried = point - length * way
            new_value, new_slope = objective(tried)
            # The last digits of a sum over many rows are noise.
            if new_value <= value - 1e-4 * length * (way @ slope) + 1e-14 * abs(value):
                break
            length /= 2
            if length < 1e-12:
                raise RuntimeError("the fit found no better point")
        if (tried - point) @ (new_slope - slope) > 0:
            moves = [*moves[1 - memory :], (tried - point, new_slope - slope)]
        point, value, slope = tried, new_value, new_slope
    raise RuntimeError(f"the fit did not converge in {steps} steps")


def fit(
    rows: DataFrame, n: int, loss: Loss, penalty: np.ndarray, start: np.ndarray, steering: Callable, tolerance: float, steps: int = 1000
) -> np.ndarray:
    """The point with the least mean ``loss`` over the ``n`` ``rows`` (features, place) plus half of ``penalty`` times its square.

    ``steering(point, place, size, position, value)`` gives ``steered`` of
    ``minimise`` from the curvature of the mean loss around a point.
    """
    spark = rows.sparkSession
    rows = stored(rows, "features")
    some = rows if n <= FIRST_ROWS else rows.sample(FIRST_ROWS / n, seed=1)
    first = [np.concatenate(a) for a in zip(*(_arrays(b) for b in pack(some).collect()))]

    def penalised(point: np.ndarray, total: float, slope: np.ndarray, count: int) -> tuple[float, np.ndarray]:
        return total / count + penalty @ point**2 / 2, slope / count + penalty * point

    def of_some(point: np.ndarray) -> tuple[float, np.ndarray]:
        return penalised(point, *loss(point, *first), len(first[0]))

    steered = steering(start, *first)
    if n <= FIRST_ROWS:
        near = minimise(of_some, start, tolerance, steered, steps=steps)
    else:
        near = minimise(of_some, start, 10 * tolerance, steered, steps=steps)
        steered = steering(near, *first)
    blocks = stored(pack(rows), "packed-features").coalesce(spark.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)

    def of_all(point: np.ndarray) -> tuple[float, np.ndarray]:
        shared = spark.sparkContext.broadcast(point)

        def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, slope = 0.0, np.zeros(len(shared.value))
            for batch in batches:
                for block in batch.itertuples(index=False):
                    more, by = loss(shared.value, *_arrays(block))
                    total, slope = total + more, slope + by
            yield pd.DataFrame({"loss": [total], "slope": [slope.tobytes()]})

        parts = blocks.mapInPandas(summed, "loss double, slope binary").collect()  # one row per task
        shared.unpersist()
        return penalised(point, sum(p["loss"] for p in parts), sum(np.frombuffer(p["slope"]) for p in parts), n)

    try:
        return minimise(of_all, near, tolerance, steered, steps=steps)
    finally:
        blocks.unpersist()
