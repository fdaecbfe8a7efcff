"""Suffix arrays by a difference cover modulo 3, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order.

    ``symbols`` are integers from 1 up; both they and their number must stay
    below two million. Suffixes at positions 1 and 2 modulo 3 are named by
    their first three symbols and sorted by recursion on the names; the others
    follow from one symbol and the rank of the rest, and are merged in.
    """
    size = len(symbols)
    if size < 3:
        return np.array(sorted(range(size), key=lambda i: symbols[i:].tolist()), np.int64)
    text = np.concatenate((symbols.astype(np.int64), np.zeros(3, np.int64)))
    base = int(text.max()) + 1
    # A sample past the end of texts of length 1 modulo 3 keeps the two halves of the names apart.
    ones, twos = np.arange(1, size + (size % 3 == 1), 3), np.arange(2, size, 3)
    sampled = np.concatenate((ones, twos))
    triples = (text[sampled] * base + text[sampled + 1]) * base + text[sampled + 2]
    distinct, names = np.unique(triples, return_inverse=True)
    order = suffix_array(names + 1) if len(distinct) < len(sampled) else np.argsort(names)
    rank = np.zeros(size + 3, np.int64)
    rank[sampled[order]] = np.arange(1, len(sampled) + 1)
    covered = sampled[order]
    covered = covered[covered < size]

    wide = len(sampled) + 2
    zeros = np.arange(0, size, 3)
    zeros = zeros[np.argsort(text[zeros] * wide + rank[zeros + 1], kind="stable")]
    ones, twos = covered[covered % 3 == 1], covered[covered % 3 == 2]
    before_ones = np.searchsorted(text[ones] * wide + rank[ones + 1], text[zeros] * wide + rank[zeros + 1])
    two_symbols = (text[twos] * base + text[twos + 1]) * wide + rank[twos + 2]
    before_twos = np.searchsorted(two_symbols, (text[zeros] * base + text[zeros + 1]) * wide + rank[zeros + 2])
    merged = np.empty(size, np.int64)
    place = np.arange(len(zeros)) + before_ones + before_twos
    free = np.ones(size, bool)
    free[place] = False
    merged[place] = zeros
    merged[free] = covered
    return merged


def shares_prefix_with_next(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether each start but the last has the same ``length`` bytes after it as the next start, 8 bytes at a time."""
    words = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
    same, pairs = np.zeros(len(starts) - 1, bool), np.arange(len(starts) - 1)
    for offset in [*range(0, length - 8, 8), length - 8]:
        pairs = pairs[words[starts[pairs] + offset] == words[starts[pairs + 1] + offset]]
    same[pairs] = True
    return same
