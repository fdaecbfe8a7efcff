"""Repeated strings and passages against brute-force removal."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from issuelens.llm import passages
from issuelens.llm.repeated_bytes import remove_repeated_bytes
from issuelens.llm.repeated_words import remove_repeated_words
from issuelens.llm.suffixes import shares_prefix_with_next, suffix_array
from tests.llm.conftest import by_id


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented texts: shared passages of many lengths, copies, periodic and very long ones, and empty ones."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (9, 10, 11, 30, 80)]
    mixed = [" ".join((prose(draw.randint(0, 40)), draw.choice(shared), prose(20), draw.choice(shared))) for _ in range(40)]
    return [*mixed, mixed[0], mixed[0], None, "", " \n", "a", "ab " * 60, "x" * 300, prose(20_000) + shared[4], prose(9), prose(10)]


def _covered(size: int, starts: list[int], window: int) -> list[bool]:
    gone = [False] * size
    for s in starts:
        gone[s : s + window] = [True] * window
    return gone


@pytest.mark.parametrize("largest_bucket", [1_000_000, 200])
def test_words_of_earlier_documents_go(documents, texts, monkeypatch, largest_bucket):
    monkeypatch.setattr(passages, "LARGEST_BUCKET", largest_bucket)
    split = [(t or "").split() for t in texts]
    first: dict[tuple, int] = {}
    expected = {}
    for i, words in enumerate(split):
        windows = [tuple(words[s : s + 10]) for s in range(len(words) - 9)]
        for w in windows:
            first.setdefault(w, i)
        gone = _covered(len(words), [s for s, w in enumerate(windows) if first[w] < i], 10)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        expected[i] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = remove_repeated_words(documents(*texts), window=10)
    assert by_id(found, "n_words", "n_removed", "kept_sha256") == expected


@pytest.mark.parametrize("largest_bucket", [1_000_000, 200])
def test_strings_found_twice_go(documents, texts, monkeypatch, largest_bucket):
    monkeypatch.setattr(passages, "LARGEST_BUCKET", largest_bucket)
    data = [(t or "").encode() for t in texts]
    count: dict[bytes, int] = {}
    for d in data:
        for s in range(len(d) - 39):
            count[d[s : s + 40]] = count.get(d[s : s + 40], 0) + 1
    expected = {}
    for i, d in enumerate(data):
        gone = _covered(len(d), [s for s in range(len(d) - 39) if count[d[s : s + 40]] > 1], 40)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        expected[i] = (len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    found = remove_repeated_bytes(documents(*texts), window=40)
    assert by_id(found, "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_rows_without_an_id_are_never_earlier(documents):
    text = " ".join(map(str, range(20)))
    found = remove_repeated_words(documents((None, text), (5, text), (5, text), (7, text)), window=10)
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in found.collect()) == [(0, 20), (5, 0), (5, 0), (7, 20)]


def test_empty_tables(documents):
    assert remove_repeated_words(documents()).count() == 0
    assert remove_repeated_bytes(documents()).count() == 0


def test_suffix_array_orders_all_suffixes():
    draw = np.random.default_rng(1)
    for _ in range(500):
        symbols = draw.integers(1, draw.integers(2, 6), draw.integers(0, 60))
        assert suffix_array(symbols).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())


def test_neighbours_sharing_a_prefix():
    assert shares_prefix_with_next(b"abcdefghijXabcdefghijYabcdefghZZ", np.array([0, 11, 22]), 10).tolist() == [True, False]
