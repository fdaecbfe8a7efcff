"""Near-duplicate groups against all-pairs similarity."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from issuelens.llm import near_duplicates
from issuelens.llm.components import connected_components
from issuelens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups, super_minhash
from tests.llm.conftest import by_id


def _shingles(text: str | None, width: int) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _smallest_reachable(links: list[tuple[int, int]], nodes) -> dict[int, int]:
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_groups_match_all_pairs(documents):
    draw = random.Random(5)
    prose = lambda n: [str(draw.randrange(5000)) for _ in range(n)]
    base, texts = prose(120), []
    for edits in [0, 0, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9] * 4:  # one group that thins out towards its rim
        copy = list(base)
        for at in draw.sample(range(120), edits):
            copy[at] = str(draw.randrange(5000))
        texts.append(" ".join(copy))
    texts += [" ".join(prose(n)) for n in (1, 2, 3, 5, 30, 4000)] + [None, "", " \t", "A b", "a B", "a", "A", "x y z", "x y z w"]
    draw.shuffle(texts)
    sets = [_shingles(t, 3) for t in texts]
    links = [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets[:i])
        if a and b and 100 * len(a & b) >= 85 * len(a | b)
    ]
    found = near_duplicate_groups(documents(*texts), width=3, percent=85)
    assert by_id(found, "component_id") == _smallest_reachable(links, range(len(texts)))
    assert by_id(found, "n_shingles") == {i: len(s) for i, s in enumerate(sets)}


def test_one_document_of_each_group_stays(documents):
    long = " ".join(map(str, range(100)))
    rows = [(3, long), (1, long + " end"), (7, "other words"), (7, "other words"), (8, None), (9, ""), (None, "n o i d"), (None, "n o i d")]
    rows += [(12, long), (12, "a text of its own")]
    kept = drop_near_duplicates(documents(*rows))
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 7, 8, 9, 12, 12]
    assert kept.columns == ["doc_id", "text", "owner", "id"]
    assert drop_near_duplicates(documents()).count() == 0


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(2)
    pool = draw.integers(0, 1 << 63, 1200).astype(np.uint64)
    a, b, single = super_minhash([pool[:1000], pool[200:], pool[:1]])
    assert abs((a == b).mean() - 800 / 1200) < 0.1
    assert len(set(single.tolist())) == 256


def test_large_sets_are_signed_in_parts(monkeypatch):
    sets = [np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) for n in (5, 90, 0, 1000, 3)]
    whole = super_minhash([s for s in sets if len(s)])
    monkeypatch.setattr(near_duplicates, "SIGNED_TOGETHER", 100)
    found = {k: row for members, rows in near_duplicates._signatures(sets) for k, row in zip(members, rows)}
    assert sorted(found) == [0, 1, 3, 4] and np.array_equal([found[k] for k in sorted(found)], whole)


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 200)] + [(5000, 5000)]
    table = spark.createDataFrame(random.Random(1).sample(links, len(links)), "a long, b long").repartition(7)
    found = connected_components(table).groupBy("component").agg(F.count("*").alias("n")).collect()
    assert sorted(map(tuple, found)) == [(0, 300), (1000, 199)]
