"""Vector search, ranked lexical search and collocations against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from issuelens.llm import collocations as C
from issuelens.llm import ranked_search as R
from issuelens.llm import vector_search as V

# ---------------------------------------------------------------- vectors


def _true_neighbours(vectors: dict[int, list[float]], query: int, limit: int) -> list[tuple[int, float]]:
    def cosine(a, b):
        return math.fsum(x * y for x, y in zip(a, b)) / math.sqrt(math.fsum(x * x for x in a) * math.fsum(y * y for y in b))

    scored = [(-round(cosine(vectors[query], v), 12), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scored)[:limit]]


def _nearest(spark, vectors: dict, **options) -> dict[int, list[tuple[int, float]]]:
    rows = [(i, v, "x") for i, v in vectors.items()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string").repartition(3)
    found = V.nearest_neighbours(table, F.col("vec_id") % 10 == 0, **options).orderBy("query_id", "rank").collect()
    return {q: [(r["vec_id"], r["score"]) for r in rows] for q, rows in groupby(found, lambda r: r["query_id"])}


@pytest.fixture(scope="module")
def vectors() -> dict[int, list[float]]:
    """Invented vectors around a few centres; a third of them are copies of one."""
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 8))
    rows = centres[draw.integers(0, 12, 900)] + draw.normal(scale=0.4, size=(900, 8))
    rows[::3] = rows[0]
    return dict(enumerate(np.float32(rows).tolist()))


def test_neighbours_are_found_with_exact_cosines(spark, vectors, monkeypatch):
    monkeypatch.setattr(V, "VECTORS_TOGETHER", 60)  # several parts, some leaves spread over more than one
    monkeypatch.setattr(V, "QUERIES_TOGETHER", 20)
    found = _nearest(spark, vectors)
    hits = 0
    for query, neighbours in found.items():
        truth = dict(_true_neighbours(vectors, query, 5))
        hits += len(truth.keys() & dict(neighbours).keys())
        for i, score in neighbours:
            a, b = np.array(vectors[query]), np.array(vectors[i])
            assert score == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs=1e-12)
    assert len(found) == 90 and hits >= 0.9 * 450


def test_visiting_every_leaf_finds_all_neighbours(spark, vectors):
    found = _nearest(spark, vectors, recall=1.0)
    for query in (0, 10, 30, 890):
        assert [i for i, _ in found[query]] == [i for i, _ in _true_neighbours(vectors, query, 5)]


def test_odd_vectors_take_no_part(spark):
    odd = {0: [1.0, 0.0], 1: [2.0, 0.0], 2: None, 3: [0.0, 0.0], 4: [math.nan, 1.0], 5: [None, 1.0], 6: [math.inf, 1.0], 7: [], 8: [1.0], 10: [0.0, 1.0], 20: None}
    assert _nearest(spark, odd) == {0: [(1, 1.0), (10, 0.0)], 10: [(0, 0.0), (1, 0.0)]}
    assert _nearest(spark, {2: None}) == {}


# ---------------------------------------------------------------- ranked search


def _terms(text: str | None) -> list[str]:
    return re.findall(r"[a-z0-9\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(texts: list[str | None], query: str | None, limit: int) -> list[tuple[int, int]]:
    counts = {i: Counter(_terms(t)) for i, t in enumerate(texts) if _terms(t)}
    n, total = len(counts), sum(c.total() for c in counts.values())
    scores = Counter()
    for term in _terms(query):
        w = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for c in counts.values()) + 1)))
        for i, c in counts.items():
            length = 100 - 25 + (25 * c.total() * n) // total
            scores[i] += w * ((1_000_000_000 * c[term]) // (1000 * c[term] + 12 * length))
    return sorted(((i, s) for i, s in scores.items() if s > 0), key=lambda f: (-f[1], f[0]))[:limit]


@pytest.mark.parametrize("small", [1, 8])
def test_best_documents_match_brute_force(spark, documents, monkeypatch, small):
    """Invented texts of few words, so that scores tie; a third are copies, and one is long."""
    monkeypatch.setattr(R, "SMALL", small)
    monkeypatch.setattr(R, "SHARD", 70)
    monkeypatch.setattr(R, "CHARACTERS", 300)
    monkeypatch.setattr(R, "QUERIES_AT_ONCE", 4)
    draw = random.Random(2)
    word = lambda: draw.choice(["Été", "ünd", "a1", "b", "C", "dd", "zz9", "q"]) if draw.random() < 0.5 else f"w{int(draw.expovariate(0.05))}"
    texts = [draw.choice([" ", "-", "\n", "_"]).join(word() for _ in range(draw.randint(1, 30))) for _ in range(200)]
    texts += [texts[0]] * 100 + [None, "", " .\x00!", " ".join(word() for _ in range(20_000))]
    queries = [texts[3], texts[0], "b b B q", "unknown", None, "", "É é", texts[50] + " " + texts[60]]
    table = spark.createDataFrame([*enumerate(queries), (0, queries[0])], "item_id long, text string")
    found = R.rank_documents(documents(*texts), table, 7).orderBy("item_id", "rank").collect()
    for item, query in enumerate(queries):
        rows = [r for r in found if r["item_id"] == item]
        assert [(r["doc_id"], r["score"]) for r in rows] == _ranked(texts, query, 7)
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_empty_tables_give_no_documents(spark, documents):
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert R.rank_documents(documents("b").limit(0), queries).isEmpty()
    assert R.rank_documents(documents("a"), queries.limit(0)).isEmpty()


# ---------------------------------------------------------------- collocations


def _collocations(rows: list[tuple[str | None, str | None]], least: int, listed: int) -> set[tuple]:
    found = set()
    for lang in {r[0] or "und" for r in rows}:
        counts: Counter[tuple[str, ...]] = Counter()
        for _, text in (r for r in rows if (r[0] or "und") == lang):
            text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split("[.,;:!?\n-\r]", text):
                words = re.findall("[^ \t]+", piece)
                counts.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        n = sum(c for p, c in counts.items() if len(p) == 1)
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        absorbed = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= counts[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in absorbed:
                score, k = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:listed], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return found


@pytest.mark.parametrize("sample", [0.01, 0.3])
def test_collocations_match_brute_force(spark, monkeypatch, sample):
    """Invented texts of recurring phrases; a poor sample misses some, which further passes find."""
    monkeypatch.setattr(C, "SAMPLE", sample)
    monkeypatch.setattr(C, "EXTENDED_AT_ONCE", 30)
    monkeypatch.setattr(C, "OCCURRENCES", 500)
    monkeypatch.setattr(C, "CHARACTERS", 2000)
    draw = random.Random(4)
    phrases = ["New York", "new york city hall is", "à la carte", "a a a a", "one\x0btwo", "the", "of\tthe", "x.y", "end!", "É e"]
    rows = [
        (draw.choice(["en", "de", None]), draw.choice([" ", "  ", ", ", "\n"]).join(draw.choices(phrases, k=draw.randint(1, 12))))
        for _ in range(300)
    ]
    rows += [("en", "hot spot " * 5000), ("en", None), ("fr", ""), (None, " \t\n"), *[("de", "same copy of a text")] * 100]
    table = spark.createDataFrame([(*r, "z", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(3)
    found = C.collocations(table, least=20, listed=25).collect()
    assert {tuple(r) for r in found} == _collocations(rows, 20, 25) and len(found) > 20


def test_no_texts_hold_no_collocations(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()
