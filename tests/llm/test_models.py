"""Classifiers by held-out accuracy, fingerprints and packing by their laws, and the pipeline end to end."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from issuelens.llm import packing
from issuelens.llm.fingerprints import compare_neighbours, fingerprint, half_replaced, likeness
from issuelens.llm.packing import CAPACITIES, best_fit, pack, sequence_cost
from issuelens.llm.quality import quality_score, score_quality, train_quality
from issuelens.llm.toxicity import fit_subwords, score_toxicity, toxicity_score, train_toxicity
from tests.llm.conftest import by_id


@pytest.mark.parametrize(("score", "target"), [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_held_out_accuracy(spark, data_root, score, target):
    tables = os.path.join(data_root, "sf0.1")
    scored = score(spark, tables).filter("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    confusion = {(r[target], r["predicted"]): r["count"] for r in scored.groupBy(target, "predicted").count().collect()}
    for label in (0, 1):
        right, wrong = confusion[label, label], confusion.get((label, 1 - label), 0)
        assert right / (right + wrong) > 0.9


def test_odd_texts_and_missing_labels_are_scored(spark, documents):
    table = documents("fine words", None, "", "x" * 200_000, "###", "fine words")
    for labels in ([], [(0, 1, 1), (0, 1, 1), (1, None, None), (None, 0, 0)]):
        labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
        for train, score in ((train_quality, quality_score), (train_toxicity, toxicity_score)):
            scores = by_id(table.select("doc_id", score(train(table, labels))(F.col("text")).alias("score")), "score")
            assert len(scores) == 6 and all(0 <= s <= 1 for s in scores.values()) and scores[0] == scores[5]


def test_misspelt_words_are_recognised():
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("lmnoprst", k=6))
    texts = [" ".join(word() for _ in range(40)) + (" dreadful" if i % 3 == 0 else "") for i in range(600)]
    model = fit_subwords([t.encode() for t in texts], [int(i % 3 == 0) for i in range(600)])
    plain = " ".join(word() for _ in range(40))
    clean, misspelt = model.scores([plain.encode(), f"{plain} dreadfull".encode()])
    assert clean < 0.3 < misspelt


def test_neighbours_follow_by_id(spark, documents):
    draw = random.Random(8)
    texts = ["".join(draw.choices("abcdefg é\n", k=n)) for n in (0, 1, 2, 7, 300, 300, 5000, 60_000, 40, 900)] + [None]
    found = by_id(
        compare_neighbours(documents(*texts)), "n_chars", "edited_sha256", "fingerprint", "near_edited", "near_next"
    )
    texts = [t or "" for t in texts]
    for i, text in enumerate(texts):
        following = texts[(i + 1) % len(texts)]
        edited = half_replaced(text, following).encode()
        mark = fingerprint(text.encode())
        assert found[i] == (
            len(text), hashlib.sha256(edited).hexdigest(), mark, likeness(mark, fingerprint(edited)),
            likeness(mark, fingerprint(following.encode())),
        )
    assert compare_neighbours(documents()).count() == 0
    assert compare_neighbours(documents("alone")).first()["near_next"] == 1.0


def test_likeness_follows_shared_text():
    draw = random.Random(2)
    a, b = ("".join(draw.choices("abcdefgh ", k=8000)).encode() for _ in range(2))
    same, half, other = (likeness(fingerprint(a), fingerprint(t)) for t in (a, a[:4000] + b[:4000], b))
    assert same == 1.0 and 0.3 < half < 0.9 and other == 0.0
    assert likeness(fingerprint(a), fingerprint(b"new start " + a)) > 0.8


def test_every_token_is_packed_once(documents, spark, monkeypatch):
    monkeypatch.setattr(packing, "PACKED_TOGETHER", 40)
    draw = random.Random(1)
    sizes = [0, None, 1, 2048, 2049, 16384, 16385, 100_000] + [draw.randint(1, 9000) for _ in range(200)]
    rows = [(i if i % 50 else None, s) for i, s in enumerate(sizes)] + [(3, 2048)]
    packed = pack(spark.createDataFrame(rows, "doc_id long, n long"), "n").collect()
    tokens = Counter()
    for s in packed:
        assert s["n_tokens"] == sum(p["length"] for p in s["pieces"]) <= s["capacity"]
        assert not any(s["n_tokens"] <= c < s["capacity"] for c in CAPACITIES)
        for p in s["pieces"]:
            tokens[p["doc_id"]] += p["length"]
    expected = Counter()
    for doc_id, size in rows:
        expected[doc_id] += size or 0
    assert tokens == +expected
    assert len({s["sequence_id"] for s in packed}) == len(packed)
    assert pack(spark.createDataFrame([], "doc_id long, n long"), "n").count() == 0


def test_best_fit_fills_sequences():
    draw = random.Random(3)
    lengths = [min(16384, int(draw.lognormvariate(7, 1)) + 1) for _ in range(5000)]
    sequence, offset, capacity = best_fit(lengths, CAPACITIES)
    assert sum(lengths) / sum(capacity) > 0.98
    taken = sorted(zip(sequence, offset, lengths))
    assert all(a[0] != b[0] or a[1] + a[2] == b[1] for a, b in zip(taken, taken[1:]))


def test_longer_sequences_open_where_short_ones_stay_half_empty():
    assert best_fit([1300] * 3, CAPACITIES)[2] == [4096]
    capacity = best_fit([1300] * 3000 + [700] * 30, CAPACITIES)[2]  # gaps for few of them can be filled
    assert sum(map(sequence_cost, capacity)) < 1.01 * (30 * sequence_cost(2048) + 990 * sequence_cost(4096))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_keeps_columns_and_packs_what_it_kept(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumns({"contamination": F.lit(1), "secrets": F.lit(2)})
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables))
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before, name
        before = docs.count()
    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, tables).collect()
    assert sum(s["n_tokens"] for s in sequences) == docs.agg(F.sum(F.octet_length("text"))).first()[0]
    pieces = sorted((p["doc_id"], p["start"], bytes(p["content"])) for s in sequences for p in s["pieces"])
    rebuilt = {doc_id: b"".join(p[2] for p in parts).decode() for doc_id, parts in groupby(pieces, lambda p: p[0])}
    assert rebuilt == {r["doc_id"]: r["text"] for r in docs.filter("text != ''").select("doc_id", "text").collect()}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0, name
