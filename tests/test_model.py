"""Features, split, training, evaluation and scoring of the resolution-class model."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from issuelens.model import evaluate as EV
from issuelens.model import features as FT
from issuelens.model.split import stratified_split
from issuelens.plans import model as plans
from issuelens.plans import selection
from issuelens.sources.tables import read_table
from issuelens.workspace import new_workspace
from tests.helpers import assert_same

TOKEN = re.compile(r"[^\W]{2,}", re.UNICODE)


def py_tokens(text: str) -> list[str]:
    return TOKEN.findall(text.lower())


def test_tokens_example(spark):
    df = spark.createDataFrame([("Écran_noir: l'été C++ a x2 42",)], "text string")
    assert FT.tokenize(df).collect()[0].tokens == ["écran_noir", "été", "x2", "42"]


def test_tokenize_matches_python(spark, tables):
    got = plans.tokenize(spark, tables)
    issues = read_table(spark, tables, "issue_store").collect()
    want = [(r.issue_id, py_tokens((r.title or "") + " " + (r.body or ""))) for r in issues]
    assert_same(got, want)


SQL_CASES = {
    "tokenize": (plans.tokenize, plans.TOKENIZE_SQL),
    "vocabulary": (plans.vocabulary, plans.VOCABULARY_SQL),
    "tfidf": (plans.tfidf, plans.TFIDF_SQL),
    "assemble_features": (plans.assemble_features, plans.ASSEMBLE_FEATURES_SQL),
    "class_balance": (plans.class_balance, plans.CLASS_BALANCE_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_features_match_sql(spark, tables, name):
    from tests.helpers import duck

    job, sql = SQL_CASES[name]
    assert_same(job(spark, tables), duck(tables, sql))


def test_tfidf_example(spark):
    docs = spark.createDataFrame([(1, "aa bb bb"), (2, "aa cc"), (3, "aa")], "id long, text string")
    fit = FT.fit_tfidf(docs)
    got = {(r.id, r.term): r.weight for r in FT.tfidf_long(docs, fit, "id").collect()}
    assert got[(1, "aa")] == pytest.approx(0.283217, abs=1e-6)
    assert got[(1, "bb")] == pytest.approx(0.959056, abs=1e-6)
    assert got[(2, "aa")] == pytest.approx(0.508542, abs=1e-6)
    assert got[(2, "cc")] == pytest.approx(0.861037, abs=1e-6)
    assert got[(3, "aa")] == pytest.approx(1.0)


def test_vocabulary_and_tfidf_match_python(spark, tables):
    issues = read_table(spark, tables, "issue_store").where("duration_class is not null").collect()
    docs = [py_tokens((r.title or "") + " " + (r.body or "")) for r in issues]
    total, dfc = Counter(), Counter()
    for d in docs:
        total.update(d)
        dfc.update(set(d))
    top = sorted(total, key=lambda t: (-total[t], t))[:5000]
    index = {t: i for i, t in enumerate(sorted(top))}
    assert_same(plans.vocabulary(spark, tables), [(t, index[t], total[t], dfc[t]) for t in top])
    n = len(docs)
    reqs = read_table(spark, tables, "score_requests").collect()
    want = []
    for r in reqs:
        c = Counter(t for t in py_tokens((r.title or "") + " " + (r.body or "")) if t in index)
        raw = {t: k * (math.log((1 + n) / (1 + dfc[t])) + 1) for t, k in c.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        want += [(r.request_id, t, v / norm) for t, v in raw.items()]
    assert_same(plans.tfidf(spark, tables), want)


def test_one_hot(spark):
    df = spark.createDataFrame(
        [(1, "Go"), (2, "Other"), (3, "TypeScript"), (4, "go"), (5, None), (6, " Java"), (7, "Python")],
        "request_id long, language string",
    )
    got = {r.request_id: r.one_hot for r in FT.language_one_hot(df, "request_id").collect()}
    assert got[1].index(1.0) == 5 and got[2].index(1.0) == 7 and got[7].index(1.0) == 0
    assert all(sum(got[k]) == 0 for k in (3, 4, 5, 6))


def test_split_example_and_laws(spark):
    rows = [(i, 1) for i in range(50)] + [(100 + i, 2) for i in range(30)] + [(200 + i, 3) for i in range(21)]
    df = spark.createDataFrame(rows + [(999, None)], "issue_id long, duration_class int")
    s = stratified_split(df)
    test = Counter(r.duration_class for r in s.where("split = 'test'").collect())
    assert test == {1: 11, 2: 6, 3: 4}
    assert sorted(r.issue_id for r in s.collect()) == sorted(i for i, _ in rows)
    again = {(r.issue_id, r.split) for r in stratified_split(df).collect()}
    assert again == {(r.issue_id, r.split) for r in s.collect()}


def test_split_ties_go_to_the_smaller_class(spark):
    rows = [(f"row {k}", c) for c, n in ((1, 8), (2, 3), (3, 4)) for k in range(n)]
    for table in (rows, [("same", c) for _, c in rows]):  # also with rows that are all alike
        split = stratified_split(spark.createDataFrame(table, "title string, duration_class int"))
        test = split.where("split = 'test'").groupBy("duration_class").count().collect()
        assert {r.duration_class: r["count"] for r in test} == {1: 2, 3: 1}
        assert split.count() == 15


def test_metrics_without_the_last_class(spark):
    rows = [(c, 1 + k % 4, [0.4, 0.3, 0.2, 0.1]) for k, c in enumerate([1, 2, 3, 4, 5, 1, 2])]
    scored = spark.createDataFrame(rows, "duration_class int, predicted_class int, probability array<double>")
    found = EV.training_metrics(scored).collect()
    assert len(found) == 1 and found[0].log_loss > 0


def test_split_on_table(spark, tables):
    s = plans.stratified_split_job(spark, tables)
    labelled = read_table(spark, tables, "issue_store").where("duration_class is not null")
    n = labelled.count()
    assert s.count() == n
    assert s.where("split = 'test'").count() == math.ceil(0.2 * n)


def test_report_example(spark):
    df = spark.createDataFrame(
        [(1, 1), (1, 2), (2, 2), (2, 2), (3, 1)], "duration_class int, predicted_class int"
    )
    rep = {r.row: r for r in EV.classification_report(df).collect()}
    assert rep["1"].f1 == pytest.approx(0.5) and rep["2"].f1 == pytest.approx(0.8) and rep["3"].f1 == 0
    assert rep["accuracy"].f1 == pytest.approx(0.6) and rep["accuracy"].precision is None
    assert rep["weighted avg"].f1 == pytest.approx(0.52)
    assert rep["4"].support == 0 and rep["4"].f1 == 0


def _py_ovo_auc(y, p, classes=(1, 2, 3, 4, 5)):
    def auc(pos, neg):
        s = 0.0
        for a in pos:
            for b in neg:
                s += 1.0 if a > b else 0.5 if a == b else 0.0
        return s / (len(pos) * len(neg))

    total, wsum = 0.0, 0.0
    for i, a in enumerate(classes):
        for j, b in enumerate(classes):
            if j <= i:
                continue
            ya = [k for k, v in enumerate(y) if v == a]
            yb = [k for k, v in enumerate(y) if v == b]
            if not ya or not yb:
                continue
            ab = auc([p[k][i] for k in ya], [p[k][i] for k in yb])
            ba = auc([p[k][j] for k in yb], [p[k][j] for k in ya])
            w = len(ya) + len(yb)
            total += w * (ab + ba) / 2
            wsum += w
    return total / wsum


def test_ovo_auc_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    y = list(rng.integers(1, 6, 300))
    raw = rng.random((300, 5))
    raw[:20] = 0.2  # exact ties across rows
    p = (raw / raw.sum(1, keepdims=True)).round(3).tolist()
    df = spark.createDataFrame([(int(a), b) for a, b in zip(y, p)], "duration_class int, probability array<double>")
    got = EV.ovo_auc(df, buckets=8).collect()[0].roc_auc
    assert got == pytest.approx(_py_ovo_auc(y, p), abs=1e-12)


def test_trained_model_properties(spark, small):
    fitted, split = plans.train(spark, small)
    train = split.where("split = 'train'")
    from pyspark.ml.functions import vector_to_array

    rows = fitted.pipeline.transform(train).select(vector_to_array("features").alias("x"), "duration_class").collect()
    x = np.array([r.x for r in rows])
    y = np.array([r.duration_class - 1 for r in rows])
    lr = fitted.logistic
    w, b = lr.coefficientMatrix.toArray(), lr.interceptVector.toArray()
    z = x @ w.T + b
    z -= z.max(1, keepdims=True)
    pr = np.exp(z)
    pr /= pr.sum(1, keepdims=True)
    n = len(y)
    grad = (pr - np.eye(w.shape[0])[y]).T @ x / n + w / n
    assert np.abs(grad).max() <= 1e-4
    assert np.abs((pr - np.eye(w.shape[0])[y]).mean(0)).max() <= 1e-4
    norms = np.linalg.norm(x[:, :-8], axis=1)
    assert np.all((np.abs(norms - 1) < 1e-9) | (norms == 0))
    split.unpersist()


def test_round_trip_and_scoring(spark, small):
    rt = plans.model_round_trip(spark, small).collect()
    assert rt and all(r.class_before == r.class_after for r in rt)
    scored = plans.score_issues(spark, small).collect()
    reqs = read_table(spark, small, "score_requests").collect()
    assert len(scored) == len(reqs) == len({r.request_id for r in scored})
    valid = {r.request_id: bool(r.title) and bool(r.body) for r in reqs}
    labels = {1: "0 jour (Très rapide)", 2: "1-2 jours (Rapide)", 3: "3-5 jours (Moyenne)",
              4: "6-8 jours (Lente)", 5: "9+ jours (Très lente)"}
    for r in scored:
        assert r.valid == valid[r.request_id]
        if r.valid:
            assert r.label == labels[r.predicted_class]
        else:
            assert r.predicted_class is None and r.label is None
    same = {}
    text = {q.request_id: ((q.title or "") + " " + (q.body or ""), q.language) for q in reqs}
    for r in scored:
        if r.valid:
            same.setdefault(text[r.request_id], set()).add(r.predicted_class)
    assert all(len(v) == 1 for v in same.values())


def test_training_options_are_compared_and_the_best_is_saved(spark, small):
    location = new_workspace(spark, "choice")
    found = selection.compare_training_options(spark, small, location).collect()
    assert {(r.terms_from, r.unlisted) for r in found} == {(t, u) for t in ("all", "train") for u in ("other", "zeros")}
    order = sorted(found, key=lambda r: (-r.accuracy, r.terms_from, r.unlisted))
    assert [r.chosen for r in order] == [True, False, False, False]
    assert all(abs(r.accuracy * r.test_rows - round(r.accuracy * r.test_rows)) < 1e-6 for r in found)
    scored = plans.score_issues(spark, small, f"{location}/model")
    assert scored.count() == read_table(spark, small, "score_requests").count()


def test_backtest_covers_later_issues(spark, tables):
    found = selection.backtest_classifier(spark, tables).collect()
    later = read_table(spark, tables, "issue_store").where(
        "duration_class is not null and closed_at is not null and created_at >= '2024-07-01'"
    )
    assert sum(r.n for r in found) == later.count()
    assert all(r.month.day == 1 and 0 <= r.accuracy <= 1 and 0 <= r.baseline <= 1 for r in found)


def test_report_beats_majority(spark, tables):
    rep = plans.train_resolution_classifier(spark, tables).collect()
    assert sorted(r.duration_class for r in rep) == [1, 2, 3, 4, 5]
    split = plans.stratified_split_job(spark, tables)
    test = Counter(r.duration_class for r in split.where("split = 'test'").collect())
    assert {r.duration_class: r.support for r in rep} == {c: test.get(c, 0) for c in range(1, 6)}
    top = max(test.values())
    majority_f1 = (2 * (top / sum(test.values())) / (1 + top / sum(test.values()))) / 5
    assert sum(r.f1 for r in rep) / 5 > majority_f1


def test_training_metrics_laws(spark, small):
    m = plans.training_metrics(spark, small).collect()[0]
    assert m.recall == pytest.approx(m.accuracy)
    for v in (m.accuracy, m.precision, m.recall, m.f1, m.roc_auc):
        assert 0 <= v <= 1
    assert m.log_loss >= 0


def test_metrics_read_stored_predictions(spark, small, monkeypatch):
    seen, measure = [], EV.training_metrics
    monkeypatch.setattr(plans.EV, "training_metrics", lambda scored: seen.append(scored) or measure(scored))
    plans.trained_model(spark, small, vocab_size=40)
    assert "UDF" not in seen[0]._jdf.queryExecution().executedPlan().toString()  # the model is not applied again
