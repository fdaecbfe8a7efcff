"""Ingest, restart safety, merge and table reads against a brute-force Python ingest."""

from __future__ import annotations

from issuelens.plans import ingest as plans
from issuelens.sources import landing as L
from issuelens.sources.tables import read_table
from tests import brute_force as ref
from tests.helpers import assert_same, rows


def test_ingest_matches_python(spark, tables):
    assert_same(plans.run_ingest(spark, tables, summarize=None).issues(), ref.ingest_rows(tables))


def test_ingest_matches_sql(spark, tables):
    from tests.helpers import duck

    assert_same(plans.run_ingest(spark, tables, summarize=None).issues(), duck(tables, plans.INGEST_LANDING_FILES_SQL))
    assert_same(plans.ledger_after_ingest(spark, tables), duck(tables, plans.LEDGER_AFTER_INGEST_SQL))
    assert_same(plans.ingested_class_share(spark, tables), duck(tables, plans.INGESTED_CLASS_SHARE_SQL))
    assert_same(plans.upsert_issue_table(spark, tables, None), duck(tables, plans.UPSERT_ISSUE_TABLE_SQL))
    assert_same(plans.ingest_audit(spark, tables), duck(tables, plans.INGEST_AUDIT_SQL))


def test_rerun_adds_nothing_and_ledger_grows(spark, tables):
    store = plans.run_ingest(spark, tables)
    first = rows(store.issues())
    again = plans.run_ingest(spark, tables, state=store.root)
    assert rows(again.issues()) == first
    assert len(store.committed()) == 1
    ledger = {r.path for r in L.ledger_paths(store.ledger(read_table(spark, tables, "seen_paths"))).collect()}
    listed = {p for p in ref.files(tables)}
    assert listed <= ledger | set()
    assert ref.ledger(tables) <= ledger


def test_quarantine_recorded(spark, tables):
    store = plans.run_ingest(spark, tables)
    seen = ref.ledger(tables)
    bad = {p: n for p, ((_, valid, _), n, _) in ref.files(tables).items() if not valid and p not in seen}
    got = store.quarantine().groupBy("path").count().collect()
    assert {r.path: r["count"] for r in got} == bad


def test_upsert(spark, tables):
    got = plans.upsert_issue_table(spark, tables, None)
    target = read_table(spark, tables, "issue_store").collect()
    updates = ref.ingest_rows(tables, with_source=True)
    latest = {}
    for u in updates:
        k = u[0]
        if k not in latest or u[10:] > latest[k][10:]:
            latest[k] = u
    want = [tuple(r) for r in target if r.issue_id not in latest] + [u[:10] for u in latest.values()]
    assert_same(got, want)


def test_dedupe(spark, tables):
    got = plans.dedupe_issue_table(spark, tables).collect()
    src = read_table(spark, tables, "issue_store").collect()
    ids = [r.issue_id for r in got]
    assert len(ids) == len(set(ids)) == len({r.issue_id for r in src})
    originals = {tuple(r) for r in src}
    assert all(tuple(r) in originals for r in got)


def test_issue_sink_twice(spark, tables):
    got = rows(plans.issue_sink(spark, tables))
    src = rows(read_table(spark, tables, "issue_store"))
    assert got == src + src


def test_ingest_audit(spark, tables):
    got = plans.ingest_audit(spark, tables).collect()
    seen = ref.ledger(tables)
    new = {p: v for p, v in ref.files(tables).items() if p not in seen}
    n_bad = sum(1 for (_, valid, _), _, _ in new.values() if not valid)
    rows_ = ref.ingest_rows(tables)
    assert [(r.batch, r.n_files, r.n_quarantined, r.n_issues, r.n_labelled) for r in got] == [
        (0, len(new), n_bad, len(rows_), sum(1 for r in rows_ if r[9] is not None))
    ]
