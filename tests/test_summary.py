"""Body summaries and hourly landing of messages."""

from __future__ import annotations
from issuelens.plans import ingest
from issuelens.sources.tables import read_table
from issuelens.workspace import stored


def _in_order(part: list[str], whole: list[str]) -> bool:
    rest = iter(whole)
    return all(word in rest for word in part)


def test_summaries_keep_words_in_order(spark, tables):
    bodies = {(r.issue_id, r.fetch_id, r.body) for r in read_table(spark, tables, "issue_items").collect()}
    by_key: dict = {}
    for issue, fetch, body in bodies:
        by_key.setdefault((issue, fetch), []).append((body or "").split())
    for r in ingest.issue_summaries(spark, tables).collect():
        words = r.summary.split(" ") if r.summary else []
        fits = [b for b in by_key[r.issue_id, r.fetch_id] if _in_order(words, b) and len(words) == min(60, len(b))]
        assert fits, r
