"""Landing-zone listing, ledger and JSON scans against SQL and a brute-force Python reader."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from issuelens.plans import landing as plans
from issuelens.sources import landing as L
from tests import brute_force as ref
from tests.helpers import assert_same, duck

CASES = [
    (plans.list_landing_files, plans.LIST_LANDING_FILES_SQL),
    (plans.distinct_files, plans.DISTINCT_FILES_SQL),
    (plans.file_ledger, plans.FILE_LEDGER_SQL),
    (plans.new_files, plans.NEW_FILES_SQL),
    (plans.json_auto_scan, plans.JSON_AUTO_SCAN_SQL),
    (plans.quarantine_bad_files, plans.QUARANTINE_BAD_FILES_SQL),
    (plans.landing_schema_drift, plans.LANDING_SCHEMA_DRIFT_SQL),
    (plans.json_lines_scan, plans.JSON_LINES_SCAN_SQL),
    (plans.flatten_issues, plans.FLATTEN_ISSUES_SQL),
    (plans.fill_defaults, plans.FILL_DEFAULTS_SQL),
    (plans.decode_message, plans.DECODE_MESSAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), duck(tables, sql))


def test_json_auto_scan_matches_python(spark, tables):
    assert_same(plans.json_auto_scan(spark, tables), ref.auto_scan(tables))


def test_json_lines_scan_matches_python(spark, tables):
    want = []
    for path, ((is_array, valid, msgs), _, _) in ref.files(tables).items():
        if is_array or not valid:
            continue
        for _, line_no, m in msgs:
            ci = m.get("closed_issues")
            want.append((path, line_no, m.get("id"), m.get("full_name"), m.get("language"), m.get("stars"),
                         None if ci is None else len(ci)))
    assert_same(plans.json_lines_scan(spark, tables), want)


def test_quarantine_matches_python(spark, tables):
    seen = ref.ledger(tables)
    want = [(p, n) for p, ((_, valid, _), n, _) in ref.files(tables).items() if not valid and p not in seen]
    assert_same(plans.quarantine_bad_files(spark, tables), want)


def test_flatten_matches_python(spark, tables):
    want = []
    for path, ((_, valid, msgs), _, _) in ref.files(tables).items():
        if not valid:
            continue
        for no, _, m in msgs:
            for i in m.get("closed_issues") or []:
                want.append((path, no, i.get("id"), i.get("title"), i.get("body"), i.get("state"),
                             i.get("created_at"), i.get("closed_at"), m.get("language"), m.get("stars")))
    assert_same(plans.flatten_issues(spark, tables), want)
    filled = [r[:3] + tuple("" if v is None else v for v in r[3:6]) + r[6:8]
              + ("" if r[8] is None else r[8], 0 if r[9] is None else r[9]) for r in want]
    assert_same(plans.fill_defaults(spark, tables), filled)


def _lines(spark, files: dict[str, list[str]]):
    rows = [(p, i + 1, line, None) for p, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "path string, line_no int, line string, landed_at timestamp")


def test_three_framings_agree(spark):
    msgs = ['{"id": 1, "full_name": "a/b", "closed_issues": [{"id": 5}]}', '{"id": 2, "full_name": "a/c"}']
    pre = "topics/issue_feed/year=2025/month=01/day=01/hour=00/"
    files = {
        pre + "lines.json": ["", msgs[0], "   ", msgs[1], ""],
        pre + "one.json": ["[" + ", ".join(msgs) + "]"],
        pre + "pretty.json": ["[", "  " + msgs[0] + ",", "  " + msgs[1], "]"],
    }
    got = L.json_auto_scan(_lines(spark, files)).collect()
    by_file = {}
    for r in got:
        by_file.setdefault(r.path, []).append((r.message_no, r.repo_id, r.full_name, r.n_issues))
    assert len(by_file) == 3
    expected = [(1, 1, "a/b", 1), (2, 2, "a/c", None)]
    assert all(sorted(v) == expected for v in by_file.values())


def test_bad_line_rejects_whole_file(spark):
    pre = "topics/issue_feed/year=2025/month=01/day=01/hour=00/"
    files = {pre + "good.json": ['{"id": 1}'], pre + "bad.json": ['{"id": 2}', '{"id": 3, "na']}
    got = L.json_auto_scan(_lines(spark, files)).collect()
    assert [r.repo_id for r in got] == [1]


def test_listing_edges(spark):
    files = {
        "topics/issue_feed/year=2025/a.json": ["{}"],
        "topics/issue_feed/year=2025/b.txt": ["{}"],
        "topics/issue_feed/year=2025/c.json.tmp": ["{}"],
        "topics/issue_feed/year=2024/d.json": ["{}"],
    }
    got = [r.path for r in L.list_landing_files(_lines(spark, files), 2025).collect()]
    assert got == ["topics/issue_feed/year=2025/a.json"]


def test_decode_message(spark, tables):
    import json as _json

    got = plans.decode_message(spark, tables)
    df = ref.load_lines(tables)
    want = []
    for r in df.itertuples():
        t = r.line.strip()
        if not t.startswith('{"'):
            continue
        try:
            m = _json.loads(t)
            ci = m.get("closed_issues")
            want.append((r.path, r.line_no, True, m.get("id"), m.get("full_name"), m.get("language"), m.get("stars"),
                         None if ci is None else len(ci)))
        except ValueError:
            want.append((r.path, r.line_no, False, None, None, None, None, None))
    assert_same(got, want)


def test_real_files_round_trip(spark, tmp_path):
    pre = "topics/issue_feed/year=2025/month=01/day=01/hour=00/"
    d = tmp_path / pre
    d.mkdir(parents=True)
    (d / "x.json").write_text('{"id": 1}\n\n{"id": 2}\n')
    files = L.read_landing_zone(spark, str(tmp_path)).collect()
    assert files[0].path == pre + "x.json"
    assert [tuple(x) for x in files[0].lines] == [(1, '{"id": 1}'), (2, ""), (3, '{"id": 2}')]
    msgs = L.messages_of(L.parse_files(spark.createDataFrame(files, L.FILE_ROWS))).collect()
    assert [m.m.id for m in msgs] == [1, 2]


# Deliberately broken JSON, made up for the tests.
BROKEN = [
    '{"id":1} junk',
    '{"id":3}{"id":4}',
    '{"id":1},',
    '{"id":1},{"id":2}',
    '{"id":1}]',
    '{"id":1}],[{"id":2}',
    '{"id": 1, "na',
    "{'id':1}",
]


def test_anything_after_a_value_makes_a_file_invalid(spark):
    pre = "topics/issue_feed/year=2025/"
    files = {f"{pre}line{k}.json": ['{"id": 0}', text] for k, text in enumerate(BROKEN)}
    files |= {f"{pre}array{k}.json": text for k, text in enumerate([['[{"id":6}] ]'], ["[", '{"id":6},', "]"], ['[{"id":6}', "x]"]])}
    files |= {f"{pre}twice.json": ['{"id": 5, "id": 7}'], f"{pre}blank.json": ["", " \t"], f"{pre}good.json": ['[{"id": 8}]', ""]}
    lines = _lines(spark, files)
    checked, _ = L.scan_lines(lines)
    assert {r.path for r in checked.where("valid").collect()} == {f"{pre}{n}.json" for n in ("twice", "blank", "good")}
    assert sorted(r.repo_id for r in L.json_auto_scan(lines).collect()) == [7, 8]
    whole = L.parse_files(L.file_rows(lines)).where("valid")
    assert sorted(m.m.id for m in L.messages_of(whole).collect()) == [7, 8]
    decoded = L.decode_lines(lines).where("not valid and path like '%/line%'").collect()
    assert len(decoded) == len([t for t in BROKEN if t.startswith('{"')])


def test_a_message_over_128_mb_is_valid(spark):
    issue = '{"id":1,"title":"t","body":"' + "b" * 1_000_000 + '"}'
    text = spark.range(1).selectExpr(
        "'topics/issue_feed/year=2025/big.json' as path",
        "1 as line_no",
        f"concat('{{\"id\":9,\"closed_issues\":[', array_join(array_repeat('{issue}', 130), ','), ']}}') as line",
        "cast(null as timestamp) as landed_at",
    )
    found = L.json_auto_scan(text).collect()
    assert [(r.repo_id, r.n_issues) for r in found] == [(9, 130)]


def test_missing_ledger_has_no_rows(spark, tmp_path):
    assert plans.file_ledger(spark, str(tmp_path)).count() == 0


def test_line_text_stays_in_place(spark, small):
    import io
    from contextlib import redirect_stdout

    plan = io.StringIO()
    with redirect_stdout(plan):
        plans.json_lines_scan(spark, small).explain("formatted")
    plan = plan.getvalue()
    assert plan.count("landing_lines.parquet") <= 3
    assert "SortMergeJoin" not in plan


def test_hourly_volume_matches_python(spark, tables):
    import datetime as dt
    import re

    from issuelens.sources.tables import read_table
    from issuelens.streaming.jobs import hourly_volume

    got = hourly_volume(L.file_rows(read_table(spark, tables, "landing_lines")))
    want = {}
    for path, ((_, valid, msgs), _, _) in ref.files(tables, year_prefix=None).items():
        if not valid:
            continue
        y, mo, d, h = map(int, re.search(r"year=(\d+)/month=(\d+)/day=(\d+)/hour=(\d+)/", path).groups())
        key = dt.datetime(y, mo, d, h)
        f, m, i = want.get(key, (0, 0, 0))
        want[key] = (f + 1, m + len(msgs), i + sum(len(x.get("closed_issues") or []) for _, _, x in msgs))
    assert_same(got, [(k,) + v for k, v in want.items()])

    from issuelens.streaming.jobs import HOURLY_VOLUME_SQL
    from tests.helpers import duck

    assert_same(got, duck(tables, HOURLY_VOLUME_SQL))


def test_schema_drift_finds_new_vanished_and_changed_fields(spark):
    """Made-up messages: fields change at every level, under each framing."""
    hour = "topics/issue_feed/year=2025/month=01/day=02/hour={:02d}/f.json".format
    files = {
        hour(1): ['{"id": 1, "old": {}, "list": [{"n": 5}, {"n": 6}, null]}', "", '{"id": null}'],
        hour(2): ["[", '{"id": "1", "list": [[true]],', '"Id": 1e400}, 7, "{}", [{"x": 1}]', "]"],
        hour(3): ['[{"id": 2, "list": [{"n": "5"}]}]'],
        hour(4): ['{"broken": 1}', '{"id": '],
    }
    found = plans.schema_drift(L.json_documents(_lines(spark, files))).collect()
    got = {(r.field, r.type): (r.first_hour.hour, r.last_hour.hour, r.messages) for r in found}
    assert got == {
        ("id", "number"): (1, 3, 2), ("id", "null"): (1, 1, 1), ("id", "string"): (2, 2, 1), ("Id", "number"): (2, 2, 1),
        ("old", "object"): (1, 1, 1), ("list", "array"): (1, 3, 3), ("list[]", "object"): (1, 3, 2), ("list[]", "null"): (1, 1, 1),
        ("list[]", "array"): (2, 2, 1), ("list[][]", "boolean"): (2, 2, 1),
        ("list[].n", "number"): (1, 1, 1), ("list[].n", "string"): (3, 3, 1),
    }


def test_long_files_are_gathered_in_seconds(spark):
    """A made-up file of 100,000 lines, a few of them there twice."""
    row = lambda n: F.struct(F.lit("a.json").alias("path"), n.cast("int").alias("line_no"), F.concat(F.lit("line "), n).alias("line"))
    lines = spark.range(1, 100_001).select(row(F.col("id")).alias("r")).select("r.*", F.current_timestamp().alias("landed_at"))
    started = time.monotonic()
    found = L.file_rows(lines.unionByName(lines.where("line_no <= 5")), 2).select(F.size("lines"), F.transform("lines", lambda x: x["line_no"])[99_999])
    assert [tuple(r) for r in found.collect()] == [(100_000, 100_000)]
    assert time.monotonic() - started < 15
