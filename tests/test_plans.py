"""Physical-plan properties that keep the jobs cheap at scale."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from issuelens.plans import landing, profile


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_profile_reads_only_needed_columns(spark, small):
    plan = _plan(profile.count_by_language(spark, small))
    schema_lines = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema_lines and all("struct<language:string>" in line for line in schema_lines)


def test_listing_filters_reach_the_scan(spark, small):
    plan = _plan(landing.list_landing_files(spark, small))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("StringStartsWith(path,topics/issue_feed/year=2025/)" in line for line in pushed)


def test_command_line_writes_a_job_result(spark, small, tmp_path):
    from issuelens.__main__ import main

    out = tmp_path / "counts"
    assert main(["count_by_class", small, "--out", str(out)]) == 0
    got = {r.duration_class: r.n for r in spark.read.parquet(str(out)).collect()}
    want = {r.duration_class: r.n for r in profile.count_by_class(spark, small).collect()}
    assert got == want
