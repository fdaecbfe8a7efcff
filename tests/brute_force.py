"""Brute-force Python versions of the landing scans, used as the expected results."""

from __future__ import annotations

import json
import os

import pandas as pd

PREFIX = "topics/issue_feed/year=2025/"


def listed(path: str, year_prefix: str | None = PREFIX) -> bool:
    pre = year_prefix if year_prefix is not None else "topics/issue_feed/"
    return path.startswith(pre) and path.endswith(".json")


def load_lines(root: str) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(root, "landing_lines.parquet"))
    return df.drop_duplicates(["path", "line_no"])


def ledger(root: str) -> set[str]:
    df = pd.read_parquet(os.path.join(root, "seen_paths.parquet"))
    return {p.strip() for p in df.path if p is not None and p.strip() != ""}


def parse_file(numbered: list[tuple[int, str]]):
    """(is_array, valid, [(message_no, line_no, obj)]) for one file's (line_no, line) pairs in order."""
    lines = [x for _, x in numbered]
    text = "\n".join(lines)
    t = text.strip()
    if t.startswith("[") and t.endswith("]"):
        try:
            arr = json.loads(t)
        except ValueError:
            return True, False, []
        if not isinstance(arr, list):
            return True, False, []
        return True, True, [(i + 1, None, m) for i, m in enumerate(arr)]
    out = []
    for no, line in numbered:
        if line.strip() == "":
            continue
        try:
            out.append((len(out) + 1, no, json.loads(line)))
        except ValueError:
            return False, False, []
    return False, True, out


def files(root: str, year_prefix: str | None = PREFIX) -> dict[str, tuple]:
    df = load_lines(root)
    res = {}
    for path, g in df.groupby("path"):
        if not listed(path, year_prefix):
            continue
        g = g.sort_values("line_no")
        res[path] = (parse_file(list(zip(g.line_no, g.line))), len(g), g.landed_at.max())
    return res


def auto_scan(root: str) -> list[tuple]:
    rows = []
    for path, ((is_array, valid, msgs), _, _) in files(root).items():
        if not valid:
            continue
        for no, _line_no, m in msgs:
            ci = m.get("closed_issues")
            rows.append((path, no, m.get("id"), m.get("full_name"), m.get("language"), m.get("stars"),
                         None if ci is None else len(ci)))
    return rows


def parse_date(s):
    import datetime as dt
    import re

    if s is None:
        return None
    m = re.match(r"^(\d{4}-\d{2}-\d{2})(?:$|[T ])", s)
    if not m:
        return None
    try:
        return dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None


def duration_class(d):
    if d is None:
        return None
    if d < 0:
        return 5
    for k, b in enumerate((0, 2, 5, 8), start=1):
        if d <= b:
            return k
    return 5


def ingest_rows(root: str, with_source: bool = False) -> list[tuple]:
    """Issue rows one ingest run appends: new valid files, every nested issue."""
    seen = ledger(root)
    out = []
    for path, ((_, valid, msgs), _, landed) in files(root).items():
        if not valid or path in seen:
            continue
        for no, _, m in msgs:
            for e, i in enumerate(m.get("closed_issues") or [], start=1):
                c, d = parse_date(i.get("created_at")), parse_date(i.get("closed_at"))
                dur = (d - c).days if c and d else None
                row = (i.get("id"), i.get("title") or "", i.get("body") or "", i.get("state") or "", c, d,
                       m.get("language") or "", 0 if m.get("stars") is None else m.get("stars"), dur,
                       duration_class(dur))
                out.append(row + ((landed, path, no, e) if with_source else ()))
    return out
