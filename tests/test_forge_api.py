"""Live API scans driven by a transport that serves made-up recorded pages."""

from __future__ import annotations

from issuelens.sources.forge_api import fetch_issue_pages, search_query, search_repositories


def _issue(i, pr=False, body=True):
    # Made-up issue entries for the test.
    d = {"id": i, "title": f"t{i}", "body": None, "state": "closed",
         "created_at": "2024-01-01T00:00:00Z", "closed_at": "2024-01-02T00:00:00Z"}
    if pr:
        d["pull_request"] = None
    if not body:
        del d["body"]
    return d


PAGES = {
    ("/repos/a/one/issues", 1): (200, [_issue(1, pr=True)]),
    ("/repos/a/one/issues", 2): (200, [_issue(2)]),
    ("/repos/a/one/issues", 3): (200, []),
    ("/repos/a/two/issues", 1): (200, [_issue(3, body=False)]),
    ("/repos/a/two/issues", 2): (502, None),
    ("/repos/a/two/issues", 3): (200, [_issue(4)]),
}


def fake_transport(path, params):
    if path == "/search/repositories":
        q, page = params["q"], params["page"]
        if q.endswith("2020-12-31") and page <= 2:
            return 200, {"items": [{"id": 10 * page + k, "name": "n", "full_name": f"a/r{page}{k}", "language": "Go",
                                    "stargazers_count": 100 - page - k, "created_at": "2020-05-01T00:00:00Z"}
                                   for k in range(2)]}
        if q.endswith("2020-12-31") and page == 3:
            return 403, None
        return 200, {"items": []} if page == 1 else (422, None)
    return PAGES.get((path, params["page"]), (200, []))


def test_search_stops_at_failure(spark):
    queries = [search_query("go", "2020-01-01", "2020-12-31"), search_query("go", "2021-01-01", "2021-12-31")]
    got = search_repositories(spark, queries, fake_transport).collect()
    assert sorted((r.page, r.rank, r.repo_id) for r in got) == [(1, 1, 10), (1, 2, 11), (2, 1, 20), (2, 2, 21)]


def test_issue_paging(spark):
    repos = spark.createDataFrame([("a/one",), ("a/two",), ("a/one",)], "full_name string")
    got = fetch_issue_pages(repos, fake_transport, partitions=2).collect()
    one = sorted((r.page, r.issue_id, r.is_pull_request) for r in got if r.repo_full_name == "a/one")
    assert one == [(1, 1, True), (2, 2, False)]
    two = [(r.page, r.issue_id, r.error_status) for r in got if r.repo_full_name == "a/two"]
    assert sorted(two, key=str) == sorted([(1, 3, None), (2, None, 502)], key=str)


def test_absent_keys_get_defaults(spark):
    def transport(path, params):
        if params["page"] == 1:
            return 200, {"items": [{"id": 1, "full_name": "a/x", "stargazers_count": 1},
                                   {"id": 2, "full_name": "a/y", "language": None, "stargazers_count": 1}]}
        return 200, {"items": []}

    got = {r.repo_id: r.language for r in search_repositories(spark, ["q"], transport).collect()}
    assert got == {1: "Unknown", 2: None}
    repos = spark.createDataFrame([("a/two",)], "full_name string")
    bodies = {r.issue_id: r.body for r in fetch_issue_pages(repos, fake_transport, partitions=1).collect() if r.issue_id}
    assert bodies == {3: ""}
