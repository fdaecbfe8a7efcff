"""Live scans of a code forge's REST API: repository searches and closed-issue listings.

Both scans run on executors and take a *transport*: a function
``transport(path, params) -> (status, payload)`` that performs one GET and
returns the HTTP status and the decoded JSON. ``http_transport`` builds one
over HTTPS for a base URL and token; tests pass a function that serves
recorded pages. The transport is shipped to executors with the task closure.

- ``search_source(transport)`` is a Python Data Source with one input
  partition per search query (a date range); a partition walks pages 1..10
  of its query in order and stops at the first failed page or a reply
  without ``items``.
- ``fetch_issue_pages(repos, transport)`` spreads repositories over tasks
  (``repartition`` + ``mapInPandas``); each task pages through a
  repository's closed issues until an empty page, and on a failed page keeps
  what it fetched and emits one error row. Task retries repeat requests, so
  persist the result before using it twice.

Raw replies tell an absent key from a null one: a repository without a
``language`` key gets ``Unknown`` and an issue without a ``body`` key gets
'' (nulls stay null), which typed, stored rows can no longer show.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

Transport = Callable[[str, dict], tuple[int, object]]

# Language recorded for a repository whose reply has no language key at all
# (an explicit null stays null).
UNKNOWN_LANGUAGE = "Unknown"

SEARCH_SCHEMA = (
    "query string, page int, rank int, repo_id long, name string, full_name string, "
    "language string, stargazers_count long, created_at string"
)

ISSUE_PAGE_SCHEMA = (
    "repo_full_name string, page int, issue_id long, title string, body string, state string, "
    "created_at string, closed_at string, is_pull_request boolean, error_status int"
)


def http_transport(base_url: str, token: str | None = None, timeout: float = 30.0) -> Transport:
    """A transport doing HTTPS GETs against ``base_url`` (JSON replies)."""

    def get(path: str, params: dict) -> tuple[int, object]:
        import urllib.error
        import urllib.parse
        import urllib.request

        url = base_url.rstrip("/") + path + "?" + urllib.parse.urlencode(params)
        req = urllib.request.Request(url, headers={"Accept": "application/json"})
        if token:
            req.add_header("Authorization", f"token {token}")
        try:
            with urllib.request.urlopen(req, timeout=timeout) as r:
                return r.status, json.loads(r.read().decode("utf-8"))
        except urllib.error.HTTPError as e:
            return e.code, None
        except (urllib.error.URLError, TimeoutError, ValueError):
            return 0, None

    return get


def search_query(language: str, date_from: str, date_to: str) -> str:
    """Search text for repositories of a language created within a date range (inclusive)."""
    return f"language:{language} created:{date_from}..{date_to}"


class _QueryPartition(InputPartition):
    def __init__(self, query: str):
        super().__init__(query)
        self.query = query


def search_source(transport: Transport, per_page: int = 100, page_limit: int = 10) -> type[DataSource]:
    """A Data Source class (format ``forge_search``) bound to ``transport``.

    Options: ``queries``, a JSON list of search texts. Results are sorted by
    stars, descending, as the search API returns them.
    """

    class SearchReader(DataSourceReader):
        def __init__(self, options):
            self.queries = json.loads(options.get("queries", "[]"))

        def partitions(self):
            return [_QueryPartition(q) for q in self.queries]

        def read(self, partition):
            for page in range(1, page_limit + 1):
                params = {"q": partition.query, "sort": "stars", "order": "desc", "per_page": per_page, "page": page}
                status, payload = transport("/search/repositories", params)
                if status != 200 or not isinstance(payload, dict) or "items" not in payload:
                    return
                for rank, item in enumerate(payload["items"], start=1):
                    yield (
                        partition.query,
                        page,
                        rank,
                        item.get("id"),
                        item.get("name"),
                        item.get("full_name"),
                        item["language"] if "language" in item else UNKNOWN_LANGUAGE,
                        item.get("stargazers_count"),
                        item.get("created_at"),
                    )

    class SearchSource(DataSource):
        @classmethod
        def name(cls):
            return "forge_search"

        def schema(self):
            return SEARCH_SCHEMA

        def reader(self, schema):
            return SearchReader(self.options)

    return SearchSource


def search_repositories(spark: SparkSession, queries: list[str], transport: Transport) -> DataFrame:
    """Repository entries of the search pages taken for each query."""
    spark.dataSource.register(search_source(transport))
    return spark.read.format("forge_search").option("queries", json.dumps(queries)).load()


def fetch_issue_pages(
    repos: DataFrame, transport: Transport, per_page: int = 100, partitions: int | None = None
) -> DataFrame:
    """Closed-issue listing entries of each repository, fetched page by page on executors.

    One row per entry (pull requests flagged) and one row with ``error_status``
    set for a repository whose paging stopped at a failed page.
    """
    n = partitions or int(repos.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = repos.select("full_name").distinct().repartition(n, "full_name")

    cols = [c.split()[0] for c in ISSUE_PAGE_SCHEMA.split(", ")]
    types = {"page": "Int32", "issue_id": "Int64", "error_status": "Int32", "is_pull_request": "boolean"}

    def pages(full_name: str) -> Iterator[list[tuple]]:
        for page in count(1):
            params = {"state": "closed", "per_page": per_page, "page": page}
            status, payload = transport(f"/repos/{full_name}/issues", params)
            if status != 200 or not isinstance(payload, list):
                yield [(full_name, page, None, None, None, None, None, None, None, status)]
                return
            if not payload:
                return
            yield [
                (
                    full_name,
                    page,
                    it.get("id"),
                    it.get("title"),
                    it["body"] if "body" in it else "",
                    it.get("state"),
                    it.get("created_at"),
                    it.get("closed_at"),
                    "pull_request" in it,
                    None,
                )
                for it in payload
            ]

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for full_name in batch["full_name"]:
                for rows in pages(full_name):  # a task holds one page at a time
                    yield pd.DataFrame(rows, columns=cols).astype(types)

    return names.mapInPandas(fetch, ISSUE_PAGE_SCHEMA)
