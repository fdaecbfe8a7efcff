from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def documents(spark) -> Callable[..., DataFrame]:
    """Documents from texts, or from (doc_id, text) pairs, with two further columns whose names operators use too."""

    def build(*rows) -> DataFrame:
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        table = spark.createDataFrame(pairs, "doc_id long, text string")
        return table.selectExpr("doc_id", "text", "'x' as owner", "'y' as id").repartition(3)

    return build


def by_id(table: DataFrame, *columns: str) -> dict:
    """Rows of ``table`` by doc_id, as values of ``columns``."""
    return {r["doc_id"]: r[columns[0]] if len(columns) == 1 else tuple(r[c] for c in columns) for r in table.collect()}
