"""Display labels of resolution classes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from issuelens.constants import CLASS_LABELS, UNKNOWN_LABEL


def class_label(col: Column | str, labels: dict = CLASS_LABELS, fallback: str = UNKNOWN_LABEL) -> Column:
    """Label of a class value; null or any unlisted value gives ``fallback``."""
    c = F.col(col) if isinstance(col, str) else col
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in labels.items()))
    return F.coalesce(F.try_element_at(mapping, c), F.lit(fallback))
