"""Which fields JSON messages have, and of which types."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python's JSON values by the type they are written as; an object is read as a tuple of its pairs.
_TYPES = {tuple: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}
FIELD_COUNTS = T.ArrayType(T.StructType().add("field", T.StringType()).add("type", T.StringType()).add("messages", T.LongType()))


def fields_of(message: tuple) -> set[tuple[str, str]]:
    """Every (field, type) of a message read as a tuple of pairs, at any depth."""
    found, open_values = set(), [("", message)]
    while open_values:
        name, value = open_values.pop()
        if isinstance(value, tuple):
            inner = [(f"{name}.{key}" if name else key, v) for key, v in value]
        else:
            inner = [(f"{name}[]", v) for v in value]
        found.update((field, _TYPES[type(v)]) for field, v in inner)
        open_values += [(field, v) for field, v in inner if isinstance(v, (tuple, list))]
    return found


@F.pandas_udf(FIELD_COUNTS)
def message_fields(document: pd.Series, is_array: pd.Series) -> pd.Series:
    """Messages per field and type in a JSON document: one message, or an array of them. Only objects count.

    A message's fields are found by walking it, as SQL functions for JSON need
    to know the names and depth beforehand.
    """

    def counted(text: str, array: bool) -> list[tuple[str, str, int]]:
        read = json.loads(text, object_pairs_hook=tuple, parse_int=float, strict=False)
        messages = read if array else [read]
        counts = Counter(field for m in messages if isinstance(m, tuple) for field in fields_of(m))
        return [(name, kind, n) for (name, kind), n in counts.items()]

    return pd.Series([counted(text, array) for text, array in zip(document, is_array)])
