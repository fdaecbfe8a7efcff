"""Text expressions: issue text, word tokens and white-space trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from issuelens.constants import TOKEN_PATTERN

# White space as Python's str.strip() sees it: ASCII white space, the
# separators 0x1c-0x1f, and the Unicode space characters (Java regex syntax).
WS_CLASS = "[\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, newlines and tabs included."""
    return F.regexp_replace(_col(col), f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def is_blank(col: Column | str) -> Column:
    """True for a string that is empty or only white space."""
    return F.regexp_like(_col(col), F.lit(f"^{WS_CLASS}*$"))


def issue_text(title: Column | str = "title", body: Column | str = "body") -> Column:
    """Title, one space, body; a null part counts as ''. Nothing is trimmed or re-cased."""
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "), F.coalesce(_col(body), F.lit("")))


def tokens(text: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Lower-cased word tokens: maximal runs of 2+ letters, digits or '_', in text order."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(pattern), 0)


def token_sql(text_sql: str, pattern: str = TOKEN_PATTERN) -> str:
    """The same tokenisation as a SQL expression, for SQL-defined pipeline stages."""
    escaped = pattern.replace("\\", "\\\\")
    return f"regexp_extract_all(lower({text_sql}), '{escaped}', 0)"
