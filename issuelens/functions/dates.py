"""Calendar dates, resolution days and resolution classes as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from issuelens.constants import CLASS_UPPER_DAYS

# A leading calendar date, followed by the end, a 'T' or a space.
_LEADING_DATE = r"^(\d{4}-\d{2}-\d{2})(?:\z|[T ])"


def parse_iso_date(col: Column | str) -> Column:
    """Calendar date that starts an ISO-8601 string; time of day and zone are ignored.

    The date is cut from the text itself, so it never shifts with the session's
    time zone. Null, empty, impossible dates (2024-02-30) and other layouts give
    null rather than an error.
    """
    c = F.col(col) if isinstance(col, str) else col
    day = F.regexp_extract(c, _LEADING_DATE, 1)
    return F.when(day != "", F.try_to_date(day, "yyyy-MM-dd"))


def resolution_days(created: Column | str, closed: Column | str) -> Column:
    """Whole calendar days from creation to close; negative when closed first."""
    c1 = F.col(created) if isinstance(created, str) else created
    c2 = F.col(closed) if isinstance(closed, str) else closed
    return F.datediff(c2, c1)


def duration_class(duration: Column | str, upper_days=CLASS_UPPER_DAYS) -> Column:
    """Resolution class 1..len(upper_days)+1 of a duration in days.

    Class k holds durations up to ``upper_days[k-1]``; the last class holds
    longer durations and any negative one. Null durations stay null.
    """
    d = F.col(duration) if isinstance(duration, str) else duration
    expr = F.when(d.isNull(), F.lit(None).cast("int")).when(d < 0, F.lit(len(upper_days) + 1))
    for k, bound in enumerate(upper_days, start=1):
        expr = expr.when(d <= bound, F.lit(k))
    return expr.otherwise(F.lit(len(upper_days) + 1)).cast("int")
