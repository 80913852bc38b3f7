"""Purchase periods given as calendar dates.

A period is inclusive at both ends and its bounds are midnights: the end date
itself is in only at 00:00:00, as when a DATE bound is compared with a
timestamp.  The bounds become timestamp literals, so the comparison reaches
the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_START = dt.date(2017, 1, 1)
DEFAULT_END = dt.date(2018, 12, 31)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def midnight(value: dt.date | str) -> Column:
    """Midnight of a date as a timestamp without time zone."""
    return F.lit(as_date(value).isoformat()).cast("date").cast("timestamp_ntz")


def in_period(column: str | Column, start: dt.date | str, end: dt.date | str) -> Column:
    """``column BETWEEN start AND end`` with both bounds at midnight."""
    col = F.col(column) if isinstance(column, str) else column
    return col.between(midnight(start), midnight(end))


def month_of(value: dt.date | str) -> str:
    """The 'yyyy-MM' month of a date."""
    return as_date(value).strftime("%Y-%m")


def whole_days(end: str | Column, start: str | Column) -> Column:
    """Calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(F.to_date(end), F.to_date(start))
