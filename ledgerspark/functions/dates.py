"""Date expressions for month bucketing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_of(date_col: Column) -> Column:
    """``yyyy-MM`` text of a date; null for a null date."""
    return F.date_format(date_col, "yyyy-MM")


def month_text(d: str | _dt.date) -> str:
    """``yyyy-MM`` text of a Python date or ISO date string."""
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return f"{d.year:04d}-{d.month:02d}"


def as_date(d: str | _dt.date) -> _dt.date:
    """Parse an ISO date string (or pass a date through)."""
    return _dt.date.fromisoformat(d) if isinstance(d, str) else d


def month_first_day(month: str) -> _dt.date:
    """First day of a ``yyyy-MM`` month."""
    y, m = month.split("-")
    return _dt.date(int(y), int(m), 1)


def next_month_first_day(month: str) -> _dt.date:
    """First day of the month after a ``yyyy-MM`` month."""
    d = month_first_day(month)
    return _dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
