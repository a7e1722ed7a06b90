"""Date windows relative to an explicit reporting date.

Reports never read the wall clock: ``as_of`` is always passed in, and facts
dated after it are ignored.  Bounds are literals, so Spark folds them and
pushes the range down to the Parquet scan.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_before(as_of: date, days: int) -> date:
    return as_of - timedelta(days=days)


def in_last_days(col: str | Column, as_of: date, days: int) -> Column:
    """``as_of - days <= col <= as_of`` (the trailing window spans days + 1 dates)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.lit(days_before(as_of, days)), F.lit(as_of))


def on_or_before(col: str | Column, as_of: date) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c <= F.lit(as_of)


def week_start(col: str | Column) -> Column:
    """The Monday that starts the ISO week of a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "week")
