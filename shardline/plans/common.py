"""Small helpers shared by the report modules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def n_rows(name: str = "n") -> Column:
    return F.count(F.lit(1)).alias(name)


def as_of_or_max(df: DataFrame, col: str, as_of: dt.datetime | str | None) -> Column:
    """The reference time: the given one, or the greatest value of ``col`` as a scalar subquery."""
    if as_of is None:
        return df.select(F.max(col)).scalar()
    return F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else F.lit(as_of)


def midnight_days_before(ts: Column, days: int) -> Column:
    """Midnight UTC of (the UTC date of ``ts`` minus ``days``), as a timestamp."""
    return F.date_sub(F.to_date(ts), days).cast("timestamp")


def to_date_lit(value: dt.date | str) -> Column:
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def money(col: str | Column, precision: int = 18) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(f"decimal({precision},2)")
