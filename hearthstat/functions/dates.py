"""Calendar expressions: month labels, spines and calendar features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(date, "month")


def wall_time(moment: dt.datetime | Column) -> Column:
    """A time without zone. It travels as text, so the driver's own time zone can't shift it."""
    return moment if isinstance(moment, Column) else F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def year_start(year: Column) -> Column:
    """January 1 of an integer year."""
    return F.make_date(year, F.lit(1), F.lit(1))


def weekday_monday0(date: Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(date)


def month_range(start: str, end: str) -> Column:
    """Month starts from ``start`` to ``end`` inclusive, given as 'YYYY-MM' or dates."""
    lo = F.trunc(F.to_date(F.lit(start[:7] + "-01")), "month")
    hi = F.trunc(F.to_date(F.lit(end[:7] + "-01")), "month")
    return F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))
