"""Date arithmetic on wall-clock timestamps (``timestamp_ntz``).

Subtracting two ``timestamp_ntz`` values gives a day-time interval without
any time-zone conversion, so the results do not depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shift_days(ts: Column | str, days: int) -> Column:
    """``ts`` moved by whole 24-hour days, keeping the time of day."""
    return _col(ts) + F.make_dt_interval(days=F.lit(int(days)))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end`` (``end >= start``).

    From 23:00 on one day to 01:00 two days later is 1, where a difference of
    calendar dates would give 2.
    """
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("long")
