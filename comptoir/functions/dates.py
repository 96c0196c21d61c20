"""Date and time helpers for timestamps without a time zone (``timestamp_ntz``).

These functions avoid ``date_trunc`` because it converts to the session time zone, which shifts
wall-clock times that fall into a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_day(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp or date."""
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(truncate_to_day(timestamp), "month")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour, returning a ``timestamp_ntz``."""
    return truncate_to_day(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(timestamp)
    )


def month_index(timestamp: Column | str) -> Column:
    """Return an integer index that increases by one per calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``; 23:50 to 00:10 counts as one day."""
    return F.datediff(truncate_to_day(end), truncate_to_day(start)).cast("bigint")
