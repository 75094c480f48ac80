"""Date and duration expressions.

Timestamps are ``timestamp_ntz`` values in UTC. This module avoids ``date_trunc`` and
``timestamp_diff``, which convert through the session time zone and are affected by its daylight
saving gaps.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
WEEK = timedelta(weeks=1)

GRAINS = ("day", "week", "month", "quarter", "year")


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit`` would interpret the datetime as local time."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def elapsed_units(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Count whole units from ``start`` to ``end``, truncating toward zero. May be negative."""
    return F.call_function("div", as_column(end) - as_column(start), F.lit(unit))


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return truncate_to_day(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def period_start(timestamp: ColumnOrName, grain: str) -> Column:
    """Truncate a date or timestamp to the first day of its period. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {', '.join(GRAINS)}, not {grain!r}")
    return (
        truncate_to_day(timestamp)
        if grain == "day"
        else F.trunc(truncate_to_day(timestamp), grain)
    )


def days_before(as_of: datetime, day: ColumnOrName) -> Column:
    """Return the number of calendar days from ``day`` to ``as_of``."""
    return F.datediff(truncate_to_day(timestamp_ntz_lit(as_of)), day).cast("bigint")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def calendar_parts(day: ColumnOrName) -> dict[str, Column]:
    """Return the retail calendar attributes of a date.

    Weeks start on Sunday (day 1). Days before the first Sunday of the year fall in week 0.
    """
    weekday = F.dayofweek(day)
    return {
        "year_number": F.year(day),
        "quarter_number": F.quarter(day),
        "month_number": F.month(day),
        "month_name": F.date_format(day, "MMMM"),
        "week_number": F.floor((F.dayofyear(day) + 7 - weekday) / 7).cast("int"),
        "day_of_week_number": weekday,
        "day_name": F.date_format(day, "EEEE"),
        "is_weekend": weekday.isin(1, 7),
    }
