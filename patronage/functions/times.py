"""Column expressions for timezone-naive dates and timestamps.

Spark's ``date_format``, ``date_trunc`` and ``timestamp_diff`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These functions preserve the original wall-clock time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    datediff,
    floor,
    lit,
    make_dt_interval,
    month,
    trunc,
    when,
    year,
)

SECONDS_PER_DAY = 24 * 60 * 60

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIME_PATTERN = r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"


def parse_date(text: Column) -> Column:
    """Parse a date such as ``2024-03-09`` or ``2024-3-9``; return null for invalid dates or other formats."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp such as ``2024-03-09 07:05:00`` (zero padding optional); return null otherwise."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def time_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; ``lit`` would interpret the value in the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole wall-clock seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the number of whole wall-clock seconds since 1970-01-01 00:00:00."""
    return seconds_between(time_literal(datetime(1970, 1, 1)), timestamp)


def elapsed_days(start: Column, end: Column) -> Column:
    """Count whole 24-hour periods from ``start`` to ``end``: 23:00 to 01:00 the next day is 0."""
    return floor(seconds_between(start, end) / SECONDS_PER_DAY)


def calendar_days(start: Column, end: Column) -> Column:
    """Count calendar days from ``start`` to ``end``: 23:00 to 01:00 the next day is 1."""
    return datediff(end.cast("date"), start.cast("date")).cast("bigint")


def hours_interval(hours: int) -> Column:
    """Create a day-time interval of the given number of wall-clock hours."""
    return make_dt_interval(hours=lit(hours))


def month_start(timestamp: Column) -> Column:
    """Return the first day of the calendar month."""
    return trunc(timestamp.cast("date"), "month")


def month_label(timestamp: Column) -> Column:
    """Format the calendar month as a string such as ``2024-03``, or ``unknown`` for null."""
    return coalesce(timestamp.cast("date").cast("string").substr(1, 7), lit("unknown"))


def calendar_months(start: Column, end: Column) -> Column:
    """Count calendar months between the dates ``start`` and ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
