"""Arithmetic on wall-clock (``timestamp_ntz``) timestamps.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert through the session time zone, so
they are avoided here to keep results independent of that setting.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    expr,
    format_string,
    lit,
    rpad,
    timestamp_add,
    to_date,
    weekday,
    when,
)

# Work shifts as inclusive minute-of-day ranges. All remaining minutes belong to shift C.
SHIFT_A = (7 * 60, 14 * 60 + 30)
SHIFT_B = (14 * 60 + 31, 22 * 60)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return lit(value.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def seconds_between(start: str, end: str) -> Column:
    """Return ``end - start`` in seconds, as an exact decimal."""
    return expr(f"cast({end} - {start} AS decimal(18, 6))")


def minutes_between(start: str, end: str) -> Column:
    """Return ``end - start`` in fractional minutes."""
    return seconds_between(start, end).cast("double") / 60


def hours_between(start: str, end: str) -> Column:
    """Return ``end - start`` in fractional hours."""
    return seconds_between(start, end).cast("double") / 3600


def truncate_to_hour(timestamp: str | Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add(
        "HOUR", F.hour(timestamp), to_date(timestamp).cast("timestamp_ntz")
    )


def week_start(timestamp: str) -> Column:
    """Return the Monday of the week containing a date or timestamp."""
    day = to_date(timestamp)
    return date_sub(day, weekday(day))


def get_shift(timestamp: str) -> Column:
    """Return the work shift (A, B or C) for a timestamp. Seconds are ignored."""
    minute_of_day = f"hour({timestamp}) * 60 + minute({timestamp})"
    return expr(f"""
        CASE WHEN {minute_of_day} < {SHIFT_A[0]} THEN 'C'
             WHEN {minute_of_day} <= {SHIFT_A[1]} THEN 'A'
             WHEN {minute_of_day} <= {SHIFT_B[1]} THEN 'B'
             WHEN {timestamp} IS NOT NULL THEN 'C' END
    """)


def shift_date(timestamp: str) -> Column:
    """Return the start date of the timestamp's shift, so night shifts aren't split at midnight."""
    return to_date(timestamp_add("MINUTE", lit(-SHIFT_A[0]), timestamp))


def format_timestamp(timestamp: str) -> Column:
    """Format as ``2024-04-03 14:30:59``, adding six decimals only for fractional seconds."""
    text = col(timestamp).cast("string")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def format_peak_hour(hour: Column, count: Column) -> Column:
    """Format an hour and count as ``07:00 (12)``, or ``N/A`` if the hour is null."""
    return when(hour.isNotNull(), format_string("%02d:00 (%d)", hour, count)).otherwise(
        "N/A"
    )
