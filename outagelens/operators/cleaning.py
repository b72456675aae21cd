"""Small, composable transforms that parse string columns into typed values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    hour,
    isnotnull,
    isnull,
    lit,
    when,
)

from outagelens.functions import clock, timestamps
from outagelens.functions.numbers import MEASURE_LIMIT, parse_leading_number
from outagelens.plans.reuse import prevent_inlining

# Suffix that spreadsheets append to date-only cells.
_MIDNIGHT = " 00:00:00"


def parse_timestamps(
    rows: DataFrame,
    text: str | Column,
    into: str,
    date_forms: Sequence[str] = (),
    form_into: str = "_form",
) -> DataFrame:
    """Parse mixed-format, day-first strings into a new timestamp column, null if unparseable.

    Dates may be ``d/m/yyyy``, ``yyyy/m/d``, ``d/Mon/yyyy``, ``d/m/yy``, ``d/Mon/yy`` or, as a
    fallback, ``m/d/yyyy``, separated by slashes, hyphens or dots. A 24-hour or AM/PM time may follow.

    Additional formats in ``date_forms`` are then tried in order, and the first that parses is
    recorded in the ``form_into`` column. They use the same syntax, and also support ``dd`` and ``mm``
    for exactly two digits, ``Month`` for a full English name, ``dth`` for an ordinal like ``3rd``, an
    ignored ``Weekday``, other punctuation, and literal text in single quotes.
    """
    fallback_fields = when(
        isnull("_read"), timestamps.extract_timestamp_fields("_text")
    )
    parsed = (
        rows.withColumn("_text", col(text) if isinstance(text, str) else text)
        .withColumn("_read", timestamps.parse_common_timestamp("_text"))
        .withColumns({"_fields": fallback_fields, form_into: lit(None).cast("string")})
        .withColumn(
            into, coalesce("_read", timestamps.timestamp_from_fields("_fields"))
        )
    )
    for date_format in date_forms:
        format_fields = when(
            isnull(into), timestamps.extract_format_fields("_text", date_format)
        )
        matched_format = when(isnotnull("_read"), date_format).otherwise(col(form_into))
        parsed = (
            parsed.withColumn("_fields", format_fields)
            .withColumn("_read", timestamps.timestamp_from_format_fields("_fields"))
            .withColumns({into: coalesce(into, "_read"), form_into: matched_format})
        )
    return parsed.drop("_text", "_read", "_fields", "_form")


def concat_date_time(date_column: str, time_column: str) -> Column:
    """Concatenate a date column and a time column, returning null if either is blank.

    Returning the date alone would cause a missing time to be parsed as midnight.
    """
    date_sql = f"if(endswith({date_column}, '{_MIDNIGHT}'), left({date_column}, length({date_column}) - 9), {date_column})"
    return expr(
        f"if(trim({date_sql}) != '' AND trim({time_column}) != '', concat({date_sql}, ' ', {time_column}), NULL)"
    )


def combine_date_time(
    rows: DataFrame, date_column: str, time_column: str, into: str
) -> DataFrame:
    """Parse a date column and a time column into a new timestamp column."""
    return parse_timestamps(rows, concat_date_time(date_column, time_column), into)


def coerce_measures(
    rows: DataFrame, columns: Mapping[str, str], default: float | None = 0.0
) -> DataFrame:
    """Parse the leading number of string columns. ``columns`` maps output names to source columns.

    Unparseable or out-of-range values become ``default``. Parsing stops at a comma, so ``1,234`` is
    1; ``quality.consumer_undercount`` measures the resulting error.
    """
    parsed = rows.withColumns(
        {name: parse_leading_number(source) for name, source in columns.items()}
    )
    return parsed.withColumns(
        {
            name: when(F.abs(name) < MEASURE_LIMIT, col(name)).otherwise(default)
            for name in columns
        }
    )


def drop_undated(rows: DataFrame) -> DataFrame:
    """Drop rows whose ``event_ts`` couldn't be parsed."""
    return prevent_inlining(rows, "event_ts").filter("event_ts IS NOT NULL")


def with_shift(rows: DataFrame) -> DataFrame:
    """Add the working ``shift`` in which ``event_ts`` falls."""
    return rows.withColumn("shift", clock.get_shift("event_ts"))


def with_hour(rows: DataFrame) -> DataFrame:
    """Add the ``hour`` of day of ``event_ts``, 0 to 23."""
    return rows.withColumn("hour", hour("event_ts"))


def with_duration(rows: DataFrame) -> DataFrame:
    """Add ``duration_min``, from ``event_ts`` to ``end_ts``. Zero and negative values are kept."""
    return rows.withColumn("duration_min", clock.minutes_between("event_ts", "end_ts"))


def filter_positive_duration(rows: DataFrame) -> DataFrame:
    """Keep rows whose ``end_ts`` is non-null and after ``event_ts``."""
    return prevent_inlining(rows, "end_ts").filter("end_ts > event_ts")


def filter_with_duration(trips: DataFrame) -> DataFrame:
    """Keep trips with a non-null duration, including implausible values."""
    return prevent_inlining(trips, "duration_min").filter("duration_min IS NOT NULL")
