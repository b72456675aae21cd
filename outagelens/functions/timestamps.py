"""Expressions that parse day-first date and time strings into wall-clock timestamps.

Spark's pattern-based parsers would need one attempt per format, and they convert through the
session time zone, which shifts times that fall in a daylight-saving gap. Instead, a single regex
splits any supported string into its fields. The most common formats skip the split and are cast
directly, at about a quarter of the cost. ``operators.cleaning.parse_timestamps`` chains the steps.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace, split

_MONTHS = "january|february|march|april|may|june|july|august|september|october|november|december"
_MONTH_NAMES = ",".join(name[:3].upper() for name in _MONTHS.split("|"))
_WEEKDAYS = "monday|tuesday|wednesday|thursday|friday|saturday|sunday|mon|tue|wed|thu|fri|sat|sun"

# Supported date formats, in priority order. Month-first is tried only if day-first doesn't match.
_DAY_FIRST = r"(\d\d?)[-/.](0?\d|1[0-2]|[a-z]{3})[-/.](\d{4}|\d\d)"
_YEAR_FIRST = r"(\d{4})[-/.](\d\d?)[-/.](\d\d?)"
_MONTH_FIRST = r"(\d\d?)[-/.](\d\d?)[-/.](\d{4})"
_TIME = r"(\d\d?):([0-5]\d)(?::([0-5]\d(?:\.\d{1,6}(?! [ap]))?))?(?: ([ap])m)?"
_DATE = f"(?:{_DAY_FIRST}|{_YEAR_FIRST}|{_MONTH_FIRST})"

# Year, month, day, hour, minute, second and AM/PM marker. Unmatched capture groups are empty, and
# the leading zeros make them parse as 0.
_FIELDS_REPLACEMENT = "0$3$4$9,0$2$5$7,0$1$6$8,0$10,0$11,0$12,$13"

# Tokens for custom date formats, each mapped to the field it captures (if any) and its regex.
# Longer tokens must come before their prefixes.
_FORMAT_TOKENS = {
    "yyyy": ("year", r"(\d{4})"),
    "yy": ("year", r"(\d\d)"),
    "Month": ("month", rf"(?=([a-z]{{3}}))(?:{_MONTHS})"),
    "Mon": ("month", "([a-z]{3})"),
    "mm": ("month", r"(\d\d)"),
    "m": ("month", r"(\d\d?)"),
    "dth": ("day", r"(\d\d?)(?:st|nd|rd|th)"),
    "dd": ("day", r"(\d\d)"),
    "d": ("day", r"(\d\d?)"),
    "Weekday": (None, f"(?:{_WEEKDAYS})"),
    **dict.fromkeys("/-.", (None, "[-/.]")),
}
_FORMAT_TOKEN_PATTERN = re.compile(
    "|".join(map(re.escape, _FORMAT_TOKENS)) + "|'[^']+'|.", re.DOTALL
)

_PLAIN_TIME = r"[ T][0-9][0-9]?:[0-9][0-9](?::[0-9][0-9](?:\.[0-9]{1,6})?)?\z"
_PADDED_DAY_FIRST = r"^[0-9][0-9][-/.](?:0[1-9]|1[0-2])[-/.]2[0-9]{3}" + _PLAIN_TIME
_ISO = r"^2[0-9]{3}-[0-9][0-9]-[0-9][0-9]" + _PLAIN_TIME


def parse_common_timestamp(column: str) -> Column:
    """Read texts like ``03/04/2024 14:30`` and ``2024-04-03 14:30:59``; null for all others."""
    return expr(f"""
        try_cast(CASE
            WHEN {column} RLIKE r'{_PADDED_DAY_FIRST}' THEN concat(
                substr({column}, 7, 4), '-', substr({column}, 4, 2), '-', substr({column}, 1, 2),
                substr({column}, 11))
            WHEN {column} RLIKE r'{_ISO}' THEN {column}
        END AS timestamp_ntz)
    """)


def extract_timestamp_fields(column: str) -> Column:
    """Split a string in any supported format into seven fields. Other strings yield year 0."""
    return _split_fields(column, _DATE, _FIELDS_REPLACEMENT)


def extract_format_fields(column: str, date_format: str) -> Column:
    """Split a string into seven fields using a custom date format, such as ``Month d, yyyy``."""
    fields, patterns = [], []
    for token in _FORMAT_TOKEN_PATTERN.findall(date_format):
        if token.isascii() and token.isalpha() and token not in _FORMAT_TOKENS:
            raise ValueError(
                f"{token!r} means nothing in the date form {date_format!r}; quote any words."
            )
        literal = "".join(rf"\x{{{ord(char):x}}}" for char in token.strip("'") or token)
        field, pattern = _FORMAT_TOKENS.get(token, (None, literal))
        fields += [field] if field else []
        patterns.append(pattern)
    if sorted(fields) != ["day", "month", "year"]:
        raise ValueError(
            f"The date form {date_format!r} must have one day, one month and one year."
        )
    year, month, day = (fields.index(name) + 1 for name in ("year", "month", "day"))
    return _split_fields(
        column, "".join(patterns), f"0${year},0${month},0${day},0$4,0$5,0$6,$7"
    )


def _split_fields(column: str, date_pattern: str, replacement: str) -> Column:
    pattern = rf"(?is)^(?: *+{date_pattern}(?:(?: ++|T){_TIME})? *\z|.*)"
    return split(regexp_replace(column, pattern, replacement), ",")


def timestamp_from_fields(fields: str) -> Column:
    """Build a timestamp from ``extract_timestamp_fields`` output, or return null if invalid."""
    return expr(_build_timestamp_sql(fields))


def timestamp_from_format_fields(fields: str) -> Column:
    """Build a timestamp from ``extract_format_fields`` output, which is null for skipped rows.

    The lambda keeps this expression out of the whole-stage codegen method. Two custom formats would
    push that method past the JVM's 8,000-byte JIT compilation limit and slow down the whole stage.
    """
    timestamps_sql = f"transform(array({fields}), own -> {_build_timestamp_sql('own')})"
    return expr(f"if({fields} IS NULL, NULL, {timestamps_sql}[0])")


def _build_timestamp_sql(fields: str) -> str:
    year, month, day, hour, minute, second, am_pm = (
        f"get({fields}, {i})" for i in range(7)
    )
    return f"""
        try_make_timestamp_ntz(
            CASE WHEN length({year}) = 3 THEN 2000 + int({year})
                 WHEN int({year}) > 0 THEN int({year}) END,
            CASE WHEN length({month}) = 4
                 THEN find_in_set(upper(substr({month}, 2)), '{_MONTH_NAMES}')
                 ELSE int({month}) END,
            int({day}),
            CASE WHEN {am_pm} = '' THEN int({hour})
                 WHEN int({hour}) BETWEEN 1 AND 12
                 THEN int({hour}) % 12 + if({am_pm} IN ('P', 'p'), 12, 0) END,
            int({minute}),
            cast({second} AS decimal(16, 6)))
    """
