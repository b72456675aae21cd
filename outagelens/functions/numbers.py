"""Expressions for parsing numbers from cells and formatting them for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    replace,
    when,
)

from outagelens.functions.text import WHITE_SPACE

# Measures of this magnitude or greater are treated as data entry errors.
MEASURE_LIMIT = 1e22

# Fits every measure below the limit. Sums in this type are independent of row order.
MEASURE_DECIMAL_TYPE = "decimal(31,9)"

_PLAIN_NUMBER = r"^[0-9]++\.?[0-9]*+\z"
_LEADING_NUMBER = rf"^{WHITE_SPACE}*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"
_GROUPED_NUMBER = r"^ *\d{1,3}(?:,\d{2,3}){0,4},\d{3} *\z"


def parse_leading_number(column: str) -> Column:
    """Parse a cell's leading number, or return null: ``12.5 MW`` gives 12.5, ``1,234`` gives 1."""
    # Fast path: most cells are plain numbers, and matching costs half as much as extracting.
    return expr(f"""
        double(nullif(if({column} RLIKE r'{_PLAIN_NUMBER}', {column},
                         regexp_extract({column}, r'{_LEADING_NUMBER}', 1)), ''))
    """)


def parse_grouped_number(column: str) -> Column:
    """Parse a comma-grouped number like ``1,234`` or ``12,34,567``; return null otherwise."""
    digits = replace(column, lit(","))
    return when(col(column).rlike(_GROUPED_NUMBER), digits.cast("double"))


def to_exact_decimal(measure: str | Column) -> Column:
    """Cast a measure to decimal so that sums are deterministic regardless of partitioning."""
    return (col(measure) if isinstance(measure, str) else measure).cast(
        MEASURE_DECIMAL_TYPE
    )


def exact_sum(measure: str | Column) -> Column:
    """Sum a measure as decimals and return a double, or 0 if there are no non-null values."""
    return coalesce(F.sum(to_exact_decimal(measure)).cast("double"), lit(0.0))


def format_indian_number(column: str, decimals: int = 0) -> Column:
    """A number as text in lakh and crore grouping, such as ``1,23,45,678.5``.

    Halves go away from zero, and zeros at the end of the fraction are dropped.
    """
    digits = col(column).cast(f"decimal(38,{decimals})").cast("string")
    integer_end = r"\." if decimals else r"\z"
    grouped = regexp_replace(digits, rf"(\d)(?=(?:\d\d)*\d{{3}}{integer_end})", "$1,")
    return regexp_replace(grouped, r"\.?0*\z", "") if decimals else grouped
