"""Expressions for text cells: empty values, labels and statuses."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, regexp_replace, upper, when

from outagelens.reports import LIVE_STATUS

UNKNOWN = "Unknown"

# Padding found in spreadsheet cells: Unicode spaces, tabs, line breaks and the byte order mark.
WHITE_SPACE = r"[\s\p{Z}\x{FEFF}]"


def is_non_empty(column: str) -> Column:
    """Check that a cell is neither null nor empty. Whitespace-only cells count as non-empty."""
    cell = col(column)
    return cell.isNotNull() & (cell != "")


def or_unknown(column: str) -> Column:
    """Replace null and empty values with ``Unknown``, for use as a grouping key."""
    cell = col(column)
    return when(cell != "", cell).otherwise(UNKNOWN).alias(column)


def normalize_status(column: str) -> Column:
    """Uppercase a status and trim surrounding whitespace."""
    trim_pattern = rf"^{WHITE_SPACE}+|(?<!{WHITE_SPACE}){WHITE_SPACE}+\z"
    return regexp_replace(upper(column), trim_pattern, "")


def is_live(column: str, report: str) -> Column:
    """Check for the report's live status, ignoring case and padding. Never returns null."""
    live_status = LIVE_STATUS[report]
    # The two cheap comparisons short-circuit the regex for nearly every row.
    return expr(rf"""
        ({column} = '{live_status}' OR contains(upper({column}), '{live_status}')
         AND upper({column}) RLIKE r'^{WHITE_SPACE}*{live_status}{WHITE_SPACE}*\z') IS TRUE
    """)


def find_first_cell_containing(cells: str, lower_text: str, num_cells: int) -> Column:
    """Return the 1-based index of the first of ``num_cells`` cells containing ``lower_text``.

    Matching is case-insensitive. The check is unrolled into a CASE expression rather than using a
    lambda, so that it supports codegen and short-circuits on the first match.
    """
    branches = " ".join(
        f"WHEN contains(lower(get({cells}, {index})), {lower_text}) THEN {index + 1}"
        for index in range(num_cells)
    )
    return expr(f"CASE {branches} END")


def sql_string(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
