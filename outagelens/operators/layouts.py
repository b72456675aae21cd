"""Map source columns to roles (logical fields) in exports whose headers vary between files.

Binding is an expression over each file's ``headers`` array, so a single plan handles any number of
files and layouts without collecting headers to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, inline, map_from_arrays, transform

from outagelens.functions.text import sql_string
from outagelens.reports import DETAIL_MAX_COLUMNS, PERMIT, REPORTS, TRIP


@dataclass(frozen=True)
class Binding:
    """Rule for locating a column: by ``position`` if the file has it, otherwise by ``keywords``.

    Keyword matching is case-insensitive and selects the leftmost header containing any keyword.
    Header order takes precedence over keyword order, so ``LOAD`` matches ``UPLOADED BY`` if that
    header comes first.
    """

    keywords: Sequence[str]
    position: int | None = None


# Maps report -> role -> binding.
Bindings = Mapping[str, Mapping[str, Binding]]

# Header keywords and fixed positions that identify the export columns.
_COMMON_BINDINGS = {
    "circle": Binding(["CIRCLE"]),
    "division": Binding(["DIVISION"]),
    "status": Binding(["STATUS"]),
    "load_mw": Binding(["MW", "LOAD", "DEMAND"]),
}
BINDINGS: Bindings = {
    PERMIT: {
        **_COMMON_BINDINGS,
        "issued_date": Binding(["PTW ISSUED DATE"]),
        "issued_time": Binding(["PTW ISSUED TIME"]),
        "substation": Binding(["GSS", "PSS NAME"]),
        "outage_type": Binding(["OUTAGE TYPE"]),
        "isolation_type": Binding(["ISOLATION"], position=31),
        "consumers": Binding(
            ["NO OF CONS", "CONSUMER", "CUSTOMER", "AFFECTED"], position=32
        ),
    },
    TRIP: {
        **_COMMON_BINDINGS,
        "start_text": Binding(["START TIME"]),
        "end_text": Binding(["END TIME", "RESTORATION TIME", "RECOVERY TIME"]),
        "isolation_type": Binding(["ISOLATION"]),
        "consumers": Binding(
            ["TOTAL CONNECTED", "CONSUMER", "CUSTOMER", "AFFECTED"], position=31
        ),
    },
}
ROLES = tuple({**BINDINGS[PERMIT], **BINDINGS[TRIP]})

# Derived column names. Source columns with exactly these headers are hidden from detail tables.
DERIVED_HEADERS = ("shift", "hour", "datetime", "start_dt", "end_dt", "duration_min")


def bind_roles(files: DataFrame, bindings: Bindings = BINDINGS) -> DataFrame:
    """Filter to permit and trip files, and add ``positions`` and ``unbound`` columns.

    ``positions`` is a struct with one field per role of either report, null if no column matches.
    ``unbound`` lists the roles of the file's own report that have no matching column.
    """
    fields = ", ".join(f"_by_role['{role}'] AS {role}" for role in ROLES)
    return (
        _with_bindings(files, bindings)
        .withColumn("_by_role", map_from_arrays("bindings.role", "bindings.position"))
        .withColumns(
            {
                "positions": expr(f"struct({fields})"),
                "unbound": expr(
                    "filter(bindings, binding -> binding.position IS NULL).role"
                ),
            }
        )
        .drop("bindings", "_by_role")
    )


def role_map(files: DataFrame, bindings: Bindings = BINDINGS) -> DataFrame:
    """Return one row per file and role, with the ``method``, ``position`` and ``header`` matched.

    Files without headers are skipped. ``fixed`` is the role's configured position, if any, even
    when the file has too few columns to use it.
    """
    method = expr("""
        CASE WHEN position IS NULL THEN 'unbound'
             WHEN position = fixed THEN 'position'
             ELSE 'keyword' END
    """)
    return (
        _with_bindings(files.filter("headers IS NOT NULL"), bindings)
        .select("*", inline("bindings"))
        .withColumns({"method": method, "header": get("headers", "position")})
        .drop("bindings")
    )


def bind_by_keyword(files: DataFrame) -> DataFrame:
    """Return the matched column for each role that is bound only by header keywords."""
    return (
        role_map(files)
        .filter("fixed IS NULL")
        .select("file_id", "role", "position", "header")
    )


def bind_by_position(files: DataFrame) -> DataFrame:
    """Return the matched column and match method for each role that has a fixed position."""
    columns = ("file_id", "role", "method", "position", "header")
    return role_map(files).filter("fixed IS NOT NULL").select(*columns)


def display_positions(headers: str = "headers") -> Column:
    """Return the positions of the columns shown in a file's detail table."""
    derived_sql = ", ".join(map(sql_string, DERIVED_HEADERS))
    positions_sql = f"array_compact(transform({headers}, (h, i) -> if(h IN ({derived_sql}), NULL, i)))"
    return expr(f"coalesce(slice({positions_sql}, 1, {DETAIL_MAX_COLUMNS}), array())")


def pick(values: str, positions: str | Column) -> Column:
    """Return the array elements at ``positions``, with null for out-of-range positions."""
    return transform(positions, lambda position: get(values, position))


def _with_bindings(files: DataFrame, bindings: Bindings) -> DataFrame:
    """Add a ``bindings`` array with the ``role``, ``fixed`` and resolved ``position`` of each role.

    Headers are concatenated into one newline-delimited string, so each keyword needs one search
    instead of one per header. The line index of the match is the column position.
    """
    header_lines_sql = (
        r"upper(array_join(transform(headers, h -> replace(h, '\n', '\r')), '\n', ''))"
    )
    resolved_sql = rf"""
        transform({_bindings_to_sql(bindings)}, rule -> named_struct(
            'role', rule.role,
            'fixed', rule.fixed,
            'position', if(size(headers) > rule.fixed, rule.fixed, array_min(transform(
                filter(rule.keywords, word -> contains(_lines, word)),
                word -> size(split(substring_index(_lines, word, 1), '\n')) - 1)))))
    """
    return (
        files.filter(col("report").isin(*REPORTS))
        .withColumn("_lines", expr(header_lines_sql))
        .withColumn("bindings", expr(resolved_sql))
        .drop("_lines")
    )


def _bindings_to_sql(bindings: Bindings) -> str:
    """Build a SQL expression that returns the array of bindings for a row's report."""

    def to_struct_sql(role: str, binding: Binding) -> str:
        keywords = ", ".join(
            sql_string(keyword.upper()) for keyword in binding.keywords
        )
        fixed = "NULL" if binding.position is None else binding.position
        return f"struct('{role}' AS role, array({keywords}) AS keywords, int({fixed}) AS fixed)"

    when_clauses = " ".join(
        f"WHEN '{report}' THEN array({', '.join(starmap(to_struct_sql, roles.items()))})"
        for report, roles in bindings.items()
    )
    return f"CASE report {when_clauses} END"
