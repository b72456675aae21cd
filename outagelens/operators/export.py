"""Serialize records and full page payloads to JSON for the browser dashboard."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    first,
    lit,
    nullif,
    sort_array,
    struct,
    to_json,
    when,
)

from outagelens.functions.clock import format_timestamp
from outagelens.functions.text import sql_string
from outagelens.operators.conform import conform_report
from outagelens.operators.layouts import ROLES, bind_roles
from outagelens.operators.runs import unpivot_run_files
from outagelens.operators.sheets import with_display_columns
from outagelens.plans.reuse import materialize
from outagelens.reports import PERMIT, REPORTS, RUN_KEY, SOURCE_ORDER_COLUMNS, TRIP

# JSON fields appended after a record's raw cells, each mapped to its prepared source column.
DERIVED_FIELDS = {
    PERMIT: {"datetime": "event_ts", "shift": "shift", "hour": "hour"},
    TRIP: {
        "start_dt": "event_ts",
        "end_dt": "end_ts",
        "duration_min": "duration_min",
        "shift": "shift",
        "hour": "hour",
    },
}

_ROWS_PER_CHUNK = 1024
# The JSON field name of column ``i``, shared by a page's records, role map and column lists.
_FIELD_NAME_SQL = "coalesce(get(members, i), concat(stem, string(i)))"


def to_json_records(prepared: DataFrame, report: str) -> DataFrame:
    """Serialize each record to one line of ``json``: its raw cells, then its derived fields.

    ``prepared`` must include ``source_cells``. Missing values are written as explicit nulls.
    """
    return prepared.select(
        *SOURCE_ORDER_COLUMNS,
        _to_json("cells.*", *_derived_columns(report)).alias("json"),
    )


def page_payloads(
    runs: DataFrame,
    sheet_rows: DataFrame,
    as_of: datetime,
    date_forms: Sequence[str] = (),
) -> DataFrame:
    """Build a self-contained JSON ``payload`` per run: records, role map, detail columns and circles.

    A payload is necessarily a single string, as large as the run's two sheets. Records are serialized
    and concatenated in chunks across many tasks, so the final step only merges those chunks.
    """
    files = materialize(
        _with_field_names(bind_roles(with_display_columns(unpivot_run_files(runs))))
    )
    records = conform_report(
        files.drop("positions", "unbound"), sheet_rows, date_forms=date_forms
    )
    report_parts = _build_report_parts(files, records)
    part_sql = "struct(json, records, circles, columns, roles)"
    pages = report_parts.groupBy(*RUN_KEY).agg(
        *(
            expr(f"first(if(report = '{r}', {part_sql}, NULL), true) AS {r}")
            for r in REPORTS
        )
    )

    metadata_json = _to_json(
        expr("struct(permit.roles AS permit, trip.roles AS trip) AS roles"),
        expr("permit.columns AS permit_columns"),
        expr("trip.columns AS trip_columns"),
        expr("permit.circles AS circles"),
        lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).alias("as_of"),
    )
    records_json = expr(
        """concat('{"permits":[', permit.json, '],"trips":[', trip.json, ']}')"""
    )
    return pages.select(
        *RUN_KEY,
        col("permit.records").alias("permit_records"),
        col("trip.records").alias("trip_records"),
        "permit.circles",
        _merge_json_objects(records_json, metadata_json).alias("payload"),
    )


def _build_report_parts(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per file with its records as ``json``, record count, circles, columns and roles."""
    chunks = (
        records.withColumn("json", _record_to_json())
        .groupBy(*RUN_KEY, "report", expr(f"source_row div {_ROWS_PER_CHUNK} AS chunk"))
        .agg(
            _concat_sorted("json", by="source_row").alias("json"),
            count("*").alias("records"),
            collect_set("circle").alias("circles"),
        )
    )
    entries_sql = ", ".join(f"'{role}', positions.{role}" for role in ROLES)
    bound_roles_sql = (
        f"map_filter(map({entries_sql}), (role, position) -> position IS NOT NULL)"
    )
    roles_sql = (
        f"transform_values({bound_roles_sql}, (role, i) -> {_FIELD_NAME_SQL}) AS roles"
    )
    columns_sql = f"transform(shown, i -> {_FIELD_NAME_SQL}) AS columns"
    layouts = files.selectExpr(*RUN_KEY, "report", columns_sql, roles_sql)
    # Repartition by run so that combining a run's two reports later needs no further shuffle.
    return (
        chunks.unionByName(layouts, allowMissingColumns=True)
        .repartition(*RUN_KEY)
        .groupBy(*RUN_KEY, "report")
        .agg(
            _concat_sorted("json", by="chunk").alias("json"),
            expr("coalesce(sum(records), 0) AS records"),
            expr(
                "sort_array(array_distinct(flatten(collect_list(circles)))) AS circles"
            ),
            first("columns", ignorenulls=True).alias("columns"),
            first("roles", ignorenulls=True).alias("roles"),
        )
    )


def _with_field_names(files: DataFrame) -> DataFrame:
    """Add ``members``, the headers usable as JSON field names, and ``stem``, a prefix for the rest.

    A header is unusable if it is null, collides with a derived field, or is a duplicate. Among
    duplicates, the one bound to a role keeps the name, so the role map points to the correct cell.
    No header starts with the prefix, so names built from the prefix and a position never collide.
    """
    is_derived_clauses = " ".join(
        f"WHEN '{report}' THEN h IN ({', '.join(map(sql_string, fields))})"
        for report, fields in DERIVED_FIELDS.items()
    )
    # Keyword roles bind to the leftmost duplicate header; only positional roles can bind to a later one.
    canonical_index_sql = """CASE h WHEN get(headers, positions.consumers) THEN positions.consumers
                      WHEN get(headers, positions.isolation_type) THEN positions.isolation_type
                      ELSE array_position(headers, h) - 1 END"""
    is_usable_sql = (
        f"i = {canonical_index_sql} AND NOT CASE report {is_derived_clauses} END"
    )
    longest_underscores_sql = (
        "array_max(transform(headers, h -> regexp_extract(h, '^column(_*)', 1)))"
    )
    return files.withColumns(
        {
            "members": expr(
                f"transform(headers, (h, i) -> if({is_usable_sql}, h, NULL))"
            ),
            "stem": expr(f"concat_ws('', 'column_', {longest_underscores_sql})"),
        }
    )


def _record_to_json() -> Column:
    """Serialize a conformed row's raw cells, keyed by ``members``, and its derived fields to JSON."""
    placeholders_sql = "array_repeat(0, greatest(size(members), size(cells)))"
    cells_json = expr(f"""
        to_json(map_from_arrays(
            transform({placeholders_sql}, (slot, i) -> {_FIELD_NAME_SQL}),
            transform({placeholders_sql}, (slot, i) -> get(cells, i))))
    """)
    derived_json = when(col("report") == PERMIT, _to_json(*_derived_columns(PERMIT)))
    return _merge_json_objects(
        cells_json, derived_json.otherwise(_to_json(*_derived_columns(TRIP)))
    )


def _derived_columns(report: str) -> list[Column]:
    return [
        (format_timestamp(column) if column.endswith("_ts") else col(column)).alias(
            field
        )
        for field, column in DERIVED_FIELDS[report].items()
    ]


def _to_json(*fields: str | Column) -> Column:
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _merge_json_objects(*objects: Column) -> Column:
    """Merge several JSON objects into one. No input may end with a nested object."""
    bodies = (nullif(btrim(obj, lit("{}")), lit("")) for obj in objects)
    return concat(lit("{"), concat_ws(",", *bodies), lit("}"))


def _concat_sorted(column: str, by: str) -> Column:
    """Concatenate a group's non-null ``column`` values with commas, ordered by the ``by`` column."""
    return array_join(sort_array(collect_list(struct(by, column)))[column], ",")
