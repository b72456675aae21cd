"""Conform exports with different layouts to a single clean, typed schema."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from outagelens.functions.text import is_live
from outagelens.operators import cleaning
from outagelens.operators.layouts import BINDINGS, ROLES, Bindings, bind_roles
from outagelens.plans.reuse import prevent_inlining
from outagelens.reports import PERMIT, TRIP

# A record's data columns, excluding its source file and row.
RECORD_VALUES = (
    "report",
    "record_no",
    "circle",
    "division",
    "substation",
    "outage_type",
    "isolation_type",
    "status",
    "is_live",
    "consumers",
    "load_mw",
    "event_ts",
    "end_ts",
    "duration_min",
    "shift",
    "hour",
)
RECORD_COLUMNS = ("file_id", "source_row", *RECORD_VALUES)

_HAS_TIME_COLUMNS_SQL = """
    positions.start_text IS NOT NULL
    OR positions.issued_date IS NOT NULL AND positions.issued_time IS NOT NULL
"""


def conform_report(
    files: DataFrame,
    sheet_rows: DataFrame,
    bindings: Bindings = BINDINGS,
    date_forms: Sequence[str] = (),
) -> DataFrame:
    """Map permit and trip rows to the common schema, using each file's own headers.

    ``files`` requires ``file_id``, ``report`` and ``headers``; ``sheet_rows`` requires ``file_id``,
    ``source_row`` and ``cells``. Rows with an unparseable event time are dropped, but a file with no
    event time column keeps all its rows, with null timestamps. Pass custom ``bindings`` to match
    other header keywords, and ``date_forms`` for additional date formats.

    The result has ``RECORD_COLUMNS``, the raw ``cells``, the file's other columns, and ``unbound``:
    the roles for which the file has no column. Filters and charts treat those differently from
    null values.
    """
    layouts = bind_roles(files, bindings).withColumn(
        "timed", expr(_HAS_TIME_COLUMNS_SQL)
    )
    mapped_rows = sheet_rows.join(layouts, "file_id").selectExpr(
        "*",
        "get(cells, 0) AS record_no",
        *(f"get(cells, positions.{role}) AS {role}" for role in ROLES),
    )

    event_text = coalesce(
        "start_text", cleaning.concat_date_time("issued_date", "issued_time")
    )
    parse_timestamps = partial(cleaning.parse_timestamps, date_forms=date_forms)
    parsed_rows = prevent_inlining(
        parse_timestamps(mapped_rows, event_text, "event_ts"), "event_ts"
    )
    valid_rows = parsed_rows.filter("event_ts IS NOT NULL OR NOT timed")

    is_permit = col("report") == PERMIT
    live_flag = when(is_permit, is_live("status", PERMIT)).otherwise(
        is_live("status", TRIP)
    )
    file_columns = (name for name in files.columns if name not in RECORD_COLUMNS)
    return (
        valid_rows.transform(
            parse_timestamps, expr("if(timed, end_text, NULL)"), "end_ts"
        )
        .transform(
            cleaning.coerce_measures, {"consumers": "consumers", "load_mw": "load_mw"}
        )
        .transform(cleaning.with_duration)
        .transform(cleaning.with_shift)
        .transform(cleaning.with_hour)
        .withColumn("is_live", live_flag)
        .selectExpr(*RECORD_COLUMNS, "cells", "unbound", *file_columns)
    )
