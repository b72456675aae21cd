"""Detail tables that preserve each export's original layout and headers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    regexp_replace,
    when,
)

from outagelens.operators.conform import conform_report
from outagelens.operators.drilldown import drill_down, search_rows, uses_trip_headers
from outagelens.operators.layouts import pick, display_positions
from outagelens.operators.runs import pivot_report_files, unpivot_run_files
from outagelens.operators.selection import filter_live
from outagelens.plans.ranking import top_k
from outagelens.plans.reuse import materialize
from outagelens.plans.running import with_row_numbers
from outagelens.reports import DETAIL_MAX_ROWS, DETAIL_MAX_COLUMNS, FEED_DAY_KEY, PERMIT


def with_display_columns(files: DataFrame, headers_col: str = "headers") -> DataFrame:
    """Add the column positions (``shown``) and ``shown_headers`` of each file's detail table."""
    with_positions = files.withColumn("shown", display_positions(headers_col))
    return with_positions.withColumn("shown_headers", pick(headers_col, "shown"))


def detail_columns(files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Project each conformed record onto the first twelve columns of its export."""
    return conform_report(with_display_columns(files), sheet_rows).select(
        "file_id",
        "source_row",
        col("shown_headers").alias("headers"),
        pick("cells", "shown").alias("cells"),
        _display_duration().alias("duration_min"),
    )


def live_records(runs: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return live permits followed by live trips per feed and day, aligned to the permit headers."""
    live_rows = materialize(
        filter_live(conform_report(_align_file_columns(runs), sheet_rows)).select(
            *FEED_DAY_KEY,
            "report",
            "source_row",
            pick("cells", "aligned").alias("cells"),
        )
    )
    numbered = with_row_numbers(
        live_rows, FEED_DAY_KEY, "position", first_by=["report"]
    )
    return numbered.select(*FEED_DAY_KEY, "position", "report", "source_row", "cells")


def sheet_records(runs: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return the runs' records with their display values for both the permit and trip headers."""
    return _with_display_cells(
        conform_report(with_display_columns(_align_file_columns(runs)), sheet_rows)
    )


def _with_display_cells(records: DataFrame) -> DataFrame:
    duration_text = regexp_replace(_display_duration().cast("string"), r"\.0\z", "")

    def get_cells_at(positions_col: str) -> Column:
        return expr(
            f"transform({positions_col}, position -> coalesce(get(cells, position), ''))"
        )

    display_cells = concat(
        get_cells_at("shown"), array(coalesce(duration_text, lit("")))
    )
    return records.withColumns(
        {
            "permit_cells": get_cells_at("aligned"),
            "trip_cells": F.slice(display_cells, 1, DETAIL_MAX_COLUMNS),
        }
    )


def detail_pages(
    runs: DataFrame,
    sheet_rows: DataFrame,
    views: DataFrame,
    size: int = DETAIL_MAX_ROWS,
) -> DataFrame:
    """Return the first ``size`` matches and the ``total`` match count per view, feed and day."""
    matches = search_rows(drill_down(sheet_records(runs, sheet_rows), views))
    return _take_first_matches(matches, ["cells"], size)


def published_pages(
    records: DataFrame,
    layouts: DataFrame,
    views: DataFrame,
    size: int = DETAIL_MAX_ROWS,
) -> DataFrame:
    """Build ``detail_pages`` from already conformed records and their reports' ``headers``.

    Each row has its view's ``headers``, the corresponding raw ``cells``, and ``duration_min`` if it
    fits within the view's column limit.
    """
    runs = pivot_report_files(
        layouts.select(*FEED_DAY_KEY, "report", "headers"), FEED_DAY_KEY
    )
    runs_with_headers = with_display_columns(runs, f"{PERMIT}.headers")
    files = _align_file_columns(
        runs_with_headers.withColumnRenamed("shown_headers", "permit_headers")
    )
    display_rows = _with_display_cells(
        records.join(with_display_columns(files), [*FEED_DAY_KEY, "report"])
    )
    matches = search_rows(
        drill_down(display_rows.withColumn("raw_cells", col("cells")), views)
    )
    is_trip_view = uses_trip_headers()
    output_cols = {
        "headers": when(is_trip_view, col("shown_headers")).otherwise(
            col("permit_headers")
        ),
        "cells": pick(
            "raw_cells", when(is_trip_view, col("shown")).otherwise(col("aligned"))
        ),
        "duration_min": when(is_trip_view, _display_duration()),
    }
    return _take_first_matches(
        matches.withColumns(output_cols), list(output_cols), size
    )


def _take_first_matches(df: DataFrame, output_cols: list[str], size: int) -> DataFrame:
    page_key = ["view_id", *FEED_DAY_KEY]
    order_cols = ["report", "source_row"]
    matches = materialize(df.select(*page_key, *order_cols, *output_cols))
    totals = matches.groupBy(*page_key).agg(count("*").alias("total"))
    page_rows = top_k(matches, page_key, order_cols, size, "position").join(
        totals, page_key
    )
    return page_rows.select(*page_key, "position", *order_cols, *output_cols, "total")


def _align_file_columns(runs: DataFrame) -> DataFrame:
    """Return the runs' files with ``aligned``: each file's positions of the displayed permit columns.

    Trip file columns are matched by exact header name, regardless of position.
    """
    aligned_positions = expr(f"""
        if(report = '{PERMIT}', shown,
           transform(shown_headers, header -> int(array_position(headers, header)) - 1))
    """)
    files = unpivot_run_files(with_display_columns(runs, f"{PERMIT}.headers"))
    return files.withColumn("aligned", aligned_positions).drop("shown", "shown_headers")


def _display_duration() -> Column:
    """Return the duration, or null if the source columns before it already fill the column limit."""
    return when(F.size("shown") < DETAIL_MAX_COLUMNS, col("duration_min"))
