"""Drill down from a KPI to its records: filter by view, search, and return the first page."""

from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    isnotnull,
    lit,
    lower,
    sort_array,
    when,
)

from outagelens.functions.text import find_first_cell_containing, is_non_empty
from outagelens.operators.prepare import prepare_permits, prepare_trips, union_reports
from outagelens.operators.selection import SELECT_ALL, Selection, join_views
from outagelens.plans.joins import filter_by_values
from outagelens.plans.ranking import top_k
from outagelens.plans.reuse import materialize
from outagelens.reports import (
    ARCHIVE_ROW_KEY,
    DETAIL_MAX_ROWS,
    DETAIL_MAX_COLUMNS,
    FILTER_COLUMNS,
    PERMIT,
    REPORTS,
    SOURCE_ORDER_COLUMNS,
    TRIP,
)
from outagelens.sources.schemas import CELL_COLUMNS

# The row filter for each view. All views except the two trip views use the permit headers.
VIEW_PREDICATES = {
    "ptw_all": f"report = '{PERMIT}'",
    "ptw_live": f"report = '{PERMIT}' AND is_live",
    "trip_all": f"report = '{TRIP}'",
    "trip_live": f"report = '{TRIP}' AND is_live",
    "consumers": "is_live",
    "mw": "is_live",
}
_TRIP_VIEWS = ("trip_all", "trip_live")
_ROWS_PER_BLOCK = 65_536

DISPLAY_COLUMNS = {
    report: names[:DETAIL_MAX_COLUMNS] for report, names in CELL_COLUMNS.items()
}


def create_single_view(
    spark: SparkSession,
    view_name: str,
    selection: Selection = SELECT_ALL,
    search_text: str | None = None,
) -> DataFrame:
    """Create a single-row views DataFrame for an ad hoc drill-down."""
    if view_name not in VIEW_PREDICATES:
        raise ValueError(
            f"Unknown view {view_name!r}; choose one of {', '.join(VIEW_PREDICATES)}."
        )
    names = (*FILTER_COLUMNS, "view_name", "search_text")
    values = (*astuple(selection), view_name, search_text)
    view_columns = (
        lit(value).cast("string").alias(name) for name, value in zip(names, values)
    )
    return spark.range(1, numPartitions=1).select(
        col("id").alias("view_id"), *view_columns
    )


def prepare_archive_records(raw_permits: DataFrame, raw_trips: DataFrame) -> DataFrame:
    """Prepare and union the outages, with their display values for the permit and trip headers."""
    return union_reports(
        prepare_permits(raw_permits, keep=[_display_cells(PERMIT, under=PERMIT)]),
        prepare_trips(
            raw_trips,
            keep=[_display_cells(TRIP, under=PERMIT), _display_cells(TRIP, under=TRIP)],
        ),
    )


def drill_down(records: DataFrame, views: DataFrame) -> DataFrame:
    """Join each view to its matching records and add the ``cells`` to display.

    ``records`` come from ``prepare_archive_records`` or ``sheets.sheet_records``. The search text is
    lowercased here, once per view instead of once per cell.
    """
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {predicate}" for name, predicate in VIEW_PREDICATES.items()
    )
    views = views.withColumn("search_text", lower("search_text"))
    view_records = join_views(records, views).filter(
        f"CASE view_name {when_clauses} END"
    )
    return view_records.withColumn("cells", _view_cells())


def search_rows(view_records: DataFrame) -> DataFrame:
    """Keep the ``drill_down`` rows where a displayed cell contains the search text, ignoring case.

    ``first_match`` is the position of the leftmost matching cell, or null if the view has no search.
    """
    has_search_text = is_non_empty("search_text")
    # Prefilter on the concatenated cells so that most rows skip the per-cell search.
    might_match = lower(concat_ws("\n", "cells")).contains(col("search_text"))
    match_position = find_first_cell_containing(
        "cells", "search_text", DETAIL_MAX_COLUMNS
    )
    first_match = when(has_search_text & might_match, match_position)
    searched = view_records.withColumn("first_match", first_match)
    return searched.filter(~has_search_text | isnotnull("first_match"))


def detail_page(
    raw_permits: DataFrame,
    raw_trips: DataFrame,
    views: DataFrame,
    size: int = DETAIL_MAX_ROWS,
) -> DataFrame:
    """Return each view's first ``size`` matches in source order, with the ``total`` match count.

    One pass collects only the row numbers of the matches, per block of each file, which determines
    the totals and the pages. The cells of those rows are then fetched from only the files that
    contain them, without repeating the cleaning or the search.
    """
    block_id = expr(f"source_row div {_ROWS_PER_BLOCK} AS stretch")
    block_matches = materialize(
        search_rows(drill_down(prepare_archive_records(raw_permits, raw_trips), views))
        .groupBy("view_id", "view_name", "report", "source_file", block_id)
        .agg(
            count("*").alias("matches"),
            F.slice(sort_array(collect_list("source_row")), 1, size).alias("rows"),
        )
    )
    totals = block_matches.groupBy("view_id").agg(F.sum("matches").alias("total"))
    running_total = F.sum("matches").over(Window.partitionBy("view_id").orderBy("rank"))
    page = materialize(
        top_k(block_matches, ["view_id"], ["report", "source_file", "stretch"], size)
        .withColumn("earlier", running_total - col("matches"))
        .filter(col("earlier") < size)
        .join(totals, "view_id")
        .withColumn("rows", expr(f"slice(rows, 1, int({size} - earlier))"))
        .selectExpr("*", "posexplode(rows) AS (place, source_row)")
        .withColumn("position", expr("int(earlier + place + 1)"))
        .select("view_id", "view_name", "position", *ARCHIVE_ROW_KEY, "total")
    )

    def fetch_display_rows(raw_df: DataFrame, report: str) -> DataFrame:
        pruned = filter_by_values(
            raw_df, page.filter(col("report") == report), "source_file"
        )
        return pruned.select(
            *SOURCE_ORDER_COLUMNS,
            *(_display_cells(report, header_report) for header_report in REPORTS),
        )

    display_rows = union_reports(
        fetch_display_rows(raw_permits, PERMIT), fetch_display_rows(raw_trips, TRIP)
    )
    is_truncated = (col("total") > size).alias("truncated")
    return page.join(display_rows, list(ARCHIVE_ROW_KEY)).select(
        "view_id", "position", *ARCHIVE_ROW_KEY, _view_cells(), "total", is_truncated
    )


def uses_trip_headers() -> Column:
    """Return whether ``view_name`` displays the trip headers rather than the permit headers."""
    return col("view_name").isin(*_TRIP_VIEWS)


def _view_cells() -> Column:
    cells = when(uses_trip_headers(), col("trip_cells")).otherwise(col("permit_cells"))
    return cells.alias("cells")


def _display_cells(report: str, under: str) -> Column:
    """Build a raw ``report`` row's display values, aligned to the headers of the ``under`` report."""
    cell_exprs = (
        f"coalesce({name}, '')" if name in CELL_COLUMNS[report] else "''"
        for name in DISPLAY_COLUMNS[under]
    )
    return expr(f"array({', '.join(cell_exprs)}) AS {under}_cells")
