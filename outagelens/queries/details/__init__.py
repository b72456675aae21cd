"""Record-level queries: filters, drill-downs, search and detail tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from outagelens.jobs import archive, search
from outagelens.operators import drilldown, selection, sheets
from outagelens.operators.prepare import union_reports
from outagelens.operators.runs import unpivot_run_files
from outagelens.plans.reuse import new_scratch_path
from outagelens.queries.inputs import Inputs
from outagelens.reports import ARCHIVE_ROW_KEY, FILTER_COLUMNS

_DETAIL_COLUMNS = (*ARCHIVE_ROW_KEY, "record_no", *FILTER_COLUMNS, "status", "event_ts")


def filter_circle(
    spark: SparkSession, data_dir: str, circle: str | None = None
) -> DataFrame:
    """Filter permits and trips by circle, defaulting to the one with the most permits."""
    inputs = Inputs(spark, data_dir)
    selected = (
        _get_top_selection(inputs.permits(), "circle").circle
        if circle is None
        else circle
    )
    return selection.filter_circle(inputs.outages(), selected).select(*_DETAIL_COLUMNS)


def filter_division(
    spark: SparkSession, data_dir: str, division: str | None = None
) -> DataFrame:
    """Filter permits and trips by division, defaulting to the one with the most permits."""
    inputs = Inputs(spark, data_dir)
    selected = (
        _get_top_selection(inputs.permits(), "division").division
        if division is None
        else division
    )
    return selection.filter_division(inputs.outages(), selected).select(
        *_DETAIL_COLUMNS
    )


def filter_isolation(
    spark: SparkSession, data_dir: str, isolation_type: str | None = None
) -> DataFrame:
    """Filter permits and trips by isolation type, defaulting to the one with the most permits."""
    inputs = Inputs(spark, data_dir)
    if isolation_type is None:
        isolation_type = _get_top_selection(
            inputs.permits(), "isolation_type"
        ).isolation_type
    return selection.filter_isolation(inputs.outages(), isolation_type).select(
        *_DETAIL_COLUMNS
    )


def apply_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter permits and trips to the circle, division and isolation type with the most permits."""
    inputs = Inputs(spark, data_dir)
    top_selection = _get_top_selection(inputs.permits(), *FILTER_COLUMNS)
    return selection.apply_selection(inputs.outages(), top_selection).select(
        *_DETAIL_COLUMNS
    )


def stored_selection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the prepared tables and read only the row groups of the selection with most permits."""
    inputs = Inputs(spark, data_dir)
    output = output or new_scratch_path(spark, "prepared")
    raw_permits, raw_trips = inputs.raw_archive()
    permits = archive.load_permits(raw_permits, f"{output}/permits").read("permits")
    trips = archive.load_trips(raw_trips, f"{output}/trips").read("trips")
    top_selection = _get_top_selection(permits, *FILTER_COLUMNS)
    return selection.apply_selection(
        union_reports(permits, trips), top_selection
    ).select(*_DETAIL_COLUMNS)


def _get_top_selection(permits: DataFrame, *roles: str) -> selection.Selection:
    """Return the combination of values in the ``roles`` columns that has the most permits.

    Ties are broken by ascending value. Returns ``SELECT_ALL`` if there is no non-null combination.
    """
    counts = permits.select(*roles).dropna().groupBy(*roles).count()
    top_row = counts.orderBy(desc("count"), *roles).drop("count").first()
    return selection.Selection(**top_row.asDict()) if top_row else selection.SELECT_ALL


def filter_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the permits that are still issued and the trips that are still live."""
    return selection.filter_live(Inputs(spark, data_dir).outages()).select(
        *_DETAIL_COLUMNS
    )


def drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all drill-down records for each saved view, with their twelve displayed cells."""
    return _get_drill_down_records(Inputs(spark, data_dir)).select(
        "view_id", *ARCHIVE_ROW_KEY, "cells"
    )


def search_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drill-down records that contain each saved view's search text."""
    matches = drilldown.search_rows(_get_drill_down_records(Inputs(spark, data_dir)))
    return matches.select("view_id", *ARCHIVE_ROW_KEY, "first_match")


def indexed_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a trigram index of the archive and search only each saved view's candidate exports."""
    inputs = Inputs(spark, data_dir)
    store = search.index_archive(
        *inputs.raw_archive(), output or new_scratch_path(spark, "search")
    )
    matches = search.search_archive(store.published(), inputs.table("saved_views"))
    return matches.select("view_id", *ARCHIVE_ROW_KEY, "first_match")


def _get_drill_down_records(inputs: Inputs) -> DataFrame:
    records = drilldown.prepare_archive_records(*inputs.raw_archive())
    return drilldown.drill_down(records, inputs.table("saved_views"))


def detail_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved view's detail table: the first 500 matches and the total match count."""
    inputs = Inputs(spark, data_dir)
    return drilldown.detail_page(*inputs.raw_archive(), inputs.table("saved_views"))


def current_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved view's detail table per feed and day, using the current run's layout."""
    inputs = Inputs(spark, data_dir)
    runs, sheet_rows = inputs.current_runs()
    return sheets.detail_pages(runs, sheet_rows, inputs.table("saved_views"))


def detail_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current runs' records, limited to the first twelve columns of each export."""
    runs, sheet_rows = Inputs(spark, data_dir).current_runs()
    return sheets.detail_columns(unpivot_run_files(runs), sheet_rows)


def live_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current run's live permits followed by its live trips, using permit headers."""
    runs, sheet_rows = Inputs(spark, data_dir).current_runs()
    return sheets.live_records(runs, sheet_rows)
