"""Serve dashboard queries from the published data, without reading the workbooks."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
)

from outagelens.jobs.refresh import dashboard_store, get_summary_table
from outagelens.operators.charts import dashboard_charts
from outagelens.operators.drilldown import create_single_view
from outagelens.operators.kpis import KPI_COLUMNS, selection_kpis, with_kpi_labels
from outagelens.operators.selection import SELECT_ALL, Selection
from outagelens.operators.sheets import published_pages
from outagelens.plans.reuse import materialize_all, run_concurrently
from outagelens.reports import FEED_DAY_KEY, PERMIT, RUN_KEY
from outagelens.sources.store import Edition

_REQUEST_KEY = [*FEED_DAY_KEY, "view_id"]


def answer_request(
    spark: SparkSession,
    output: str,
    feed_id: int,
    report_date: date,
    selection: Selection = SELECT_ALL,
    view_name: str = "ptw_all",
    search_text: str | None = None,
) -> DataFrame:
    """Run ``query_views`` for one view of one feed and day. Returns no rows if it isn't published."""
    partition_filter = (col("feed_id") == feed_id) & (col("report_date") == report_date)
    view = create_single_view(spark, view_name, selection, search_text)
    return query_views(
        dashboard_store(spark, output).published(), view, partition_filter
    )


def query_views(
    edition: Edition, views: DataFrame, partition_filter: Column | None = None
) -> DataFrame:
    """Return the dashboard content for each view on each published feed and day.

    A row has the run, the eight KPIs and their ``labels``, the points of the five ``charts``, and
    the first ``page`` of the drill-down search results with their ``total``. Everything is read
    from one edition, so concurrent publishes don't affect the result. ``partition_filter`` is a
    predicate on feed and date that is pushed down to the scans.
    """
    served_runs, partitions = edition.manifest.select(*RUN_KEY), None
    if partition_filter is not None:
        served_runs = partitions = served_runs.filter(partition_filter)
    records, summaries = (
        edition.read(dataset, partitions).filter(
            lit(True) if partition_filter is None else partition_filter
        )
        for dataset in ("records", "summaries")
    )
    layouts = get_summary_table(summaries, "detail_columns")
    if partition_filter is None:
        # Materialize once, or KPIs, charts and pages would each rescan every dashboard's files.
        records, layouts = materialize_all(records, layouts)
    view_ids = views.agg(collect_list("view_id")).scalar()
    requests = served_runs.withColumn("view_id", view_ids).withColumn(
        "view_id", explode("view_id")
    )

    kpis = selection_kpis(records, views, requests.select(_REQUEST_KEY))
    points, page_rows = run_concurrently(
        records.sparkSession,
        [
            partial(
                dashboard_charts,
                records.filter(col("report") == PERMIT),
                views,
                FEED_DAY_KEY,
            ),
            partial(published_pages, records, layouts, views),
        ],
    )
    charts = points.groupBy(_REQUEST_KEY).agg(
        _collect_sorted_structs(
            ["chart", "label", "x", "n"], order=["chart", "x", "label"]
        ).alias("charts")
    )
    page_columns = ["report", "source_row", "headers", "cells", "duration_min"]
    pages = page_rows.groupBy(*_REQUEST_KEY, "total").agg(
        _collect_sorted_structs(page_columns, order=["position"]).alias("page")
    )
    return (
        with_kpi_labels(kpis)
        .join(charts, _REQUEST_KEY, "left")
        .join(pages, _REQUEST_KEY, "left")
        .join(served_runs, list(FEED_DAY_KEY))
        .withColumns({name: coalesce(name, array()) for name in ("charts", "page")})
        .fillna({"total": 0})
        .select(*RUN_KEY, "view_id", *KPI_COLUMNS, "labels", "charts", "page", "total")
    )


def _collect_sorted_structs(fields: list[str], order: list[str]) -> Column:
    """Collect a group's rows into an array of structs, sorted by the ``order`` columns."""
    return sort_array(collect_list(struct(*order, struct(*fields).alias("row"))))["row"]
