"""Publish a self-contained page per feed from downloaded workbooks, and report run outcomes."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, struct

from outagelens.jobs.publishing import open_page_store, write_pages
from outagelens.jobs.refresh import (
    dashboard_store,
    failure_store,
    refresh_dashboard,
    get_summary_table,
)
from outagelens.operators.export import page_payloads
from outagelens.operators.runs import pivot_report_files
from outagelens.plans.reuse import materialize, temporary_steps
from outagelens.reports import FEED_DAY_KEY, REPORTS, RUN_KEY
from outagelens.sources.store import Edition, Store

_COUNT_COLUMNS = [f"{report}_records" for report in REPORTS]


def site_store(spark: SparkSession, output: str) -> Store:
    """Open the ``pages`` store. Its manifest records each page's dashboard version in ``shows``."""
    return open_page_store(spark, f"{output}/site")


def publish_site(
    workbooks: DataFrame, output: str, as_of: datetime, date_forms: Sequence[str] = ()
) -> Store:
    """Run ``refresh_dashboard`` and then ``write_site``. A failed run leaves its page unchanged."""
    dashboards = refresh_dashboard(workbooks, output, as_of, date_forms)
    site = site_store(workbooks.sparkSession, output)
    write_site(dashboards.published(), site, as_of, date_forms)
    return site


@temporary_steps()
def write_site(
    dashboards: Edition, site: Store, as_of: datetime, date_forms: Sequence[str] = ()
) -> None:
    """Write a page for each feed and day whose current dashboard version has no page yet.

    Pages are built from the published dashboard data. This keeps the two consistent, avoids
    decoding workbooks twice, and lets a rerun catch up after an interruption between the steps.
    """
    update = site.begin()
    pending = dashboards.manifest.selectExpr(*RUN_KEY, "version AS shows")
    if update.previous:
        existing_pages = update.previous.around(pending).manifest
        pending = materialize(
            pending.join(existing_pages, [*FEED_DAY_KEY, "shows"], "left_anti")
        )
        if pending.isEmpty():
            return

    # Each published feed and day has one file per report, so these columns uniquely identify it.
    file_id = struct(*FEED_DAY_KEY, "report").alias("file_id")
    layouts = get_summary_table(
        dashboards.read("summaries", pending), "detail_columns"
    ).join(pending, list(FEED_DAY_KEY))
    runs = pivot_report_files(
        layouts.select(*RUN_KEY, "report", file_id, "headers"), RUN_KEY
    )
    rows = dashboards.read("records", pending).select(file_id, "source_row", "cells")
    pages = page_payloads(runs, rows, as_of, date_forms).join(pending, list(RUN_KEY))
    write_pages(update, materialize(pages.drop("circles", "run_id")))


def run_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Return each run's ``publish_site`` outcome: ``published``, ``superseded`` or ``failed``.

    Each report's state is ``ok``, ``missing`` or ``unreadable``. Published runs also include their
    record counts and the stored ``payload``.
    """
    site = site_store(spark, output).published()
    failure_log = failure_store(spark, output).published()
    serving_runs = dashboard_store(spark, output).published().manifest.select(*RUN_KEY)
    page_columns = [*_COUNT_COLUMNS, "payload"]
    pages = serving_runs.join(site.manifest, list(FEED_DAY_KEY)).join(
        site.read("pages"), list(FEED_DAY_KEY)
    )
    state_sql = "if(problem = 'missing', 'missing', 'unreadable')"
    state_exprs = {
        f"{report}_state": f"max(if(report = '{report}', {state_sql}, NULL))"
        for report in REPORTS
    }
    state_aggs = (F.expr(expr).alias(name) for name, expr in state_exprs.items())
    outcome_sql = """CASE WHEN permit_state != 'ok' OR trip_state != 'ok' THEN 'failed'
                      WHEN payload IS NULL THEN 'superseded'
                      ELSE 'published' END"""
    return (
        failure_log.manifest.join(
            failure_log.read("failures").groupBy(*RUN_KEY).agg(*state_aggs),
            list(RUN_KEY),
            "left",
        )
        .fillna("ok", list(state_exprs))
        .join(pages.select(*RUN_KEY, *page_columns), list(RUN_KEY), "left")
        .withColumn("outcome", F.expr(outcome_sql))
        .withColumns(
            {
                name: F.expr(f"if(outcome = 'published', {name}, NULL)")
                for name in page_columns
            }
        )
        .select(*RUN_KEY, *state_exprs, "outcome", *page_columns)
    )


def failed_runs(
    spark: SparkSession, output: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Return one row per missing or unreadable report of each run, with its ``problem``.

    If ``days`` is given, return only those report dates and read only the logs for their weeks.
    """
    failure_log = failure_store(spark, output).published()
    if not days:
        return failure_log.read("failures")
    requested_dates = spark.range(1, numPartitions=1).select(
        explode(lit([*days])).alias("report_date")
    )
    pruned_log = failure_log.around(requested_dates)
    return pruned_log.read(
        "failures",
        pruned_log.manifest.join(requested_dates, "report_date", "left_semi"),
    )


def get_latest_failures(spark: SparkSession, output: str) -> DataFrame:
    """Return the ``failed_runs`` rows that belong to each feed's latest run."""
    failure_log = failure_store(spark, output).published()
    latest_runs = failure_log.manifest.groupBy("feed_id").agg(
        F.max("run_id").alias("run_id")
    )
    return failure_log.read("failures").join(
        latest_runs, ["feed_id", "run_id"], "left_semi"
    )
