"""Command-line interface. See ``python -m outagelens --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from outagelens.jobs import (
    compaction,
    history,
    pages,
    publishing,
    reclaim,
    recovery,
    refresh,
    serving,
)
from outagelens.jobs.search import index_archive, search_archive, open_search_store
from outagelens.jobs.upkeep import RefreshSession
from outagelens.operators import drilldown
from outagelens.operators.kpis import with_kpi_labels
from outagelens.operators.selection import Selection
from outagelens.plans.reuse import new_scratch_path, temporary_steps
from outagelens.queries.catalog import get_all_queries
from outagelens.queries.inputs import Inputs
from outagelens.reports import ARCHIVE_ROW_KEY
from outagelens.session import build_session
from outagelens.streaming.runner import REFRESH_INTERVAL
from outagelens.streaming.snapshots import start_landing_refresh, start_listing_refresh

# Each command is a function. This maps the functions' parameter names to their argparse settings.
_ARGUMENTS = {
    "compression": {"help": "codec of the exported files, such as gzip or none"},
    "data_dir": {"help": "folder of the input tables"},
    "landing": {"help": "folder of downloaded workbooks"},
    "output": {"help": "folder that the job keeps up to date"},
    "as_of": {
        "help": "refresh time, like 2024-04-15T00:05",
        "type": datetime.fromisoformat,
    },
    "cutoff": {
        "help": "first report date not to learn from",
        "type": date.fromisoformat,
    },
    "today": {"help": "first report date that isn't over", "type": date.fromisoformat},
    "feed_id": {"help": "number of the feed", "type": int},
    "report_date": {"help": "day of the page", "type": date.fromisoformat},
    "report_dates": {
        "help": "report dates to load",
        "type": date.fromisoformat,
        "nargs": "+",
    },
    "days": {
        "help": "report dates to look at",
        "type": date.fromisoformat,
        "nargs": "+",
    },
    "date_forms": {
        "help": "further spellings of dates, like 'Month d, yyyy'",
        "nargs": "+",
    },
    "grace": {
        "help": "minutes for which replaced output stays readable",
        "type": lambda minutes: timedelta(minutes=float(minutes)),
    },
    "every": {
        "help": f"keep running at this interval ({REFRESH_INTERVAL} if none is given)",
        "nargs": "?",
        "const": REFRESH_INTERVAL,
    },
    "view": {
        "help": "which records to list",
        "choices": list(drilldown.VIEW_PREDICATES),
    },
    "search": {"help": "text that one of the shown cells must contain"},
    "circle": {"help": "only this circle"},
    "division": {"help": "only this division"},
    "isolation_type": {"help": "only this isolation type"},
}

# Commands that exit with an error if a feed's latest run couldn't be published.
_WATCHABLE_COMMANDS = ("refresh_landing", "publish_pages")


def refresh_landing(
    spark: SparkSession,
    landing: str,
    output: str,
    as_of: datetime,
    days: Sequence[date] | None = None,
    date_forms: Sequence[str] = (),
) -> DataFrame:
    """Publish the dashboard and page for each feed and day from a landing directory."""
    refresh_session = RefreshSession(spark, output, date_forms=date_forms)
    with temporary_steps():
        refresh_session.refresh(landing, as_of, days)
    return with_kpi_labels(refresh.get_published_kpis(refresh_session.dashboard))


def follow_landing(
    spark: SparkSession,
    landing: str,
    output: str,
    every: str | None = None,
    grace: timedelta = reclaim.GRACE_PERIOD,
    date_forms: Sequence[str] = (),
) -> DataFrame:
    """Refresh dashboards as workbooks arrive in a directory, and vacuum superseded output."""
    start_landing_refresh(
        spark, landing, output, every, grace, date_forms
    ).awaitTermination()
    return with_kpi_labels(
        refresh.get_published_kpis(refresh.dashboard_store(spark, output))
    )


def follow_listing(
    spark: SparkSession,
    data_dir: str,
    output: str,
    every: str | None = None,
    grace: timedelta = reclaim.GRACE_PERIOD,
) -> DataFrame:
    """Refresh KPIs incrementally from decoded downloads, tracking one offset per feed and day."""
    loaders = (
        partial(Inputs(spark, data_dir).table, name)
        for name in ("report_files", "sheet_rows")
    )
    start_listing_refresh(spark, *loaders, output, every, grace).awaitTermination()
    return refresh.get_published_kpis(refresh.dashboard_store(spark, output))


def expired_output(spark: SparkSession, output: str) -> DataFrame:
    """List the superseded dashboard and page folders from earlier runs that can be deleted."""
    expired_dashboards = reclaim.list_expired_folders(
        refresh.dashboard_store(spark, output)
    )
    site = pages.site_store(spark, output)
    return (
        expired_dashboards.union(reclaim.list_expired_folders(site))
        if site.latest()
        else expired_dashboards
    )


def show_dashboard(
    spark: SparkSession,
    output: str,
    feed_id: int,
    report_date: date,
    view: str = "ptw_all",
    circle: str | None = None,
    division: str | None = None,
    isolation_type: str | None = None,
    search: str | None = None,
) -> DataFrame:
    """Return the published dashboard's KPIs, charts and matching records for a feed and day."""
    selection = Selection(circle, division, isolation_type)
    return serving.answer_request(
        spark, output, feed_id, report_date, selection, view, search
    )


def compact_runs(spark: SparkSession, output: str, today: date) -> DataFrame:
    """Compact the published runs of closed days, and list the folders that can be deleted."""
    store = publishing.open_run_store(spark, output)
    compaction.compact_closed_days(store, today)
    return reclaim.list_expired_folders(store)


def load_history(
    spark: SparkSession, data_dir: str, output: str, report_dates: Sequence[date]
) -> DataFrame:
    """Load the given report dates into the table of daily KPIs per circle."""
    raw_tables = Inputs(spark, data_dir).raw_archive()
    return history.load_history(*raw_tables, report_dates, output).read("figures")


def load_archive(
    spark: SparkSession, data_dir: str, output: str, date_forms: Sequence[str] = ()
) -> DataFrame:
    """Load raw rows into the prepared tables, quarantining those without a parseable date."""
    store = recovery.load_archive(
        *Inputs(spark, data_dir).raw_archive(), output, date_forms
    )
    return (
        recovery.get_row_outcomes(store.published())
        .groupBy("report", "outcome", "form")
        .count()
    )


def recover_undated(
    spark: SparkSession, output: str, date_forms: Sequence[str]
) -> DataFrame:
    """Move quarantined rows that parse with additional date formats into the prepared tables."""
    snapshot = recovery.recover_undated(
        recovery.open_archive_store(spark, output), date_forms
    )
    return (
        recovery.get_row_outcomes(snapshot).groupBy("report", "outcome", "form").count()
    )


def build_search_index(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Store the archive's records with a trigram index per export, and list the indexed days."""
    return (
        index_archive(*Inputs(spark, data_dir).raw_archive(), output)
        .published()
        .manifest
    )


def find_records(
    spark: SparkSession,
    output: str,
    view: str,
    search: str,
    circle: str | None = None,
    division: str | None = None,
    isolation_type: str | None = None,
) -> DataFrame:
    """Return the records in an indexed archive that contain the search text."""
    selected_view = drilldown.create_single_view(
        spark, view, Selection(circle, division, isolation_type), search
    )
    matches = search_archive(
        open_search_store(spark, output).published(), selected_view
    )
    return matches.select(*ARCHIVE_ROW_KEY, "cells")


def show_records(
    spark: SparkSession,
    data_dir: str,
    view: str,
    circle: str | None = None,
    division: str | None = None,
    isolation_type: str | None = None,
    search: str | None = None,
) -> DataFrame:
    """Return the first page of drill-down records for a KPI."""
    selected_view = drilldown.create_single_view(
        spark, view, Selection(circle, division, isolation_type), search
    )
    raw_tables = Inputs(spark, data_dir).raw_archive()
    return (
        drilldown.detail_page(*raw_tables, selected_view)
        .drop("view_id")
        .orderBy("position")
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each function above and each catalog query."""
    parser = argparse.ArgumentParser(
        prog="outagelens", description="Outage analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    jobs = (refresh_landing, follow_landing, follow_listing, compact_runs)
    loads = (load_history, load_archive, recover_undated, build_search_index)
    lookups = (
        show_dashboard,
        show_records,
        find_records,
        pages.failed_runs,
        expired_output,
    )
    for function in (*jobs, *loads, *lookups, *get_all_queries().values()):
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__, help=doc.split("\n")[0], description=doc
        )
        _add_arguments(subparser, function)
    return parser


def _add_arguments(
    subparser: argparse.ArgumentParser, function: Callable[..., DataFrame]
) -> None:
    """Add a function's required parameters as positional arguments and the rest as options."""
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        settings = _ARGUMENTS[parameter.name]
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, **settings)
        else:
            option = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(option, default=parameter.default, **settings)
    subparser.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    subparser.add_argument(
        "--show", type=int, default=20, help="rows to print otherwise"
    )
    subparser.set_defaults(function=function)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print or save its result."""
    arguments = vars(build_parser().parse_args(argv))
    function, save_path, num_rows = (
        arguments.pop(name) for name in ("function", "save", "show")
    )
    spark = build_session()
    check_failures = function.__name__ in _WATCHABLE_COMMANDS
    if check_failures:
        arguments["output"] = arguments["output"] or new_scratch_path(
            spark, "dashboard"
        )
    result = function(spark, **arguments)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=False)
    if check_failures:
        failures = pages.get_latest_failures(spark, arguments["output"])
        if not failures.isEmpty():
            failures.show(num_rows, truncate=False)
            raise SystemExit(
                "The newest run of a feed failed; its earlier page stays in place."
            )
