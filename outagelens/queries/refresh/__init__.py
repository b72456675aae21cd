"""Entry points that run a publishing job or streaming query and read back its output.

By default, a streaming query processes the available data and stops. If ``every`` is set, e.g. to
``"5 minutes"``, it triggers at that interval until stopped. Reusing ``output`` resumes the query.
"""

from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from outagelens.jobs import archive, compaction, pages, publishing, refresh, serving
from outagelens.jobs.upkeep import RefreshSession
from outagelens.plans.reuse import new_scratch_path, materialize_with_cleanup
from outagelens.queries.inputs import DEFAULT_AS_OF, DEFAULT_TODAY, Inputs
from outagelens.reports import RUN_KEY
from outagelens.sources.tables import read_table, stream_table
from outagelens.streaming import arrivals, bursts, counters, ingest, snapshots


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the dashboard for each feed and day from the workbooks and return its KPIs."""
    output = output or new_scratch_path(spark, "dashboard")
    workbooks = read_table(spark, data_dir, "workbooks")
    return refresh.get_published_kpis(
        refresh.refresh_dashboard(workbooks, output, as_of)
    )


def serve_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the dashboard and query every saved view for each feed and day."""
    output = output or new_scratch_path(spark, "dashboard")
    store = refresh.refresh_dashboard(
        read_table(spark, data_dir, "workbooks"), output, as_of
    )
    return serving.query_views(
        store.published(), read_table(spark, data_dir, "saved_views")
    )


def publish_pages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write a page for each feed and day from the workbooks and return each run's outcome."""
    output = output or new_scratch_path(spark, "dashboard")
    pages.publish_site(read_table(spark, data_dir, "workbooks"), output, as_of)
    return pages.run_outcomes(spark, output)


def refresh_and_reclaim(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Replay the downloads up to 15:00, up to 18:00 and in full, and report on each refresh.

    The grace period equals the refresh interval, so each refresh vacuums what the last one replaced.
    """
    workbooks = read_table(spark, data_dir, "workbooks")
    interval = timedelta(minutes=5)
    session = RefreshSession(
        spark, output or new_scratch_path(spark, "dashboard"), grace=interval
    )
    cutoff_template = (
        "modified_at < timestampadd(HOUR, {}, cast(report_date AS timestamp_ntz))"
    )

    def run_refresh(refresh_number: int, predicate: str) -> DataFrame:
        result = session.refresh(
            workbooks.filter(predicate), as_of + (refresh_number - 1) * interval
        )
        return session.report(result).select(lit(refresh_number).alias("refresh"), "*")

    steps = enumerate(
        [cutoff_template.format(15), cutoff_template.format(18), "true"], start=1
    )
    return reduce(
        DataFrame.union,
        [materialize_with_cleanup(partial(run_refresh, *step)) for step in steps],
    )


def write_dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the nine dashboard datasets for each archived day and return the manifest."""
    output = output or new_scratch_path(spark, "tables")
    store = archive.write_dashboard_tables(
        *Inputs(spark, data_dir).raw_archive(), output, as_of
    )
    return archive.get_dataset_sizes(store)


def publish_if_changed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the complete runs whose data changed and return the action taken for each run."""
    output = output or new_scratch_path(spark, "runs")
    store = publishing.publish_runs(*Inputs(spark, data_dir).decoded_runs(), output)
    return store.published().manifest.select(
        *RUN_KEY, "previous_run_id", "action", "serving_run_id"
    )


def compact_closed_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Publish the runs, compact each closed day to its served version, and return removal counts."""
    output = output or new_scratch_path(spark, "runs")
    store = publishing.publish_runs(*Inputs(spark, data_dir).decoded_runs(), output)
    return compaction.compact_and_vacuum(store, today)


def page_payloads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write and return the self-contained JSON page payload for each feed and day."""
    output = output or new_scratch_path(spark, "pages")
    return publishing.publish_pages(
        *Inputs(spark, data_dir).decoded_runs(), output, as_of
    )


def snapshot_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the file listing and return the KPIs of the current run for each feed and day."""
    output = output or new_scratch_path(spark, "snapshots")
    files = stream_table(spark, data_dir, "report_files")
    read_rows = partial(read_table, spark, data_dir, "sheet_rows")
    snapshots.start_snapshot_refresh(files, read_rows, output, every).awaitTermination()
    return refresh.get_published_kpis(refresh.dashboard_store(spark, output))


def ingest_workbooks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest the workbooks into the records table and return each file's outcome."""
    output = output or new_scratch_path(spark, "ingest")
    workbooks = stream_table(spark, data_dir, "workbooks")
    ingest.start_ingest(workbooks, output, every).awaitTermination()
    ledger = ingest.get_ingest_store(spark, output).read("ledger")
    return ledger.select("file_id", "outcome", "rows_read", "rows_kept", "live_rows")


def stream_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the permit rows and return counts by clock hour and outage type."""
    output = output or new_scratch_path(spark, "hourly")
    permits = stream_table(spark, data_dir, "permit_rows")
    counters.start_hourly_counts(permits, output, every).awaitTermination()
    return counters.get_hourly_store(spark, output).read("counts").drop("day")


def stream_circle_kpis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the permit and trip rows and return the eight KPIs for each circle."""
    output = output or new_scratch_path(spark, "circles")
    permits, trips = (
        stream_table(spark, data_dir, name) for name in ("permit_rows", "trip_rows")
    )
    counters.start_circle_kpis(permits, trips, output, every).awaitTermination()
    return counters.get_circle_store(spark, output).read("figures")


def stream_new_trip_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the file listing and return one alert per live trip."""
    output = output or new_scratch_path(spark, "alerts")
    files = stream_table(spark, data_dir, "report_files")
    read_rows = partial(read_table, spark, data_dir, "sheet_rows")
    arrivals.start_new_trip_alerts(files, read_rows, output, every).awaitTermination()
    return arrivals.get_arrival_store(spark, output).read("alerts")


def stream_report_pairing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the file listing and return whether both reports of each run arrived on time."""
    output = output or new_scratch_path(spark, "pairing")
    files = stream_table(spark, data_dir, "report_files")
    arrivals.start_report_pairing(files, output, every).awaitTermination()
    return arrivals.get_arrival_store(spark, output).read("runs")


def stream_trip_bursts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the trip rows and return the trip bursts detected on each feeder."""
    output = output or new_scratch_path(spark, "bursts")
    trips = stream_table(spark, data_dir, "trip_rows")
    bursts.start_trip_bursts(trips, output, every).awaitTermination()
    return bursts.read_bursts(spark, output)
