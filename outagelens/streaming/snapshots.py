"""Refresh each dashboard from the latest complete run as report files arrive."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from outagelens.jobs.publishing import build_run_records
from outagelens.jobs.reclaim import GRACE_PERIOD
from outagelens.jobs.refresh import dashboard_store, publish_snapshots
from outagelens.jobs.upkeep import RefreshSession
from outagelens.operators.runs import current_runs, is_report_file, unpivot_run_files
from outagelens.plans.joins import filter_by_keys
from outagelens.plans.reuse import materialize, run_concurrently
from outagelens.reports import DAY_FEED_KEY, FEED_DAY_KEY
from outagelens.sources.offsets import handle_arrivals, offset_store
from outagelens.sources.store import Store
from outagelens.streaming import runner

_RUNS_PER_CHUNK = 1 << 16


def start_snapshot_refresh(
    files: DataFrame,
    sheet_rows: Callable[[], DataFrame],
    output_path: str,
    trigger_interval: str | None = None,
    grace: timedelta = GRACE_PERIOD,
) -> StreamingQuery:
    """Start a stream that publishes the dashboard for the current run of each feed and day.

    Exports are snapshots, not events, so nothing is accumulated. The stream only identifies the
    feeds and days with new files. Their current run is then recomputed from all files listed so far,
    which handles both file pairs split across micro-batches and late-arriving older runs.
    ``sheet_rows`` is called for each batch so that rows from the latest files are visible.
    Superseded output is deleted after ``grace``.
    """
    spark = files.sparkSession
    dashboard = dashboard_store(spark, output_path)
    partition_cols = {"files": DAY_FEED_KEY}
    chunk_exprs = {"files": f"run_id div {_RUNS_PER_CHUNK}"}
    listing_store = Store(
        spark,
        f"{output_path}/listing",
        DAY_FEED_KEY,
        partition_cols,
        pieces=chunk_exprs,
    )
    publish = partial(_publish_current_runs, dashboard, sheet_rows)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_keys = batch_df.select(*FEED_DAY_KEY).distinct()
        update = listing_store.begin(batch_id)
        known_files = update.with_stored(batch_df, "files", affected_keys)
        # Both steps are idempotent, so it is safe to retry if only one of them completes.
        run_concurrently(
            spark,
            [
                lambda: update.replace(
                    affected_keys, {"files": known_files.distinct()}
                ),
                lambda: publish(known_files),
            ],
        )

    report_files = files.filter(is_report_file())
    stores = [dashboard, listing_store]
    return runner.start(
        report_files,
        process_batch,
        output_path,
        trigger_interval,
        reclaim=stores,
        grace=grace,
    )


def start_listing_refresh(
    spark: SparkSession,
    files: Callable[[], DataFrame],
    sheet_rows: Callable[[], DataFrame],
    output_path: str,
    trigger_interval: str | None = None,
    grace: timedelta = GRACE_PERIOD,
) -> StreamingQuery:
    """Publish the same output as ``start_snapshot_refresh`` by polling a file listing.

    The state is one offset per feed and day. ``files`` is called on each trigger to get the current
    listing, which may be stored in any format and may be rewritten or pruned to complete recent
    days at any time.
    """
    dashboard, offsets = stores = dashboard_store(spark, output_path), offset_store(
        spark, output_path
    )

    def process_batch(tick_df: DataFrame, batch_id: int) -> None:
        handle_arrivals(
            files(), offsets, partial(_publish_current_runs, dashboard, sheet_rows)
        )

    return runner.start(
        runner.create_tick_stream(spark),
        process_batch,
        output_path,
        trigger_interval,
        reclaim=stores,
        grace=grace,
    )


def start_landing_refresh(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    trigger_interval: str | None = None,
    grace: timedelta = GRACE_PERIOD,
    date_forms: Sequence[str] = (),
) -> StreamingQuery:
    """Watch a landing directory and refresh its dashboards and pages, timestamped in UTC."""
    refresh_session = RefreshSession(spark, output_path, grace, date_forms)

    def refresh(files: DataFrame) -> None:
        refresh_session.refresh(
            files, datetime.now(UTC).replace(tzinfo=None, microsecond=0)
        )

    return runner.watch_landing(
        spark, landing_path, refresh, output_path, trigger_interval
    )


def _publish_current_runs(
    dashboard: Store, sheet_rows: Callable[[], DataFrame], files: DataFrame
) -> None:
    """Publish the current run of each feed and day in ``files``, which must list all their files."""
    current_files = materialize(unpivot_run_files(current_runs(files)))
    records = materialize(
        build_run_records(
            current_files, filter_by_keys(sheet_rows(), current_files, "file_id")
        )
    )
    publish_snapshots(dashboard.begin(), current_files, records)
