"""Refresh dashboards and pages incrementally, at a cost that doesn't grow with their history."""

from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from outagelens.jobs.compaction import merge_appended_days
from outagelens.jobs.pages import site_store, write_site
from outagelens.jobs.reclaim import GRACE_PERIOD, StoreVacuum, list_stored_folders
from outagelens.jobs.refresh import (
    dashboard_store,
    failure_store,
    publish_dashboards,
    get_summary_table,
)
from outagelens.plans.reuse import run_concurrently, temporary_steps
from outagelens.reports import FEED_DAY_KEY
from outagelens.sources.landing import read_landing
from outagelens.sources.offsets import handle_arrivals, offset_store


class RefreshResult(NamedTuple):
    """A refresh's ``arrivals``, and the dashboard store's new ``versions`` and ``freed`` folders."""

    arrivals: DataFrame
    versions: set[int]
    freed: DataFrame | None


class RefreshSession:
    """Refreshes one output folder repeatedly and vacuums its own superseded versions.

    Superseded dashboard data and pages stay readable for the ``grace`` period. ``date_forms`` are
    additional date formats, as accepted by ``cleaning.parse_timestamps``.

    Each refresh appends small files to the run log. The first refresh after midnight compacts the
    files of completed days, so that they can be vacuumed as well.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        grace: timedelta = GRACE_PERIOD,
        date_forms: Sequence[str] = (),
    ):
        self._spark, self._date_forms = spark, date_forms
        store_factories = (dashboard_store, site_store, failure_store, offset_store)
        stores = [factory(spark, output) for factory in store_factories]
        self.dashboard, self.site, self._failures, self._offsets = stores
        self._reclaimers = [StoreVacuum(store, grace) for store in stores]
        self._today = date.max

    def refresh(
        self,
        landing: str | DataFrame,
        as_of: datetime,
        days: Collection[date] | None = None,
    ) -> RefreshResult:
        """Publish the feeds and days with new files, and vacuum data past its grace period.

        ``landing`` is a landing folder or a DataFrame of workbooks, filtered to ``days`` if given.
        The grace period is measured against ``as_of``. Each step is idempotent, so retrying an
        interrupted refresh publishes nothing twice. In a loop, wrap each call in
        ``temporary_steps`` to clean up the small intermediate tables that back its result.
        """
        if isinstance(landing, str):
            landing = read_landing(self._spark, landing, days)
        elif days is not None:
            landing = landing.filter(col("report_date").isin(*days))

        @temporary_steps()
        def publish(files: DataFrame) -> None:
            publish_dashboards(
                files, self.dashboard, self._failures, as_of, self._date_forms
            )
            write_site(
                self.dashboard.published().around(files),
                self.site,
                as_of,
                self._date_forms,
            )

        previous_versions = set(self.dashboard.own_versions)
        arrivals = handle_arrivals(landing, self._offsets, publish)
        new_versions = self.dashboard.own_versions.keys() - previous_versions
        if as_of.date() > self._today:
            merge_appended_days(self._failures, as_of.date())
        self._today = as_of.date()
        deleted_folders = run_concurrently(
            self._spark, [partial(vacuum.sweep, as_of) for vacuum in self._reclaimers]
        )
        return RefreshResult(arrivals, new_versions, deleted_folders[0])

    def report(self, result: RefreshResult) -> DataFrame:
        """Return the status after the latest refresh of every feed and day that has received a file.

        ``written`` tells whether it got a new version. ``versions_stored`` counts the versions on
        disk, including the served one, and ``versions_freed`` counts those just deleted.
        """
        edition = self.dashboard.published()
        is_written = col("version").isin(*result.versions).alias("written")
        kpis = get_summary_table(edition.read("summaries"), "figures")
        stored_folders = list_stored_folders(edition, only=["summaries"])
        metric_dfs = [
            result.arrivals,
            edition.manifest.select(*FEED_DAY_KEY, "run_id"),
            kpis.select(*FEED_DAY_KEY, "total_permits", "total_trips"),
            edition.manifest.select(*FEED_DAY_KEY, is_written),
            _count_versions(stored_folders, "versions_stored"),
            _count_versions(result.freed or stored_folders.limit(0), "versions_freed"),
        ]
        days = self._offsets.published().manifest.select(*FEED_DAY_KEY)
        for metric_df in metric_dfs:
            days = days.join(metric_df, list(FEED_DAY_KEY), "left")
        return days.fillna(
            0, ["new_files", "versions_stored", "versions_freed"]
        ).fillna(False)


def _count_versions(folders: DataFrame, name: str) -> DataFrame:
    """Count the versions per feed and day. Each version has exactly one ``summaries`` folder."""
    days = folders.filter("dataset = 'summaries'").selectExpr(
        "bigint(partition.feed_id) AS feed_id",
        "date(partition.report_date) AS report_date",
    )
    return days.groupBy(*FEED_DAY_KEY).agg(count("*").alias(name))
