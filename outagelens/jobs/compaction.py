"""Compact a store's history to a single version per closed day."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from outagelens.jobs.publishing import IS_STORED, is_superseded
from outagelens.jobs.reclaim import vacuum_expired_folders
from outagelens.plans.joins import union_with_label
from outagelens.plans.reuse import materialize, temporary_steps
from outagelens.reports import FEED_DAY_KEY, RUN_KEY
from outagelens.sources.store import MANIFEST, Edition, Store


def compact_and_vacuum(store: Store, today: date) -> DataFrame:
    """Run ``compact_closed_days``, vacuum expired folders, and return the compaction report.

    Expired folders written through this ``store`` instance are deleted immediately, so there must
    be no active readers of earlier snapshots. Folders written by other runs are left for
    ``reclaim.list_expired_folders``.
    """
    before = store.published()
    after = compact_closed_days(store, today)
    report = materialize(build_compaction_report(before, after, today))
    with temporary_steps():
        vacuum_expired_folders(after)
    return report


@temporary_steps()
def compact_closed_days(store: Store, today: date) -> Edition:
    """Compact each day before ``today`` in a run store to each feed's serving version.

    That version is copied out of the folders it shares with superseded versions, which are marked
    ``expired``. Open and already compacted days aren't rewritten. The change is a single atomic
    commit, so served records stay readable throughout and an interruption loses no data.
    """
    before = store.published()
    update = store.begin()
    should_expire = F.expr(IS_STORED) & is_superseded()
    runs = before.manifest.filter(col("report_date") < today).withColumn(
        "expires", should_expire
    )
    # Feeds with the same report date share folders, so they must be rewritten together.
    runs = materialize(runs.join(runs.filter("expires"), "report_date", "left_semi"))
    if runs.isEmpty():
        return before

    runs = runs.withColumn("expired", F.expr("expired OR expires")).drop(
        "expires", "version"
    )
    retained_runs = runs.filter(IS_STORED).select(*RUN_KEY)
    update.replace(
        runs,
        {name: before.read(name, retained_runs) for name in ("records", "headers")},
    )
    return store.published()


@temporary_steps()
def merge_appended_days(store: Store, today: date) -> Edition:
    """Merge all data appended to each day before ``today`` into a single version.

    Appends may be row batches or one slice per run. Run this periodically, with no concurrent
    writers, to reduce the number of files that readers open. Already merged days aren't rewritten.
    """
    before = store.published()
    date_column = store.keys[0]
    update = store.begin()
    closed_entries = before.manifest.filter(col(date_column) < today)
    fragmented_days = (
        closed_entries.select(date_column, "version")
        .distinct()
        .groupBy(date_column)
        .count()
        .filter("count > 1")
    )
    slices = (
        closed_entries.join(fragmented_days, date_column, "left_semi")
        .select(closed_entries.columns)
        .drop("version")
    )
    slices_to_merge = materialize(slices.distinct())
    if not slices_to_merge.isEmpty():
        dataset_names = before.schemas.keys() - {MANIFEST}
        update.replace(
            slices_to_merge,
            {name: before.read(name, slices_to_merge) for name in dataset_names},
        )
    return store.published()


def build_compaction_report(before: Edition, after: Edition, today: date) -> DataFrame:
    """Count the versions and rows that a compaction kept and removed, per feed and day."""
    combined = union_with_label(
        {
            "before": _list_versions_and_records(before),
            "after": _list_versions_and_records(after),
        },
        "edition",
    )
    kept_exprs = {
        name: f"sum(if(edition = 'after', {name}, 0))" for name in ("versions", "rows")
    }
    return combined.groupBy(*FEED_DAY_KEY).agg(
        F.max("run_id").alias("serving_run_id"),
        (col("report_date") < today).alias("closed"),
        *(F.expr(f"{expr} AS {name}_kept") for name, expr in kept_exprs.items()),
        *(
            F.expr(f"sum({name}) - 2 * {expr} AS {name}_removed")
            for name, expr in kept_exprs.items()
        ),
    )


def _list_versions_and_records(snapshot: Edition) -> DataFrame:
    """Return one row per stored version and one per stored record, for counting."""
    versions = snapshot.manifest.filter(IS_STORED).selectExpr(
        *RUN_KEY, "1 AS versions", "0 AS rows"
    )
    return versions.union(snapshot.read("records").selectExpr(*RUN_KEY, "0", "1"))
