"""Maintain a table of daily KPIs per circle, updated as late-arriving rows are loaded."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, expr, to_date

from outagelens.functions.text import or_unknown
from outagelens.operators.kpis import merge_partial_kpis, compute_partial_kpis
from outagelens.operators.prepare import prepare_outages
from outagelens.plans.reuse import materialize, temporary_steps
from outagelens.sources.store import Store

_GROUP_KEY = ["event_date", "circle"]


def open_history_store(spark: SparkSession, output: str) -> Store:
    """Open the store of KPIs per event date and circle.

    ``figures`` holds the final KPIs and ``tallies`` their partial aggregates. A day has only a few
    hundred rows regardless of archive size, so neither dataset is partitioned by date.
    """
    return Store(spark, output, keys=["event_date"])


@temporary_steps()
def load_history(
    raw_permits: DataFrame,
    raw_trips: DataFrame,
    report_dates: Iterable[date],
    output: str,
) -> Store:
    """Load complete report dates, recomputing only the affected event dates.

    Partial aggregates are stored per source report date, which makes loads idempotent. Reloading a
    date replaces its previous contribution, including on event dates it no longer has rows for.
    """
    store = open_history_store(raw_permits.sparkSession, output)
    update = store.begin()
    in_batch = col("report_date").isin(list(report_dates))

    outages = prepare_outages(
        raw_permits.filter(in_batch), raw_trips.filter(in_batch)
    ).withColumns({"event_date": to_date("event_ts"), "circle": or_unknown("circle")})
    partial_kpis = materialize(
        compute_partial_kpis(outages, [*_GROUP_KEY, "report_date"])
    )
    affected_dates = partial_kpis.select("event_date")

    if update.previous:
        lineage = update.previous.manifest.withColumn(
            "report_date", explode("report_dates")
        )
        affected_dates = affected_dates.union(
            lineage.filter(in_batch).select("event_date")
        )
        partial_kpis = partial_kpis.unionByName(
            update.previous.read("tallies", affected_dates).filter(~in_batch)
        )

    manifest_entries = (
        partial_kpis.unionByName(affected_dates, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(collect_set("report_date").alias("report_dates"))
    )
    late_rows = expr("if(report_date > event_date, total_permits + total_trips, 0)")
    kpis = merge_partial_kpis(
        partial_kpis.withColumn("late_rows", late_rows),
        _GROUP_KEY,
        also_sum=["late_rows"],
    )
    update.replace(manifest_entries, {"tallies": partial_kpis, "figures": kpis})
    return store
