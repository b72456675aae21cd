"""Streaming jobs over the download listing: pair each run's reports and alert on new trips."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from outagelens.functions.clock import seconds_between
from outagelens.functions.text import is_non_empty
from outagelens.operators.conform import conform_report
from outagelens.operators.runs import is_report_file
from outagelens.operators.selection import filter_live
from outagelens.plans.grouping import sorted_aggregate
from outagelens.plans.joins import filter_by_keys
from outagelens.reports import FEED_DAY_KEY, REPORTS, RUN_KEY, TRIP
from outagelens.sources.store import Store
from outagelens.streaming import runner

# Time allowed for one download: a run's reports are late if they arrive further apart than this.
PAIRING_TIMEOUT_SECONDS = 120


def get_arrival_store(spark: SparkSession, output: str) -> Store:
    """Return the store for either job's dataset (``runs`` or ``alerts``), keyed by report date."""
    return Store(spark, output, keys=["report_date"])


def start_report_pairing(
    files: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Track the first arrival time of each run's two reports, and the ``state`` of the pair.

    Each time is the minimum of the stored and new values, so the upsert is idempotent and
    independent of arrival order.
    """
    store = get_arrival_store(files.sparkSession, output)
    arrivals = files.filter(is_report_file()).selectExpr(
        *RUN_KEY,
        *(
            f"if(report = '{report}', modified_at, NULL) AS {report}_at"
            for report in REPORTS
        ),
    )
    first_arrival_aggs = [F.min(name).alias(name) for name in ("permit_at", "trip_at")]
    state = (
        when(isnull("permit_at"), "missing_permit")
        .when(isnull("trip_at"), "missing_trip")
        .when(
            F.abs(seconds_between("permit_at", "trip_at")) <= PAIRING_TIMEOUT_SECONDS,
            "on_time",
        )
        .otherwise("late")
    )

    def upsert_runs(batch: DataFrame, batch_id: int) -> None:
        days = batch.select("report_date").distinct()
        update = store.begin(batch_id)
        if update.previous:
            batch = batch.unionByName(update.previous.read("runs", days).drop("state"))
        runs = (
            batch.groupBy(*RUN_KEY).agg(*first_arrival_aggs).withColumn("state", state)
        )
        update.replace(days, {"runs": runs})

    return runner.start(arrivals, upsert_runs, output, every, reclaim=[store])


def start_new_trip_alerts(
    files: DataFrame,
    load_sheet_rows: Callable[[], DataFrame],
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one alert for each live trip, in the batch where it first appears.

    Every export repeats the trip, so candidates are deduplicated against the stored alerts for the
    same days. ``load_sheet_rows`` is called for each batch to pick up rows from newly added files.
    """
    store = get_arrival_store(files.sparkSession, output)
    trip_key = [*FEED_DAY_KEY, "record_no"]

    def append_alerts(batch: DataFrame, batch_id: int) -> None:
        update = store.begin(batch_id)
        if update.is_replay:
            return
        records = conform_report(
            batch, filter_by_keys(load_sheet_rows(), batch, "file_id")
        )
        live_trips = filter_live(records).filter(is_non_empty("record_no"))
        first_seen = F.min(
            struct("run_id", "file_id", "source_row", "consumers")
        ).alias("first")
        alerts = (
            sorted_aggregate(live_trips, trip_key, first_seen)
            .select(*trip_key, "first.*")
            .drop("run_id")
        )
        days = batch.select("report_date").distinct()
        if update.previous:
            alerts = alerts.join(
                update.previous.read("alerts", days), trip_key, "left_anti"
            )
        update.append(days, {"alerts": alerts})

    return runner.start(
        files.filter(is_report_file() & (col("report") == TRIP)),
        append_alerts,
        output,
        every,
    )
