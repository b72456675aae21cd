"""Change tracking across consecutive runs of a feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lead, max_by

from outagelens.functions.text import is_non_empty, normalize_status
from outagelens.operators.conform import RECORD_VALUES, conform_report
from outagelens.operators.kpis import compute_kpis_by
from outagelens.operators.layouts import bind_roles
from outagelens.operators.runs import run_order_window, unpivot_run_files
from outagelens.plans.reuse import materialize
from outagelens.reports import FEED_DAY_KEY, PERMIT, RUN_KEY, TRIP


def snapshot_kpi_timeline(runs: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return the dashboard KPIs for each complete run, with ``live_change`` from the prior run."""
    kpis = compute_kpis_by(
        conform_report(unpivot_run_files(runs), sheet_rows), RUN_KEY, groups=runs
    )
    live_count = col("live_permits") + col("live_trips")
    return kpis.withColumn(
        "live_change", live_count - lag(live_count).over(run_order_window())
    )


def snapshot_changes(runs: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Count the rows that each complete run ``added``, ``removed`` and left ``unchanged``.

    No record key is needed: rows are compared by all their values, as multisets. Each row is
    counted for both its own run and the next, so one aggregation replaces a self-join.
    """
    adjacent_run_ids = {
        "previous_run_id": lag("run_id").over(run_order_window()),
        "next_run_id": lead("run_id").over(run_order_window()),
    }
    files = materialize(unpivot_run_files(runs.withColumns(adjacent_run_ids)))
    stacked_rows = conform_report(files, sheet_rows).selectExpr(
        *FEED_DAY_KEY,
        *RECORD_VALUES,
        "stack(2, run_id, 1, 0, next_run_id, 0, 1) AS (run_id, now, was)",
    )
    changes = (
        stacked_rows.filter("run_id IS NOT NULL")
        .groupBy(*RUN_KEY, *RECORD_VALUES)
        .agg(F.sum("now").alias("now"), F.sum("was").alias("was"))
        .groupBy(*RUN_KEY, "report")
        .agg(
            expr("sum(greatest(now - was, 0)) AS added"),
            expr("sum(greatest(was - now, 0)) AS removed"),
            expr("sum(least(now, was)) AS unchanged"),
        )
    )
    reports = files.select(*RUN_KEY, "report", "previous_run_id")
    return reports.join(changes, [*RUN_KEY, "report"], "left").fillna(
        0, subset=["added", "removed", "unchanged"]
    )


def permit_status_history(runs: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each permit's status across complete runs.

    Permits are first deduplicated per run, so a window partition is bounded by one day's runs.
    """
    permit_key = [*FEED_DAY_KEY, "record_no"]
    statuses = (
        conform_report(runs.select(*RUN_KEY, f"{PERMIT}.*"), sheet_rows)
        .filter(is_non_empty("record_no"))
        .groupBy(*permit_key, "run_id")
        .agg(max_by("status", "source_row").alias("status"))
        .withColumn("status", normalize_status("status"))
        .withColumn("status", expr("if(status != '', status, 'UNKNOWN')"))
    )

    permit_window = Window.partitionBy(*permit_key).orderBy("run_id")
    status_changed = ~lag("status").over(permit_window).eqNullSafe(col("status"))
    versions = (
        statuses.withColumn("changed", status_changed)
        .withColumn("version", count_if("changed").over(permit_window).cast("int"))
        .groupBy(*permit_key, "version", "status")
        .agg(F.min("run_id").alias("from_run_id"), count("*").alias("runs"))
    )
    to_run_id = lead("from_run_id").over(
        Window.partitionBy(*permit_key).orderBy("version")
    )
    return versions.select(
        *permit_key,
        "version",
        "status",
        "from_run_id",
        to_run_id.alias("to_run_id"),
        "runs",
    )


def cleared_trips(runs: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return the trips that are live in one complete run but not in the next.

    Most exports list only open trips, so a restored trip is usually ``absent`` from the next one
    rather than ``not_live``. Runs without a status column are skipped, as liveness is unknown.
    """
    files = (
        bind_roles(runs.select(*RUN_KEY, f"{TRIP}.*"))
        .filter("positions.status IS NOT NULL")
        .drop("positions", "unbound")
        .withColumns(
            {
                "previous_run_id": lag("run_id").over(run_order_window()),
                "next_run_id": lead("run_id").over(run_order_window()),
                "noticed_at": lead("modified_at").over(run_order_window()),
            }
        )
    )
    # Emit each row twice: as ``live`` for its own run and as ``live_next`` for the previous run.
    stacked_rows = (
        conform_report(files, sheet_rows)
        .filter(is_non_empty("record_no"))
        .selectExpr(
            *FEED_DAY_KEY,
            "record_no",
            """stack(2, run_id, is_live, NULL, next_run_id, noticed_at,
                        previous_run_id, NULL, is_live, NULL, NULL)
               AS (run_id, live, live_next, next_run_id, noticed_at)""",
        )
    )
    agg_cols = ("live", "live_next", "next_run_id", "noticed_at")
    return (
        stacked_rows.filter("run_id IS NOT NULL")
        .groupBy(*FEED_DAY_KEY, "record_no", "run_id")
        .agg(*(F.max(name).alias(name) for name in agg_cols))
        .filter("live AND live_next IS NOT TRUE AND next_run_id IS NOT NULL")
        .selectExpr(
            *FEED_DAY_KEY,
            "record_no",
            "run_id",
            "next_run_id",
            "if(live_next IS NULL, 'absent', 'not_live') AS reason",
            "noticed_at",
        )
    )
