"""Feed health monitoring: missed refreshes, late runs and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    col,
    count,
    count_if,
    desc,
    expr,
    sort_array,
    struct,
)

from outagelens.functions.clock import seconds_between
from outagelens.operators.layouts import ROLES, bind_roles
from outagelens.operators.runs import build_runs
from outagelens.plans.running import with_running_aggregates
from outagelens.reports import FEED_DAY_KEY

REFRESH_SECONDS = 300


def feed_health(files: DataFrame, refresh_seconds: int = REFRESH_SECONDS) -> DataFrame:
    """Summarize complete runs, late runs and refresh gaps per feed and day.

    A run is late if a newer one was ready before it, so it never reached the dashboard.
    """
    newer_runs_window = (
        Window.partitionBy(*FEED_DAY_KEY)
        .orderBy(desc("run_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ready_at = expr(
        "if(complete, greatest(permit.modified_at, trip.modified_at), NULL)"
    )
    # The refresh gap is the time until any newer run is ready. It is negative for a late run.
    runs = (
        build_runs(files.drop("headers"))
        .withColumn("ready_at", ready_at)
        .withColumn("replaced_at", F.min("ready_at").over(newer_runs_window))
        .withColumn("gap", seconds_between("ready_at", "replaced_at"))
    )
    return runs.groupBy(*FEED_DAY_KEY).agg(
        count("*").alias("runs"),
        count_if("complete").alias("complete_runs"),
        expr("count_if(gap < 0) AS late_runs"),
        expr("double(max(if(gap >= 0, gap, NULL))) AS longest_gap_s"),
        count_if(col("gap") > refresh_seconds).alias("long_gaps"),
        expr("max_by(ready_at, if(complete, run_id, NULL)) AS last_ready_at"),
    )


def layout_drift(files: DataFrame) -> DataFrame:
    """Find files whose headers differ from the previous file of the same feed and report.

    ``added`` and ``removed`` list the changed headers. ``rebound_roles`` lists the roles that are
    now bound to a different header.
    """
    layouts = files.filter("headers IS NOT NULL AND report IS NOT NULL").select(
        "feed_id", "report", "report_date", "run_id", "file_id", "headers"
    )
    changed = with_running_aggregates(
        layouts,
        by=["feed_id", "report"],
        block=col("report_date"),
        order=["run_id", "file_id"],
        maxima={"previous": struct("report_date", "run_id", "file_id", "headers")},
        inclusive=False,
    ).filter("headers != previous.headers")

    # Changes are rare, so bind roles only for the old and new layout of each change.
    with_new_bindings = bind_roles(changed).withColumnsRenamed(
        {"positions": "now", "headers": "new"}
    )
    with_both_bindings = bind_roles(
        with_new_bindings.withColumn("headers", col("previous.headers"))
    )
    rebound_sql = ", ".join(
        f"if(get(new, now.{role}) <=> get(headers, positions.{role}), NULL, '{role}')"
        for role in sorted(ROLES)
    )
    return with_both_bindings.select(
        "file_id",
        "feed_id",
        "report",
        col("previous.file_id").alias("previous_file_id"),
        _header_difference("new", "headers").alias("added"),
        _header_difference("headers", "new").alias("removed"),
        expr(f"array_compact(array({rebound_sql})) AS rebound_roles"),
    )


def _header_difference(headers: str, other_headers: str) -> Column:
    return sort_array(array_compact(array_except(headers, other_headers)))
