"""The dashboard's eight headline figures.

The mean duration and the peak hour can't be added up, so outages are first reduced to *tallies*:
counts and exact sums per hour of day, which can. Selections, the cube, the daily history and the
streams all read the outages once and then only combine tallies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, concat, expr, lit, struct

from outagelens.functions.clock import format_peak_hour, shift_date
from outagelens.functions.numbers import MEASURE_DECIMAL_TYPE, format_indian_number
from outagelens.functions.text import or_unknown
from outagelens.operators.options import reachable_selections
from outagelens.operators.prepare import union_reports
from outagelens.operators.selection import (
    SELECT_ALL,
    Selection,
    apply_selection,
    join_views,
    explode_selections,
)
from outagelens.plans.joins import null_safe_join
from outagelens.plans.reuse import materialize
from outagelens.reports import FILTER_COLUMNS, PERMIT, TRIP

_PARTIAL_AGGREGATES = {
    "total_permits": f"count_if(report = '{PERMIT}')",
    "live_permits": f"count_if(report = '{PERMIT}' AND is_live)",
    "total_trips": f"count_if(report = '{TRIP}')",
    "live_trips": f"count_if(report = '{TRIP}' AND is_live)",
    "live_consumers": f"sum(cast(if(is_live, consumers, NULL) AS {MEASURE_DECIMAL_TYPE}))",
    "live_load_mw": f"sum(cast(if(is_live, load_mw, NULL) AS {MEASURE_DECIMAL_TYPE}))",
    "timed_trips": "count(duration_min)",
    "trip_micros": "sum(cast(bigint(rint(duration_min * 6e7)) AS decimal(18, 0)))",
}

_COUNT_COLUMNS = ("total_permits", "live_permits", "total_trips", "live_trips")
KPI_COLUMNS = (
    *_COUNT_COLUMNS,
    "consumers_affected",
    "load_loss_mw",
    "avg_duration_min",
    "peak_hour",
)


def compute_partial_kpis(outages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Reduce outages to at most 25 rows per group: one per permit hour and one for the rest."""
    permit_hour = expr(f"if(report = '{PERMIT}', hour, NULL) AS hour")
    sums = (
        expr(f"{aggregate} AS {name}")
        for name, aggregate in _PARTIAL_AGGREGATES.items()
    )
    return outages.groupBy(*by, permit_hour).agg(*sums)


def merge_partial_kpis(
    tallies: DataFrame,
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
    also_sum: Sequence[str] = (),
) -> DataFrame:
    """Combine tallies into the eight figures of each ``by`` group.

    Every row of ``groups`` is in the result even if it has no tallies, with zeros and ``N/A``.
    ``also_sum`` names further columns of the tallies to add up.
    """
    if groups is not None:
        tallies = tallies.unionByName(groups.select(*by), allowMissingColumns=True)
    hourly = tallies.groupBy(*by, "hour").agg(
        *(expr(f"sum({name}) AS {name}") for name in (*_PARTIAL_AGGREGATES, *also_sum))
    )
    totals = hourly.groupBy(*by).agg(
        *(
            expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in (*_COUNT_COLUMNS, *also_sum)
        ),
        expr("coalesce(double(sum(live_consumers)), 0) AS consumers_affected"),
        expr("coalesce(double(sum(live_load_mw)), 0) AS load_loss_mw"),
        expr(
            "coalesce(try_divide(double(sum(trip_micros)), 6e7 * sum(timed_trips)), 0)"
            " AS avg_duration_min"
        ),
        # The busiest hour, the earliest on ties, packed in one number to keep the hash aggregate.
        expr("max(total_permits * 24 + 23 - hour) AS peak"),
    )
    label = format_peak_hour(expr("23 - peak % 24"), expr("peak div 24"))
    return totals.withColumn("peak_hour", label).select(*by, *KPI_COLUMNS, *also_sum)


def compute_kpis_by(
    outages: DataFrame, by: Sequence[str], groups: DataFrame | None = None
) -> DataFrame:
    """The eight figures of each group of outages."""
    return merge_partial_kpis(compute_partial_kpis(outages, by), by, groups)


def kpi_summary(
    permits: DataFrame, trips: DataFrame, selection: Selection = SELECT_ALL
) -> DataFrame:
    """The eight figures of one selection, in exactly one row even if nothing is selected.

    Consumers and load are summed over live permits plus live trips without removing overlap. The
    mean duration covers all trips that have one, live or not.
    """
    selected = (apply_selection(rows, selection) for rows in (permits, trips))
    return compute_kpis_by(union_reports(*selected), by=())


def total_counts(permits: DataFrame, trips: DataFrame) -> DataFrame:
    """How many permits and trips there are. Catalyst prunes the work for the other figures."""
    return kpi_summary(permits, trips).select("total_permits", "total_trips")


def live_counts(permits: DataFrame, trips: DataFrame) -> DataFrame:
    """How many permits and trips are live."""
    return kpi_summary(permits, trips).select("live_permits", "live_trips")


def consumers_affected(permits: DataFrame, trips: DataFrame) -> DataFrame:
    """The consumers under live permits plus those under live trips."""
    return kpi_summary(permits, trips).select("consumers_affected")


def load_loss_mw(permits: DataFrame, trips: DataFrame) -> DataFrame:
    """The load under live permits plus that under live trips."""
    return kpi_summary(permits, trips).select("load_loss_mw")


def avg_trip_duration(trips: DataFrame) -> DataFrame:
    """The mean duration in minutes of the trips that have one, or 0."""
    return trips.agg(coalesce(avg("duration_min"), lit(0.0)).alias("avg_duration_min"))


def selection_kpis(
    outages: DataFrame, views: DataFrame, requests: DataFrame | None = None
) -> DataFrame:
    """The eight figures of every saved view, from one pass over the outages.

    If the outages come from ``conform_report``, a filter skips the files that lack its column.
    ``requests`` pairs each ``view_id`` with groups, such as feeds and days, to be answered apart.
    """
    requests = views.select("view_id") if requests is None else requests
    tallies = _partial_kpis_by_location(outages, requests.drop("view_id").columns)
    matched = join_views(tallies, views.select("view_id", *FILTER_COLUMNS))
    return merge_partial_kpis(matched, requests.columns, groups=requests)


def kpi_cube(outages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The eight figures of every selection that the page can reach, null meaning all.

    Each ``by`` group, such as a feed and day, is a page of its own. If the outages come from
    ``conform_report``, a filter skips the files that lack its column.
    """
    tallies = materialize(_partial_kpis_by_location(outages, by))
    pages = tallies.select(*by).distinct() if by else None
    reachable = reachable_selections(tallies.filter("total_permits > 0"), pages)
    keys = [*by, *FILTER_COLUMNS]
    if "unbound" not in tallies.columns:
        matched = explode_selections(tallies)
    else:
        chosen = reachable.withColumn("chosen", struct(*FILTER_COLUMNS))
        matched = (
            join_views(tallies, chosen, by)
            .drop(*FILTER_COLUMNS)
            .select("*", "chosen.*")
        )
    cube = null_safe_join(reachable, merge_partial_kpis(matched, keys), keys, "left")
    return cube.fillna(0, list(KPI_COLUMNS)).fillna({"peak_hour": "N/A"})


def _partial_kpis_by_location(outages: DataFrame, by: Sequence[str]) -> DataFrame:
    grain = [name for name in (*FILTER_COLUMNS, "unbound") if name in outages.columns]
    return compute_partial_kpis(outages, [*by, *grain])


def format_kpis(kpis: DataFrame) -> DataFrame:
    """Replace the figures of any table of figures by their display text."""
    return kpis.withColumns(_kpi_label_columns())


def with_kpi_labels(kpis: DataFrame) -> DataFrame:
    """Add ``labels`` to a table of figures: their eight display texts, in order."""
    return kpis.withColumn("labels", array(*_kpi_label_columns().values(), "peak_hour"))


def _kpi_label_columns() -> dict[str, Column]:
    return {
        **{
            name: format_indian_number(name)
            for name in (*_COUNT_COLUMNS, "consumers_affected")
        },
        "load_loss_mw": format_indian_number("load_loss_mw", 2),
        "avg_duration_min": concat(
            format_indian_number("avg_duration_min", 1), lit(" min")
        ),
    }


def shift_summary(outages: DataFrame) -> DataFrame:
    """The eight figures of each circle and working shift, for the handover."""
    labelled = outages.withColumns(
        {"shift_date": shift_date("event_ts"), "circle": or_unknown("circle")}
    )
    return compute_kpis_by(labelled, ["shift_date", "shift", "circle"])
