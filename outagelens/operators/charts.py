"""Aggregations for the dashboard's charts. All charts cover permits only.

Each chart accepts prepared permits or their much smaller ``chart_counts`` aggregate, and can be
grouped (``by``), for example by day or saved view. A chart whose column is missing has no rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from outagelens.functions.clock import format_peak_hour
from outagelens.functions.text import is_non_empty, or_unknown
from outagelens.operators.options import per_offered_selection
from outagelens.operators.selection import is_role_bound, join_views, with_missing_roles
from outagelens.plans.grouping import sorted_aggregate
from outagelens.plans.joins import union_with_label
from outagelens.plans.ranking import top_k
from outagelens.plans.reuse import materialize
from outagelens.reports import FILTER_COLUMNS

TOP_SUBSTATIONS = 10
TOP_DIVISIONS = 5

_CHART_ROLES = (*FILTER_COLUMNS, "substation", "outage_type", "hour")


def chart_counts(permits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pre-aggregate permits in one pass, at the coarsest grain that serves all charts and selections.

    Each permit is counted in two grouping sets: by location (``by_place`` is true) and by type and
    hour (``by_place`` is false). Grouping by all of these at once would barely reduce the row count.
    """
    weighted = _to_weighted_rows(permits, by_place=True)
    shared_keys = [*by, *FILTER_COLUMNS, *({"unbound"} & set(weighted.columns))]
    stacked = weighted.selectExpr(
        *shared_keys,
        """stack(2, true, substation, NULL, NULL, false, NULL, outage_type, hour)
           AS (by_place, substation, outage_type, hour)""",
        "n",
        "first_seen",
        "source_row",
    )
    return _aggregate_counts(
        stacked, [*shared_keys, "by_place", "substation", "outage_type", "hour"]
    )


def _to_weighted_rows(permits: DataFrame, by_place: bool) -> DataFrame:
    """Return rows with a permit count ``n`` and the earliest source position, ``first_seen``."""
    if "by_place" in permits.columns:
        return permits.filter(col("by_place") == by_place)
    source_column = "source_file" if "source_file" in permits.columns else "file_id"
    first_seen = struct(col(source_column).alias("source"), "source_row")
    return with_missing_roles(permits, _CHART_ROLES).withColumns(
        {"by_place": lit(by_place), "n": lit(1), "first_seen": first_seen}
    )


def _filter_bound_rows(df: DataFrame, role: str) -> DataFrame:
    return df.filter(is_role_bound(df, role))


def _sum_counts() -> Column:
    return F.sum("n").alias("n")


def _aggregate_counts(weighted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum counts by ``keys``. Individual permits are first aggregated per file, which needs no sort."""
    if "source_row" in weighted.columns:
        weighted = (
            weighted.groupBy(*keys, col("first_seen.source").alias("source"))
            .agg(_sum_counts(), F.min("source_row").alias("source_row"))
            .withColumn("first_seen", struct("source", "source_row"))
        )
    return sorted_aggregate(
        weighted, keys, _sum_counts(), F.min("first_seen").alias("first_seen")
    )


def hourly_trend(permits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count permits by ``hour`` of day. Hours without permits are omitted."""
    dated_permits = _to_weighted_rows(permits, by_place=False).filter(
        "hour IS NOT NULL"
    )
    return dated_permits.groupBy(*by, "hour").agg(_sum_counts())


def peak_hour(permits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the number of ``permits``, the peak ``hour`` (the earliest on ties) and its count."""
    peaks = (
        hourly_trend(permits, by)
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(n), 0) AS permits"),
            expr("max_by(hour, n * 24 - hour) AS hour"),
            expr("coalesce(max(n), 0) AS n"),
        )
    )
    return peaks.withColumn("peak_hour", format_peak_hour(col("hour"), col("n")))


def outage_type_trend(permits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count permits by outage type and hour. Permits without a type are dropped, not relabelled."""
    permits_with_type = _to_weighted_rows(permits, by_place=False).filter(
        is_non_empty("outage_type")
    )
    return hourly_trend(permits_with_type, [*by, "outage_type"])


def outage_type_distribution(permits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count and ``share`` of each outage type, labelling missing types ``Unknown``."""
    bound_rows = _filter_bound_rows(
        _to_weighted_rows(permits, by_place=False), "outage_type"
    )
    counts = bound_rows.groupBy(*by, or_unknown("outage_type")).agg(_sum_counts())
    total = (
        F.sum("n").over(Window.partitionBy(*by))
        if by
        else counts.agg(_sum_counts()).scalar()
    )
    return counts.withColumn("share", col("n") / total)


def top_labels(
    permits: DataFrame, role: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return a column's top ``k`` values by permit count, breaking ties by first occurrence."""
    bound_rows = _filter_bound_rows(_to_weighted_rows(permits, by_place=True), role)
    counts = _aggregate_counts(
        bound_rows.withColumn(role, or_unknown(role)), [*by, role]
    )
    return top_k(counts, by, [-col("n"), "first_seen"], k).select(
        *by, "rank", role, "n"
    )


def top_substations(
    permits: DataFrame, by: Sequence[str] = (), k: int = TOP_SUBSTATIONS
) -> DataFrame:
    """Return the top substations by permit count. ``Unknown`` is ranked like any other value."""
    return top_labels(permits, "substation", k, by)


def top_divisions(
    permits: DataFrame, by: Sequence[str] = (), k: int = TOP_DIVISIONS
) -> DataFrame:
    """Return the top divisions by permit count, merging same-named divisions across circles."""
    return top_labels(permits, "division", k, by)


CHARTS = {
    "hourly_trend": hourly_trend,
    "outage_type_trend": outage_type_trend,
    "outage_type_distribution": outage_type_distribution,
    "top_substations": top_substations,
    "top_divisions": top_divisions,
}


def chart_points(permits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Union all five charts into one table of ``chart``, ``label``, ``x`` (hour or rank) and ``n``.

    ``permits`` is scanned once per chart, so it should be materialized.
    """
    charts = union_with_label(
        {name: chart_fn(permits, by) for name, chart_fn in CHARTS.items()}, "chart"
    )
    return charts.selectExpr(
        *by,
        "chart",
        "coalesce(outage_type, substation, division, '') AS label",
        "coalesce(hour, rank, 0) AS x",
        "n",
    )


def dashboard_charts(
    permits: DataFrame, views: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the points of all five charts for every saved view in one pass over the permits."""
    counts = materialize(chart_counts(permits, by)).withColumn(
        "own_division", col("division")
    )
    view_counts = join_views(counts, views.select("view_id", *FILTER_COLUMNS))
    return chart_points(
        view_counts.withColumn("division", col("own_division")), [*by, "view_id"]
    )


def top_substations_cube(permits: DataFrame) -> DataFrame:
    """Return the top substations for every selection the page offers. A null filter means all."""
    location_counts = _aggregate_counts(
        _to_weighted_rows(permits, by_place=True),
        [*FILTER_COLUMNS, "by_place", "substation"],
    )
    return top_substations(per_offered_selection(location_counts), FILTER_COLUMNS)


def count_by_dimensions(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count rows by each dimension in one pass, returning ``dimension``, ``label`` and ``n``."""
    unpivoted = df.unpivot([], list(dimensions), "dimension", "label")
    return unpivoted.groupBy("dimension", or_unknown("label")).agg(
        count("*").alias("n")
    )
