"""Apply the dashboard's filters for one selection, or for many selections in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, concat, expr, lit, to_date

from outagelens.plans.joins import null_safe_join
from outagelens.reports import FILTER_COLUMNS, PERMIT

# A subset of the filters is encoded as a bitmask with one bit per filter.
_FILTER_BITS = {role: 1 << index for index, role in enumerate(FILTER_COLUMNS)}
_EXPLODE_FILTER_MASKS_SQL = f"explode(sequence(0, {sum(_FILTER_BITS.values())}))"


@dataclass(frozen=True)
class Selection:
    """Filter values for circle, division and isolation type. None disables a filter."""

    circle: str | None = None
    division: str | None = None
    isolation_type: str | None = None


SELECT_ALL = Selection()


def is_role_bound(df: DataFrame, role: str) -> Column:
    """Return whether a row's export has a column for the role, even if the value is empty."""
    if "unbound" in df.columns:
        return ~array_contains("unbound", role)
    return lit(role in df.columns)


def with_missing_roles(df: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Add missing role columns as nulls and list them in ``unbound``."""
    missing = [role for role in roles if role not in df.columns]
    if not missing:
        return df
    unbound = (
        concat("unbound", lit(missing)) if "unbound" in df.columns else lit(missing)
    )
    null_cols = {
        role: lit(None).cast("int" if role == "hour" else "string") for role in missing
    }
    return df.withColumns({**null_cols, "unbound": unbound})


def filter_circle(df: DataFrame, circle: str | None) -> DataFrame:
    """Filter rows by circle."""
    return _filter_by_role(df, "circle", circle)


def filter_division(df: DataFrame, division: str | None) -> DataFrame:
    """Filter rows by division."""
    return _filter_by_role(df, "division", division)


def filter_isolation(df: DataFrame, isolation_type: str | None) -> DataFrame:
    """Filter rows by isolation type."""
    return _filter_by_role(df, "isolation_type", isolation_type)


def apply_selection(df: DataFrame, selection: Selection) -> DataFrame:
    """Return the rows that match all three filters.

    Matching is exact, so a null value passes only when the filter is disabled. A filter is ignored
    for exports that lack its column.
    """
    df = filter_circle(df, selection.circle)
    df = filter_division(df, selection.division)
    return filter_isolation(df, selection.isolation_type)


def _filter_by_role(df: DataFrame, role: str, value: str | None) -> DataFrame:
    if value is None or role not in df.columns:
        return df
    return df.filter((col(role) == value) | ~is_role_bound(df, role))


def filter_live(df: DataFrame) -> DataFrame:
    """Keep permits that are still issued and trips that are still live."""
    return df.filter("is_live")


def filter_report_window(outages: DataFrame, day: date | None = None) -> DataFrame:
    """Filter to an export's reporting window: one day's permits and that day's live trips.

    ``day`` defaults to each row's own ``report_date``.
    """
    matches_day = to_date("event_ts") == (col("report_date") if day is None else day)
    return outages.filter(matches_day & ((col("report") == PERMIT) | col("is_live")))


def explode_selections(df: DataFrame) -> DataFrame:
    """Explode each row into one row per matching selection, at most eight.

    The three filter columns then hold the selection, with null meaning all. Grouping or joining on
    them evaluates any number of selections at once. Pre-aggregate the input where possible.
    """
    null_mask_sql = " + ".join(
        f"if({role} IS NULL, {bit}, 0)" for role, bit in _FILTER_BITS.items()
    )
    masked_cols = {
        role: expr(f"if(_on & {bit} = 0, NULL, {role})")
        for role, bit in _FILTER_BITS.items()
    }
    return (
        df.withColumn("_on", expr(_EXPLODE_FILTER_MASKS_SQL))
        .filter(f"_on & ({null_mask_sql}) = 0")
        .withColumns(masked_cols)
        .drop("_on")
    )


def join_views(
    df: DataFrame, views: DataFrame, join_keys: Sequence[str] = ()
) -> DataFrame:
    """Equi-join each row to every saved view whose filters it matches.

    The result has the columns of both inputs; its three filter columns hold the selection rather
    than the row's values. ``join_keys`` lists additional columns that must match.
    """
    if "unbound" not in df.columns:
        return null_safe_join(
            explode_selections(df), views, [*join_keys, *FILTER_COLUMNS]
        )

    # Exports that lack some filter columns join to a copy of the view with those filters disabled.
    unbound_mask_sql = " + ".join(
        f"if(array_contains(unbound, '{role}'), {bit}, 0)"
        for role, bit in _FILTER_BITS.items()
    )
    masked_views = views.withColumn(
        "_off", expr(_EXPLODE_FILTER_MASKS_SQL)
    ).withColumns(
        {
            role: expr(f"if(_off & {bit} = 0, {role}, NULL)")
            for role, bit in _FILTER_BITS.items()
        }
    )
    exploded = explode_selections(df.withColumn("_off", expr(unbound_mask_sql)))
    return null_safe_join(
        exploded, masked_views, ["_off", *join_keys, *FILTER_COLUMNS]
    ).drop("_off")
