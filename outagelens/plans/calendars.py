"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode

from outagelens.plans.reuse import materialize


def fill_missing_days(
    df: DataFrame, group_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Add a zero-filled row to each series for every date that appears only in other series.

    ``df`` must have one row per series and date, with counts in all other columns. The set of
    dates is bounded by the calendar, so it is passed to the tasks as a scalar subquery.
    """
    df = materialize(df)
    dates = df.agg(collect_set(date_col)).scalar()
    date_spine = (
        df.select(*group_cols)
        .distinct()
        .withColumn(date_col, dates)
        .withColumn(date_col, explode(date_col))
    )
    return date_spine.join(df, [*group_cols, date_col], "left").fillna(0)
