"""Join, filter and union helpers that the DataFrame API does not provide directly."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

# This many integer keys produce a broadcast hash table of about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000
MAX_ISIN_VALUES = 2000


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping the left side's join key columns."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_aggregates(
    df: DataFrame, agg_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping keys, allowing skew join optimization.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    A regular join would reuse the aggregate's partitioning instead. A null-safe join can't, which
    costs one small shuffle of ``agg_df`` but lets a hot key be split across tasks.
    """
    return null_safe_join(df, agg_df, on, how)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Keep the rows whose integer ``key`` appears in ``keys_df``.

    The key range is pushed down to the scan. File ids mostly increase over time, so an incremental
    job skips nearly all of a table's history. The keys are broadcast if there are at most
    ``max_keys`` of them; otherwise both sides are shuffled, with the same result.
    """
    key_count, min_key, max_key = keys_df.agg(
        count("*"), F.min(key), F.max(key)
    ).first()
    in_range_df = df.filter(col(key).between(min_key, max_key))
    keys = keys_df.select(key)
    return in_range_df.join(
        broadcast(keys) if key_count <= max_keys else keys, key, "left_semi"
    )


def filter_by_values(
    df: DataFrame, values_df: DataFrame, column: str, max_values: int = MAX_ISIN_VALUES
) -> DataFrame:
    """Keep the rows whose ``column`` value appears in ``values_df``.

    Up to ``max_values`` distinct values are collected into an ``isin`` filter, which enables
    partition pruning and page skipping. Above that limit a semi join is used, with the same result.
    """
    values = (
        values_df.select(column)
        .distinct()
        .limit(max_values + 1)
        .toArrow()[column]
        .to_pylist()
    )
    if len(values) > max_values:
        return df.join(values_df, column, "left_semi").select(df.columns)
    return df.filter(col(column).isin(values))


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables by column name, adding each table's name as the first column, ``label_col``.

    Missing columns are filled with null, and an existing ``label_col`` column is replaced.
    """
    labelled_dfs = (
        df.drop(label_col).select(lit(name).alias(label_col), "*")
        for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
