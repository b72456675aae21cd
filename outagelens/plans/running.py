"""Skew-resistant running aggregates that split each key across multiple tasks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct, xxhash64

_ROWS_PER_BLOCK = 65_536


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    block: Column,
    order: Sequence[str | Column],
    *,
    sums: Mapping[str, Column] | None = None,
    minima: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates over each ``by`` group, sorted by ``block`` and then by ``order``.

    A window partitioned only by ``by`` would send a hot key to a single task. Instead, each block
    (e.g. a week) is its own window partition. Per-block aggregates are accumulated separately, and
    each block is prepended with a carry-in row holding the aggregate of all preceding blocks.

    ``sums``, ``minima`` and ``maxima`` map output column names to the expressions to aggregate.
    If ``inclusive`` is false, the current row is excluded and a group's first row gets null. ``df``
    is read twice, so pass a materialized table or an aggregate whose shuffle Spark can reuse.
    """
    sums = sums or {}
    minima = minima or {}
    maxima = maxima or {}
    agg_funcs = (
        dict.fromkeys(sums, F.sum)
        | dict.fromkeys(minima, F.min)
        | dict.fromkeys(maxima, F.max)
    )
    values_df = df.withColumns(
        {**sums, **minima, **maxima, "_block": block, "_own": lit(True)}
    )

    prior_blocks = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_df = (
        values_df.groupBy(*by, "_block")
        .agg(*(func(name).alias(name) for name, func in agg_funcs.items()))
        .select(
            *by,
            "_block",
            lit(False).alias("_own"),
            *(
                func(name).over(prior_blocks).alias(name)
                for name, func in agg_funcs.items()
            ),
        )
    )

    # The hash only speeds up the sort, as in sorted_aggregate.
    running_window = (
        Window.partitionBy(xxhash64(*by, "_block"), *by, "_block")
        .orderBy("_own", *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    return (
        values_df.unionByName(carry_in_df, allowMissingColumns=True)
        .withColumns(
            {name: func(name).over(running_window) for name, func in agg_funcs.items()}
        )
        .filter("_own")
        .drop("_block", "_own")
    )


def with_row_numbers(
    df: DataFrame, by: Sequence[str], output_col: str, first_by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers per group, ordered by ``first_by`` and ``source_row``."""
    block = struct(
        *first_by, expr(f"source_row div {_ROWS_PER_BLOCK}").alias("stretch")
    )
    return with_running_aggregates(
        df, by, block, ["source_row"], sums={output_col: lit(1).cast("long")}
    )
