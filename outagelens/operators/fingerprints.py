"""Detect whether two runs contain identical data.

A run's content is its headers and the raw cells of its retained rows, in order. Comparing
fingerprints resolves most cases cheaply. Only runs with equal fingerprints are compared row by row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lag, lit

from outagelens.functions.hashing import digest
from outagelens.operators.runs import run_order_window
from outagelens.plans.reuse import materialize
from outagelens.plans.running import with_row_numbers
from outagelens.reports import FEED_DAY_KEY, RUN_KEY

_FILE_KEY = [*RUN_KEY, "report"]


def with_digest(rows: DataFrame, texts: str = "cells") -> DataFrame:
    """Add a ``digest`` of a string array, ignoring trailing nulls. A null array counts as empty."""
    return rows.withColumn("digest", _serialize_texts(texts)).withColumn(
        "digest", digest("digest")
    )


def run_fingerprints(files: DataFrame, records: DataFrame) -> DataFrame:
    """Compute a ``fingerprint`` of each run's headers and retained rows, in order.

    ``files`` are the runs' selected files, and ``records`` are their conformed rows, passed through
    ``with_digest`` and materialized. Each row is hashed with its position in the file and the
    hashes are summed. Row order and duplicates therefore affect the result, source row numbers and
    file ids don't, and no file has to be collected into a single task.
    """
    rows = with_row_numbers(
        records.select(*_FILE_KEY, "source_row", "digest"), _FILE_KEY, "place"
    )
    header_rows = with_digest(files, "headers").selectExpr(
        *_FILE_KEY, "digest", "0L AS place"
    )
    hashes = (
        rows.drop("source_row")
        .unionByName(header_rows)
        .select(*RUN_KEY, digest("report", "place", "digest").alias("hash"))
    )
    sum_exprs = (
        f"string(sum(cast(hash.{half} AS decimal(28, 0))))" for half in ("high", "low")
    )
    return hashes.groupBy(*RUN_KEY).agg(
        concat_ws(":", *map(expr, sum_exprs)).alias("fingerprint")
    )


def ordered_content(
    files: DataFrame, records: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Serialize each group's reports to ``text`` rows indexed by ``place``, with headers at 0."""
    file_key = [*by, "report"]
    rows = records.select(
        *file_key, "source_row", _serialize_texts("cells").alias("text")
    )
    headers = files.select(
        *file_key, _serialize_texts("headers").alias("text"), lit(0).alias("place")
    )
    return (
        with_row_numbers(rows, file_key, "place")
        .drop("source_row")
        .unionByName(headers)
    )


def find_mismatched_groups(
    left: DataFrame, right: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the groups whose ``ordered_content`` differs between ``left`` and ``right``."""
    unmatched = (
        left.unionByName(right).groupBy(left.columns).count().filter("count = 1")
    )
    return unmatched.select(*by).distinct()


def publishing_decisions(files: DataFrame, records: DataFrame) -> DataFrame:
    """Mark each run ``published``, or ``skipped`` if it is identical to the previous run.

    ``serving_run_id`` is the published run whose data is served for it. The arguments are the same
    as for ``run_fingerprints``.
    """
    runs = materialize(
        run_fingerprints(files, records)
        .withColumn("previous_run_id", lag("run_id").over(run_order_window()))
        .withColumn(
            "alike", col("fingerprint") == lag("fingerprint").over(run_order_window())
        )
    )

    def get_content(run_id_column: str) -> DataFrame:
        """Return one side of each pair with equal fingerprints, keyed by the later run's id."""
        pairs = runs.filter("alike").selectExpr(
            *FEED_DAY_KEY, f"{run_id_column} AS run_id", "run_id AS pair"
        )
        paired_inputs = (df.join(pairs, list(RUN_KEY)) for df in (files, records))
        return ordered_content(
            *paired_inputs, [*FEED_DAY_KEY, "pair"]
        ).withColumnRenamed("pair", "run_id")

    mismatched = find_mismatched_groups(
        get_content("run_id"), get_content("previous_run_id"), RUN_KEY
    )
    serving_run_id = expr("max(if(action = 'published', run_id, NULL))").over(
        run_order_window()
    )
    return (
        runs.join(mismatched.withColumn("differs", lit(True)), list(RUN_KEY), "left")
        .withColumn(
            "action", expr("if(alike AND differs IS NULL, 'skipped', 'published')")
        )
        .withColumn("serving_run_id", serving_run_id)
        .drop("alike", "differs")
    )


def _serialize_texts(texts: str) -> Column:
    """Serialize a string array to a single string, dropping trailing nulls."""
    # The last string ends in a quote, so this trims only the closing bracket and trailing nulls.
    return expr(f"coalesce(trim(TRAILING '[null,]' FROM to_json({texts})), '')")
