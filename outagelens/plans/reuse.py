"""Helpers for materializing and reusing intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from outagelens.sources.folders import Folder

Result = TypeVar("Result")

# By default, Parquet first checks the row group size after 100 rows, and Spark reads batches of up
# to 4,096 rows. With multi-megabyte rows, a task would buffer its whole partition several times.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    # Statistics would keep each row group's full min and max values in memory until file close.
    "parquet.column.statistics.enabled": False,
}

_temp_folders: ContextVar[list[Folder]] = ContextVar("temporary")
_materialized_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate data that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session that names none gets a temporary folder instead. No setting is changed.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return f"file://{tempfile.mkdtemp(prefix='outagelens-')}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, namespaced by application id."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    by: Sequence[str] = (),
    compact: bool = False,
    large_rows: bool = False,
) -> DataFrame:
    """Write ``rows`` to the checkpoint directory as Parquet and read them back.

    Unlike a cache, the copy survives executor loss, truncates the lineage, supports column pruning
    and gives the planner accurate size statistics. ``by`` lists the partition columns, and
    ``compact`` enables slightly slower zstd compression. Set ``large_rows`` for multi-megabyte
    values, so that tasks write and read only a few rows at a time.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    writer = rows.write.options(**(_LARGE_ROW_OPTIONS if large_rows else {}))
    writer.parquet(path, partitionBy=list(by), compression="zstd" if compact else None)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_folders[materialized_df] = Folder(spark, path)
    if (tracked_folders := _temp_folders.get(None)) is not None:
        tracked_folders.append(_materialized_folders[materialized_df])
    return materialized_df


def get_materialized_path(materialized_df: DataFrame) -> str:
    """Return the URI of a materialized table, for tasks that read its files directly."""
    return _materialized_folders[materialized_df].uri


def release(materialized_df: DataFrame) -> None:
    """Delete the files of a materialized table that is no longer needed."""
    _materialized_folders.pop(materialized_df).remove()


def materialize_iteration(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the current iteration's result and release the previous iteration's."""
    materialized_df = materialize(rows)
    release(previous_df)
    return materialized_df


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it materialized."""
    outer_context = copy_context()
    with temporary_steps():
        return outer_context.run(materialize, build_df())


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete all tables that were materialized inside this context.

    Intended for jobs and micro-batches that write their result to an output directory, so that a
    long-running process doesn't fill the checkpoint directory. No DataFrame may outlive the block.
    """
    tracked_folders = []
    token = _temp_folders.set(tracked_folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small ones don't leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def prevent_inlining(rows: DataFrame, column: str) -> DataFrame:
    """Ensure that an expensive column is evaluated only once per row.

    Catalyst pushes a filter below the projections that define its column by inlining their
    expressions, once per reference. A filter can't be pushed below a generator that produces its
    column, so exploding a single-element array acts as an optimization barrier. Filters on all
    other columns are still pushed down to the scan.
    """
    return rows.withColumn(column, explode(array(column)))
