"""Distributed file listing that runs on the executors to avoid collecting paths on the driver."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.pandas.types import from_arrow_schema

from outagelens.plans.reuse import materialize
from outagelens.sources import files

_ENTRY_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("is_file", pa.bool_()),
        ("size_bytes", pa.int64()),
        ("modified_nanos", pa.int64()),
    ]
)


def create_path_df(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Create a DataFrame with a ``path`` column from a short list of fully qualified URIs."""
    path_col = explode(lit(list(uris)).cast("array<string>"))
    return spark.range(1, numPartitions=1).select(path_col.alias("path"))


def repartition_folders(folders: DataFrame) -> DataFrame:
    """Repartition folders across all cores, since each row is small but expensive to process."""
    return folders.repartition(
        folders.sparkSession.sparkContext.defaultParallelism, "path"
    )


def subfolders(folders: DataFrame) -> DataFrame:
    """Return the ``path`` of each immediate subfolder of ``folders``."""
    return _list_entries(folders, recursive=False).where("NOT is_file").select("path")


def list_files(folders: DataFrame) -> DataFrame:
    """Recursively list files, returning ``path``, ``size_bytes`` and ``modified_nanos``."""
    return (
        _list_entries(repartition_folders(folders), recursive=True)
        .where("is_file")
        .drop("is_file")
    )


def list_files_by_subfolder(folders: DataFrame) -> DataFrame:
    """Like ``list_files``, but parallelized by subfolder to suit a few large folders."""
    children = materialize(_list_entries(folders, recursive=False))
    return (
        children.where("is_file")
        .drop("is_file")
        .union(list_files(children.where("NOT is_file")))
    )


def _list_entries(folders: DataFrame, recursive: bool) -> DataFrame:
    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = files.entries(folder, recursive)
            if rows := [
                (path, info.is_file, info.size, info.mtime_ns) for path, info in entries
            ]:
                yield pa.record_batch(list(zip(*rows)), schema=_ENTRY_SCHEMA)

    return folders.select("path").mapInArrow(
        list_partition, from_arrow_schema(_ENTRY_SCHEMA)
    )
