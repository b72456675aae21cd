"""Write a table with many small partitions to a local or mounted file system.

On these file systems, Hadoop forks ``chmod`` for every folder, file and checksum unless its native
library is installed, and Spark's commit then renames the files one by one. This overhead far
exceeds the cost of writing the rows, so tasks write the files directly in a Hive-style layout.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr
from pyspark.sql.pandas.types import to_arrow_schema

from outagelens.sources import files

# Types whose values Spark doesn't escape in partition paths.
_SUPPORTED_PARTITION_TYPES = ("date", "int", "bigint")
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_FILE_EXTENSIONS = {"parquet": "parquet", "text": "txt"}


def can_write(
    df: DataFrame, uri: str, partition_cols: Sequence[str], file_format: str
) -> bool:
    """Return whether ``write`` supports the URI scheme, partition column types and file format."""
    types_supported = all(
        dict(df.dtypes)[name] in _SUPPORTED_PARTITION_TYPES for name in partition_cols
    )
    return (
        types_supported and uri.startswith("file:") and file_format in _FILE_EXTENSIONS
    )


def write(
    df: DataFrame, uri: str, partition_cols: Sequence[str], file_format: str
) -> None:
    """Write one file per task and partition. Each task's rows must be sorted by ``partition_cols``.

    Each file is written atomically, and a retried task overwrites its own output. There is no
    table-level commit, so the table must not be read until this function returns.
    """
    data_df = df.drop(*partition_cols)
    schema = to_arrow_schema(data_df.schema.toNullable())
    extension = _FILE_EXTENSIONS[file_format]

    def split_by_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            encoded_dirs = pc.run_end_encode(batch["_folder"])
            data = batch.drop_columns("_folder").cast(schema)
            bounds = pairwise([0, *encoded_dirs.run_ends.to_pylist()])
            yield from zip(
                encoded_dirs.values.to_pylist(),
                (data[start:end] for start, end in bounds),
            )

    def write_batches(stream: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> None:
        if file_format == "text":
            for line in (line for batch in batches for line in batch[0]):
                stream.writelines([line.as_buffer() or b"", b"\n"])
            return
        with pq.ParquetWriter(stream, schema, store_schema=False) as writer:
            for batch in batches:
                writer.write_batch(batch)

    def write_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, base_path), task_context = (
            files.resolve_filesystem(uri),
            TaskContext.get(),
        )
        file_name = f"part-{task_context.partitionId():05d}.{extension}"
        files_written = 0
        for partition_dir, group in groupby(split_by_partition(batches), itemgetter(0)):
            filesystem.create_dir(f"{base_path}/{partition_dir}")
            temp_path = (
                f"{base_path}/{partition_dir}/.{task_context.taskAttemptId()}.tmp"
            )
            with filesystem.open_output_stream(
                temp_path, None, buffer_size=1 << 16
            ) as stream:
                write_batches(stream, map(itemgetter(1), group))
            filesystem.move(temp_path, f"{base_path}/{partition_dir}/{file_name}")
            files_written += 1
        yield pa.record_batch({"files": [files_written]})

    filesystem, base_path = files.resolve_filesystem(uri)
    filesystem.create_dir(base_path)
    path_exprs = (
        f"concat('{name}=', coalesce(string({name}), '{_NULL_PARTITION_VALUE}'))"
        for name in partition_cols
    )
    output_df = df.select(
        *data_df.columns, concat_ws("/", *map(expr, path_exprs)).alias("_folder")
    )
    output_df.mapInArrow(write_partitions, "files long").agg(F.sum("files")).first()
