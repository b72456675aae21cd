"""Decode DataFrames of .xlsx files into rows of text cells, one file at a time on the executors."""

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from outagelens.plans.reuse import materialize
from outagelens.plans.running import with_running_aggregates
from outagelens.session import get_parallelism
from outagelens.sources import files, xlsx
from outagelens.sources.landing import is_download_complete

cloudpickle.register_pickle_by_value(xlsx)

_ROWS_PER_BATCH = 8192
_BYTES_PER_TASK = 16 << 20
# Estimated overhead of opening a workbook, as the number of bytes decoded in the same time.
_FILE_OPEN_COST_BYTES = 4096
_NUM_BLOCKS = 1024

# Each record is either a sheet row or, when source_row is null, the single summary of a file.
_DECODED_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("source_row", pa.int64()),
        ("cells", pa.list_(pa.string())),
        ("path", pa.string()),
        ("rows_read", pa.int64()),
        ("error", pa.string()),
    ]
)


class WorkbookScan(NamedTuple):
    """The result of decoding a DataFrame of workbooks.

    ``files`` has one row per fully downloaded file: ``file_id``, ``path``, ``headers``,
    ``rows_read`` (the row count excluding the header) and ``error`` (null if the file is readable).
    ``decoded`` has ``file_id``, ``source_row`` and ``cells``, including any rows read from a
    corrupt file before the error occurred.
    """

    files: DataFrame
    decoded: DataFrame

    @property
    def readable(self) -> DataFrame:
        """``file_id``, ``path`` and ``headers`` of each readable file."""
        return self.files.where("error IS NULL").select("file_id", "path", "headers")

    @property
    def unreadable(self) -> DataFrame:
        """``file_id``, ``path`` and ``error`` of each corrupt file."""
        return self.files.where("error IS NOT NULL").select("file_id", "path", "error")

    @property
    def rows(self) -> DataFrame:
        """The rows of the readable files, with the header as row 0."""
        return self.decoded.join(self.unreadable, "file_id", "left_anti")

    @property
    def sheet_rows(self) -> DataFrame:
        """The rows below the header. Join with ``readable`` to exclude corrupt files."""
        return self.decoded.where("source_row > 0")


def scan_workbooks(workbooks: DataFrame) -> WorkbookScan:
    """Decode each fully downloaded file in ``workbooks`` (``file_id``, ``path``, ``content``) once.

    Also accepts a file listing with ``size_bytes`` instead of ``content``. Its files are balanced
    across tasks by size and opened there by path, so their contents are neither shuffled nor fully
    loaded into memory. A storage error fails the task, which Spark then retries.

    A corrupt file produces an error record without affecting other files. A zip archive isn't
    splittable, so the unit of work is one file, but its rows are streamed to bound memory use.
    """

    def to_record_batches(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(records, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema=_DECODED_SCHEMA)

    def decode_file(
        file_id: int, path: str, content: bytes | None = None
    ) -> Iterator[dict]:
        headers, rows_read = None, 0
        try:
            workbook = files.open_seekable(path) if content is None else content
            for row_index, cells in xlsx.sheet_rows(workbook):
                yield {"file_id": file_id, "source_row": row_index, "cells": cells}
                if row_index == 0:
                    headers = cells
                else:
                    rows_read += 1
        except xlsx.CORRUPT_FILE_ERRORS as error:
            yield {
                "file_id": file_id,
                "path": path,
                "error": f"{type(error).__name__}: {error}",
            }
        else:
            yield {
                "file_id": file_id,
                "path": path,
                "cells": headers,
                "rows_read": rows_read,
            }

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            record
            for batch in batches
            for file_row in zip(*batch.columns)
            for record in decode_file(*(value.as_py() for value in file_row))
        )

    downloaded = workbooks.where(is_download_complete())
    inputs = (
        _with_content(downloaded)
        if "content" in workbooks.columns
        else repartition_by_size(downloaded)
    )
    decoded = materialize(
        inputs.mapInArrow(decode_partition, from_arrow_schema(_DECODED_SCHEMA))
    )
    return WorkbookScan(
        files=decoded.where("source_row IS NULL").selectExpr(
            "file_id", "path", "cells AS headers", "rows_read", "error"
        ),
        decoded=decoded.where("source_row IS NOT NULL").select(
            "file_id", "source_row", "cells"
        ),
    )


def repartition_by_size(
    listing: DataFrame, bytes_per_task: int = _BYTES_PER_TASK
) -> DataFrame:
    """Return each file's ``file_id`` and ``path``, in partitions balanced by total file size."""
    cost = (col("size_bytes") + _FILE_OPEN_COST_BYTES).alias("cost")
    file_costs = materialize(listing.select("file_id", "path", cost))
    total_cost = file_costs.agg(F.sum("cost")).first()[0] or 1
    num_cores = listing.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_cores, math.ceil(total_cost / bytes_per_task))
    block_id = pmod("file_id", lit(_NUM_BLOCKS))
    running_costs = with_running_aggregates(
        file_costs, [], block_id, ["file_id"], sums={"through": col("cost")}
    )
    partition_id = expr(f"int((through - cost / 2) / {total_cost} * {num_partitions})")
    return running_costs.repartitionById(num_partitions, partition_id).select(
        "file_id", "path"
    )


def _with_content(workbooks: DataFrame) -> DataFrame:
    """Select the decoder's input columns, shuffling only if the scan would leave cores idle."""
    inputs = workbooks.select("file_id", "path", "content")
    if (
        len(workbooks.inputFiles())
        < workbooks.sparkSession.sparkContext.defaultParallelism
    ):
        return inputs.repartition(get_parallelism(workbooks.sparkSession), "file_id")
    return inputs
