"""Aggregate counters for fixed-size models over a corpus, and broadcast the models to executors."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

_CHUNK_SIZE = 1 << 15
_CHUNK_SCHEMA = "start long, length long, planes binary"


def aggregate_counters(
    df: DataFrame, size: int, update_fn: Callable[[pa.RecordBatch, np.ndarray], object]
) -> np.ndarray:
    """Return ``size`` counters, which ``update_fn`` increments in place for each batch of ``df``.

    Each task holds one counter array. These partial counts are shuffled as compressed chunks and
    summed in a streaming fashion, so only the final ``size`` values are collected to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            update_fn(batch, counts)
        if counts.any():
            starts = range(0, size, _CHUNK_SIZE)
            yield pa.RecordBatch.from_pylist(
                [_pack_chunk(start, counts[start:][:_CHUNK_SIZE]) for start in starts]
            )

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += sum(map(_unpack_chunk, batch.to_pylist()))
        yield pa.RecordBatch.from_pylist(
            [_pack_chunk(batch["start"][0].as_py(), total)]
        )

    summed_df = (
        df.mapInArrow(count_partition, _CHUNK_SCHEMA)
        .groupBy("start")
        .applyInArrow(sum_chunks, _CHUNK_SCHEMA)
    )
    totals = np.zeros(size, np.int64)
    for chunk in summed_df.toArrow().to_pylist():
        totals[chunk["start"] :][:_CHUNK_SIZE] = _unpack_chunk(chunk)
    return totals


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model along with its code, which a plain broadcast would omit."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def _pack_chunk(start: int, counts: np.ndarray) -> dict:
    """Split counts into byte planes and compress them. The higher planes are mostly zeros."""
    planes = counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return {
        "start": start,
        "length": len(counts),
        "planes": pa.compress(planes, "zstd", True),
    }


def _unpack_chunk(stretch: dict) -> np.ndarray:
    planes = pa.decompress(stretch["planes"], 8 * stretch["length"], "zstd")
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.ravel().view("<i8")


class _PickledByValue:
    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
