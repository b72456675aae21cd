"""Approximate nearest neighbour search by inner product, using one-bit codes with error bounds.

The index is partitioned into cells and the queries into blocks, both of bounded size. A task takes
one cell's codes and one query block, and computes a confidence interval for each inner product. The
first pass finds each query's threshold (``floor``), the k-th largest lower bound across all cells.
The second selects the vectors whose upper bound reaches that threshold. Only these candidates are
fetched and reranked exactly, so the full vectors are never replicated across blocks.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from outagelens.llm.arrays import unflatten_bytes, flatten_bytes
from outagelens.llm.bit_codes import QuantizedVectors, Quantizer
from outagelens.llm.rows import broadcast_if_small
from outagelens.plans.ranking import top_k
from outagelens.plans.reuse import materialize
from outagelens.session import get_parallelism

# Half-width of a confidence interval, in standard errors.
CONFIDENCE = 1.4
CODE_BITS = 512
# Approximate number of vector components per cell or block (16 MB in double precision).
CELL_VALUES = 1 << 21

_ESTIMATES_PER_STEP = 1 << 21


class VectorIndex(NamedTuple):
    """A quantizer and its ``entries``: ``vec_id``, ``embedding``, ``code``, ``scale``, ``error``.

    Identical vectors have the same ``fingerprint``.
    """

    quantizer: Quantizer
    entries: DataFrame


def get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one valid ``embedding`` per ``vec_id``, the maximum in array order for duplicate ids.

    Drops null ids, and vectors that are null, empty or all zero, or contain a null, NaN or infinite
    component. Other columns are ignored.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_vectors = vectors.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
    by_id = valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max("embedding").alias("embedding"))


def build_index(vectors: DataFrame, seed: int = 0) -> VectorIndex:
    """Quantize the output of ``get_valid_vectors``, treating shorter vectors as zero-padded."""
    valid_vectors = materialize(get_valid_vectors(vectors))
    means = (
        valid_vectors.select(posexplode("embedding"))
        .groupBy("pos")
        .avg("col")
        .collect()
    )
    centroid = np.array([mean for _, mean in sorted(means)] or [0.0])
    quantizer = Quantizer.around(centroid, seed, CODE_BITS)

    @arrow_udf("code binary, scale double, error double")
    def encode_udf(embeddings: pa.Array) -> pa.Array:
        codes, scales, errors = quantizer.encode(
            _to_matrix(embeddings, len(quantizer.centre))
        )
        packed = unflatten_bytes(
            codes, np.arange(len(codes) + 1) * codes[0].nbytes
        ).cast(pa.binary())
        return pa.StructArray.from_arrays(
            [packed, scales, errors], ["code", "scale", "error"]
        )

    entries = valid_vectors.withColumn("coded", encode_udf("embedding")).select(
        *valid_vectors.columns, "coded.*"
    )
    fingerprinted = entries.withColumn("fingerprint", xxhash64("embedding"))
    return VectorIndex(quantizer, materialize(fingerprinted))


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    confidence: float = CONFIDENCE,
    cell_values: int = CELL_VALUES,
) -> DataFrame:
    """Return the approximate top ``k`` indexed vectors by inner product for each query.

    ``queries`` has ``vec_id`` and ``embedding``, and is cleaned by ``get_valid_vectors``. A query
    never matches its own id. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact
    ``score`` in double precision. Ties are broken by ascending id. If there are fewer than ``k``
    candidates, all are returned. The result is empty if the index or ``queries`` is empty. A higher
    ``confidence`` reranks more vectors and improves recall.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = materialize(get_valid_vectors(queries))
    candidates = materialize(
        find_bounded_candidates(index, queries, k, confidence, cell_values)
    )
    dim = len(index.quantizer.centre)

    @arrow_udf("double")
    def inner_product_udf(vectors: pa.Array, query_vectors: pa.Array) -> pa.Array:
        return pa.array(
            (_to_matrix(vectors, dim) * _to_matrix(query_vectors, dim)).sum(axis=1)
        )

    scored = (
        candidates.join(index.entries, "vec_id")
        .join(broadcast_if_small(queries.toDF("query_id", "query")), "query_id")
        .select(
            "query_id", "vec_id", inner_product_udf("embedding", "query").alias("score")
        )
    )
    ranked = top_k(scored, ["query_id"], [-col("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def find_bounded_candidates(
    index: VectorIndex, queries: DataFrame, k: int, confidence: float, cell_values: int
) -> DataFrame:
    """Return the (``query_id``, ``vec_id``) pairs the bounds can't prune from the top ``k``."""

    def select_top_bounds(
        query_batch: pa.RecordBatch, ids: np.ndarray, lower: np.ndarray
    ) -> list[np.ndarray]:
        top_bounds = np.partition(lower, -min(k, len(ids)), axis=1)[:, -k:]
        return [
            query_batch["vec_id"].to_numpy().repeat(top_bounds.shape[1]),
            top_bounds.ravel(),
        ]

    def select_candidates(
        query_batch: pa.RecordBatch, ids: np.ndarray, upper: np.ndarray
    ) -> list[np.ndarray]:
        query_rows, cell_rows = np.nonzero(
            (upper >= query_batch["floor"].to_numpy()[:, None]) & (upper > -np.inf)
        )
        return [query_batch["vec_id"].to_numpy()[query_rows], ids[cell_rows]]

    scan = partial(_scan_codes, index, k, cell_values)
    lower_bounds = scan(
        queries, -confidence, select_top_bounds, pa.field("lower", pa.float64())
    )
    top_lower_bounds = top_k(lower_bounds, ["query_id"], [-col("lower")], k)
    thresholds = top_lower_bounds.groupBy(col("query_id").alias("vec_id")).agg(
        F.min("lower").alias("floor")
    )
    queries_with_threshold = materialize(queries.join(thresholds, "vec_id"))
    return scan(
        queries_with_threshold,
        confidence,
        select_candidates,
        pa.field("vec_id", pa.int64()),
    )


def _scan_codes(
    index: VectorIndex,
    k: int,
    cell_values: int,
    queries: DataFrame,
    errors: float,
    pick: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], list[np.ndarray]],
    picked: pa.Field,
) -> DataFrame:
    """Apply ``pick`` to all ``_iter_interval_bounds``, returning ``query_id`` and ``picked``."""
    quantizer = index.quantizer
    dim = len(index.quantizer.centre)
    schema = pa.schema([("query_id", pa.int64()), picked])
    num_cells = max(1, math.ceil(index.entries.count() * dim / cell_values))
    # Codes are replicated to every block, so use only enough blocks to fit memory and fill cores.
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(queries.count() * dim / cell_values), math.ceil(num_cores / num_cells)
    )

    def search_tile(cell: pa.Table, block: pa.Table) -> pa.Table:
        chunks = (
            _iter_interval_bounds(quantizer, cell, block, k, errors)
            if len(cell) * len(block)
            else []
        )
        batches = [pa.record_batch(pick(*chunk), schema=schema) for chunk in chunks]
        return pa.Table.from_batches(batches, schema)

    def group_by_tile(df: DataFrame, cell: Column, block: Column) -> GroupedData:
        num_tasks = min(num_cells * num_blocks, get_parallelism(df.sparkSession))
        task_id = expr(f"int((bigint(cell) * {num_blocks} + block) % {num_tasks})")
        with_task_id = df.withColumns({"cell": cell, "block": block}).withColumn(
            "task", task_id
        )
        return with_task_id.repartitionById(num_tasks, "task").groupBy(
            "task", "cell", "block"
        )

    return (
        group_by_tile(
            index.entries.drop("embedding"),
            _hash_bucket(num_cells),
            _explode_buckets(num_blocks),
        )
        .cogroup(
            group_by_tile(
                queries, _explode_buckets(num_cells), _hash_bucket(num_blocks)
            )
        )
        .applyInArrow(search_tile, from_arrow_schema(schema))
    )


def _iter_interval_bounds(
    quantizer: Quantizer, cell: pa.Table, block: pa.Table, k: int, errors: float
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each query batch, the cell's ids, and the estimates plus ``errors`` standard errors."""
    # Only the first k identical vectors can make the top k, or k + 1 if the query is one of them.
    cell = cell.sort_by([("fingerprint", "ascending"), ("vec_id", "ascending")])
    fingerprints = cell["fingerprint"].to_numpy()
    cell = cell.filter(
        np.arange(len(cell)) - np.searchsorted(fingerprints, fingerprints) <= k
    )
    ids = cell["vec_id"].to_numpy()
    code_bytes = flatten_bytes(cell["code"].combine_chunks())[0]
    codes = QuantizedVectors(
        code_bytes.reshape(len(cell), -1),
        cell["scale"].to_numpy(),
        cell["error"].to_numpy(),
    )
    approx_vectors = quantizer.stand_ins(codes)
    for query_batch in block.combine_chunks().to_batches(
        max(1, _ESTIMATES_PER_STEP // len(cell))
    ):
        query_vectors = _to_matrix(query_batch["embedding"], len(quantizer.centre))
        bounds = query_vectors @ approx_vectors.T
        bounds += np.outer(errors * np.linalg.norm(query_vectors, axis=1), codes.errors)
        bounds[query_batch["vec_id"].to_numpy()[:, None] == ids] = -np.inf
        yield query_batch, ids, bounds


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def _to_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Pad or truncate vectors to rows of ``dim`` doubles. Extra components only multiply zeros."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dim]
