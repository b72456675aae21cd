"""Maintain and search a sharded BM25 index of the unused texts.

The index is a table with one row per shard, partitioned by ``pool``. Between searches it is
rewritten without the exhausted texts. Each search task holds a bounded block of seeds and streams
their pool's shards from shared storage one at a time, so the index is never shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from outagelens.llm.arrays import (
    numbers_to_binary,
    narrowed,
    serialize_arrays,
    concat_ranges,
    mix_hash64,
    rebatch,
    deserialize_arrays,
)
from outagelens.llm.bm25 import CorpusStatistics, QueryBatch, ShardIndex
from outagelens.llm.rows import generate_unique_ids
from outagelens.plans.reuse import get_materialized_path, materialize
from outagelens.session import get_parallelism
from outagelens.sources import files

TEXTS_PER_SHARD = 1 << 13

_SHARD_POSTINGS = 1 << 21
_DOCUMENTS_PER_TERM_RANGE = 1 << 12
_SEEDS_PER_BLOCK = 1 << 12
_QUERY_BYTES_PER_BLOCK = 12 << 20
_SEED_TYPE = "struct<number long, draw long, terms binary>"
_SHARD_SCHEMA = f"pool long, shard long, index binary, seeds array<{_SEED_TYPE}>"


def compute_document_frequencies(shards: DataFrame) -> DataFrame:
    """Count the documents per ``pool`` and ``term``, keeping terms found in at least two.

    Each shard row carries its pool's ``documents`` count, which determines the number of term
    ranges. Posting list lengths are shuffled and summed by range.
    """

    def split_by_term_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, index in _iter_shard_indexes(batches):
            num_ranges = math.ceil(shard["documents"] / _DOCUMENTS_PER_TERM_RANGE)
            lower_bounds = np.arange(num_ranges, dtype=np.uint64) * np.uint64(
                ((1 << 64) - 1) // num_ranges
            )
            offsets = np.append(
                np.searchsorted(index.terms, lower_bounds), len(index.terms)
            )
            packed = (
                numbers_to_binary(arr, offsets)
                for arr in (index.terms, index.lengths.astype("<u2"))
            )
            columns = [
                np.full(num_ranges, shard["pool"]),
                np.arange(num_ranges),
                *packed,
            ]
            yield pa.record_batch(columns, ["pool", "range", "terms", "lengths"])

    def sum_frequencies(table: pa.Table) -> pa.Table:
        terms, lengths = (
            b"".join(table[name].to_pylist()) for name in ("terms", "lengths")
        )
        terms, inverse = np.unique(np.frombuffer(terms, np.int64), return_inverse=True)
        doc_freqs = np.bincount(inverse, np.frombuffer(lengths, "<u2")).astype(np.int64)
        pool = np.full(len(terms), table["pool"][0].as_py())
        return pa.table({"term": terms, "holders": doc_freqs, "pool": pool}).filter(
            doc_freqs > 1
        )

    ranges_df = shards.mapInArrow(
        split_by_term_range, "pool long, range long, terms binary, lengths binary"
    )
    freqs_df = ranges_df.groupBy("pool", "range").applyInArrow(
        sum_frequencies, "term long, holders long, pool long"
    )
    return materialize(freqs_df, by=["pool"])


def compact_shards(shards: DataFrame, wave: int) -> DataFrame:
    """Drop exhausted texts, merge small shards, and sample the next ``seeds``.

    Each shard row carries ``changes``, with updated ``left`` counts for some of its texts, and
    ``share``, the fraction of its pool's texts to sample as seeds.
    """

    def apply_changes(shard: dict, index: ShardIndex) -> ShardIndex:
        updates = {
            change["number"]: change["left"] for change in shard["changes"] or ()
        }
        index.texts["left"] = [
            updates.get(*entry) for entry in index.texts[["number", "left"]].tolist()
        ]
        return index.only(index.texts["left"] > 0)

    def compact_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard_ids = generate_unique_ids()
        by_pool = groupby(
            _iter_shard_indexes(batches),
            lambda item: (item[0]["pool"], item[0]["share"]),
        )
        for (pool, seed_fraction), pool_shards in by_pool:
            for merged in _merge_shard_indexes(
                apply_changes(*item) for item in pool_shards
            ):
                index = merged.grouped()
                index.texts["shard"] = shard_id = next(shard_ids)
                hashes = (
                    mix_hash64(index.texts["draw"] + np.uint64(wave)) >> 32
                ).astype(np.int64)
                is_seed = hashes < seed_fraction * (1 << 32)
                seed_index = index.only(is_seed)
                fields = (
                    seed_index.texts["number"],
                    hashes[is_seed],
                    seed_index.queries(),
                )
                seeds = pa.StructArray.from_arrays(fields, ["number", "draw", "terms"])
                seed_list = pa.ListArray.from_arrays([0, len(seeds)], seeds)
                columns = [[pool], [shard_id], [serialize_arrays(*index)], seed_list]
                yield pa.record_batch(columns, ["pool", "shard", "index", "seeds"])

    compacted_df = shards.mapInArrow(compact_partition, _SHARD_SCHEMA)
    return materialize(compacted_df, by=["pool"], compact=True, large_rows=True)


def find_best_matches(
    shards: DataFrame, holders: DataFrame, pools: DataFrame, num_pools: int
) -> DataFrame:
    """Return the top-ranked texts in its pool for each seed produced by ``compact_shards``.

    ``holders`` contains the document frequencies. ``pools`` has ``num_pools`` rows, each with
    ``documents``, ``mean_words`` and ``reach`` (the number of matches per seed). The result has one
    row per block of seeds, with its ``pool`` and the serialized arrays in ``found``: the referenced
    texts, the seed hashes, and the indices of the seeds and their matches.
    """
    shards_path = get_materialized_path(shards)
    doc_freqs_path = get_materialized_path(holders)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(
            batches, "terms", _QUERY_BYTES_PER_BLOCK, _SEEDS_PER_BLOCK
        ):
            (pool,) = block.drop_columns("terms")[:1].to_pylist()
            matches = _search_pool(block, pool, shards_path, doc_freqs_path)
            yield pa.record_batch([[pool["pool"]], [matches]], ["pool", "found"])

    # Each block scans its pool's whole index, so only split to fit in memory or use idle cores.
    spark = shards.sparkSession
    blocks_per_pool = math.ceil(spark.sparkContext.defaultParallelism / num_pools)
    num_tasks = min(blocks_per_pool * num_pools, get_parallelism(spark))
    task_id = expr(
        f"int((pmod(pool, {num_tasks}) + draw % {blocks_per_pool}) % {num_tasks})"
    )
    return (
        shards.select("pool", inline("seeds"))
        .join(pools.select("pool", "documents", "mean_words", "reach"), "pool")
        .withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
        .groupBy("task", "pool")
        .applyInArrow(search, "pool long, found binary")
    )


def _search_pool(
    seeds: pa.RecordBatch, pool: dict, shards_path: str, doc_freqs_path: str
) -> bytes:
    seed_ids = seeds["number"].to_numpy()
    seed_hashes = seeds["draw"].to_numpy()
    # Sort first: a retried task may receive seeds in a different order but must form the same groups.
    order = np.argsort(seed_ids)
    queries = QueryBatch(seeds["terms"].take(order))
    order = order[queries.sort_into_groups()]
    doc_freqs = np.zeros(len(queries.vocabulary), np.int64)
    for batch in _read_pool_batches(
        doc_freqs_path, pool["pool"], ["term", "holders"], 1 << 18
    ):
        terms = batch["term"].to_numpy().view(np.uint64)
        _, vocab_idx, batch_idx = np.intersect1d(
            queries.vocabulary, terms, True, return_indices=True
        )
        doc_freqs[vocab_idx] = batch["holders"].to_numpy()[batch_idx]
    corpus_stats = CorpusStatistics(pool["documents"], pool["mean_words"], doc_freqs)

    accumulators = [
        _TopKAccumulator(hashes, pool["reach"])
        for hashes in np.split(seed_hashes[order], queries.edges[1:-1])
    ]
    texts = None
    for _, index in _iter_shard_indexes(
        _read_pool_batches(shards_path, pool["pool"], ["index"], 1)
    ):
        for scores, acc in zip(index.search(queries, corpus_stats), accumulators):
            acc.offer(scores, index.texts)
        texts = index.texts if texts is None else np.concatenate([texts, index.texts])
        if len(texts) > 2 * len(seeds) * pool["reach"]:
            top_ids = np.concatenate([acc.ranked() for acc in accumulators])
            texts = texts[np.isin(texts["number"], np.append(top_ids, seed_ids))]

    ranked_ids = np.concatenate([acc.ranked() for acc in accumulators])[
        np.argsort(order)
    ]
    referenced_ids, indices = np.unique(
        np.column_stack([seed_ids, ranked_ids]), return_inverse=True
    )
    texts = texts[np.isin(texts["number"], referenced_ids)]
    indices = narrowed(indices)
    return serialize_arrays(
        texts[np.argsort(texts["number"])], seed_hashes, indices[:, 0], indices[:, 1:]
    )


class _TopKAccumulator:
    """Track the top ``reach`` texts for each seed across the shards scanned so far.

    The sort key has the score in its high bits and a hash of the seed and text in its low bits, so
    each seed breaks ties differently. Candidates above a seed's lowest key are buffered to amortize
    the cost of top-k selection.
    """

    def __init__(self, seed_hashes: np.ndarray, reach: int):
        self._draws, self._reach = seed_hashes, reach
        self._keys, self._numbers = np.full((2, len(seed_hashes), reach), -1)
        self._floors = np.full(len(seed_hashes), -1)
        self._waiting = []
        self._counts = np.zeros(len(seed_hashes), np.int64)

    def offer(self, scores: np.ndarray, texts: np.ndarray) -> None:
        """Add candidates from one shard, given the ``scores`` of its ``texts``."""
        score_bits = scores.view(np.int32)
        thresholds = (self._floors >> 32).astype(np.int32)
        if thresholds[0] < 0 and len(texts) > self._reach:
            thresholds = np.partition(score_bits, -self._reach, axis=1)[:, -self._reach]
        flat_idx = np.flatnonzero(score_bits >= thresholds[:, None])
        seed_idx = flat_idx // len(texts)
        text_idx = flat_idx - seed_idx * len(texts)
        tiebreakers = texts["draw"].astype(np.uint32).take(text_idx) ^ self._draws.take(
            seed_idx
        )
        keys = score_bits.take(flat_idx).astype(np.int64) << 32 | tiebreakers
        accepted = np.flatnonzero(keys > self._floors.take(seed_idx))
        counts = np.bincount(seed_idx[accepted], minlength=len(self._draws))
        self._waiting.append(
            (counts, keys[accepted], texts["number"].take(text_idx[accepted]))
        )
        self._counts += counts
        if self._counts.max() >= self._reach or len(self._waiting) >= self._reach:
            self._select()

    def ranked(self) -> np.ndarray:
        """Return the IDs of each seed's top texts, best match first."""
        self._select()
        return np.take_along_axis(
            self._numbers, np.argsort(-self._keys, axis=1), axis=1
        )

    def _select(self) -> None:
        if not self._waiting:
            return
        k = self._reach
        width = self._reach + self._counts.max()
        keys, text_ids = np.full((2, len(self._draws), width), -1)
        keys[:, :k], text_ids[:, :k] = self._keys, self._numbers
        row_offsets = np.arange(len(keys)) * width
        write_offsets = row_offsets + k
        for counts, new_keys, new_ids in self._waiting:
            flat_idx = concat_ranges(write_offsets, counts)
            keys.ravel()[flat_idx], text_ids.ravel()[flat_idx] = new_keys, new_ids
            write_offsets += counts
        top_idx = np.argpartition(keys, -k, axis=1)[:, -k:] + row_offsets[:, None]
        self._keys, self._numbers = keys.take(top_idx), text_ids.take(top_idx)
        self._floors = self._keys.min(axis=1)
        self._waiting, self._counts = [], np.zeros_like(self._counts)


def _iter_shard_indexes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, ShardIndex]]:
    """Yield each shard as a dict of its non-index columns and its deserialized index."""
    for batch in batches:
        for i in range(len(batch)):
            (shard,) = batch[i : i + 1].to_pylist()
            yield shard, ShardIndex(*deserialize_arrays(shard.pop("index")))


def _merge_shard_indexes(indexes: Iterable[ShardIndex]) -> Iterator[ShardIndex]:
    """Merge adjacent shards up to the per-shard limits on texts and postings."""
    pending, num_texts, num_postings = [], 0, 0
    for index in (candidate for candidate in indexes if len(candidate.texts)):
        num_texts = num_texts + len(index.texts)
        num_postings = num_postings + len(index.rows)
        if pending and (num_texts > TEXTS_PER_SHARD or num_postings > _SHARD_POSTINGS):
            yield ShardIndex.merged(pending)
            pending = []
            num_texts = len(index.texts)
            num_postings = len(index.rows)
        pending.append(index)
    if pending:
        yield ShardIndex.merged(pending)


def _read_pool_batches(
    table_path: str, pool: int, columns: list[str], rows: int
) -> Iterator[pa.RecordBatch]:
    """Stream one ``pool`` partition of a materialized table in batches of up to ``rows`` rows."""
    for uri, _ in files.entries(f"{table_path}/pool={pool}"):
        fs, path = files.resolve_filesystem(uri)
        with pq.ParquetFile(
            path, filesystem=fs, buffer_size=1 << 20, pre_buffer=False
        ) as file:
            yield from file.iter_batches(rows, columns=columns, use_threads=False)
