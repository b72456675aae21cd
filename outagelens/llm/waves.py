"""Pack sequences with seeds and their retrieved matches, in waves, until no more can be filled.

Each wave has a bounded number of seeds and matches per pool, and one task per pool assigns the
matches in seed order. Truncating the match lists doesn't affect the result: a seed whose matches
are exhausted is deferred to a later wave, and the retrieval depth grows when that happens often.
Each sequence therefore contains exactly the best texts still unused when its seed was processed.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
)
from pyspark.sql.pandas.types import from_arrow_schema

from outagelens.llm import retrieval
from outagelens.llm.arrays import deserialize_arrays
from outagelens.llm.placement import SPAN_COLUMNS, SequencePacker
from outagelens.plans.joins import MAX_BROADCAST_KEYS
from outagelens.plans.reuse import get_materialized_path, materialize, release

_MATCHES_PER_WAVE = 1 << 22
_FIRST_DEPTH = 256
# Extra seeds would mostly be consumed as matches of earlier seeds before being processed. Fewer
# seeds wouldn't justify the overhead of a wave.
_SEED_FRACTION = 1 / 8
_MIN_SEEDS = 2048

_SPANS_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in (*SPAN_COLUMNS, "shard")])
)
_PROGRESS_FIELDS = [
    (name, pa.int64()) for name in ("pool", "texts", "depth", "position", "changed")
]
_WAVE_RESULT_SCHEMA = pa.schema(
    [*_PROGRESS_FIELDS, ("goes_on", pa.bool_()), ("spans", _SPANS_TYPE)]
)


def retrieve_spans(
    shards: DataFrame, updates: DataFrame, pools: DataFrame, sequence_length: int
) -> DataFrame:
    """Return the ``SPAN_COLUMNS`` of every span packed into a full sequence with its seed.

    ``shards`` is the index of all documents. ``updates`` (``shard``, ``number``, ``left``) assigns
    the tokens of duplicates to a single text. ``pools`` has each ``pool``'s ``documents``,
    ``mean_words``, number of distinct ``texts`` and starting ``position``.
    """
    doc_frequencies = retrieval.compute_document_frequencies(
        shards.join(_with_broadcast_hint(pools, pools.count()), "pool")
    )
    corpus_stats = pools.select("pool", "documents", "mean_words")
    result_paths = []
    previous_shards = None
    initial_exprs = [f"{_FIRST_DEPTH}L AS depth", "2 * (documents - texts) AS changed"]
    progress = pools.selectExpr("pool", "texts", "position", *initial_exprs)
    for wave in count():
        num_active_pools, num_updates = progress.agg(
            F.count("*"), F.sum("changed")
        ).first()
        if not num_active_pools:
            break
        plans = _with_broadcast_hint(
            _plan_waves(progress).join(corpus_stats, "pool"), num_active_pools
        )
        updates_by_shard = updates.groupBy("shard").agg(
            expr("collect_list(struct(number, left)) changes")
        )
        pending_shards = shards.drop("seeds").join(
            _with_broadcast_hint(updates_by_shard, num_updates), "shard", "left"
        )
        shards = retrieval.compact_shards(
            pending_shards.join(plans.select("pool", "share"), "pool"), wave
        )
        if previous_shards is not None:
            release(previous_shards)
        previous_shards = shards

        match_blocks = retrieval.find_best_matches(
            shards, doc_frequencies, plans, num_active_pools
        ).join(plans, "pool")
        wave_result = materialize(_assign_spans(match_blocks, sequence_length))
        result_paths.append(get_materialized_path(wave_result))
        progress = wave_result.where("goes_on").select(*dict(_PROGRESS_FIELDS))
        spans = wave_result.select(inline("spans")).withColumnRenamed("text", "number")
        updates = spans.groupBy("shard", "number").agg(F.min("left").alias("left"))

    if previous_shards is not None:
        release(previous_shards)
    release(doc_frequencies)
    all_results = pools.sparkSession.read.load(
        result_paths, "parquet", from_arrow_schema(_WAVE_RESULT_SCHEMA)
    )
    return all_results.select(inline("spans")).select(*SPAN_COLUMNS)


def _with_broadcast_hint(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint if ``rows`` is within the limit. Assumes a few numbers per row."""
    return broadcast(df) if rows <= MAX_BROADCAST_KEYS else df


def _plan_waves(progress: DataFrame) -> DataFrame:
    """Add each pool's seed sampling fraction (``share``) and matches per seed (``reach``)."""
    num_seeds = least(
        greatest(col("texts") * _SEED_FRACTION, lit(_MIN_SEEDS)),
        _MATCHES_PER_WAVE / col("depth"),
        col("texts"),
    )
    matches_per_seed = least(ceil(_MATCHES_PER_WAVE / num_seeds), col("texts"))
    return progress.withColumns(
        {"share": num_seeds / col("texts"), "reach": matches_per_seed}
    )


def _assign_spans(match_blocks: DataFrame, sequence_length: int) -> DataFrame:
    """Return one row per pool with the ``spans`` packed in this wave and its updated progress."""

    def pack_pool(blocks: pa.Table) -> pa.Table:
        (plan,) = blocks.drop_columns("found")[:1].to_pylist()
        texts, seeds = _collect_seed_matches(blocks["found"])
        packer = SequencePacker(
            texts["tokens"], texts["left"], sequence_length, plan["position"]
        )
        for _, seed, matches in seeds:
            packer.fill(seed, matches)

        text_indices, *span_fields = (
            np.array(packer.spans, np.int64).reshape(-1, len(SPAN_COLUMNS)).T
        )
        fields = [
            texts["number"][text_indices],
            *span_fields,
            texts["shard"][text_indices],
        ]
        spans = pa.StructArray.from_arrays(fields, fields=list(_SPANS_TYPE.value_type))
        remaining_texts = plan["texts"] - int((packer.left == 0).sum())
        is_exhausted = (
            len(seeds) == plan["reach"] == plan["texts"] and not packer.is_full
        )
        # A match list longer than the sequence length is enough to fill any fillable sequence.
        is_stalled = (
            plan["reach"] > min(sequence_length, plan["texts"] - 1)
            and not packer.filled
        )
        should_increase_depth = (
            packer.short > packer.filled and plan["reach"] <= sequence_length
        )
        result = plan | {
            "texts": remaining_texts,
            "depth": plan["reach"] * 2 if should_increase_depth else plan["depth"],
            "position": packer.position,
            "changed": len(spans),
            "goes_on": remaining_texts > 0 and not (is_exhausted or is_stalled),
        }
        columns = [[result[name]] for name in _WAVE_RESULT_SCHEMA.names[:-1]]
        return pa.table(
            [*columns, pa.ListArray.from_arrays([0, len(spans)], spans)],
            _WAVE_RESULT_SCHEMA,
        )

    return match_blocks.groupBy("pool").applyInArrow(
        pack_pool, from_arrow_schema(_WAVE_RESULT_SCHEMA)
    )


def _collect_seed_matches(
    serialized_blocks: pa.ChunkedArray,
) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray]]]:
    """Return the distinct texts of all blocks, and each seed with its matches in sampling order."""
    blocks = [
        deserialize_arrays(serialized.as_py()) for serialized in serialized_blocks
    ]
    texts = np.concatenate([block[0] for block in blocks])
    text_ids, first_indices = np.unique(texts["number"], return_index=True)
    seeds = []
    for block_texts, sort_keys, block_seeds, matches in blocks:
        merged_indices = np.searchsorted(text_ids, block_texts["number"]).astype(
            np.int32
        )
        seeds += zip(
            sort_keys.tolist(),
            merged_indices[block_seeds].tolist(),
            merged_indices[matches],
        )
    return texts[first_indices], sorted(seeds, key=lambda seed: seed[:2])
