"""Pack related documents into training sequences by lexical retrieval.

Each sequence starts with a seed document and is filled with the seed's best unused BM25 matches.
The document that overflows is split, and its remainder stays available (Zhao et al.,
"Analysing the Impact of Sequence Composition on Language Model Pre-Training", 2024).

The inverted index is stored in size-bounded shards, with each distinct text indexed once. Every
seed queries all shards with all of its terms, so the cost is O(seeds * texts) per pool. By default
the whole corpus is one pool. Beyond a few million documents, partition it into pools of bounded
size, such as topic clusters or sites, so that the cost scales linearly with the corpus.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from outagelens.llm.arrays import (
    numbers_to_binary,
    narrowed,
    lengths_to_offsets,
    serialize_arrays,
    find_run_starts,
    rebatch,
)
from outagelens.llm.bm25 import ShardIndex
from outagelens.llm.retrieval import TEXTS_PER_SHARD
from outagelens.llm.rows import broadcast_if_small, utf8_bytes, generate_unique_ids
from outagelens.llm.token_ids import TokenEncoder
from outagelens.llm.totals import broadcast_model
from outagelens.llm.waves import retrieve_spans
from outagelens.plans.joins import join_aggregates
from outagelens.plans.reuse import materialize
from outagelens.plans.running import with_running_aggregates

SEQUENCE_LENGTH = 2048
SHARD_BYTES = 6 << 20

_BLOCKS = 4096


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_bytes: int = SHARD_BYTES,
    seed: int = 0,
    pool: Column | None = None,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), append ``eos_id`` to each, and pack into sequences.

    Returns one row per piece: ``doc_id``, ``copy``, its ``start`` and ``length`` within the
    document's ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids``
    as little-endian uint32. Every token belongs to exactly one piece. Each value of ``pool``,
    including null, is packed independently, and only its last sequence may need padding. The
    driver collects only a few aggregates per wave, never document contents.

    A null or empty text yields only the EOS token, and a long text spans several sequences. Rows
    with the same id and text, including null ids, are all packed and distinguished by ``copy``.
    Identical texts share a sequence only when nothing else remains in their pool. Score ties are
    broken by a seeded hash. Other columns are ignored, and empty input gives empty output.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    texts = docs.select(
        "doc_id",
        utf8_bytes().alias("bytes"),
        xxhash64(lit(seed), utf8_bytes()).alias("kind"),
        (lit(0).cast("long") if pool is None else xxhash64(pool)).alias("pool"),
    )
    if pool is not None:
        texts = texts.hint("rebalance", "pool").sortWithinPartitions("pool")
    indexed = _tokenize_and_index(texts, tokenizer_path, eos_id, shard_bytes)
    materialized = materialize(indexed, compact=True, large_rows=True)
    spans = broadcast_if_small(_compute_spans(materialized, sequence_length))

    @arrow_udf("binary")
    def widen_to_uint32(ids: pa.Array, widths: pa.Array) -> pa.Array:
        pairs = zip(ids.to_pylist(), widths.to_pylist())
        widened = [
            np.frombuffer(id_bytes, f"<u{width}").astype("<u4").tobytes()
            for id_bytes, width in pairs
        ]
        return pa.array(widened, pa.binary())

    ids = widen_to_uint32(
        expr("substring(ids, start * width + 1, length * width)"), "width"
    ).alias("ids")
    return (
        materialized.join(spans, "number")
        .select("doc_id", "copy", "doc_tokens", "ids", "width", inline("spans"))
        .transform(_split_at_sequence_boundaries, sequence_length)
        .select(
            "doc_id",
            "copy",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            "offset",
            ids,
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the pieces of each ``sequence_id`` into padded ``ids``.

    ``tokens`` is the unpadded length, and ``offsets`` holds the start of each piece, for masking
    attention between documents. The input must match the output of ``pack_documents``, with no
    nulls or duplicates, since every row is included. Other columns are ignored, and empty input
    gives empty output.
    """
    padding = repeat(
        lit(pad_id.to_bytes(4, "little").hex()), sequence_length - col("tokens")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").cast("int").alias("tokens"),
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            "tokens",
            col("pieces.offset").alias("offsets"),
            concat(concatenated_ids, unhex(padding)).alias("ids"),
        )
    )


def _tokenize_and_index(
    texts: DataFrame, tokenizer_path: str, eos_id: int, shard_bytes: int
) -> DataFrame:
    """Tokenize the documents and build an inverted index for each shard.

    Each row gets a unique ``number`` and its token ``ids``, stored in ``width`` bytes each. The
    first row of each shard holds the serialized ``index``.
    """
    encoder = broadcast_model(texts.sparkSession, TokenEncoder(tokenizer_path))

    def index_shard(batch: pa.RecordBatch, shard_id: int) -> pa.RecordBatch:
        ids, offsets = encoder.value.encode(batch["bytes"])
        ids = narrowed(np.insert(ids, offsets[1:], eos_id))
        lengths = np.diff(offsets) + 1
        # The index is made of NumPy arrays, which can't reuse the memory that Arrow has freed.
        pa.default_memory_pool().release_unused()
        index = ShardIndex.of(batch["bytes"])
        index.texts["number"] = shard_id * TEXTS_PER_SHARD + np.arange(len(batch))
        index.texts["tokens"] = index.texts["left"] = lengths
        index.texts["draw"] = batch["kind"].to_numpy().view(np.uint64)
        return pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", "pool", "kind")},
                "shard": np.full(len(batch), shard_id),
                "number": index.texts["number"],
                "words": index.texts["words"],
                "doc_tokens": lengths,
                "width": np.full(len(batch), ids.itemsize),
                "ids": numbers_to_binary(ids, lengths_to_offsets(lengths)),
                "index": pa.array(
                    [serialize_arrays(*index)] + [None] * (len(batch) - 1), pa.binary()
                ),
            }
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(
                [*find_run_starts(batch["pool"].to_numpy()), len(batch)]
            )
        )
        shard_ids = generate_unique_ids()
        for _, pool_runs in groupby(runs, lambda run: run["pool"][0].as_py()):
            shard_batches = rebatch(pool_runs, "bytes", shard_bytes, TEXTS_PER_SHARD)
            yield from map(index_shard, shard_batches, shard_ids)

    id_type = texts.schema[0].dataType.simpleString()
    key_fields = f"doc_id {id_type}, pool long, kind long, shard long, number long"
    size_fields = "words long, doc_tokens long, width long"
    return texts.mapInArrow(
        index_partition, f"{key_fields}, {size_fields}, ids binary, index binary"
    )


def _compute_spans(indexed: DataFrame, sequence_length: int) -> DataFrame:
    """Return the ``copy`` index and token ``spans`` for each document ``number``.

    A span has a ``start`` and ``length`` in the document and a global ``position`` in the output.
    """
    members = materialize(_assign_copy_groups(indexed.drop("ids", "index", "width")))
    pools = materialize(_compute_pool_bounds(members, sequence_length))
    remaining_tokens = expr("if(number = text, copies * doc_tokens, 0)").alias("left")
    updates = members.filter("copies > 1").select("shard", "number", remaining_tokens)
    shards = indexed.filter("index IS NOT NULL").select("pool", "shard", "index")
    retrieved = retrieve_spans(shards, updates, pools, sequence_length)

    spans_per_copy = retrieved.groupBy("text", "turn").agg(
        collect_list(struct("start", "length", "position")).alias("spans"),
        F.sum("length").alias("placed"),
    )
    placements = materialize(
        members.join(spans_per_copy, ["text", "turn"], "left").fillna(0, ["placed"])
    )
    leftovers = _place_leftover_spans(placements.filter("placed < doc_tokens"), pools)
    return materialize(
        placements.filter("placed = doc_tokens")
        .select(leftovers.columns)
        .union(leftovers)
    )


def _assign_copy_groups(docs: DataFrame) -> DataFrame:
    """Group identical texts, adding the group's id (``text``), size (``copies``) and rank (``turn``).

    The group id is the smallest ``number`` in the group.
    """
    group_keys = ["pool", "kind", "doc_tokens"]
    one = lit(1).cast("long")
    groups = docs.groupBy(group_keys).agg(
        F.min("number").alias("text"), count("*").alias("copies")
    )
    numbered = with_running_aggregates(
        docs, ["doc_id", "kind"], col("shard"), ["number"], sums={"copy": one}
    )
    docs = materialize(
        join_aggregates(
            numbered.withColumn("copy", col("copy") - 1), groups, group_keys
        )
    )
    block = pmod(xxhash64("doc_id", "copy"), lit(_BLOCKS))
    return with_running_aggregates(
        docs, ["text"], block, ["doc_id", "copy"], sums={"turn": one}
    ).drop("doc_id")


def _compute_pool_bounds(members: DataFrame, sequence_length: int) -> DataFrame:
    """Return each pool's size statistics and its global token range [``position``, ``end``)."""
    pool_stats = members.groupBy("pool").agg(
        count("*").alias("documents"),
        avg("words").alias("mean_words"),
        count_if(col("turn") == 1).alias("texts"),
        F.sum("doc_tokens").alias("tokens"),
    )
    padded_tokens = col("tokens") + pmod(-col("tokens"), lit(sequence_length))
    ends = with_running_aggregates(
        pool_stats,
        [],
        pmod("pool", lit(_BLOCKS)),
        ["pool"],
        sums={"position": padded_tokens},
    )
    starts = ends.withColumn("position", col("position") - padded_tokens)
    return starts.withColumn("end", expr("position + tokens"))


def _place_leftover_spans(unplaced: DataFrame, pools: DataFrame) -> DataFrame:
    """Append unplaced tokens to their pool: split remainders first, then whole copies by ``turn``."""
    block = expr(f"struct(placed > 0 AS is_cut, turn div {_BLOCKS} AS turns)")
    remainders = unplaced.withColumn("length", expr("doc_tokens - placed"))
    with_offsets = with_running_aggregates(
        remainders, ["pool"], block, ["turn", "kind"], sums={"to_end": col("length")}
    )
    span = expr("struct(placed AS start, length, end - to_end AS position)")
    spans = coalesce(array_append("spans", span), array(span)).alias("spans")
    return with_offsets.join(pools.select("pool", "end"), "pool").select(
        "number", "copy", spans
    )


def _split_at_sequence_boundaries(spans: DataFrame, sequence_length: int) -> DataFrame:
    """Split each span into one piece per sequence that it overlaps."""
    last_sequence_id = f"(position + length - 1) div {sequence_length}"
    sequence_ids = expr(
        f"explode(sequence(position div {sequence_length}, {last_sequence_id}))"
    )
    sequence_start = col("sequence_id") * sequence_length
    piece_start = greatest("position", sequence_start)
    return spans.withColumn("sequence_id", sequence_ids).withColumns(
        {
            "start": col("start") + piece_start - col("position"),
            "length": least(expr("position + length"), sequence_start + sequence_length)
            - piece_start,
            "offset": piece_start - sequence_start,
        }
    )
