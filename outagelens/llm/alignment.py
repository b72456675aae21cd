"""Align two tokenizers over a corpus using an inverted index from token id pairs to documents.

Each text is split into groups at the byte offsets where both tokenizers end a token, and every A
token in a group is linked to every B token in that group. The document frequency of each linked
pair can be used to map embeddings or predictions from one vocabulary to the other.

The corpus is split into bounded-size segments as it is read, so no text is shuffled. Each pair has
one compressed bitmap per segment, which spreads very frequent pairs across segments to avoid skew.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.pandas.types import from_arrow_schema

from outagelens.llm import bitmaps
from outagelens.llm.arrays import (
    numbers_to_binary,
    flatten_bytes,
    find_run_starts,
    sum_by_offsets,
    rebatch,
    iter_text_chunks,
    build_padded_batch,
)
from outagelens.llm.rows import broadcast_if_small, utf8_bytes, generate_unique_ids
from outagelens.llm.token_groups import ID_BITS, TokenizerPair
from outagelens.llm.token_ids import split_at_spaces
from outagelens.llm.totals import broadcast_model
from outagelens.plans.reuse import materialize

SEGMENT_BYTES = 8 << 20

_WORDS_PER_STEP = 1 << 17
_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_DOCUMENT_FIELDS = [(name, pa.int64()) for name in ("row", "doc_id", *_SIZE_COLUMNS)]
_DOCUMENT_FIELDS += [("groups_sha256", pa.string())]
_POSTING_FIELDS = [("a", pa.int32()), ("b", pa.int32()), ("bitmap", pa.binary())]
_INDEX_SCHEMA = pa.schema(
    [("segment", pa.int64()), *_DOCUMENT_FIELDS, *_POSTING_FIELDS]
)


class PairIndex(NamedTuple):
    """An inverted index from linked token id pairs to documents.

    ``documents`` is keyed by ``segment`` and ``row``. Each row of ``postings`` has a ``segment``,
    the token ids ``a`` and ``b``, and a ``bitmap`` of the segment's rows that contain the pair.
    """

    documents: DataFrame
    postings: DataFrame


def build_pair_index(
    docs_df: DataFrame, tokenizers: TokenizerPair, segment_bytes: int = SEGMENT_BYTES
) -> PairIndex:
    """Encode ``docs_df`` (``doc_id``, ``text``) with both tokenizers and index the token links.

    Texts are encoded in full. A space is prepended for tokenizer A; B adds its own. Each document
    records its token, group and link counts, and ``groups_sha256``, the hash of its groups
    serialized as ``a1,a2|b1;a3|b2``.

    A text that is null, empty, or does not round-trip byte for byte through both tokenizers gets
    zero counts and an empty string as its hash. Every row is a separate document, even if its id is
    null or duplicated. Other columns are ignored, and empty input produces an empty index.
    """
    tokenizers_bc = broadcast_model(docs_df.sparkSession, tokenizers)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = rebatch(batches, "bytes", segment_bytes, bitmaps.MAX_ROWS)
        for batch, segment_id in zip(segments, generate_unique_ids()):
            words, word_offsets = split_at_spaces(batch["bytes"])
            aligned = tokenizers_bc.value.align(words.dictionary)
            word_ids = words.indices
            doc_stats = _compute_document_stats(aligned, word_ids, word_offsets)
            rows = np.arange(len(batch))
            segment_ids = np.full(len(batch), segment_id)
            yield build_padded_batch(
                _INDEX_SCHEMA,
                segment=segment_ids,
                row=rows,
                doc_id=batch["doc_id"],
                **doc_stats
            )

            word_rows = rows.astype(np.uint16).repeat(np.diff(word_offsets))
            is_valid = (doc_stats["n_a"] > 0)[word_rows]
            postings = _build_postings(
                aligned["links"], word_ids.filter(is_valid), word_rows[is_valid]
            )
            yield build_padded_batch(
                _INDEX_SCHEMA,
                segment=np.full(len(postings["a"]), segment_id),
                **postings
            )

    prefixed_bytes = concat(lit(b" "), utf8_bytes()).alias("bytes")
    texts_df = docs_df.select(col("doc_id").cast("long"), prefixed_bytes)
    index_df = materialize(
        texts_df.mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA)),
        compact=True,
    )
    return PairIndex(
        index_df.where("row IS NOT NULL").select("segment", *dict(_DOCUMENT_FIELDS)),
        index_df.where("a IS NOT NULL").select("segment", *dict(_POSTING_FIELDS)),
    )


def count_pairs(index: PairIndex) -> DataFrame:
    """Count the ``documents`` and ``links`` for each linked pair of token ids ``a`` and ``b``.

    ``is_best`` flags the pairs with the highest document count for each A id, including ties. The
    window partition for an A id is bounded by the size of B's vocabulary.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_counts = [
                bitmaps.popcounts(*_decode_bitmap_entries(chunk))
                for chunk in iter_text_chunks(batch["bitmap"])
            ]
            doc_counts, link_counts = map(np.concatenate, zip(*chunk_counts))
            pairs = {"a": batch["a"], "b": batch["b"]}
            yield pa.record_batch(
                {**pairs, "documents": doc_counts, "links": link_counts}
            )

    partial_counts_df = index.postings.drop("segment").mapInArrow(
        count_partition, "a int, b int, documents long, links long"
    )
    sums = (F.sum(name).alias(name) for name in ("documents", "links"))
    is_best = col("documents") == F.max("documents").over(Window.partitionBy("a"))
    return materialize(
        partial_counts_df.groupBy("a", "b").agg(*sums).withColumn("is_best", is_best)
    )


def score_documents(index: PairIndex, counts: DataFrame) -> DataFrame:
    """Score the indexed documents by joining their postings to the output of ``count_pairs``.

    ``n_best`` is the number of a document's links whose pair is flagged ``is_best``. ``count_sum``
    sums the pair's document count over all of the document's links. ``counts`` may come from a
    different corpus; pairs missing from it contribute nothing.
    """

    def score_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_best = count_sum = 0
        for batch in batches:
            decoded = _decode_bitmap_entries(batch["bitmap"])
            n_best += bitmaps.weighted_sums(*decoded, np.asarray(batch["is_best"]))
            count_sum += bitmaps.weighted_sums(*decoded, batch["documents"].to_numpy())
        rows = np.flatnonzero(count_sum)
        key_columns = {
            "segment": np.full(len(rows), batch["segment"][0].as_py()),
            "row": rows,
        }
        yield pa.record_batch(
            {**key_columns, "n_best": n_best[rows], "count_sum": count_sum[rows]}
        )

    scores_df = (
        index.postings.join(broadcast_if_small(counts.drop("links")), ["a", "b"])
        .select("segment", "bitmap", "documents", "is_best")
        .groupBy("segment")
        .applyInArrow(
            score_segment, "segment long, row long, n_best long, count_sum long"
        )
    )
    return (
        index.documents.join(scores_df, ["segment", "row"], "left")
        .fillna(0, ["n_best", "count_sum"])
        .select("doc_id", *_SIZE_COLUMNS, "n_best", "count_sum", "groups_sha256")
    )


def _compute_document_stats(
    aligned: pa.RecordBatch, word_ids: pa.Array, word_offsets: np.ndarray
) -> dict:
    """Aggregate per-word alignments into the counts and group hash of each document."""

    def sum_per_document(per_word: np.ndarray) -> np.ndarray:
        return sum_by_offsets(per_word.take(word_ids.to_numpy()), word_offsets)

    def hash_groups(start: int, end: int) -> str:
        serialized, _ = flatten_bytes(serialized_groups.take(word_ids[start:end]))
        return hashlib.sha256(serialized[:-1]).hexdigest()

    serialized_groups = aligned["spelling"]
    is_lossless = sum_per_document(~np.asarray(aligned["faithful"])) == 0
    spans = zip(pairwise(word_offsets.tolist()), is_lossless)
    return {
        **{
            name: sum_per_document(aligned[name].to_numpy()) * is_lossless
            for name in _SIZE_COLUMNS
        },
        "groups_sha256": [
            hash_groups(*span) if has_tokens else "" for span, has_tokens in spans
        ],
    }


def _build_postings(
    links: pa.LargeListArray, word_ids: pa.Array, word_rows: np.ndarray
) -> dict:
    """Invert the per-word ``links`` into one bitmap of rows per token id pair.

    ``word_ids`` and ``word_rows`` give the word and row of each occurrence. Partial bitmaps are
    built from bounded chunks of words, and a chunk may end in the middle of a document.
    """
    pairs = links.values.field("pair").dictionary_encode()
    num_pairs = max(len(pairs.dictionary), 1)
    # A link type is a pair combined with its multiplicity within one group.
    link_types = pc.dictionary_encode(
        links.values.field("times").to_numpy() * num_pairs + pairs.indices
    )
    multiplicities, pair_indices = np.divmod(
        link_types.dictionary.to_numpy(), num_pairs
    )
    link_types_by_word = pa.LargeListArray.from_arrays(
        links.offsets, link_types.indices
    )

    partial_entries = [np.zeros(0, np.int64)]
    for start in range(0, len(word_rows), _WORDS_PER_STEP):
        chunk = slice(start, start + _WORDS_PER_STEP)
        chunk_types = link_types_by_word.take(word_ids[chunk])
        keyed_rows = chunk_types.values.to_numpy().astype(np.int64) << bitmaps.ROW_BITS
        keyed_rows |= word_rows[chunk].repeat(chunk_types.value_lengths().to_numpy())
        keyed_rows, counts = np.unique(keyed_rows, return_counts=True)
        entries = bitmaps.pack_keyed_entries(
            keyed_rows, counts * multiplicities.take(keyed_rows >> bitmaps.ROW_BITS)
        )
        partial_entries.append(
            pair_indices.take(entries >> 32) << 32 | entries & 0xFFFFFFFF
        )
    merged = np.concatenate(partial_entries)
    merged.sort()
    starts = find_run_starts(merged >> 32)
    a, b = np.divmod(
        pairs.dictionary.to_numpy().take(merged[starts] >> 32), 1 << ID_BITS
    )
    bitmap = numbers_to_binary(
        merged.astype(bitmaps.ENTRY_DTYPE), np.append(starts, len(merged))
    )
    return {"a": a, "b": b, "bitmap": bitmap}


def _decode_bitmap_entries(serialized: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated entries of serialized bitmaps and the offsets that delimit them."""
    data, offsets = flatten_bytes(serialized)
    return data.view(bitmaps.ENTRY_DTYPE), offsets // bitmaps.ENTRY_DTYPE.itemsize
