"""Exact top-k BM25 retrieval for a batch of queries, using integer scores.

A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Let N be
the number of documents with at least one term, L their total term count, n a document's length, tf
the term frequency and df the document frequency. With ``div`` as floor division:

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    m      = 100 - b + (b * n * N) div L
    impact = (1000000000 * tf) div (1000 * tf + k1 * m)

A document's score is the sum of weight * impact over the query terms, including repeated terms.

The inverted index is sharded by document at read time, which avoids shuffling text and spreads
frequent terms across all shards. Each shard finds its top documents with ``nra``, for one
bounded-size block of queries at a time, and the per-shard results are merged.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    floor,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from outagelens.llm import nra
from outagelens.llm.arrays import (
    unflatten_bytes,
    numbers_to_binary,
    flatten_bytes,
    lengths_to_offsets,
    rebatch,
    iter_text_chunks,
    build_padded_batch,
)
from outagelens.llm.rows import broadcast_if_small, utf8_bytes, generate_unique_ids
from outagelens.llm.word_model import split_words
from outagelens.plans.ranking import top_k
from outagelens.plans.reuse import materialize

# BM25 parameters: k1 in tenths and b in percent.
BM25_K1_TENTHS = 8
BM25_B_PERCENT = 75
SHARD_BYTES = 12 << 20
TERMS_PER_BLOCK = 1 << 17

# Lowercases A to Z and maps every term separator to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# A posting packs the impact (at most 1,000,000) in the high bits and the shard row in the low bits.
_POSTING_DTYPE = np.dtype("<u4")
_ROW_BITS = 12
# Real terms are never empty, so this sentinel can store a shard's doc ids with its posting lists.
_DIRECTORY_TERM = b""
_POSTING_LIST_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        ("term", pa.binary()),
        ("holders", pa.int64()),
        ("postings", pa.binary()),
        ("doc_ids", pa.list_(pa.int64())),
    ]
)
_TOP_K_SCHEMA = pa.schema([(name, pa.int64()) for name in ("query", "doc_id", "score")])


class TermIndex(NamedTuple):
    """Posting ``lists`` by ``shard`` and ``term``, and the count of ``documents`` with any term."""

    lists: DataFrame
    documents: int


def build_index(
    docs: DataFrame,
    k1_tenths: int = BM25_K1_TENTHS,
    b_percent: int = BM25_B_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> TermIndex:
    """Build an impact-ordered inverted index of the full text of ``docs`` (``doc_id``, ``text``).

    Null or empty texts have no terms and don't affect corpus statistics. Each row is a separate
    document, even if its id is null or duplicated. Other columns are ignored, and empty input
    produces an empty index.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError("k1 can't be negative, and b must be a percentage.")
    texts = docs.select(col("doc_id").cast("long"), utf8_bytes().alias("bytes"))
    num_docs, total_terms = _compute_corpus_size(texts)

    def compute_impacts(
        term_freqs: np.ndarray, doc_indices: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        # Use Python integers because the product can overflow 64 bits on a very large corpus.
        scaled_lengths = [
            b_percent * n * num_docs // max(total_terms, 1) for n in lengths.tolist()
        ]
        norms = 100 - b_percent + np.array(scaled_lengths, np.int64)
        return (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + k1_tenths * norms[doc_indices])
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_batches = rebatch(batches, "bytes", shard_bytes, 1 << _ROW_BITS)
        for batch, shard_id in zip(shard_batches, generate_unique_ids()):
            # Number rows in doc_id order so that ties can be broken by row number.
            order = pc.sort_indices(batch["doc_id"])
            terms, term_indices, doc_indices, term_freqs = _count_terms(batch["bytes"])
            lengths = np.bincount(doc_indices, term_freqs, len(batch)).astype(np.int64)
            postings = (
                compute_impacts(term_freqs, doc_indices, lengths) << _ROW_BITS
                | np.argsort(order)[doc_indices]
            )
            postings = ~np.sort(
                term_indices << 32 | ~postings.astype(_POSTING_DTYPE)
            ).astype(_POSTING_DTYPE)
            doc_freqs = np.bincount(term_indices, minlength=len(terms))
            yield build_padded_batch(
                _POSTING_LIST_SCHEMA,
                shard=np.full(len(terms), shard_id),
                term=terms,
                holders=doc_freqs,
                postings=numbers_to_binary(postings, lengths_to_offsets(doc_freqs)),
            )
            doc_ids = batch["doc_id"].take(order).to_pylist()
            yield build_padded_batch(
                _POSTING_LIST_SCHEMA,
                shard=[shard_id],
                term=[_DIRECTORY_TERM],
                doc_ids=[doc_ids],
            )

    return TermIndex(
        materialize(
            texts.mapInArrow(index_partition, from_arrow_schema(_POSTING_LIST_SCHEMA))
        ),
        num_docs,
    )


def search(
    index: TermIndex, items: DataFrame, k: int, terms_per_block: int = TERMS_PER_BLOCK
) -> DataFrame:
    """Return the top ``k`` documents scoring above 0 for each of ``items`` (``item_id``, ``text``).

    The result has ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``. Ties are broken by
    ascending id, nulls last. Items with null or empty text, or no matches, produce no rows. Each
    row of ``items`` is a separate query over its full text, even if its id is null or duplicated.
    Other columns are ignored. The result is empty if the index or ``items`` is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_id = monotonically_increasing_id().alias("query")
    queries = materialize(
        items.select(query_id, "item_id", utf8_bytes().alias("bytes"))
    )
    query_terms = materialize(_count_query_terms(queries))
    num_blocks = max(1, math.ceil(query_terms.count() / terms_per_block))

    distinct_terms = broadcast_if_small(
        materialize(query_terms.select("term").distinct())
    )
    posting_lists = materialize(index.lists.join(distinct_terms, "term", "left_semi"))
    idf_ratio = lit(2.0 * index.documents + 2) / (2 * F.sum("holders") + 1)
    idf_weights = posting_lists.groupBy("term").agg(
        floor(1000 * log(idf_ratio)).alias("weight")
    )
    query_weight = struct("query", (col("times") * col("weight")).alias("weight"))
    queries_by_term = materialize(
        query_terms.join(idf_weights, "term")
        .groupBy(pmod(xxhash64("query"), lit(num_blocks)).alias("block"), "term")
        .agg(collect_list(when(col("weight") > 0, query_weight)).alias("readers"))
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_search_shard(shard, k), _TOP_K_SCHEMA)

    shard_results = (
        posting_lists.join(broadcast_if_small(queries_by_term), "term")
        .drop("term", "holders")
        .groupBy("shard", "block")
        .applyInArrow(search_shard, from_arrow_schema(_TOP_K_SCHEMA))
    )
    ranked = top_k(
        shard_results, ["query"], [-col("score"), isnull("doc_id"), "doc_id"], k
    )
    return ranked.join(queries, "query").select("item_id", "rank", "doc_id", "score")


def _search_shard(shard: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    doc_ids = pc.list_flatten(shard["doc_ids"]).combine_chunks()
    shard = shard.filter(shard["postings"].is_valid())
    data, offsets = flatten_bytes(shard["postings"].combine_chunks())
    impacts, rows = np.divmod(data.view(_POSTING_DTYPE), 1 << _ROW_BITS)
    offsets //= _POSTING_DTYPE.itemsize

    queries_by_term = shard["readers"].combine_chunks()
    query_ids, weights = (
        np.asarray(field) for field in queries_by_term.flatten().flatten()
    )
    order = np.argsort(query_ids)
    term_indices = pc.list_parent_indices(queries_by_term).to_numpy()[order]
    cursors = nra.Cursors(
        query_ids[order],
        offsets[term_indices],
        offsets[term_indices + 1],
        weights[order],
    )
    for hits in nra.find_top_k_rows(rows, impacts, len(doc_ids), cursors, k):
        yield pa.record_batch(
            [hits.query, doc_ids.take(hits.row), hits.score], schema=_TOP_K_SCHEMA
        )


def _normalize_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    return (
        np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
        offsets,
    )


def _count_terms(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms, and each posting's term index, text index and term frequency."""
    normalized = (
        unflatten_bytes(*_normalize_bytes(texts)).cast(pa.binary()).view(pa.string())
    )
    terms, term_indices, text_indices = split_words(normalized)
    pairs, term_freqs = np.unique(
        term_indices.astype(np.int64) << 32 | text_indices, return_counts=True
    )
    return terms, pairs >> 32, pairs.astype(np.int32), term_freqs


def _compute_corpus_size(texts: DataFrame) -> tuple[int, int]:
    """Return the number of texts with at least one term, and their total term count."""

    def compute_chunk_lengths(chunk: pa.Array) -> np.ndarray:
        data, offsets = _normalize_bytes(chunk)
        follows_separator = np.concatenate([[True], data == 32])
        follows_separator[offsets] = True
        term_starts = np.flatnonzero(follows_separator[:-1] & (data != 32))
        return np.diff(np.searchsorted(term_starts, offsets))

    @arrow_udf("long")
    def doc_length_udf(values: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [compute_chunk_lengths(chunk) for chunk in iter_text_chunks(values)]
            )
        )

    lengths = texts.select(doc_length_udf("bytes").alias("n"))
    return tuple(lengths.selectExpr("count_if(n > 0)", "coalesce(sum(n), 0)").first())


def _count_query_terms(queries: DataFrame) -> DataFrame:
    """Count the ``times`` each ``term`` occurs per ``query``, adding the directory term to each."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "bytes", SHARD_BYTES, 1 << _ROW_BITS):
            terms, term_indices, query_indices, term_freqs = _count_terms(
                batch["bytes"]
            )
            columns = [
                batch["query"].take(query_indices),
                terms.take(term_indices),
                term_freqs,
            ]
            yield pa.record_batch(columns, ["query", "term", "times"])

    terms = queries.drop("item_id").mapInArrow(
        tokenize_partition, "query long, term binary, times long"
    )
    return terms.union(queries.select("query", lit(_DIRECTORY_TERM), lit(0)))
