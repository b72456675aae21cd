"""Near-duplicate detection using SimHash fingerprints and a Gray-order hierarchical index.

Distinct fingerprints are sorted by Gray rank and split into pages. The bits common to a page's
fingerprints are factored into a node, the bits common to sibling nodes into their parent, and so on
(Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce", 2015). The search runs top-down and prunes a pair of nodes as soon as their accumulated
Hamming distance exceeds the limit. Joins prune down to page level, and tasks search within pages.

Two fingerprints have at most half of their differing bits in one of their two halves. The index
therefore stores each fingerprint twice, once with its halves swapped, and allows only half the
maximum distance in the leading half. No edges are lost, and at a distance of three bits the number
of candidate pairs per page grows only logarithmically with corpus size.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    shiftleft,
    shiftrightunsigned,
    when,
)

from outagelens.llm.gray_index import find_spanning_edges
from outagelens.llm.rows import (
    utf8_bytes,
    select_group_survivors,
    apply_keep_decisions,
    row_key,
    with_global_position,
)
from outagelens.plans.graphs import connected_components
from outagelens.plans.reuse import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
PAGE_SIZE = 16_384

_HASH_SEED = 42
_SHINGLES_PER_STEP = 65_535
_FANOUT = 16


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a near-duplicate group.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected
    component is a group. Returns ``doc_id``, ``fingerprint``, ``keep_id`` (the group's smallest
    id), ``group_size``, ``kept`` and ``row_key``. The full text is hashed. Null, empty and blank
    texts have fingerprint 0 and are grouped like any other. Non-null ids are preferred over null
    ids, and of rows with the same id and text just one is kept. Other columns are ignored, and
    empty input produces empty output.
    """
    doc_fingerprints = materialize(
        docs.select(
            row_key().alias("row_key"),
            simhash(utf8_bytes(), shingle_words).alias("node"),
        )
        .groupBy("row_key", "node")
        .agg(count("*").alias("rows"))
    )
    edges = find_fingerprint_edges(
        doc_fingerprints.selectExpr("node AS fingerprint"), max_distance
    )
    components = materialize(connected_components(doc_fingerprints, edges))
    key_with_id = when(col("row_key.doc_id").isNotNull(), col("row_key"))
    decisions = select_group_survivors(
        components, "component", coalesce(F.min(key_with_id), F.min("row_key"))
    )
    return decisions.drop("component").withColumnRenamed("node", "fingerprint")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with all columns unchanged."""
    return apply_keep_decisions(
        docs, row_key(), find_near_duplicates(docs, shingle_words, max_distance)
    )


def simhash(text_bytes: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute SimHash as a long: the bits set in over half the XXH64 hashes of a text's shingles.

    Words are split on ASCII whitespace, with A to Z lowercased. Repeated shingles count once per
    occurrence, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """

    def compute_fingerprint(text: bytes) -> bytes:
        words = text.lower().split()
        shifted_words = (
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
        )
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while digests := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            num_shingles += len(bits)
        return np.packbits(2 * bit_counts > num_shingles).tobytes()

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        packed = b"".join(compute_fingerprint(text.as_py()) for text in texts)
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return simhash_udf(text_bytes)


def find_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting all ``fingerprint`` pairs within ``max_distance``.

    Each page pair emits only a spanning forest of its matches, so a dense cluster of near
    duplicates never expands into all of its pairs.
    """
    pages = materialize(
        _build_pages(fingerprints.select("fingerprint").distinct(), page_size)
    )
    page_pairs = (
        _find_candidate_page_pairs(pages.drop("entries"), max_distance)
        .join(
            pages.selectExpr("swapped", "node AS a", "entries AS ours"),
            ["swapped", "a"],
        )
        .join(
            pages.selectExpr("swapped", "node AS b", "entries AS theirs"),
            ["swapped", "b"],
        )
        .selectExpr("swapped", "ours", "if(a = b, NULL, theirs) AS theirs")
    )

    def search_page_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for swapped, *sides in zip(*batch.columns):
                left, right = (
                    side.values.to_numpy().view(np.uint64) if side.is_valid else None
                    for side in sides
                )
                a, b = (
                    endpoints.view(np.int64)
                    for endpoints in find_spanning_edges(left, right, max_distance)
                )
                yield pa.record_batch(
                    {"swapped": pa.repeat(swapped, len(a)), "a": a, "b": b}
                )

    edges = page_pairs.mapInArrow(search_page_pairs, "swapped boolean, a long, b long")
    return edges.select(
        _swap_halves_if_flagged("a").alias("a"), _swap_halves_if_flagged("b").alias("b")
    )


def gray_rank(code: Column) -> Column:
    """Return a 64-bit code's rank in reflected Gray order, starting from the minimum long."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code.bitwiseXOR(lit(-(1 << 63)))


def _swap_halves_if_flagged(column: str) -> Column:
    """Swap a fingerprint's 32-bit halves in rows where ``swapped`` is true."""
    rotated = shiftleft(column, 32).bitwiseOR(shiftrightunsigned(column, 32))
    return when(col("swapped"), rotated).otherwise(col(column))


def _build_pages(fingerprints: DataFrame, page_size: int) -> DataFrame:
    """Build pages of Gray-ordered ``entries``, with masks of their common ``ones`` and ``zeros``."""
    entries = fingerprints.withColumn("swapped", explode(lit([False, True]))).select(
        "swapped", _swap_halves_if_flagged("fingerprint").alias("entry")
    )
    return (
        with_global_position(
            entries.withColumn("rank", gray_rank(col("entry"))), ["swapped", "rank"]
        )
        .groupBy("swapped", expr(f"position div {page_size} AS node"))
        .agg(
            expr("bit_and(entry) AS ones"),
            expr("bit_and(~entry) AS zeros"),
            expr("sort_array(collect_list(struct(position, entry))).entry AS entries"),
        )
    )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return the page pairs, with ``a`` <= ``b``, that are not pruned at any index level."""
    last_page = pages.agg(F.max("node")).first()[0] or 0
    spans = [1]
    while spans[-1] * _FANOUT <= last_page:
        spans.append(spans[-1] * _FANOUT)

    differing_bits = expr("(a_pattern ^ b_pattern) & a_mask & b_mask")
    pairs = pages.selectExpr("swapped", "0L AS a", "0L AS b").distinct()
    for span in reversed(spans):
        nodes = pages.groupBy("swapped", expr(f"node div {span} AS node")).agg(
            expr("bit_and(ones) | bit_and(zeros) AS mask"),
            expr("bit_and(ones) AS pattern"),
        )
        for side in "ab":
            prefixed_columns = (
                f"{name} AS {side}_{name}" for name in ("node", "mask", "pattern")
            )
            children = nodes.selectExpr(
                "swapped", f"node div {_FANOUT} AS {side}", *prefixed_columns
            )
            pairs = pairs.join(children, ["swapped", side])
        pairs = (
            pairs.filter("a_node <= b_node")
            .filter(bit_count(differing_bits) <= max_distance)
            .filter(
                bit_count(shiftrightunsigned(differing_bits, 32)) <= max_distance // 2
            )
            .selectExpr("swapped", "a_node AS a", "b_node AS b")
        )
    return pairs
