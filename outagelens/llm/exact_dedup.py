"""Exact duplicates by block naming, in built-in functions alone.

Texts are cut into blocks of a fixed size, and sorting gives equal blocks the same whole number as
their name. Neighbouring names are paired and the pairs named in turn, which halves each text until
one name is left (Karp, Miller and Rosenberg, 1972). Hashes only route the work: names come from
comparing the values themselves, so different texts can never collide.
"""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    expr,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from outagelens.llm.rows import (
    utf8_bytes,
    select_group_survivors,
    apply_keep_decisions,
    row_key,
)
from outagelens.plans.reuse import materialize

BLOCK_BYTES = 1024

# Values are sorted within this many separate routes.
_HASH_BUCKETS = 1 << 28
# A text has fewer than 2 ** 31 bytes, so it is halved fewer times than this.
_MAX_LEVELS = 32
# The commonest values are named apart and broadcast, at most 16 MB of default blocks.
_MAX_HOT_HASHES = 16_384
_HOT_HASH_THRESHOLD = 256


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``), which row with the same text stays.

    Returns ``doc_id``, ``keep_id`` (the largest id with that text), ``group_size``, ``kept``,
    ``row_key`` and ``identity``, a number that rows share exactly if their texts are the same byte
    for byte, at any length. A null text equals the empty one. A null id loses to any other, and of
    rows that repeat both id and text just one is kept. Other columns are ignored, and no rows give
    no rows.
    """
    return select_group_survivors(
        assign_text_ids(docs, block_bytes), "identity", F.max("row_key")
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows that ``exact_duplicates`` keeps, with all their columns unchanged."""
    return apply_keep_decisions(
        docs, row_key(), find_exact_duplicates(docs, block_bytes)
    )


def assign_text_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``identity`` of each ``row_key``, and how many ``rows`` have that key."""
    items = _split_into_blocks(docs, block_bytes)
    finished = []
    may_be_common = True
    for level in itertools.count():
        common = _find_hot_hashes(items) if may_be_common else []
        named = materialize(_assign_value_ids(items, common))
        identity = (col("name") * _MAX_LEVELS + level).alias("identity")
        finished.append(named.filter("length = 1").select("row_key", identity, "rows"))
        unfinished = named.filter("length > 1")
        if unfinished.isEmpty():
            break
        # A pair can only be common if its first name is.
        may_be_common = bool(common)
        items = (
            materialize(_pair_adjacent_ids(unfinished))
            if may_be_common
            else _pair_adjacent_ids(unfinished)
        )
    identities = reduce(DataFrame.unionByName, finished).groupBy("row_key", "identity")
    return materialize(identities.agg(F.sum("rows").alias("rows")))


def _split_into_blocks(docs: DataFrame, size: int) -> DataFrame:
    """One row per block, with its ``position`` among the ``length`` blocks of its text."""
    # Behind a generator, the key and the bytes are computed once per text instead of per block.
    once = inline(
        array(struct(row_key().alias("row_key"), utf8_bytes().alias("bytes")))
    )
    return (
        docs.select(once)
        .withColumn("length", expr(f"greatest(length(bytes) - 1, 0) div {size} + 1"))
        .withColumn("position", expr("explode(sequence(0, length - 1))"))
        .selectExpr(
            "row_key",
            "length",
            "position",
            "1L AS rows",
            f"substring(bytes, int(position) * {size} + 1, {size}) AS value",
        )
    )


def _pair_adjacent_ids(named: DataFrame) -> DataFrame:
    """Pair each name at an even position with the next one, or with null at the end."""
    even = col("position") % 2 == 0
    pair = struct(F.max(when(even, col("name"))), F.max(when(~even, col("name"))))
    return named.groupBy(
        "row_key",
        expr("(length + 1) div 2 AS length"),
        expr("position div 2 AS position"),
    ).agg(F.sum(when(even, col("rows"))).alias("rows"), pair.alias("value"))


def _assign_value_ids(items: DataFrame, common: list[int]) -> DataFrame:
    """Replace ``value`` by a ``name`` that is equal exactly where the values are.

    A value with a ``common`` hash would swamp its route. One specimen is sorted instead and gets a
    negative name, and its rows pass through the main sort without it, spread over all routes.
    """
    place = ["row_key", "length", "position", "rows"]
    items = items.withColumn("hash", xxhash64("value"))
    if not common:
        return items.select(*place, _rank_based_id().alias("name"))

    specimens = (
        items.filter(f"hash IN ({', '.join(map(str, common))})")
        .groupBy("hash")
        .agg(F.min("value").alias("value"))
        .select("value", (-_rank_based_id()).alias("common_name"))
    )
    is_rare = col("common_name").isNull()
    spread = items.join(broadcast(materialize(specimens)), "value", "left").withColumns(
        {
            "value": when(is_rare, col("value")),
            "hash": when(is_rare, col("hash")).otherwise(
                xxhash64("row_key", "position")
            ),
        }
    )
    return spread.select(
        *place, coalesce("common_name", _rank_based_id()).alias("name")
    )


def _find_hot_hashes(items: DataFrame) -> list[int]:
    counts = items.groupBy(xxhash64("value").alias("hash")).count()
    common = counts.filter(col("count") >= _HOT_HASH_THRESHOLD)
    return [
        row.hash for row in common.orderBy(desc("count"), "hash").take(_MAX_HOT_HASHES)
    ]


def _rank_based_id() -> Column:
    """A positive number made of the value's route and its rank among the values there."""
    route = pmod("hash", lit(_HASH_BUCKETS))
    rank = dense_rank().over(Window.partitionBy(route).orderBy("value"))
    return rank.cast("long") * _HASH_BUCKETS + route
