"""Mix sources to target weights by Poisson resampling.

A source's weight and size determine the repetition rate of its documents. Each document samples its
copy count from a Poisson distribution with that mean, seeded by a hash. Documents are sampled
independently, so a source never has to fit in a single partition, however large it is.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from outagelens.llm.rows import (
    broadcast_if_small,
    repeat_rows,
    row_key,
    text_or_empty,
    deterministic_uniform,
)
from outagelens.plans.joins import null_safe_join
from outagelens.plans.reuse import materialize
from outagelens.session import get_parallelism

SIZE_EXPONENT = 0.5

# Up to this mean, the tail probability past the max count is below a uniform draw's resolution.
_MAX_PART_MEAN = 4
_MAX_POISSON_COUNT = 32
_BYTES_PER_PARTITION = 64 << 20


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    seed: int = 0,
    numbered: bool = True,
) -> DataFrame:
    """Randomly upsample, downsample and shuffle ``docs`` (``doc_id``, ``text``, ``source``).

    In expectation, each source gets the share of bytes given by ``compute_repetition_rates``.
    Returns all input columns plus two that replace any of the same name: ``copy``, the 0-based
    index of a document's repetition, and ``shuffle_key``, by which the result is globally sorted.
    If ``numbered`` is false, the order is the same but the columns are exactly those of ``docs``.

    A null source is treated as its own source, and null text as empty. Texts are never truncated.
    Rows with the same id and text, including null ids, get the same random draws. Empty input
    produces empty output.
    """
    rates = compute_repetition_rates(docs, weights, epochs)
    expected_bytes = rates.agg(F.sum(col("rate") * col("size"))).first()[0] or 0
    num_partitions = max(
        get_parallelism(docs.sparkSession),
        math.ceil(expected_bytes / _BYTES_PER_PARTITION),
    )

    added_columns = ["copy", "shuffle_key"] if numbered else []
    seeded_rows = docs.drop(*added_columns).select(
        "source", xxhash64(lit(seed), row_key()).alias("seed"), struct("*").alias("row")
    )
    with_counts = null_safe_join(
        seeded_rows, broadcast_if_small(_build_poisson_tables(rates)), ["source"]
    ).select("row", "seed", _sample_poisson_count().alias("copies"))
    shuffle_key = deterministic_uniform(lit("order"), col("seed"), col("copy"))
    return (
        repeat_rows(with_counts, col("copies"), "copy")
        .select("row", "copy", shuffle_key.alias("shuffle_key"))
        # Keys are uniform, so range boundaries are known without a global sort's sampling pass.
        .repartitionById(
            num_partitions, (col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
        .select("row.*", *added_columns)
    )


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size``, target ``share`` and required repetition ``rate`` of each ``source``.

    A document's size is its UTF-8 byte length plus one, and the mix is ``epochs`` times the corpus
    size. ``weights`` are normalized to sum to 1 over the sources present; unlisted sources get
    weight 0. The default weight is the square root of a source's size, which downsamples large
    sources.
    """
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("Weights and epochs must be finite and not negative.")
    if weights is None:
        weight = F.pow("size", SIZE_EXPONENT)
    else:
        named_weights = {
            source: float(value)
            for source, value in weights.items()
            if source is not None
        }
        weight_map = map_from_arrays(
            lit(list(named_weights)).cast("array<string>"),
            lit(list(named_weights.values())).cast("array<double>"),
        )
        weight = when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
            coalesce(weight_map[col("source")], lit(0.0))
        )
    sizes = docs.groupBy("source").agg(
        F.sum(octet_length(text_or_empty()) + 1).alias("size")
    )
    sources = materialize(sizes).withColumn("weight", weight)
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * float(epochs * (total_size or 0)) / col("size")
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def _build_poisson_tables(rates: DataFrame) -> DataFrame:
    """Split each rate into equal ``parts`` and tabulate the ``cumulative`` distribution of a part.

    A sum of Poisson variables is also Poisson, so a short table covers any rate without underflow.
    """
    num_parts = greatest(ceil(col("rate") / _MAX_PART_MEAN), lit(1))
    mean = col("rate") / num_parts
    factorials = lit(
        [float(math.factorial(count)) for count in range(_MAX_POISSON_COUNT)]
    )
    pmf = transform(
        factorials, lambda factorial, count: exp(-mean) * mean**count / factorial
    )
    cdf = transform(
        sequence(lit(1), lit(_MAX_POISSON_COUNT)),
        lambda count: aggregate(
            F.slice("chances", 1, count), lit(0.0), lambda acc, x: acc + x
        ),
    )
    pmf_tables = rates.select("source", num_parts.alias("parts"), pmf.alias("chances"))
    return materialize(pmf_tables.select("source", "parts", cdf.alias("cumulative")))


def _sample_poisson_count() -> Column:
    """Draw one count per part by inverse transform sampling, and sum the counts."""
    draws = transform(
        sequence(lit(1), "parts"), lambda part: deterministic_uniform(col("seed"), part)
    )
    return aggregate(
        draws,
        lit(0).cast("long"),
        lambda acc, draw: acc
        + size(F.filter("cumulative", lambda bound: bound < draw)),
    )
