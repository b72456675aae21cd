"""Encode records as sets of terms, so null and unseen values need no special handling."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    expr,
    lit,
    lower,
    regexp_extract_all,
)

TERM_BUCKETS = 1 << 15
# Run the solvers to convergence instead of capping the number of iterations.
UNLIMITED_ITERATIONS = 2**31 - 1


def words(text_col: str) -> Column:
    """Return the distinct lowercase words of the full text, in any script; empty for null."""
    tokens = regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{M}]{2,}"), 0)
    return coalesce(array_distinct(tokens), array())


def categorical_terms(*columns: str) -> Column:
    """Return one term per column, such as ``cause=LIGHTNING``, with values trimmed and uppercased."""
    terms = (
        f"concat_ws('=', '{name}', upper(trim(string({name}))))" for name in columns
    )
    return expr(f"array({', '.join(terms)})")


def build_term_hasher(num_buckets: int = TERM_BUCKETS) -> HashingTF:
    """Build a pipeline stage that converts the ``terms`` column to binary features.

    Feature hashing keeps the model size fixed without dropping rare terms.
    """
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_buckets, binary=True
    )
