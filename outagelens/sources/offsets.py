"""Detect which feed-days have new files without tracking individual files.

A feed-day's offset is its file count plus a checksum, the sum of the hashed file IDs. Any new file
changes it, even a late or empty one, and the state is one row regardless of the number of files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from outagelens.plans.reuse import materialize
from outagelens.reports import DAY_FEED_KEY, FEED_DAY_KEY
from outagelens.sources.store import Store


def offset_store(spark: SparkSession, output: str) -> Store:
    """Return a manifest-only store that holds the last processed ``files`` and ``checksum``."""
    return Store(spark, f"{output}/offsets", keys=DAY_FEED_KEY)


def handle_arrivals(
    files: DataFrame, offsets: Store, handle: Callable[[DataFrame], object]
) -> DataFrame:
    """Call ``handle`` with all files of the changed feed-days, then commit the new offsets.

    ``files`` must list every file of the feed-days it covers. ``handle`` must be idempotent, since
    an interrupted call reprocesses the same days. The first call runs it even with no files, to
    initialize the output. Returns the changed feed-days with their ``new_files`` counts.
    """
    transaction = offsets.begin()
    checksum = expr("sum(cast(xxhash64(file_id) AS decimal(28, 0)))").alias("checksum")
    current = files.groupBy(*FEED_DAY_KEY).agg(count("*").alias("files"), checksum)
    committed = (
        transaction.previous.around(files).manifest
        if transaction.previous
        else current.limit(0)
    )
    committed = committed.selectExpr(
        *FEED_DAY_KEY, "files AS known_files", "checksum AS known_checksum"
    )
    changed = materialize(
        current.join(committed, list(FEED_DAY_KEY), "left").filter(
            "NOT checksum <=> known_checksum"
        )
    )
    if transaction.previous is None or not changed.isEmpty():
        handle(files.join(changed, list(FEED_DAY_KEY), "left_semi"))
        transaction.replace(changed.select(current.columns))
    return changed.selectExpr(
        *FEED_DAY_KEY, "greatest(files - coalesce(known_files, 0), 0) AS new_files"
    )
