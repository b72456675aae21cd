"""Start streaming queries whose micro-batches update an output directory."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from outagelens.jobs.reclaim import GRACE_PERIOD, StoreVacuum
from outagelens.plans.reuse import temporary_steps
from outagelens.sources.landing import read_landing
from outagelens.sources.store import Store

REFRESH_INTERVAL = "5 minutes"
# Each poll of a landing directory lists each feed's latest WATCHED_DAYS days, and one poll in every
# LOOKS_PER_FULL_LOOK lists all days. At REFRESH_INTERVAL, that is a full scan every two hours.
WATCHED_DAYS = 3
LOOKS_PER_FULL_LOOK = 24


def start(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    output: str,
    every: str | None = None,
    mode: str = "append",
    reclaim: Sequence[Store] = (),
    grace: timedelta = GRACE_PERIOD,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` on each micro-batch of ``stream``.

    The query triggers at the interval ``every``, or by default processes available data and stops.

    The checkpoint is stored inside ``output``, so the stream's progress and its tables are always
    kept, copied or deleted together. Restarting with the same directory resumes the query. Files
    that the batches write to the stores in ``reclaim`` are vacuumed once they have been superseded
    for the ``grace`` period.
    """
    vacuums = [StoreVacuum(store, grace) for store in reclaim]

    @temporary_steps()
    def apply_and_vacuum(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id)
        for vacuum in vacuums:
            vacuum.sweep(datetime.now(UTC))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(apply_and_vacuum)
        .outputMode(mode)
        .option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits a batch per trigger, for jobs that poll via ``sources.offsets``.

    Spark's file source would track every file indefinitely, and skip empty ones.
    """
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


def watch_landing(
    spark: SparkSession,
    landing: str,
    look: Callable[[DataFrame], object],
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Poll a landing directory once or at the interval ``every``, passing each listing to ``look``.

    The first poll after each start lists all days.
    """
    poll_counter = count()

    def poll(batch: DataFrame, batch_id: int) -> None:
        lookback_days = (
            WATCHED_DAYS if next(poll_counter) % LOOKS_PER_FULL_LOOK else None
        )
        look(read_landing(spark, landing, newest_days=lookback_days))

    return start(create_tick_stream(spark), poll, output, every)
