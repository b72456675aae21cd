"""Detect bursts, where a feeder trips repeatedly within minutes, in a stream of trip rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, sequence, to_date
from pyspark.sql.streaming import StreamingQuery

from outagelens.operators.feeders import (
    BURST_GAP_MINUTES,
    filter_bursts,
    merge_episodes,
    trips_to_episodes,
)
from outagelens.operators.prepare import prepare_trips
from outagelens.plans.reuse import materialize
from outagelens.sources.store import Edition, Store
from outagelens.streaming import runner


def get_episode_store(spark: SparkSession, output: str) -> Store:
    """Return the store of all ``episodes``, partitioned by their first day.

    Single-trip episodes are stored too, because later trips can turn them into bursts.
    """
    return Store(spark, output, keys=["first_day"], folders={"episodes": ["first_day"]})


def read_bursts(spark: SparkSession, output: str) -> DataFrame:
    """Read the bursts detected so far."""
    return filter_bursts(get_episode_store(spark, output).read("episodes"))


def start_trip_bursts(
    raw_trips: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of raw trip rows into the stored episodes.

    A late row can extend an episode or bridge two, so its feeder's episodes on the affected days
    are merged again. Episodes of other feeders are carried over unchanged.
    """
    store = get_episode_store(raw_trips.sparkSession, output)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        update = store.begin(batch_id)
        if update.is_replay:
            return
        affected_days = unchanged = None
        if update.previous:
            batch = materialize(batch)
            affected_days = materialize(_find_affected_days(batch, update.previous))
            existing = update.previous.read("episodes", affected_days)
            unchanged = existing.join(batch, "feeder", "left_anti")
            batch = batch.unionByName(
                existing.join(batch, "feeder", "left_semi").drop("first_day")
            )
        episodes = materialize(
            merge_episodes(batch).withColumn("first_day", to_date("first_ts"))
        )
        if unchanged is not None:
            episodes = episodes.unionByName(unchanged)

        # Overwrite an affected day even if all its episodes now start on an earlier day.
        date_ranges = episodes.select("first_day", to_date("last_ts").alias("last_day"))
        if affected_days is not None:
            date_ranges = date_ranges.unionByName(
                affected_days, allowMissingColumns=True
            )
        days = date_ranges.groupBy("first_day").agg(F.max("last_day").alias("last_day"))
        update.replace(days, {"episodes": episodes})

    episode_stream = trips_to_episodes(prepare_trips(raw_trips))
    return runner.start(episode_stream, merge_batch, output, every, reclaim=[store])


def _find_affected_days(new_episodes: DataFrame, snapshot: Edition) -> DataFrame:
    """Return each stored ``first_day`` whose episodes span a day within a new trip's burst gap."""
    gap = f"INTERVAL {BURST_GAP_MINUTES} MINUTES"
    candidate_days = new_episodes.selectExpr(
        f"explode(sequence(to_date(first_ts - {gap}), to_date(last_ts + {gap}))) AS day"
    ).distinct()
    covered_days = snapshot.manifest.withColumn(
        "day", explode(sequence("first_day", "last_day"))
    )
    return (
        covered_days.join(candidate_days, "day", "left_semi")
        .select("first_day")
        .distinct()
    )
