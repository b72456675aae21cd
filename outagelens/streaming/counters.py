"""Running counts and KPIs over streams of archive rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, to_date
from pyspark.sql.streaming import StreamingQuery

from outagelens.functions.clock import truncate_to_hour
from outagelens.functions.text import or_unknown
from outagelens.operators.kpis import merge_partial_kpis, compute_partial_kpis
from outagelens.operators.prepare import prepare_outages, prepare_permits
from outagelens.plans.reuse import materialize
from outagelens.sources.store import Store
from outagelens.streaming import runner


def get_hourly_store(spark: SparkSession, output: str) -> Store:
    """Return the store of permit ``counts`` per hour and outage type, keyed by ``day``."""
    return Store(spark, output, keys=["day"])


def start_hourly_counts(
    raw_permits: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Count a stream of raw permit rows by hour and outage type, including all late rows.

    Spark's state store holds the totals and emits those that changed. They overwrite the stored
    totals, so replaying a batch is idempotent.
    """
    store = get_hourly_store(raw_permits.sparkSession, output)
    totals = (
        prepare_permits(raw_permits)
        .groupBy(
            truncate_to_hour("event_ts").alias("hour_start"), or_unknown("outage_type")
        )
        .agg(count("*").alias("permits"), count_if("is_live").alias("live_permits"))
        .withColumn("day", to_date("hour_start"))
    )

    def upsert_counts(batch: DataFrame, batch_id: int) -> None:
        counts = materialize(batch)
        days = counts.select("day").distinct()
        update = store.begin(batch_id)
        if update.previous:
            existing = update.previous.read("counts", days)
            unchanged = existing.join(
                counts, ["hour_start", "outage_type"], "left_anti"
            )
            counts = counts.unionByName(unchanged)
        update.replace(days, {"counts": counts})

    return runner.start(
        totals, upsert_counts, output, every, mode="update", reclaim=[store]
    )


def get_circle_store(spark: SparkSession, output: str) -> Store:
    """Return the store whose ``figures`` dataset holds the eight KPIs of each circle."""
    return Store(spark, output, keys=["circle"])


def start_circle_kpis(
    raw_permits: DataFrame, raw_trips: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each circle's KPIs over all rows of a permit stream and a trip stream.

    The streams are unioned, not joined, so either may be idle. The state is 25 partial aggregates
    per circle.
    """
    store = get_circle_store(raw_permits.sparkSession, output)
    outages = prepare_outages(raw_permits, raw_trips).withColumn(
        "circle", or_unknown("circle")
    )

    def publish_kpis(batch: DataFrame, batch_id: int) -> None:
        kpis = materialize(merge_partial_kpis(batch, ["circle"]))
        store.begin(batch_id).replace(kpis.select("circle"), {"figures": kpis})

    partial_kpis = compute_partial_kpis(outages, ["circle"])
    return runner.start(
        partial_kpis, publish_kpis, output, every, mode="complete", reclaim=[store]
    )
