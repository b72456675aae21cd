"""Network reliability queries: impact, downtime, trends and related permits."""

from pyspark.sql import DataFrame, SparkSession

from outagelens.operators import feeders, impact, indices, linkage, trends
from outagelens.operators.prepare import union_reports
from outagelens.queries.inputs import Inputs
from outagelens.sources.tables import read_table


def interruption_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly consumer-minutes and energy lost per division, with circle and network totals."""
    return impact.interruption_impact(Inputs(spark, data_dir).trips())


def reliability_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly regulatory indices (SAIFI, SAIDI, CAIDI and MAIFI) for each circle."""
    feeder_register = Inputs(spark, data_dir).table("feeder_register")
    return indices.reliability_indices(
        _load_interruptions(spark, data_dir), feeder_register
    )


def trip_cause_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each circle's fault causes by consumer-minutes lost."""
    feeder_register = Inputs(spark, data_dir).table("feeder_register")
    return indices.trip_cause_pareto(
        _load_interruptions(spark, data_dir), feeder_register
    )


def _load_interruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return indices.prepare_interruptions(read_table(spark, data_dir, "trip_rows"))


def concurrent_trips_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips for each circle."""
    return impact.concurrent_trips_peak(Inputs(spark, data_dir).trips())


def hourly_energy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the energy lost to trips per circle and clock hour."""
    return impact.hourly_energy_loss(Inputs(spark, data_dir).trips())


def live_outage_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of the outages still live at the end of each day."""
    return impact.live_outage_aging(Inputs(spark, data_dir).outages())


def feeder_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge permits and trips into continuous downtime intervals for each feeder."""
    inputs = Inputs(spark, data_dir)
    return feeders.feeder_downtime(
        union_reports(inputs.permits_with_end(), inputs.trips())
    )


def trips_during_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that started while a permit was active at the same substation."""
    inputs = Inputs(spark, data_dir)
    return feeders.trips_during_permits(inputs.permits_with_end(), inputs.trips())


def returns_during_other_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the permits returned while another crew was still working on the same feeder."""
    return feeders.returns_during_other_work(Inputs(spark, data_dir).permits_with_end())


def trips_after_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trip to the most recently completed work on its feeder."""
    inputs = Inputs(spark, data_dir)
    return feeders.trips_after_work(inputs.permits_with_end(), inputs.trips())


def substation_wide_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events where at least 25% of a substation's feeders tripped within five minutes."""
    return feeders.substation_wide_trips(Inputs(spark, data_dir).trips())


def worst_feeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten feeders by trip count in each division."""
    return feeders.worst_feeders(Inputs(spark, data_dir).trips())


def rolling_outage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and rolling seven-day counts per division, with a week-over-week comparison."""
    return trends.rolling_outage_trend(Inputs(spark, data_dir).outages())


def trip_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts per circle, with outlier days flagged."""
    return trends.trip_spike_days(Inputs(spark, data_dir).trips())


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact trip duration percentiles per circle and shift."""
    return trends.duration_percentiles(Inputs(spark, data_dir).trips())


def backfeed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group feeders that backfeed each other, so their permits can be planned together."""
    return linkage.backfeed_groups(read_table(spark, data_dir, "permit_rows"))


def permit_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each permit back to the root permit of its chain."""
    return linkage.permit_chains(read_table(spark, data_dir, "permit_rows"))
