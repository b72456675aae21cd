"""Queries for sketch-based approximations and model predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from outagelens.jobs import archive, clusters
from outagelens.models import forecast, outage_types, regression, risk, themes
from outagelens.operators import sketches
from outagelens.plans.reuse import new_scratch_path
from outagelens.queries.inputs import DEFAULT_CUTOFF, DEFAULT_RISK_CUTOFF, Inputs
from outagelens.sources.tables import read_table


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration percentiles for each substation and for the whole network."""
    return sketches.approx_duration_percentiles(Inputs(spark, data_dir).trips())


def approx_distinct_feeders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily feeder sketches and estimate distinct affected feeders per circle and week."""
    output = output or new_scratch_path(spark, "sketches")
    store = archive.summarize_feeders(*Inputs(spark, data_dir).raw_archive(), output)
    return sketches.approx_distinct_feeders(store.read("sketches"))


def approx_busy_substations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter substations (at least 1% of all permits) in bounded memory."""
    return sketches.approx_busy_substations(Inputs(spark, data_dir).permits())


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the restoration time of each trip on or after the cutoff, including open trips."""
    return regression.predict_trip_durations(
        read_table(spark, data_dir, "trip_rows"), cutoff
    )


def missing_load_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate the load of outages that the dashboard counts as zero, and of recent outages."""
    return regression.estimate_missing_loads(
        *Inputs(spark, data_dir).raw_archive(), cutoff
    )


def outage_type_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the outage type of permits that are missing one, and of recent permits."""
    return outage_types.predict_outage_types(
        read_table(spark, data_dir, "permit_rows"), cutoff
    )


def permit_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each division's daily permit count for the two weeks starting at the cutoff."""
    return forecast.forecast_permit_volume(Inputs(spark, data_dir).permits(), cutoff)


def feeder_trip_risk(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_RISK_CUTOFF
) -> DataFrame:
    """Predict each feeder's probability of tripping in the week starting at the cutoff."""
    return risk.predict_feeder_trip_risk(Inputs(spark, data_dir).outages(), cutoff)


def substation_profile_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster substations by the hourly distribution of their permit issue times."""
    output = output or new_scratch_path(spark, "clusters")
    store = clusters.cluster_substations(Inputs(spark, data_dir).permits(), output)
    return store.read("members").select("substation", "permits", "cluster", "distance")


def trip_remark_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trip with the fault topic of its remark."""
    return themes.trip_remark_topics(read_table(spark, data_dir, "trip_rows"))
