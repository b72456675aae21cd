"""Data quality queries for records the dashboard drops, misparses, double-counts or can't select."""

from pyspark.sql import DataFrame, SparkSession

from outagelens.jobs import archive
from outagelens.operators import impact, linkage, quality
from outagelens.operators.prepare import (
    consumers_text,
    prepare_permits,
    prepare_trips,
    union_reports,
)
from outagelens.plans.reuse import new_scratch_path
from outagelens.queries.inputs import Inputs
from outagelens.reports import PERMIT, TRIP


def undated_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rows with an unparseable event time, and return them with the reason."""
    output = output or new_scratch_path(spark, "undated")
    store = archive.quarantine_undated(*Inputs(spark, data_dir).raw_archive(), output)
    return store.read("undated").drop("report_date", "cells")


def export_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, unparseable, duplicate, undated and misdated rows in each archived file."""
    permits, trips = Inputs(spark, data_dir).raw_archive()
    return union_reports(
        quality.export_quality(permits, PERMIT), quality.export_quality(trips, TRIP)
    )


def consumer_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each circle's consumer undercount caused by parsing ``1,234`` as 1."""
    permits, trips = Inputs(spark, data_dir).raw_archive()
    outages = union_reports(
        prepare_permits(permits, keep=[consumers_text(PERMIT)]),
        prepare_trips(trips, keep=[consumers_text(TRIP)]),
    )
    return quality.consumer_undercount(outages)


def unreachable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations whose trips can't be selected, as filter options come only from permits."""
    return quality.unreachable_trips(Inputs(spark, data_dir).outages())


def dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive to one row per permit or trip."""
    return quality.dedupe_records(Inputs(spark, data_dir).outages())


def live_impact_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's displayed live totals with totals deduplicated by feeder."""
    return impact.live_impact_overlap(Inputs(spark, data_dir).outages())


def substation_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spelling variants that split a substation's counts under one canonical name."""
    return linkage.substation_spelling_groups(Inputs(spark, data_dir).outages())
