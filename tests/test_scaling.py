"""Tests for physical plan properties that only matter at scale, such as skew handling and pushdown."""

import re

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from outagelens.operators.conform import conform_report
from outagelens.plans.joins import join_aggregates, filter_by_keys
from outagelens.plans.reuse import materialize
from outagelens.plans.running import with_running_aggregates
from outagelens.queries import charts, details, figures, reliability
from tests.support.compare import get_physical_plan


@pytest.fixture
def as_if_large(spark):
    """Return a session that simulates large data, with auto-broadcast disabled and a 4 KB skew threshold."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }.items():
        session.conf.set(name, value)
    return session


def create_skewed_df(spark):
    """Create a DataFrame in which a third of the rows have key 0."""
    df = spark.range(60_000, numPartitions=8)
    return materialize(df.selectExpr("id", "if(id % 3 = 0, 0, id % 1000) AS key"))


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_running_aggregates_spread_skewed_key_across_partitions(as_if_large):
    block = expr("id div 500")
    sums = {"total": col("id")}
    assert (
        max_partition_share(
            with_running_aggregates(
                create_skewed_df(as_if_large), ["key"], block, ["id"], sums=sums
            )
        )
        < 0.1
    )


def test_join_aggregates_spreads_skewed_key_across_partitions(as_if_large):
    skewed_df = create_skewed_df(as_if_large)
    totals_df = skewed_df.groupBy("key").count()
    assert max_partition_share(skewed_df.join(totals_df, "key")) > 0.33
    assert max_partition_share(join_aggregates(skewed_df, totals_df, ["key"])) < 0.1


def test_conform_report_spreads_large_file_across_partitions(as_if_large):
    rows_df = (
        create_skewed_df(as_if_large)
        .toDF("source_row", "file_id")
        .withColumn("cells", lit(["A"]))
    )
    layout = {"report": lit("trip"), "headers": lit(["RECORD NO"])}
    files_df = as_if_large.range(1000).toDF("file_id").withColumns(layout)
    assert max_partition_share(conform_report(files_df, rows_df)) < 0.1


def test_chart_scan_prunes_unused_columns(spark, data_dirs):
    plan = get_physical_plan(charts.hourly_trend(spark, data_dirs["sample"]))
    assert "ReadSchema: struct<ptw_issued_date:string,ptw_issued_time:string>" in plan


def test_selection_is_pushed_down_to_both_scans(spark, data_dirs):
    plan = get_physical_plan(
        figures.kpi_summary(spark, data_dirs["sample"], circle="NORTH")
    )
    assert len(re.findall(r"PushedFilters: .*EqualTo\(circle_name,NORTH\)", plan)) == 2


@pytest.mark.parametrize("max_keys", [4, 3])
def test_filter_by_keys_pushes_down_range_and_broadcasts_only_within_limit(
    as_if_large, max_keys
):
    filtered_df = filter_by_keys(
        create_skewed_df(as_if_large), as_if_large.range(70, 80, 3), "id", max_keys
    )
    plan = get_physical_plan(filtered_df)
    assert "GreaterThanOrEqual(id,70), LessThanOrEqual(id,79)" in plan
    assert ("Broadcast" in plan) == (max_keys == 4)
    assert sorted(row.id for row in filtered_df.collect()) == [70, 73, 76, 79]


def test_filters_do_not_duplicate_timestamp_parsing(spark, data_dirs):
    plan = get_physical_plan(
        reliability.interruption_impact(spark, data_dirs["sample"])
    )
    assert plan.count("try_make_timestamp_ntz") == 2


def test_top_k_uses_hash_aggregation_before_sorting(spark, data_dirs):
    plan = get_physical_plan(charts.top_substations(spark, data_dirs["sample"]))
    operators_bottom_up = re.findall(
        r"^\(\d+\) (\w+Aggregate|Sort)", plan, re.MULTILINE
    )
    assert operators_bottom_up[:2] == ["HashAggregate", "HashAggregate"]


def test_detail_page_pushes_down_source_file_filter_and_skips_parsing(spark, data_dirs):
    plan = get_physical_plan(details.detail_page(spark, data_dirs["sample"]))
    pushdown_pattern = r"PushedFilters: .*In\(source_file.*\n.*record_no"
    assert len(re.findall(pushdown_pattern, plan)) == 2
    assert "timestamp" not in plan
