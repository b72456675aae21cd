"""Tests that store readers only see fully committed refreshes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from outagelens.sources.folders import Folder
from outagelens.sources.store import Store
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def store(spark, output):
    store = Store(spark, output, keys=["day"], folders={"rows": ["day"]})
    store.begin().replace(
        create_days_df(spark, 1, 2), {"rows": rows(spark, (1, "old"), (2, "old"))}
    )
    return store


def create_days_df(spark, *days):
    return spark.createDataFrame([(day,) for day in days], "day int").coalesce(1)


def rows(spark, *values):
    return spark.createDataFrame(values, "day int, value string").coalesce(1)


def test_replace_preserves_other_slices(spark, store):
    store.begin().replace(
        create_days_df(spark, 2, 3), {"rows": rows(spark, (2, "new"), (3, "new"))}
    )
    assert collect_sorted_rows(store.read("rows")) == [
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]
    assert collect_sorted_rows(
        store.published().read("rows", create_days_df(spark, 2, 9))
    ) == [(2, "new")]


def test_replace_with_empty_result_removes_existing_rows(spark, store):
    store.begin().replace(create_days_df(spark, 1), {"rows": rows(spark)})
    assert collect_sorted_rows(store.read("rows")) == [(2, "old")]


def test_append_preserves_existing_rows(spark, store):
    store.begin().append(create_days_df(spark, 1), {"rows": rows(spark, (1, "new"))})
    assert collect_sorted_rows(store.read("rows")) == [
        (1, "new"),
        (1, "old"),
        (2, "old"),
    ]


def test_manifest_writes_are_incremental_and_reads_are_pruned_by_week(spark, output):
    store = Store(spark, output, keys=["day"])

    def replace_days(value, start, end):
        dates_df = spark.range(start, end, 1, 1).selectExpr(
            "date_from_unix_date(int(id)) AS day"
        )
        store.begin().replace(
            dates_df, {"rows": dates_df.withColumn("value", lit(value))}
        )
        return dates_df

    replace_days("history", 0, 70)
    replace_days("today", 70, 71)
    replace_days("late", 5, 6)
    today_df = replace_days("again", 70, 71)
    snapshot = store.published()
    manifest_log_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{output}/manifest"
    )
    assert (manifest_log_df.count(), snapshot.manifest.count()) == (73, 71)
    assert len(snapshot.around(today_df).manifest.inputFiles()) == 2
    value_counts_df = snapshot.read("rows").groupBy("value").count()
    assert collect_sorted_rows(value_counts_df) == [
        ("again", 1),
        ("history", 69),
        ("late", 1),
    ]


def test_partial_refresh_is_not_visible_to_readers(spark, store):
    transaction = store.begin()
    transaction.write({"rows": rows(spark, (1, "new"))})
    with pytest.raises(PySparkException):
        transaction.replace(
            create_days_df(spark, 1).withColumn("day", raise_error("lost").cast("int"))
        )
    assert collect_sorted_rows(store.read("rows")) == [(1, "old"), (2, "old")]


def test_snapshot_is_isolated_from_later_commits(spark, store):
    snapshot = store.published()
    store.begin().replace(create_days_df(spark, 1, 2), {"rows": rows(spark)})
    assert collect_sorted_rows(snapshot.read("rows")) == [(1, "old"), (2, "old")]


def test_second_concurrent_commit_is_rejected(spark, store):
    slow_writer = store.begin()
    fast_writer = store.begin()
    fast_writer.replace(create_days_df(spark, 1), {"rows": rows(spark, (1, "fast"))})
    with pytest.raises(FileExistsError):
        slow_writer.replace(
            create_days_df(spark, 2), {"rows": rows(spark, (2, "slow"))}
        )
    assert collect_sorted_rows(store.read("rows")) == [(1, "fast"), (2, "old")]
    store.begin().replace(create_days_df(spark, 3), {"rows": rows(spark, (3, "next"))})
    assert collect_sorted_rows(store.read("rows")) == [
        (1, "fast"),
        (2, "old"),
        (3, "next"),
    ]


def test_write_from_another_job_is_rejected(spark, store):
    with pytest.raises(ValueError, match="another job"):
        store.begin().replace(create_days_df(spark, 1), {"other": rows(spark)})


def test_committed_batch_is_detected_as_replay(spark, store):
    store.begin(batch_id=0).replace(create_days_df(spark), {})
    assert store.begin(batch_id=0).is_replay
    assert not store.begin(batch_id=1).is_replay


def test_read_before_first_commit_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        Store(spark, output, keys=["day"]).read("rows")


def test_numbered_files_are_counted_without_a_listing(spark, output):
    folder = Folder(spark, output)
    for count in range(10):
        assert folder.count_numbered("{}.json") == count
        folder.create(f"{count + 1}.json", "é")
    assert folder.read("10.json") == "é"


def test_write_distributes_small_partitions_and_splits_large_ones(spark, output):
    store = Store(
        spark, output, ["feed"], {"rows": ["feed"]}, pieces={"rows": "id div 100"}
    )
    skewed_df = spark.range(3000).selectExpr("if(id < 40, id, 0) AS feed", "id")
    store.begin().replace(skewed_df.select("feed").distinct(), {"rows": skewed_df})

    def get_task_ids(feed):
        return [
            file.name[:10] for file in Path(output).glob(f"rows/*/feed={feed}/part-*")
        ]

    small_partition_tasks = [
        task_id for feed in range(1, 40) for task_id in get_task_ids(feed)
    ]
    assert (
        len(small_partition_tasks) == 39
        and len(set(small_partition_tasks)) == len(get_task_ids(0)) == 4
    )
    assert collect_sorted_rows(store.read("rows")) == collect_sorted_rows(skewed_df)


def test_writes_one_file_per_small_partition_and_preserves_types_and_nulls(
    spark, output
):
    store = Store(
        spark, output, ["feed"], {"rows": ["day", "feed"]}, pieces={"rows": "0"}
    )
    input_df = spark.range(30_000).selectExpr(
        "if(id = 1, NULL, DATE'2024-03-10') AS day",
        "least(id, 2) - 1 AS feed",
        "TIMESTAMP_NTZ'2024-03-10 02:30:00.000001' AS moment",
        "if(id % 2 = 0, struct(id, array('é', NULL) AS cells), NULL) AS nested",
    )
    store.begin().replace(input_df.select("feed").distinct(), {"rows": input_df})
    assert sum(path.is_file() for path in Path(output, "rows").rglob("*")) == 3
    assert (
        store.read("rows").count() == 30_000
        and input_df.exceptAll(store.read("rows")).isEmpty()
    )
