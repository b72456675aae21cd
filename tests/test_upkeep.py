"""Tests that storage and state stay bounded for a long-running dashboard."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from outagelens.cli import main
from outagelens.jobs import pages, reclaim, upkeep
from outagelens.jobs.refresh import (
    dashboard_store,
    failure_store,
    get_pending_runs,
    get_published_kpis,
)
from outagelens.jobs.upkeep import RefreshSession
from outagelens.plans.reuse import temporary_steps
from outagelens.sources.landing import read_landing
from outagelens.sources.listing import list_files_by_subfolder, create_path_df
from outagelens.sources.offsets import handle_arrivals, offset_store
from outagelens.sources.store import Store
from outagelens.sources.tables import read_table, stream_table
from outagelens.streaming import runner
from outagelens.streaming.snapshots import start_snapshot_refresh
from tests.support.compare import collect_sorted_rows
from tests.support.landing import get_data_size, write_landing_file, write_landing_run
from tests.support.tables import (
    DAY,
    add_file,
    make_report_file,
    permit_cells,
    make_sheet_rows,
    write_tables,
)

START = datetime(2024, 4, 3, 12)
STEP = timedelta(minutes=5)
LAST_MONTH = date(2024, 3, 3)


def get_feed_store(spark, output):
    return Store(spark, output, ["day", "feed"], {"rows": ["day", "feed"]})


def replace(store, value, *feeds):
    rows_df = store.spark.range(1, numPartitions=1).selectExpr(
        f"DATE'{DAY}' AS day",
        f"explode(array{(*feeds, 0)}) AS feed",
        f"{value} AS value",
    )
    rows_df = rows_df.filter("feed > 0")
    store.begin().replace(rows_df.drop("value"), {"rows": rows_df})


def test_vacuum_bounds_storage_and_respects_reader_grace_period(spark, output):
    store = get_feed_store(spark, output)
    vacuum = reclaim.StoreVacuum(store, grace=STEP)
    replace(store, 0, 1, 2)
    baseline_size = get_data_size(f"{output}/rows")
    for value in range(1, 20):
        previous_df = store.read("rows")
        replace(store, value, 1)
        vacuum.sweep(START + value * STEP)
        assert collect_sorted_rows(previous_df, "feed", "value") == [
            (1, value - 1),
            (2, 0),
        ]
        assert get_data_size(f"{output}/rows") < 1.6 * baseline_size

    vacuum.sweep(START + 20 * STEP)
    assert collect_sorted_rows(store.read("rows"), "feed", "value") == [(1, 19), (2, 0)]
    assert get_data_size(f"{output}/rows") == pytest.approx(baseline_size, rel=0.05)
    assert {path.name for path in Path(output).rglob("version=*")} == {
        "version=1",
        "version=20",
    }
    assert store.own_versions.keys() == {1, 20}


def test_expired_versions_from_other_runs_are_listed_but_not_vacuumed(spark, output):
    replace(get_feed_store(spark, output), 1, 1)
    store = get_feed_store(spark, output)
    replace(store, 2, 1)
    replace(store, 3, 1)
    open_transaction = store.begin()
    open_transaction.write({"rows": store.read("rows")})

    deleted_df = reclaim.vacuum_expired_folders(store.published())
    assert collect_sorted_rows(deleted_df, "dataset", "version") == [
        ("manifest", 2),
        ("rows", 2),
    ]
    remaining_folders = [
        folder for folder, _ in collect_sorted_rows(reclaim.list_expired_folders(store))
    ]
    assert len(remaining_folders) == 2 and all(
        "/version=1" in folder for folder in remaining_folders
    )
    assert collect_sorted_rows(open_transaction.written("rows"), "value") == [(3,)]


def test_vacuum_preserves_preexisting_folder_after_write_conflict(spark, output):
    external_file = Path(output, f"rows/version=1/day={DAY}/feed=1/part-0")
    external_file.parent.mkdir(parents=True)
    external_file.write_text("someone else's")
    store = get_feed_store(spark, output)
    with pytest.raises(FileExistsError):
        replace(store, 1, 1)
    replace(store, 2, 1)
    reclaim.vacuum_expired_folders(store.published())
    assert external_file.exists() and collect_sorted_rows(
        store.read("rows"), "value"
    ) == [(2,)]


def test_vacuum_preserves_empty_version_referenced_by_a_slice(spark, output):
    store = get_feed_store(spark, output)
    keys_df = spark.range(1).selectExpr(f"DATE'{DAY}' AS day", "1 AS feed")
    store.begin().replace(
        keys_df, {"rows": keys_df.withColumn("value", keys_df.feed).limit(0)}
    )
    store.begin().replace(store.published().manifest)
    assert collect_sorted_rows(
        reclaim.vacuum_expired_folders(store.published()), "dataset"
    ) == [("manifest",)]
    assert store.read("rows").isEmpty()


def test_dashboards_and_pages_are_replaced_and_vacuumed_together(
    spark, tmp_path, output, monkeypatch
):
    landing_dir = tmp_path / "in"
    session = RefreshSession(spark, output, grace=STEP)

    @temporary_steps()
    def refresh(step):
        report_df = session.report(
            session.refresh(str(landing_dir), START + step * STEP, [DAY])
        )
        return [row[2:] for row in collect_sorted_rows(report_df.drop("total_trips"))]

    write_landing_run(landing_dir, 1, permits=9, day=LAST_MONTH)
    processed_files = write_landing_run(landing_dir, 1, permits=1) + write_landing_run(
        landing_dir, 1, permits=5, feed=2
    )
    assert refresh(0) == [(2, 1, 1, True, 1, 0), (2, 1, 5, True, 1, 0)]
    baseline_size = get_data_size(f"{output}/dashboard/records")

    # Corrupt the processed files to verify that they are not reopened.
    for file in processed_files:
        file.write_bytes(bytes(file.stat().st_size))
    write_landing_run(landing_dir, 2, permits=2)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(upkeep, "write_site", None)
        refresh(1)
    assert refresh(1) == [(2, 2, 2, False, 2, 0), (0, 1, 5, False, 1, 0)]
    assert len(list(Path(output).rglob("part-*.txt"))) == 3

    write_landing_run(landing_dir, 3, permits=2)
    landing_paths = set(landing_dir.rglob("*"))
    assert refresh(2) == [(2, 3, 2, False, 1, 1), (0, 1, 5, False, 1, 0)]
    stored_pages = [
        json.loads(page.read_text()) for page in Path(output).rglob("part-*.txt")
    ]
    assert sorted(len(page["permits"]) for page in stored_pages) == [2, 5]
    assert get_data_size(f"{output}/dashboard/records") < 1.1 * baseline_size
    assert (
        set(landing_dir.rglob("*")) == landing_paths
        and pages.failed_runs(spark, output).isEmpty()
    )


def test_failure_log_of_past_day_is_compacted_to_one_version(
    spark, tmp_path, output, monkeypatch
):
    # No run is complete, so there is nothing to publish. Only the failure log is under test.
    monkeypatch.setattr(
        "outagelens.jobs.refresh.publish_snapshots", lambda *_, **__: None
    )
    monkeypatch.setattr(upkeep, "write_site", lambda *_: None)
    landing_dir = tmp_path / "in"
    session = RefreshSession(spark, output, grace=STEP)
    other_feed_df = spark.sql(
        f"SELECT DATE'{DAY}' AS report_date, 9L AS feed_id, 1L AS run_id"
    )
    session.dashboard.begin().replace(other_feed_df)
    for run_id in (1, 2):
        write_landing_file(landing_dir, run_id, "trip", b"")
        session.refresh(str(landing_dir), START + run_id * STEP)
    pre_compaction_df = pages.failed_runs(spark, output)
    failures = collect_sorted_rows(pre_compaction_df)
    log_dir = Path(output, "failed_runs")
    assert len(failures) == len(list(log_dir.rglob("part-*"))) == 4

    tomorrow = START + timedelta(days=1)
    session.refresh(str(landing_dir), tomorrow)
    assert collect_sorted_rows(pre_compaction_df) == failures
    session.refresh(str(landing_dir), tomorrow + STEP)
    assert len(list(log_dir.rglob("part-*"))) == 2
    assert collect_sorted_rows(pages.failed_runs(spark, output)) == failures
    files_df = read_landing(spark, str(landing_dir))
    assert get_pending_runs(files_df, failure_store(spark, output)).isEmpty()


def test_failed_runs_prunes_log_by_requested_days(spark, output, capsys):
    failure_log = failure_store(spark, output)
    for day in (LAST_MONTH, DAY, DAY - timedelta(days=1)):
        run_df = spark.sql(
            f"SELECT DATE'{day}' AS report_date, 1L AS feed_id, 1L AS run_id"
        )
        failure_log.begin().replace(run_df, {"failures": run_df})
    # Corrupt last month's log so that any attempt to read it fails.
    for file in Path(output).rglob("version=1/part-*"):
        file.write_bytes(b"spoilt")
    assert collect_sorted_rows(
        pages.failed_runs(spark, output, [DAY, DAY]), "report_date"
    ) == [(DAY,)]
    assert pages.failed_runs(spark, output, [date(2030, 1, 1)]).isEmpty()
    main(["failed_runs", output, "--days", str(DAY)])
    assert capsys.readouterr().out.count("2024-") == 1


def test_stream_vacuums_superseded_snapshots(spark, tmp_path, output):
    rows = [
        row
        for run_id in (1, 2, 3)
        for row in make_sheet_rows(run_id * 10, permit_cells(f"P{run_id}"))
    ]
    data_dir = write_tables(tmp_path / "in", sheet_rows=rows)
    for run_id in (1, 2, 3):
        add_file(
            data_dir,
            "report_files",
            [make_report_file(run_id, "permit"), make_report_file(run_id, "trip")],
        )
    files_stream = stream_table(spark, data_dir, "report_files", files_per_batch=2)
    sheet_rows_df = read_table(spark, data_dir, "sheet_rows")
    start_snapshot_refresh(
        files_stream, lambda: sheet_rows_df, output, grace=timedelta(0)
    ).awaitTermination()
    assert collect_sorted_rows(
        get_published_kpis(dashboard_store(spark, output)), "run_id"
    ) == [(3,)]
    for dataset in ("dashboard/records", "listing/files"):
        assert len(list(Path(output, dataset).iterdir())) == 1


def test_read_landing_lists_only_requested_days(spark, tmp_path):
    for feed, day in ((1, DAY), (1, LAST_MONTH), (2, LAST_MONTH)):
        write_landing_file(tmp_path, 1, "trip", b"", feed=feed, day=day)

    def list_feed_dates(**filters):
        return collect_sorted_rows(
            read_landing(spark, str(tmp_path), **filters), "feed_id", "report_date"
        )

    assert list_feed_dates(days=[DAY, date(2030, 1, 1)]) == [(1, DAY)]
    assert list_feed_dates(newest_days=1) == [(1, DAY), (2, LAST_MONTH)]
    assert list_feed_dates(days=[]) == [] and len(list_feed_dates()) == 3
    with pytest.raises(FileNotFoundError):
        read_landing(spark, str(tmp_path / "elsewhere"))


def test_offset_is_one_row_and_advances_on_late_empty_or_resized_files(
    spark, tmp_path, output
):
    landing_dir = tmp_path / "in"
    offsets = offset_store(spark, output)
    batch_sizes = []

    def process_arrivals():
        files_df = read_landing(spark, str(landing_dir))
        changed_df = handle_arrivals(
            files_df, offsets, lambda batch_df: batch_sizes.append(batch_df.count())
        )
        return collect_sorted_rows(changed_df, "report_date", "new_files")

    for run_id in range(100):
        write_landing_file(
            landing_dir, run_id, "trip", b"x", day=DAY if run_id else LAST_MONTH
        )
    assert process_arrivals() == [(LAST_MONTH, 1), (DAY, 99)]
    assert process_arrivals() == []
    write_landing_file(landing_dir, 0, "permit", b"", day=LAST_MONTH)
    assert process_arrivals() == [(LAST_MONTH, 1)]
    write_landing_file(landing_dir, 0, "permit", b"grown", day=LAST_MONTH)
    assert process_arrivals() == [(LAST_MONTH, 0)]
    assert batch_sizes == [100, 2, 2] and offsets.published().manifest.count() == 2


def test_watch_landing_runs_periodic_full_scans_without_per_file_state(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(runner, "WATCHED_DAYS", 1)
    monkeypatch.setattr(runner, "LOOKS_PER_FULL_LOOK", 2)
    for day in (DAY, LAST_MONTH):
        write_landing_file(tmp_path / "in", 1, "trip", b"", day=day)
    file_counts = []

    def record_poll(files_df):
        file_counts.append(files_df.count())
        if len(file_counts) == 3:
            raise RuntimeError("stopped on purpose")

    query = runner.watch_landing(
        spark, str(tmp_path / "in"), record_poll, output, "100 milliseconds"
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        query.awaitTermination(120)
    assert file_counts == [2, 1, 2]
    state_files = (file for file in Path(output).rglob("*") if file.is_file())
    assert not any(b"xlsx" in file.read_bytes() for file in state_files)


def test_large_folder_is_listed_in_parallel(spark, tmp_path):
    expected_files = [
        tmp_path / "part-0",
        *(tmp_path / f"day={day}/feed=1/part-0" for day in range(60)),
    ]
    for file in expected_files:
        file.parent.mkdir(parents=True, exist_ok=True)
        file.touch()
    listing_df = list_files_by_subfolder(create_path_df(spark, [f"file:{tmp_path}"]))
    paths, partition_ids = zip(
        *listing_df.select("path", spark_partition_id()).collect()
    )
    assert (
        sorted(paths) == sorted(f"file:{file}" for file in expected_files)
        and len(set(partition_ids)) >= 4
    )


def test_list_stored_folders_filters_by_dataset(spark, output):
    store = get_feed_store(spark, output)
    replace(store, 1, 1, 2)
    folders_df = reclaim.list_stored_folders(store.published(), only=["rows"])
    assert collect_sorted_rows(folders_df, "dataset", "is_read") == [("rows", True)] * 2
