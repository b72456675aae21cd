"""Tests that streaming results match batch results regardless of batching or restarts."""

import os
import time
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from outagelens.cli import follow_listing
from outagelens.jobs.refresh import dashboard_store
from outagelens.queries import refresh
from outagelens.sources.tables import stream_table
from outagelens.streaming import counters, ingest, runner
from tests.support import awkward
from tests.support.compare import assert_same_table, collect_sorted_rows
from tests.support.tables import (
    PERMIT_HEADERS,
    add_file,
    make_report_file,
    make_permit,
    permit_cells,
    make_sheet_rows,
    make_trip,
    make_trip_cells,
    write_tables,
)
from tests.support.xlsx_files import build_workbook


@pytest.fixture
def stumbling(monkeypatch):
    """Stream one file per batch, failing once between a write and its checkpoint, then restart."""
    original_start = runner.start
    call_counter = count()

    def start_with_injected_failure(stream, apply_batch, *args, **options):
        def apply_and_fail_once(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            if next(call_counter) == 1:
                raise RuntimeError("stopped on purpose")

        return original_start(stream, apply_and_fail_once, *args, **options)

    monkeypatch.setattr(runner, "start", start_with_injected_failure)
    monkeypatch.setattr(
        refresh, "stream_table", partial(stream_table, files_per_batch=1)
    )

    def run_with_restart(query, *args):
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            query(*args)
        return query(*args)

    return run_with_restart


@pytest.mark.parametrize(
    "query",
    [
        refresh.snapshot_refresh,
        refresh.stream_hourly_counts,
        refresh.stream_circle_kpis,
        refresh.stream_report_pairing,
        refresh.stream_trip_bursts,
    ],
)
def test_restarted_stream_matches_reference_sql(
    spark, data_dirs, expected, output, stumbling, query
):
    result_df = stumbling(query, spark, data_dirs["awkward"], output)
    assert_same_table(result_df.toArrow(), expected["awkward"].table(query.__name__))


def test_polled_listing_matches_reference_sql(spark, expected, tmp_path, output):
    tables = awkward.generate_tables()
    data_dir = write_tables(tmp_path / "in", sheet_rows=tables["sheet_rows"])
    for start_index in (1, 0):
        add_file(data_dir, "report_files", tables["report_files"][start_index::2])
        kpis_df = follow_listing(spark, data_dir, output)
    assert_same_table(kpis_df.toArrow(), expected["awkward"].table("snapshot_refresh"))


def test_each_live_trip_raises_exactly_one_alert(
    spark, data_dirs, expected, output, stumbling
):
    alerts = collect_sorted_rows(
        stumbling(refresh.stream_new_trip_alerts, spark, data_dirs["awkward"], output)
    )
    live_rows = expected["awkward"].rows(
        """SELECT feed_id, report_date, record_no, file_id, source_row, consumers
           FROM conform_report JOIN finished_reports USING (file_id, report)
           WHERE report = 'trip' AND is_live AND record_no <> ''""",
        *("conform_report", "finished_reports"),
    )
    assert [alert[:3] for alert in alerts] == sorted({row[:3] for row in live_rows})
    assert set(alerts) <= set(live_rows)


def test_replayed_and_redelivered_workbooks_load_once(
    spark, tmp_path, output, stumbling
):
    files = awkward.generate_tables()["workbooks"]
    data_dir = write_tables(tmp_path / "in", files=2, workbooks=files)
    batch_store = ingest.get_ingest_store(spark, str(tmp_path / "at_once"))
    ingest.ingest(spark.read.parquet(f"{data_dir}/workbooks.parquet"), batch_store)
    add_file(data_dir, "workbooks", files[:20])

    stumbling(refresh.ingest_workbooks, spark, data_dir, output)

    for dataset in ("records", "quarantine", "ledger"):
        streamed_rows = collect_sorted_rows(
            ingest.get_ingest_store(spark, output).read(dataset)
        )
        assert streamed_rows and streamed_rows == collect_sorted_rows(
            batch_store.read(dataset)
        )


def test_ingests_landing_folder(spark, tmp_path, output):
    folder = tmp_path / "landing/feed=1/report_date=2024-04-03/run_id=1/report=permit"
    folder.mkdir(parents=True)
    (folder / "permits.xlsx").write_bytes(
        build_workbook(PERMIT_HEADERS, permit_cells("A"))
    )
    ingest.start_landing_ingest(
        spark, str(tmp_path / "landing"), output
    ).awaitTermination()
    assert collect_sorted_rows(
        ingest.get_ingest_store(spark, output).read("records"), "record_no"
    ) == [("A",)]


def test_latest_complete_run_replaces_previous_run(spark, tmp_path, output):
    data_dir = write_tables(tmp_path / "in")
    two_permits = [permit_cells("A"), permit_cells("B")]

    def add_reports_and_refresh(*reports):
        for file, rows in reports:
            add_file(data_dir, "sheet_rows", make_sheet_rows(file["file_id"], *rows))
        add_file(data_dir, "report_files", [file for file, _ in reports])
        kpis_df = refresh.snapshot_refresh(spark, data_dir, output)
        return collect_sorted_rows(kpis_df, "run_id", "total_permits", "total_trips")

    def make_run(run_id, permits, trips):
        return (make_report_file(run_id, "permit"), permits), (
            make_report_file(run_id, "trip"),
            trips,
        )

    assert add_reports_and_refresh(
        *make_run(1, [permit_cells("A")], [make_trip_cells("T")])
    ) == [(1, 1, 1)]

    run3_permits, run3_trips = make_run(3, two_permits, [make_trip_cells("T")])
    partial_download = make_report_file(
        3, "trip", file_id=39, path="trips.xlsx.crdownload"
    )
    assert add_reports_and_refresh(run3_permits, (partial_download, [])) == [(1, 1, 1)]
    assert add_reports_and_refresh(run3_trips) == [(3, 2, 1)]
    assert add_reports_and_refresh(*make_run(2, [], [])) == [(3, 2, 1)]

    record_files_before = set(Path(output).rglob("records/**/*.parquet"))
    assert add_reports_and_refresh(
        *make_run(4, two_permits, [make_trip_cells("T")])
    ) == [(4, 2, 1)]
    assert set(Path(output).rglob("records/**/*.parquet")) == record_files_before

    assert add_reports_and_refresh(*make_run(5, [], [])) == [(5, 0, 0)]
    assert dashboard_store(spark, output).read("records").isEmpty()


def test_late_trip_merges_two_bursts_across_midnight(spark, tmp_path, output):
    data_dir = write_tables(tmp_path / "in")

    def add_trips_and_refresh(*start_times):
        add_file(
            data_dir,
            "trip_rows",
            [make_trip(1, start, feeder_name="F1") for start in start_times],
        )
        bursts_df = refresh.stream_trip_bursts(spark, data_dir, output)
        return collect_sorted_rows(bursts_df, "string(first_ts)", "trips")

    after_midnight = ["04/04/2024 00:20"] * 3
    assert add_trips_and_refresh("03/04/2024 23:20", *after_midnight) == [
        ("2024-04-04 00:20:00", 3)
    ]
    assert add_trips_and_refresh("03/04/2024 23:50") == [("2024-04-03 23:20:00", 5)]
    assert add_trips_and_refresh("04/04/2024 00:50") == [("2024-04-03 23:20:00", 6)]


def test_late_file_is_processed_regardless_of_age(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path / "in", report_files=[make_report_file(1, "permit")]
    )
    refresh.stream_report_pairing(spark, data_dir, output)
    one_year_ago = time.time() - 365 * 86_400
    os.utime(
        add_file(data_dir, "report_files", [make_report_file(1, "trip")]),
        (one_year_ago, one_year_ago),
    )
    paired_df = refresh.stream_report_pairing(spark, data_dir, output)
    assert collect_sorted_rows(paired_df, "state") == [("on_time",)]


def test_kpis_update_while_one_stream_is_idle(spark, tmp_path, output):
    data_dir = write_tables(tmp_path / "in", trip_rows=[make_trip(1)])
    streams = (
        stream_table(spark, data_dir, name) for name in ("permit_rows", "trip_rows")
    )
    query = counters.start_circle_kpis(*streams, output, every="100 milliseconds")
    try:
        query.processAllAvailable()
        add_file(data_dir, "permit_rows", [make_permit(1)])
        query.processAllAvailable()
    finally:
        query.stop()
    kpis_df = counters.get_circle_store(spark, output).read("figures")
    assert collect_sorted_rows(
        kpis_df, "total_permits", "total_trips", "peak_hour"
    ) == [(1, 1, "10:00 (1)")]
