"""End-to-end publishing tests, from workbooks to served pages, including repeated and corrupt downloads."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from outagelens.cli import main
from outagelens.jobs import (
    compaction,
    pages,
    publishing,
    reclaim,
    records,
    refresh,
    serving,
)
from outagelens.operators import fingerprints
from outagelens.operators.kpis import kpi_cube
from outagelens.operators.runs import get_complete_runs
from outagelens.operators.selection import Selection
from outagelens.sources.landing import read_landing
from outagelens.sources.store import Store
from tests.support.compare import collect_sorted_rows
from tests.support.landing import get_data_size, write_landing_file, write_landing_run
from tests.support.tables import (
    DAY,
    TRIP_HEADERS,
    create_df,
    make_report_file,
    permit_cells,
    make_sheet_rows,
    make_trip_cells,
)
from tests.support.xlsx_files import build_workbook

AS_OF = datetime(2024, 4, 3, 12)
NEXT_DAY = date(2024, 4, 4)
HEADERS = [
    "RECORD NO",
    "CIRCLE NAME",
    "STATUS",
    "PTW ISSUED DATE",
    "PTW ISSUED TIME",
    "CONSUMERS",
]
HEADERS += ["ISOLATION", "GSS"]
PERMITS = [
    ["P1", "NORTH", "ISSUED", "03/04/2024", "10:00", "123456", "DT", "Hill"],
    ["P2", "NORTH", "CLOSED", "03/04/2024", "11:00", "7", "DT", None],
    ["P3", "NORTH", "ISSUED", "03/04/2024", "11:30", "20", "FEEDER", "Hill"],
    ["P4", "SOUTH", "ISSUED", "03/04/2024", "11:45", "5", "DT", "Lake"],
]
TRIPS = [make_trip_cells("T1"), make_trip_cells("T2", "RESTORED", "03/04/2024 09:45")]
PERMIT_FILE = build_workbook(HEADERS, *PERMITS)
TRIP_FILE = build_workbook(TRIP_HEADERS, *TRIPS)


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Publish a landing folder whose latest valid run is 2 and return the landing and output paths."""
    base_dir = tmp_path_factory.mktemp("site")
    landing = base_dir / "landing zone"
    output = base_dir / "output"
    for run_id in (1, 2, 3, 4):
        write_landing_file(
            landing,
            run_id,
            "permit",
            PERMIT_FILE if run_id == 2 else build_workbook(HEADERS),
        )
    for run_id in (1, 2, 3):
        write_landing_file(landing, run_id, "trip", TRIP_FILE)
    write_landing_file(landing, 3, "trip", b"", copy=1)
    pages.publish_site(read_landing(spark, str(landing)), str(output), AS_OF)
    return str(landing), str(output)


def test_every_run_has_an_outcome_and_empty_download_is_unreadable(spark, published):
    outcomes = sorted(pages.run_outcomes(spark, published[1]).collect())
    assert [row[2:8] for row in outcomes] == [
        (1, "ok", "ok", "superseded", None, None),
        (2, "ok", "ok", "published", 4, 2),
        (3, "ok", "unreadable", "failed", None, None),
        (4, "ok", "missing", "failed", None, None),
    ]
    page = json.loads(outcomes[1].payload)
    assert [record["RECORD NO"] for record in page["permits"]] == [
        "P1",
        "P2",
        "P3",
        "P4",
    ]
    assert page["trips"][1]["duration_min"] == 45
    assert (page["circles"], page["as_of"]) == (
        ["NORTH", "SOUTH"],
        "2024-04-03 12:00:00",
    )


def test_rerun_is_a_noop_but_still_reports_failure(spark, published, capsys):
    landing, output = published
    stores = [
        get_store(spark, output)
        for get_store in (refresh.dashboard_store, refresh.failure_store)
    ]
    assert refresh.get_pending_runs(read_landing(spark, landing), stores[1]).isEmpty()
    with pytest.raises(SystemExit, match="newest run"):
        main(["refresh_landing", landing, output, "2024-04-03T12:05"])
    assert "1,23,581" in capsys.readouterr().out
    assert [
        store.published().number for store in [*stores, pages.site_store(spark, output)]
    ] == [1] * 3
    failures = collect_sorted_rows(pages.failed_runs(spark, output), "run_id", "report")
    assert failures == [(3, "trip"), (4, "trip")]


def test_request_skips_filter_on_column_missing_from_trip_file(spark, published):
    selection = Selection(circle="NORTH", isolation_type="DT")
    (response,) = serving.answer_request(
        spark, published[1], 1, DAY, selection, "mw", "t1"
    ).collect()
    assert response.run_id == 2
    assert response[4:12] == (2, 1, 2, 1, 123_556, 0, 45, "10:00 (1)")
    assert response.labels == [
        "2",
        "1",
        "2",
        "1",
        "1,23,556",
        "0",
        "45 min",
        "10:00 (1)",
    ]
    assert [tuple(point) for point in response.charts] == [
        ("hourly_trend", "", 10, 1),
        ("hourly_trend", "", 11, 1),
        ("top_substations", "Hill", 1, 1),
        ("top_substations", "Unknown", 2, 1),
    ]
    aligned_trip_cells = ["T1", "NORTH", "LIVE", None, None, "100", None, None]
    assert [tuple(row) for row in response.page] == [
        ("trip", 1, HEADERS, aligned_trip_cells, None)
    ]
    assert response.total == 1


def test_every_view_returns_a_result_even_with_no_matching_rows(spark, published):
    views = [{"view_id": 1, "view_name": "trip_all"}, {"view_id": 2, "view_name": "mw"}]
    views[1]["circle"] = "EAST"
    snapshot = refresh.dashboard_store(spark, published[1]).published()
    full_result, empty_result = sorted(
        serving.query_views(snapshot, create_df(spark, "saved_views", views)).collect()
    )
    assert (full_result.total_permits, full_result.peak_hour, full_result.total) == (
        4,
        "11:00 (3)",
        2,
    )
    assert tuple(full_result.page[1]) == ("trip", 2, TRIP_HEADERS, TRIPS[1], 45)
    assert (empty_result.total_trips, empty_result.peak_hour, *empty_result[-3:]) == (
        0,
        "N/A",
        [],
        [],
        0,
    )


def test_kpi_cube_of_published_day_skips_filters_on_missing_columns(spark, published):
    records_df = refresh.dashboard_store(spark, published[1]).read("records")
    cube_df = kpi_cube(records_df, ["feed_id", "report_date"]).filter(
        "isolation_type = 'DT'"
    )
    assert collect_sorted_rows(
        cube_df, "coalesce(circle, '')", "total_permits", "total_trips"
    ) == [
        ("", 3, 2),
        ("NORTH", 2, 2),
        ("SOUTH", 1, 0),
    ]


def test_corrupt_redownload_does_not_roll_back_published_run(spark, tmp_path, output):
    def refresh_and_collect_kpis():
        workbooks_df = read_landing(spark, str(tmp_path / "in"))
        store = refresh.refresh_dashboard(workbooks_df, output, AS_OF)
        return collect_sorted_rows(
            refresh.get_published_kpis(store), "run_id", "total_permits"
        )

    for run_id, permit_file in ((1, build_workbook(HEADERS)), (2, PERMIT_FILE)):
        write_landing_file(tmp_path / "in", run_id, "permit", permit_file)
        write_landing_file(tmp_path / "in", run_id, "trip", TRIP_FILE)
    assert refresh_and_collect_kpis() == [(2, 4)]
    write_landing_file(tmp_path / "in", 2, "permit", PERMIT_FILE[:100], copy=1)
    assert refresh_and_collect_kpis() == [(2, 4)]
    assert collect_sorted_rows(
        pages.get_latest_failures(spark, output), "run_id", "report"
    ) == [(2, "permit")]


def test_incremental_publish_of_late_runs_matches_full_rebuild(spark, tmp_path):
    landing = tmp_path / "in"

    def publish(output_name):
        pages.publish_site(
            read_landing(spark, str(landing)), str(tmp_path / output_name), AS_OF
        )
        queries = (pages.run_outcomes, pages.failed_runs)
        return [
            collect_sorted_rows(query(spark, str(tmp_path / output_name)))
            for query in queries
        ]

    write_landing_file(landing, 1, "permit", PERMIT_FILE)
    write_landing_run(landing, 3, permits=3)
    publish("in steps")
    write_landing_file(landing, 1, "trip", TRIP_FILE)
    write_landing_file(landing, 2, "permit", PERMIT_FILE[:100])
    write_landing_file(landing, 2, "trip", TRIP_FILE)
    outcomes, failures = publish("in steps")
    assert [row[2:6] for row in outcomes] == [
        (1, "ok", "ok", "superseded"),
        (2, "unreadable", "ok", "failed"),
        (3, "ok", "ok", "published"),
    ]
    assert [outcomes, failures] == publish("at once")


def test_changed_rows_are_detected_despite_fingerprint_collisions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        fingerprints, "digest", lambda *_: expr("struct(0L high, 0L low)")
    )
    a, b = permit_cells("A"), permit_cells("B")
    files = [
        make_report_file(run_id, report)
        for run_id in range(1, 5)
        for report in ("permit", "trip")
    ]
    files[-1]["headers"] = [*TRIP_HEADERS, "REMARKS"]

    def publish(*first_run_rows):
        rows = (
            make_sheet_rows(10, *first_run_rows)
            + make_sheet_rows(20, b, a)
            + make_sheet_rows(30, b, [*a, None])
            + make_sheet_rows(40, b, a)
        )
        input_dfs = create_df(spark, "report_files", files), create_df(
            spark, "sheet_rows", rows
        )
        return publishing.publish_runs(*input_dfs, str(tmp_path)).published()

    actions = collect_sorted_rows(publish(a, b).manifest, "run_id", "action")
    assert actions == [
        (1, "published"),
        (2, "published"),
        (3, "skipped"),
        (4, "published"),
    ]
    records_df = publish(a, a).read("records").filter("run_id = 1")
    assert collect_sorted_rows(records_df, "record_no") == [("A",), ("A",)]


def test_redownloaded_report_replaces_its_upserted_records(spark, output):
    original_files = [
        make_report_file(run_id, report)
        for run_id in (1, 2)
        for report in ("permit", "trip")
    ]
    redownloaded_files = [
        make_report_file(2, "permit", file_id=25),
        make_report_file(2, "trip"),
    ]
    original_rows = make_sheet_rows(10, permit_cells("C")) + make_sheet_rows(
        20, permit_cells("A"), permit_cells("B")
    )
    rows_df = create_df(
        spark,
        "sheet_rows",
        original_rows + make_sheet_rows(25, permit_cells("A", "CLOSED")),
    )
    for files in (original_files, redownloaded_files, original_files):
        runs_df = get_complete_runs(create_df(spark, "report_files", files))
        store = records.upsert_records(runs_df, rows_df, output)
    assert collect_sorted_rows(
        store.read("records"), "record_no", "status", "in_current"
    ) == [
        ("A", "CLOSED", True),
        ("C", "ISSUED", False),
    ]


def test_compaction_retains_only_served_version_of_closed_day(spark, output):
    run_dates = {1: DAY, 2: DAY, 3: DAY, 4: DAY, 5: NEXT_DAY, 6: NEXT_DAY}
    files = [
        make_report_file(run_id, report, report_date=run_dates[run_id])
        for run_id in run_dates
        for report in ("permit", "trip")
    ]
    a, b = permit_cells("A"), permit_cells("B")
    rows = (
        make_sheet_rows(20, a)
        + make_sheet_rows(30, a, b)
        + make_sheet_rows(40, a, b)
        + make_sheet_rows(50, a)
        + make_sheet_rows(60, b)
    )
    input_dfs = create_df(spark, "report_files", files), create_df(
        spark, "sheet_rows", rows
    )
    store = publishing.publish_runs(*input_dfs, output)
    size_before = get_data_size(f"{output}/records")

    assert collect_sorted_rows(compaction.compact_and_vacuum(store, NEXT_DAY)) == [
        (1, DAY, 3, True, 1, 2, 2, 1),
        (1, NEXT_DAY, 6, False, 2, 2, 0, 0),
    ]
    compacted_snapshot = store.published()
    stored_rows = collect_sorted_rows(
        compacted_snapshot.read("records"), "run_id", "record_no"
    )
    assert stored_rows == [(3, "A"), (3, "B"), (5, "A"), (6, "B")]
    assert (
        get_data_size(f"{output}/records") < size_before
        and reclaim.list_expired_folders(store).isEmpty()
    )

    rerun_store = publishing.publish_runs(*input_dfs, output)
    assert (
        compaction.compact_closed_days(rerun_store, NEXT_DAY).number
        == compacted_snapshot.number
    )

    # Correcting runs 3 and 4 makes them duplicates of expired run 2, which must then be served again.
    corrected_df = create_df(
        spark,
        "sheet_rows",
        make_sheet_rows(20, a) + make_sheet_rows(30, a) + make_sheet_rows(40, a),
    )
    publishing.publish_runs(input_dfs[0].filter("run_id < 5"), corrected_df, output)
    assert collect_sorted_rows(store.read("records"), "run_id") == [(2,), (5,), (6,)]


def test_appended_batches_are_compacted_into_one_version_per_closed_day(spark, output):
    store = Store(spark, output, keys=["day"])
    batches = [(DAY + timedelta(batch_id // 3), batch_id) for batch_id in range(7)]
    for day, batch_id in batches:
        batch_df = spark.range(batch_id, batch_id + 1, 1, 1).selectExpr(
            f"DATE'{day}' AS day", "id"
        )
        store.begin().append(batch_df.select("day"), {"rows": batch_df})
    snapshot = compaction.merge_appended_days(store, DAY + timedelta(2))
    assert collect_sorted_rows(snapshot.read("rows")) == batches
    assert snapshot.manifest.count() == 3


def test_page_is_written_as_single_file_containing_only_its_payload(spark, published):
    (file,) = (
        path for path in Path(published[1], "site/pages").rglob("*") if path.is_file()
    )
    (page,) = pages.site_store(spark, published[1]).read("pages").collect()
    assert file.read_text("utf-8") == page.payload + "\n"


def test_query_views_does_not_rescan_dashboard_records(spark, published):
    snapshot = refresh.dashboard_store(spark, published[1]).published()
    views_df = create_df(spark, "saved_views", [{"view_id": 1, "view_name": "ptw_all"}])
    result_df = serving.query_views(snapshot, views_df)
    assert not any("/dashboard/records/" in file for file in result_df.inputFiles())
    assert collect_sorted_rows(result_df, "total_permits", "total") == [(4, 4)]
