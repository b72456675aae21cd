"""Tests for report file selection and row display, using small inputs with hand-computed results."""

from datetime import datetime

import pytest

from outagelens.operators import charts, feeds, kpis, run_history, runs, sheets
from outagelens.operators.conform import conform_report
from outagelens.operators.prepare import prepare_permits
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    create_df,
    make_report_file,
    make_permit,
    permit_cells,
    make_sheet_rows,
    make_trip_cells,
)

LATER = datetime(2024, 4, 9)


def test_incomplete_or_late_run_does_not_replace_current_run(spark):
    files = [
        make_report_file(1, "permit", modified_at=LATER),
        make_report_file(1, "trip", modified_at=LATER),
        make_report_file(2, "permit"),
        make_report_file(2, "permit", file_id=25),
        make_report_file(2, "trip", modified_at=LATER),
        make_report_file(2, "trip", file_id=26),
        make_report_file(3, "permit"),
        make_report_file(3, "trip", path="trip.xlsx.crdownload"),
        make_report_file(3, "trip", file_id=35, path="trip.XLSX"),
        make_report_file(4, None),
    ]
    result_df = runs.complete_snapshots(create_df(spark, "report_files", files))
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (1, 10, 11, True, False),
        (2, 25, 21, True, True),
        (3, 30, None, False, False),
        (4, None, None, False, False),
    ]


def test_older_unseen_file_is_selected_over_newer_seen_file(spark):
    files = [
        make_report_file(1, "permit"),
        make_report_file(1, "permit", file_id=15, path="b.xlsx", modified_at=LATER),
    ]
    files += [
        make_report_file(1, "trip", path="c.xlsx"),
        make_report_file(2, "trip", path="d.xlsx"),
    ]
    seen_files = [
        {"path": path} for path in ("b.xlsx", "b.xlsx", "c.xlsx", "D.xlsx", "gone.xlsx")
    ]
    input_dfs = create_df(spark, "report_files", files), create_df(
        spark, "seen_files", seen_files
    )
    assert collect_sorted_rows(runs.latest_report_files(*input_dfs), "file_id") == [
        (10,),
        (21,),
    ]


def test_detail_columns_hides_derived_headers_and_omits_duration_at_column_limit(spark):
    base_headers = ["START TIME", "shift", "SHIFT", None, "END TIME", *"ABCDEFG"]
    files = [
        make_report_file(1, "trip", headers=base_headers),
        make_report_file(2, "trip", headers=[*base_headers, "H", "I"]),
    ]
    cells = ["03/04/2024 09:00", "hidden", "B", "x", "03/04/2024 09:30"]
    rows_df = create_df(
        spark, "sheet_rows", make_sheet_rows(11, cells) + make_sheet_rows(21, cells)
    )
    expected_headers = ["START TIME", "SHIFT", None, "END TIME", *"ABCDEFG"]
    expected_cells = ["03/04/2024 09:00", "B", "x", "03/04/2024 09:30", *[None] * 7]
    assert collect_sorted_rows(
        sheets.detail_columns(create_df(spark, "report_files", files), rows_df)
    ) == [
        (11, 1, expected_headers, expected_cells, 30),
        (21, 1, [*expected_headers, "H"], [*expected_cells, None], None),
    ]


def test_live_records_appends_trips_to_permits_by_exact_header_match(spark):
    trip_headers = ["NO", "STATUS", "note", None, *"ABCDEFGHI", "FAR", "FAR"]
    files = [
        make_report_file(1, "permit", headers=["NO", "STATUS", "NOTE", None, "FAR"]),
        make_report_file(1, "trip", headers=trip_headers),
    ]
    permits = make_sheet_rows(
        10, ["P1", "LIVE"], ["P2", " issued", "n", "x"], ["P2", " issued", "n", "x"]
    )
    trips = make_sheet_rows(
        11, ["T1", "LIVE", "n", "x", *"abcdefghi", "left", "right"], ["T2", "ISSUED"]
    )
    current_runs_df = runs.current_runs(create_df(spark, "report_files", files))
    result_df = sheets.live_records(
        current_runs_df, create_df(spark, "sheet_rows", permits + trips)
    )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (1, "permit", 2, ["P2", " issued", "n", "x", None]),
        (2, "permit", 3, ["P2", " issued", "n", "x", None]),
        (3, "trip", 1, ["T1", "LIVE", None, None, "left"]),
    ]


def test_labels_match_exactly_blanks_map_to_unknown_and_ties_use_source_order(spark):
    divisions = ["b", "B", None, "B ", "", "Unknown", "B", "b"]
    rows = [
        make_permit(row, division_name=division)
        for row, division in enumerate(divisions, start=1)
    ]
    rows += [
        make_permit(row, division_name="Z", source_file="earlier.xlsx")
        for row in (50, 51)
    ]
    permits_df = prepare_permits(create_df(spark, "permit_rows", rows))
    counts = collect_sorted_rows(
        charts.count_by_dimensions(permits_df, ["division"]), "label", "n"
    )
    assert counts == [("B", 2), ("B ", 1), ("Unknown", 3), ("Z", 2), ("b", 2)]
    top_divisions = collect_sorted_rows(charts.top_divisions(permits_df, k=3))
    assert top_divisions == [(1, "Unknown", 3), (2, "Z", 2), (3, "b", 2)]


def test_kpi_summary_accepts_conformed_records(spark):
    files_df = create_df(
        spark,
        "report_files",
        [make_report_file(1, "permit"), make_report_file(1, "trip")],
    )
    rows_df = create_df(
        spark,
        "sheet_rows",
        make_sheet_rows(10, permit_cells("A"))
        + make_sheet_rows(11, make_trip_cells("T")),
    )
    records_df = conform_report(files_df, rows_df)
    summary_df = kpis.kpi_summary(
        records_df.filter("report = 'permit'"), records_df.filter("report = 'trip'")
    )
    assert collect_sorted_rows(summary_df) == [(1, 1, 1, 1, 110, 0, 0, "10:00 (1)")]


@pytest.mark.parametrize(
    "result",
    [*charts.CHARTS.values()],
)
def test_chart_is_empty_when_column_is_missing(spark, result):
    permits_df = prepare_permits(create_df(spark, "permit_rows", [make_permit(1)]))
    assert result(permits_df.select("source_file", "source_row")).collect() == []


def make_report_pairs(*run_ids):
    return [
        make_report_file(run_id, report)
        for run_id in run_ids
        for report in ("permit", "trip")
    ]


def test_late_run_leaves_gap_and_long_gap_must_exceed_five_minutes(spark):
    late_files = [
        make_report_file(9, "permit"),
        make_report_file(9, "trip", modified_at=LATER),
    ]
    files_df = create_df(
        spark,
        "report_files",
        make_report_pairs(1, 6, 13) + late_files + [make_report_file(20, "permit")],
    )
    assert [row[2:] for row in collect_sorted_rows(feeds.feed_health(files_df))] == [
        (5, 4, 1, 420, 1, datetime(2024, 4, 3, 10, 13))
    ]


def test_layout_drift_flags_remapping_to_similar_header_but_not_reordering(spark):
    layouts = [["CIRCLE", "DIVISION"]] * 2 + [
        ["DIVISION", "CIRCLE"],
        ["SUB DIVISION", "DIVISION"],
    ]
    files = [
        make_report_file(run_id, "permit", headers=headers)
        for run_id, headers in enumerate(layouts, start=1)
    ]
    drift_df = feeds.layout_drift(create_df(spark, "report_files", files))
    assert [row[3:] for row in collect_sorted_rows(drift_df)] == [
        (20, [], [], []),
        (30, ["SUB DIVISION"], ["CIRCLE"], ["circle", "division"]),
    ]


def test_run_history_tracks_row_changes_statuses_and_cleared_trips(spark):
    issued = permit_cells("A")
    closed = permit_cells("A", " closed")
    permits = (
        make_sheet_rows(10, issued, issued)
        + make_sheet_rows(20, issued, closed)
        + make_sheet_rows(40, issued)
    )
    trips = make_sheet_rows(
        11, make_trip_cells("T"), make_trip_cells("U")
    ) + make_sheet_rows(21, make_trip_cells("U", "RESTORED"))
    complete_runs_df = runs.get_complete_runs(
        create_df(spark, "report_files", make_report_pairs(1, 2, 3, 4))
    )
    rows_df = create_df(
        spark, "sheet_rows", permits + trips + make_sheet_rows(31, make_trip_cells("T"))
    )

    changes_df = run_history.snapshot_changes(complete_runs_df, rows_df).filter(
        "report = 'permit'"
    )
    assert collect_sorted_rows(
        changes_df, "run_id", "added", "removed", "unchanged"
    ) == [
        (1, 2, 0, 0),
        (2, 1, 1, 1),
        (3, 0, 2, 0),
        (4, 1, 0, 0),
    ]
    assert [
        row[3:]
        for row in collect_sorted_rows(
            run_history.permit_status_history(complete_runs_df, rows_df)
        )
    ] == [
        (1, "ISSUED", 1, 2, 1),
        (2, "CLOSED", 2, 4, 1),
        (3, "ISSUED", 4, None, 1),
    ]
    assert [
        row[2:6]
        for row in collect_sorted_rows(
            run_history.cleared_trips(complete_runs_df, rows_df)
        )
    ] == [
        ("T", 1, 2, "absent"),
        ("T", 3, 4, "absent"),
        ("U", 1, 2, "not_live"),
    ]
