"""Tests for data quality reports on small datasets with hand-computed results."""

from datetime import date

from outagelens.queries import quality
from tests.support.compare import collect_sorted_rows
from tests.support.tables import DAY, make_permit, make_trip, write_tables


def test_export_quality_counts_row_under_each_failed_check(spark, tmp_path):
    valid_cells = {"circle_name": "C", "division_name": "D", "load_mw": "1"}
    valid_cells["total_connected_consumers"] = "5 homes"
    rows = [
        make_trip(1, **valid_cells),
        make_trip(2, **valid_cells),
        make_trip(
            3,
            "31/02/2024 10:00",
            **valid_cells | {"division_name": "", "load_mw": "n/a"},
        ),
        make_trip(4, "02/04/2024 10:00", "02/04/2024 09:59"),
    ]
    quality_df = quality.export_quality(spark, write_tables(tmp_path, trip_rows=rows))
    assert collect_sorted_rows(quality_df) == [
        ("trip", "trips.xlsx", 4, 2, 1, 2, 1, 1, 1, 1)
    ]


def test_undercount_corrects_only_valid_comma_grouped_numbers_in_live_rows(
    spark, tmp_path
):
    cells = [" 1,234 ", "1,00,000", "0,75", "2,000 approx"]
    rows = [
        make_permit(n, status="ISSUED", no_of_cons_affected=cell)
        for n, cell in enumerate(cells)
    ]
    rows.append(make_permit(9, status="CLOSED", no_of_cons_affected="9,999"))
    undercount_df = quality.consumer_undercount(
        spark, write_tables(tmp_path, permit_rows=rows)
    )
    assert collect_sorted_rows(undercount_df) == [("Unknown", 2, 4, 101_236)]


def test_unreachable_trips_reports_first_matching_reason(spark, tmp_path):
    locations = [("C", "D"), ("C", "d"), ("C", ""), ("c", None), (None, "D")]
    trips = [
        make_trip(n, circle_name=c, division_name=d)
        for n, (c, d) in enumerate(locations)
    ]
    permits = [make_permit(1, circle_name="C", division_name="D")]
    data_dir = write_tables(tmp_path, permit_rows=permits, trip_rows=trips)
    assert collect_sorted_rows(
        quality.unreachable_trips(spark, data_dir), "circle", "division", "reason"
    ) == [
        (None, "D", "no_circle"),
        ("C", "", "no_division"),
        ("C", "d", "division_not_offered"),
        ("c", None, "circle_not_offered"),
    ]


def test_dedupe_keeps_latest_record_and_all_rows_without_record_no(spark, tmp_path):
    rows = [
        make_permit(1, record_no="A", report_date=date(2024, 4, 5)),
        make_permit(2, record_no="A"),
    ]
    rows += [make_permit(3, record_no=""), make_permit(4, record_no=""), make_permit(5)]
    deduplicated_df = quality.dedupe_records(
        spark, write_tables(tmp_path, permit_rows=rows)
    )
    assert collect_sorted_rows(
        deduplicated_df, "source_row", "copies", "first_report_date"
    ) == [
        (1, 2, DAY),
        (3, 1, DAY),
        (4, 1, DAY),
        (5, 1, DAY),
    ]
