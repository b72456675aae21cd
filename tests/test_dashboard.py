"""Tests for KPIs, charts, filters and drill-downs on a small one-day dataset with hand-computed results."""

import pytest

from outagelens.operators import charts, drilldown, kpis
from outagelens.operators.prepare import prepare_permits, prepare_trips, union_reports
from outagelens.operators.selection import Selection, filter_report_window
from outagelens.plans.reuse import materialize
from tests.support.compare import collect_sorted_rows
from tests.support.tables import DAY, create_df, make_permit, make_trip

PERMIT_COLUMNS = (
    "circle_name division_name gss_pss_name outage_type isolation_type status time "
    "no_of_cons_affected load_mw"
).split()
PERMITS = [
    ("NORTH", "N1", "G2", "PLANNED", "FEEDER", "ISSUED", "14:30:59", "100", "1.5"),
    ("NORTH", "N1", "G1", "PLANNED", "DT", " issued ", "14:31", "1,234", "2.25 MW"),
    ("NORTH", "N2", "G1", "EMERGENCY", "FEEDER", "CLOSED", "07:00", "500", "9"),
    ("SOUTH", "S1", "G2", None, None, "NOT ISSUED", "07:45", "70", "4"),
    ("SOUTH", None, None, "EMERGENCY", "DT", "ISSUED", "22:00:59", "unknown", None),
    (None, "S1", "G3", "PLANNED", "FEEDER", "LIVE", "22:01", "40", "0.5"),
    ("SOUTH", "S1", "G4", "BREAKDOWN", "AB SWITCH", None, "06:59:59", "10", "0.1"),
    ("WEST", "W1", "G9", "PLANNED", "FEEDER", "ISSUED", "25:00", "999", "99"),
]
TRIP_COLUMNS = "circle_name division_name status start end total_connected_consumers load_mw".split()
TRIPS = [
    ("NORTH", "N1", "LIVE", "03/04/2024 08:00", None, "200", "3"),
    ("NORTH", "N2", "RESTORED", "03/04/2024 09:00", "03/04/2024 09:01:30", "50", "1"),
    ("SOUTH", "S1", "live ", "03/04/2024 23:30", "04/04/2024 00:30", "30", "0.25"),
    ("EAST", "E1", "ISSUED", "03/04/2024 10:00", "03/04/2024 09:45", "5", "7"),
    ("SOUTH", "S1", "LIVE", "bad", "03/04/2024 11:00", "888", "88"),
]


@pytest.fixture(scope="module")
def raw(spark):
    permits = (
        make_permit(n, **dict(zip(PERMIT_COLUMNS, row)))
        for n, row in enumerate(PERMITS, start=1)
    )
    trips = (
        make_trip(n, **dict(zip(TRIP_COLUMNS, row)))
        for n, row in enumerate(TRIPS, start=1)
    )
    return create_df(spark, "permit_rows", permits), create_df(
        spark, "trip_rows", trips
    )


@pytest.fixture(scope="module")
def permits(raw):
    return materialize(prepare_permits(raw[0]))


@pytest.fixture(scope="module")
def trips(raw):
    return materialize(prepare_trips(raw[1]))


@pytest.mark.parametrize(
    "selection, figures",
    [
        (Selection(), (7, 3, 4, 2, 331, 7, 15.5, "07:00 (2)")),
        (Selection(circle="NORTH"), (3, 2, 2, 1, 301, 6.75, 1.5, "14:00 (2)")),
        (Selection(division="S1"), (3, 0, 1, 1, 30, 0.25, 60, "06:00 (1)")),
        (Selection(isolation_type="DT"), (2, 2, 0, 0, 1, 2.25, 0, "14:00 (1)")),
        (Selection(circle="EAST"), (0, 0, 1, 0, 0, 0, -15, "N/A")),
        (Selection(circle="north"), (0, 0, 0, 0, 0, 0, 0, "N/A")),
    ],
)
def test_kpi_summary(permits, trips, selection, figures):
    assert collect_sorted_rows(kpis.kpi_summary(permits, trips, selection)) == [figures]


def test_filter_is_skipped_for_table_missing_filter_column(permits, trips):
    summary_df = kpis.kpi_summary(
        permits, trips.drop("isolation_type"), Selection(isolation_type="DT")
    )
    assert collect_sorted_rows(summary_df) == [
        (2, 2, 4, 2, 231, 5.5, 15.5, "14:00 (1)")
    ]


def test_kpi_cube_includes_every_reachable_selection_even_if_empty(permits, trips):
    cube = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(kpis.kpi_cube(union_reports(permits, trips)))
    }
    assert len(cube) == 16 + 9 + 6
    assert cube[None, None, None] == (7, 3, 4, 2, 331, 7, 15.5, "07:00 (2)")
    assert cube["NORTH", "N2", "DT"] == (0, 0, 0, 0, 0, 0, 0, "N/A")
    assert ("EAST", None, None) not in cube


def test_report_window_keeps_same_day_permits_and_live_trips(permits, trips):
    outages_df = union_reports(permits, trips)
    assert collect_sorted_rows(
        filter_report_window(outages_df, DAY).groupBy("report").count()
    ) == [
        ("permit", 7),
        ("trip", 2),
    ]
    assert filter_report_window(outages_df, DAY.replace(day=4)).isEmpty()


def test_trends_exclude_empty_hours_and_missing_outage_types(permits):
    assert collect_sorted_rows(charts.hourly_trend(permits)) == [
        (6, 1),
        (7, 2),
        (14, 2),
        (22, 2),
    ]
    assert collect_sorted_rows(charts.outage_type_trend(permits)) == [
        ("BREAKDOWN", 6, 1),
        ("EMERGENCY", 7, 1),
        ("EMERGENCY", 22, 1),
        ("PLANNED", 14, 2),
        ("PLANNED", 22, 1),
    ]


def test_distribution_counts_missing_outage_type_as_unknown(permits):
    assert collect_sorted_rows(charts.outage_type_distribution(permits)) == [
        ("BREAKDOWN", 1, 1 / 7),
        ("EMERGENCY", 2, 2 / 7),
        ("PLANNED", 3, 3 / 7),
        ("Unknown", 1, 1 / 7),
    ]


def test_top_substations_breaks_ties_by_first_occurrence(permits):
    assert collect_sorted_rows(charts.top_substations(permits, k=4)) == [
        (1, "G2", 2),
        (2, "G1", 2),
        (3, "Unknown", 1),
        (4, "G3", 1),
    ]


def test_detail_page_orders_permits_before_trips_and_reports_full_count(spark, raw):
    view_df = drilldown.create_single_view(spark, "consumers")
    page_df = drilldown.detail_page(*raw, view_df, size=4)
    assert collect_sorted_rows(
        page_df, "position", "report", "source_row", "total", "truncated"
    ) == [
        (1, "permit", 1, 5, True),
        (2, "permit", 2, 5, True),
        (3, "permit", 5, 5, True),
        (4, "trip", 1, 5, True),
    ]


@pytest.mark.parametrize(
    "text, found",
    [("emerg", [(3, 5), (5, 5)]), ("%", []), (".*", []), ("ab switch", [])],
)
def test_search_matches_literal_text_in_displayed_columns_only(spark, raw, text, found):
    assert search(spark, *raw, text) == found


def test_search_does_not_truncate_long_values(spark):
    long_text_df = create_df(
        spark, "permit_rows", [make_permit(1, work_description="x" * 50_000 + "Ω")]
    )
    assert search(spark, long_text_df, create_df(spark, "trip_rows", []), "xω") == [
        (1, 11)
    ]


def search(spark, raw_permits_df, raw_trips_df, text):
    view_df = drilldown.create_single_view(spark, "ptw_all", search_text=text)
    records_df = drilldown.drill_down(
        drilldown.prepare_archive_records(raw_permits_df, raw_trips_df), view_df
    )
    return collect_sorted_rows(
        drilldown.search_rows(records_df), "source_row", "first_match"
    )


def test_unknown_view_raises_value_error(spark):
    with pytest.raises(ValueError, match="Unknown view"):
        drilldown.create_single_view(spark, "everything")
