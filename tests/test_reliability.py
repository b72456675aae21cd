"""Tests for the reliability reports, using small inputs with hand-computed results."""

from datetime import date, datetime, timedelta

from outagelens.operators import feeders, impact, indices, trends
from outagelens.operators.prepare import (
    prepare_permits_with_end,
    prepare_trips,
    union_reports,
)
from tests.support.compare import collect_sorted_rows
from tests.support.tables import create_df, make_permit, make_trip


def make_timestamp(hour, minute=0):
    return datetime(2024, 4, 3, hour, minute)


def make_feeder_permit(
    row, feeder, issue_time, return_time=None, status="CLOSED", record_no=None
):
    cells = {"feeder_name": feeder, "status": status, "gss_pss_name": "S"}
    returned_at = return_time and f"03/04/2024 {return_time}"
    return make_permit(
        row,
        issue_time,
        record_no=record_no or f"P{row}",
        ptw_returned_at=returned_at,
        **cells,
    )


def make_feeder_trip(row, feeder, start, minutes=10, substation="S", **cells):
    timestamps = (
        f"{ts:%d/%m/%Y %H:%M}" for ts in (start, start + timedelta(minutes=minutes))
    )
    return make_trip(
        row, *timestamps, feeder_name=feeder, gss_pss_name=substation, **cells
    )


def create_permits_df(spark, *rows):
    return prepare_permits_with_end(create_df(spark, "permit_rows", rows))


def create_trips_df(spark, *rows):
    return prepare_trips(create_df(spark, "trip_rows", rows))


def test_permit_return_is_flagged_only_while_another_permit_is_active(spark):
    permits_df = create_permits_df(
        spark,
        *(
            make_feeder_permit(row, feeder, "09:00", "11:00")
            for row, feeder in enumerate("ABCDEF", start=1)
        ),
        make_feeder_permit(11, "A", "10:00", status=" issued"),
        make_feeder_permit(12, "A", "11:00", "12:00"),
        make_feeder_permit(13, "B", "10:00", "12:00", status="Not Issued"),
        make_feeder_permit(14, "C", "09:00", "11:30", record_no="P3"),
        make_feeder_permit(15, "D", "10:00", "11:00"),
        make_feeder_permit(16, "E", "11:01", status="ISSUED"),
        make_feeder_permit(17, "F", "08:00", status="ISSUED"),
        make_feeder_permit(18, "F", "08:00", "08:30", record_no="P17"),
    )
    result_df = feeders.returns_during_other_work(permits_df)
    assert collect_sorted_rows(
        result_df, "record_no", "returned_at", "still_in_force"
    ) == [
        ("P1", make_timestamp(11), 2),
        ("P12", make_timestamp(12), 1),
    ]


def test_substation_wide_trip_requires_short_window_and_minimum_feeder_share(spark):
    repeated_trips = [
        make_feeder_trip(n, "F1", make_timestamp(0, 1) + timedelta(minutes=4 * n))
        for n in range(720)
    ]
    isolated_trips = [
        make_feeder_trip(800 + n, f"G{n}", make_timestamp(n), substation="L")
        for n in range(9)
    ]
    clustered_trips = [
        make_feeder_trip(900 + n, f"G{n}", start, substation="L")
        for n, start in enumerate(
            [
                make_timestamp(12),
                make_timestamp(12, 1),
                make_timestamp(15),
                make_timestamp(15, 2),
                make_timestamp(15, 4),
                make_timestamp(15, 5),
            ]
        )
    ]
    trips_df = create_trips_df(
        spark,
        make_feeder_trip(799, "F2", make_timestamp(0)),
        *repeated_trips,
        *isolated_trips,
        *clustered_trips,
    )
    assert collect_sorted_rows(feeders.substation_wide_trips(trips_df)) == [
        ("L", make_timestamp(15), make_timestamp(15, 4), 3, 3, 9),
        ("S", make_timestamp(0), make_timestamp(0, 1), 2, 2, 2),
    ]


def test_feeder_is_attributed_to_one_circle_per_week(spark):
    entries = [
        ("F1", date(2024, 1, 1), "NORTH", 999),
        ("F1", date(2024, 1, 1), "NORTH", 100),
        ("F1", date(2024, 4, 2), "SOUTH", None),
        ("QUIET", date(2024, 5, 1), "NORTH", 260),
    ]
    columns = (
        "entry_id",
        "feeder_name",
        "valid_from",
        "circle_name",
        "consumers_served",
    )
    register_rows = [
        dict(zip(columns, (entry_id, *entry))) for entry_id, entry in enumerate(entries)
    ]
    interruptions = [
        ("F1", make_timestamp(9), 60, "Unknown", "100"),
        ("F1", make_timestamp(12), 5, " north", "80"),
        ("NEW", make_timestamp(9), 30, "north ", "40"),
        ("F1", make_timestamp(9) + timedelta(days=7), 10, "NORTH", "50"),
    ]
    trip_rows = [
        make_feeder_trip(
            row,
            feeder,
            start,
            minutes,
            circle_name=circle,
            total_connected_consumers=consumers,
        )
        for row, (feeder, start, minutes, circle, consumers) in enumerate(interruptions)
    ]
    input_dfs = (
        indices.prepare_interruptions(create_df(spark, "trip_rows", trip_rows)),
        create_df(spark, "feeder_register", register_rows),
    )
    assert collect_sorted_rows(indices.reliability_indices(*input_dfs)) == [
        ("NORTH", date(2024, 4, 1), 400, 140 / 400, 7200 / 400, 7200 / 140, 80 / 400),
        ("SOUTH", date(2024, 4, 8), 100, 0.5, 5, 10, 0),
    ]
    causes = collect_sorted_rows(
        indices.trip_cause_pareto(*input_dfs), "circle", "consumer_minutes"
    )
    assert causes == [("NORTH", 7600), ("SOUTH", 500)]


def test_downtime_merges_contiguous_intervals_but_not_across_one_minute_gap(spark):
    permits_df = create_permits_df(
        spark,
        make_feeder_permit(1, "F", "09:00", "10:00"),
        make_feeder_permit(2, "F", "10:11", "10:30"),
    )
    trips_df = create_trips_df(
        spark,
        make_feeder_trip(1, "F", make_timestamp(10)),
        make_feeder_trip(2, "F", make_timestamp(12), minutes=0),
    )
    assert collect_sorted_rows(
        feeders.feeder_downtime(union_reports(permits_df, trips_df))
    ) == [
        ("F", make_timestamp(9), make_timestamp(10, 10), 70, 1, 1),
        ("F", make_timestamp(10, 11), make_timestamp(10, 30), 19, 1, 0),
    ]


def test_permit_interval_includes_issue_time_and_excludes_return_time(spark):
    permits_df = create_permits_df(
        spark,
        make_feeder_permit(1, "F", "09:00", "10:00"),
        make_feeder_permit(2, "G", "08:00", "09:30"),
    )
    trips_df = create_trips_df(
        spark,
        *(make_feeder_trip(hour, "F", make_timestamp(hour)) for hour in (7, 9, 10, 13)),
    )
    during_work_df = feeders.trips_during_permits(permits_df, trips_df)
    assert collect_sorted_rows(
        during_work_df, "source_row", "permits", "same_feeder", "earliest_issue"
    ) == [(9, 2, 1, make_timestamp(8))]
    after_work_rows = collect_sorted_rows(
        feeders.trips_after_work(permits_df, trips_df), "source_row", "hours_since"
    )
    assert after_work_rows == [(7, None), (9, None), (10, 0), (13, 3)]


def test_worst_feeders_deduplicates_trips_and_breaks_ties_by_name(spark):
    starts = [("B", 1), ("B", 4), ("A", 2), ("A", 2), ("A", 8), ("C", 5)]
    trips_df = create_trips_df(
        spark,
        *(
            make_feeder_trip(n, feeder, make_timestamp(hour))
            for n, (feeder, hour) in enumerate(starts)
        ),
    )
    ranked_df = feeders.worst_feeders(trips_df, k=2)
    assert collect_sorted_rows(
        ranked_df, "rank", "feeder", "trips", "mean_gap_hours"
    ) == [
        (1, "A", 2, 6),
        (2, "B", 2, 3),
    ]


def test_impact_is_rolled_up_by_level_and_split_into_hourly_buckets(spark):
    trips_df = create_trips_df(
        spark,
        make_feeder_trip(
            1,
            "F",
            make_timestamp(9, 30),
            150,
            total_connected_consumers="10",
            load_mw="2",
        ),
        make_feeder_trip(
            2,
            "G",
            make_timestamp(10),
            30,
            total_connected_consumers="50",
            load_mw="4",
            division_name="D",
        ),
        make_feeder_trip(
            3,
            "H",
            make_timestamp(10, 30),
            30,
            total_connected_consumers="40",
            division_name="D",
        ),
        make_feeder_trip(
            4, "H", make_timestamp(10), 0, total_connected_consumers="999"
        ),
    )
    assert [
        row[1:] for row in collect_sorted_rows(impact.interruption_impact(trips_df))
    ] == [
        (None, None, 3, 100, 4200, 7, 42),
        ("Unknown", None, 3, 100, 4200, 7, 42),
        ("Unknown", "D", 2, 90, 2700, 2, 30),
        ("Unknown", "Unknown", 1, 10, 1500, 5, 150),
    ]
    assert [
        row[1:] for row in collect_sorted_rows(impact.hourly_energy_loss(trips_df))
    ] == [
        (make_timestamp(9), 1, 30, 1),
        (make_timestamp(10), 3, 120, 4),
        (make_timestamp(11), 1, 60, 2),
    ]
    # Trip 3 starts exactly when trip 2 ends, so peak concurrency is 2, first reached at 10:00.
    assert collect_sorted_rows(impact.concurrent_trips_peak(trips_df)) == [
        ("Unknown", 2, make_timestamp(10), 60)
    ]


def test_boundary_age_falls_in_older_band(spark):
    midnight = datetime(2024, 4, 4)
    ages = [-1, 0, 59, 60, 240, 1439, 1440]
    rows = (
        make_feeder_trip(age, "F", midnight - timedelta(minutes=age), status="LIVE")
        for age in ages
    )
    aging_df = impact.live_outage_aging(
        union_reports(create_permits_df(spark), create_trips_df(spark, *rows))
    )
    assert dict(collect_sorted_rows(aging_df, "age_band", "n")) == {
        "future": 1,
        "under_1h": 2,
        "1h_to_4h": 1,
        "4h_to_24h": 2,
        "over_24h": 1,
    }


def test_feeder_with_permit_and_trip_is_counted_once_using_max_values(spark):
    issued_permit = make_feeder_permit(1, "F", "09:00", status="ISSUED") | {
        "no_of_cons_affected": "30",
        "load_mw": "1",
    }
    live_cells = {"status": "LIVE", "total_connected_consumers": "20", "load_mw": "3"}
    rows = (
        make_feeder_trip(n, feeder, make_timestamp(9), **live_cells)
        for n, feeder in enumerate(["F", "", None])
    )
    trips_df = create_trips_df(spark, *rows)
    overlap_df = impact.live_impact_overlap(
        union_reports(create_permits_df(spark, issued_permit), trips_df)
    )
    assert [row[1:] for row in collect_sorted_rows(overlap_df)] == [(90, 70, 10, 9, 1)]


def test_rolling_window_uses_calendar_days_and_spike_must_exceed_threshold(spark):
    trips_per_day = {1: 2, 2: 1, 7: 1, 8: 7, 15: 8}
    rows = [
        make_feeder_trip(
            100 * day + n, "F", make_timestamp(9), report_date=date(2024, 4, day)
        )
        for day, count in trips_per_day.items()
        for n in range(count)
    ]
    trips_df = create_trips_df(spark, *rows)
    rolling_df = trends.rolling_outage_trend(
        union_reports(create_permits_df(spark), trips_df)
    )
    assert collect_sorted_rows(
        rolling_df, "day(report_date)", "trips_7d", "trips_change"
    ) == [
        (1, 2, None),
        (2, 3, None),
        (7, 4, None),
        (8, 9, 3.5),
        (15, 8, 8 / 9 - 1),
    ]
    spikes_df = trends.trip_spike_days(trips_df).filter("is_spike")
    assert collect_sorted_rows(spikes_df, "trips", "median_trips", "mad") == [(8, 2, 1)]


def test_duration_percentiles_are_not_interpolated(spark):
    durations = [-10, 0, 10, 10, 20, 30, 40, 50, 60, 790]
    trips_df = create_trips_df(
        spark,
        *(
            make_feeder_trip(n, "F", make_timestamp(9), minutes)
            for n, minutes in enumerate(durations)
        ),
    )
    assert collect_sorted_rows(trends.duration_percentiles(trips_df)) == [
        ("Unknown", "A", 10, 100, 20, 60, 790)
    ]
