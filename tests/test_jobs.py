"""Test that batch jobs are idempotent and independent of input batching and order."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from outagelens.jobs import archive, history, publishing, records, refresh
from outagelens.operators.runs import get_complete_runs
from outagelens.queries import refresh as queries
from outagelens.queries.inputs import Inputs
from outagelens.sources import xlsx
from tests.support import awkward
from tests.support.compare import Expected, assert_same_table, collect_sorted_rows
from tests.support.tables import (
    DAY,
    create_df,
    make_report_file,
    make_permit,
    permit_cells,
    make_sheet_rows,
    write_tables,
)
from tests.support.xlsx_files import build_workbook

AS_OF = datetime(2024, 3, 10, 2, 30)
NEXT_DAY = date(2024, 4, 4)


def list_data_files(output, dataset):
    return set(Path(output).rglob(f"{dataset}/**/*.parquet"))


def test_reload_overwrites_date_partition_even_with_no_valid_rows(spark, output):
    def load(*rows):
        store = archive.load_permits(create_df(spark, "permit_rows", rows), output)
        return collect_sorted_rows(store.read("permits"), "source_row")

    assert load(make_permit(1), make_permit(2, report_date=NEXT_DAY)) == [(1,), (2,)]
    assert load(make_permit(1), make_permit(3)) == [(1,), (2,), (3,)]
    assert load(make_permit(1, time="unreadable")) == [(2,)]


def test_quarantine_preserves_all_cells(spark, output):
    permits_df = create_df(
        spark,
        "permit_rows",
        [make_permit(1), make_permit(2, time=" ", field_20="kept")],
    )
    store = archive.quarantine_undated(
        permits_df, create_df(spark, "trip_rows", []), output
    )
    assert collect_sorted_rows(
        store.read("undated"), "reason", "size(cells)", "cells.field_20"
    ) == [("missing", 33, "kept")]


def test_date_partition_matches_day_processed_in_isolation(
    spark, data_dirs, output, tmp_path
):
    day = awkward.REPORT_DATES[1]
    raw_dfs = Inputs(spark, data_dirs["awkward"]).raw_archive()
    archive.write_dashboard_tables(*raw_dfs, output, AS_OF)
    reload_dfs = (df.filter(col("report_date") == day) for df in raw_dfs)
    snapshot = archive.write_dashboard_tables(*reload_dfs, output, AS_OF).published()

    tables = awkward.generate_tables()
    single_day_tables = {
        name: [row for row in tables[name] if row["report_date"] == day]
        for name in ("permit_rows", "trip_rows")
    }
    reference = Expected(write_tables(tmp_path / "alone", **single_day_tables))
    manifest_entry = snapshot.manifest.filter(col("report_date") == day).first()
    for dataset in manifest_entry.n_rows:
        expected_table = reference.table(
            f"prepare_{dataset}" if dataset in ("permits", "trips") else dataset
        )
        stored_df = snapshot.read(dataset).filter(col("report_date") == day)
        assert_same_table(
            stored_df.select(expected_table.column_names).toArrow(), expected_table
        )
    assert len(manifest_entry.n_rows) == 9 and manifest_entry.as_of == AS_OF
    assert manifest_entry.roles["trip"]["consumers"] == "total_connected_consumers"
    assert manifest_entry.detail_columns["permit"][11] == "ptw_returned_at"


def test_history_is_independent_of_date_batching_and_order(
    spark, data_dirs, expected, output
):
    raw_dfs = Inputs(spark, data_dirs["awkward"]).raw_archive()
    day1, day2, day3, day4 = awkward.REPORT_DATES
    for dates in ([day4, day2], [day1], [day2, day3]):
        store = history.load_history(*raw_dfs, dates, output)
    stored_table = store.read("figures").toArrow()
    assert_same_table(stored_table, expected["awkward"].table("daily_kpi_history"))


def test_corrected_export_removes_stale_event_date(spark, output):
    empty_trips_df = create_df(spark, "trip_rows", [])
    for day in ("03/04/2023", "02/04/2024"):
        permits_df = create_df(spark, "permit_rows", [make_permit(1, day=day)])
        store = history.load_history(permits_df, empty_trips_df, [DAY], output)
    assert collect_sorted_rows(store.read("figures"), "event_date", "late_rows") == [
        (date(2024, 4, 2), 1)
    ]


def test_upsert_is_independent_of_batch_order(spark, data_dirs, expected, output):
    files_df, rows_df = Inputs(spark, data_dirs["awkward"]).decoded_runs()
    for batch_filter in ("run_id BETWEEN 15 AND 35", "run_id > 30", "run_id < 20"):
        store = records.upsert_records(
            get_complete_runs(files_df).filter(batch_filter), rows_df, output
        )

    reference = expected["awkward"]
    merged_df = store.read("records").drop("source_row")
    assert_same_table(merged_df.toArrow(), reference.table("upsert_records"))
    assert collect_sorted_rows(
        store.read("unnumbered"), "file_id", "source_row"
    ) == reference.rows(
        "SELECT file_id, source_row FROM run_rows WHERE coalesce(record_no, '') = '' ORDER BY ALL",
        "run_rows",
    )


def test_publish_skips_unchanged_runs_and_is_idempotent(spark, output):
    a, b = permit_cells("A"), permit_cells("B")
    undated = permit_cells("C", time=None)
    rows_df = create_df(
        spark,
        "sheet_rows",
        make_sheet_rows(10, a, b)
        + make_sheet_rows(20, a, undated, [*b, None])
        + make_sheet_rows(30, b, a),
    )

    def publish(*run_ids):
        files = [
            make_report_file(run_id, report)
            for run_id in run_ids
            for report in ("permit", "trip")
        ]
        store = publishing.publish_runs(
            create_df(spark, "report_files", files), rows_df, output
        )
        return store.published()

    publish(1)
    initial_files = list_data_files(output, "records")
    publish(1, 2)
    assert list_data_files(output, "records") == initial_files

    snapshot = publish(1, 2, 3)
    assert collect_sorted_rows(snapshot.read("records"), "run_id") == [
        (1,),
        (1,),
        (3,),
        (3,),
    ]
    assert collect_sorted_rows(
        snapshot.manifest, "run_id", "action", "serving_run_id", "is_current"
    ) == [
        (1, "published", 1, False),
        (2, "skipped", 1, False),
        (3, "published", 3, True),
    ]
    assert publish(1, 2, 3).number == snapshot.number


def make_download(run_id, report, *rows, **overrides):
    file = make_report_file(run_id, report)
    return {**file, "content": build_workbook(file["headers"], *rows), **overrides}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def decoded(request, data_dirs, expected, tmp_path_factory):
    """Return a data directory and a SQL reference over its decoded workbooks (size 0 = corrupt)."""
    files, sheet_rows = [], []
    for file in expected[request.param].query("FROM workbooks").to_pylist():
        try:
            rows, size = dict(xlsx.sheet_rows(file["content"])), 1
        except xlsx.CORRUPT_FILE_ERRORS:
            rows, size = {}, 0
        files.append({**file, "headers": rows.pop(0, None), "size_bytes": size})
        sheet_rows += [
            {**file, "source_row": n, "cells": cells} for n, cells in rows.items()
        ]
    decoded_dir = tmp_path_factory.mktemp("decoded")
    views = expected[request.param].query("FROM saved_views").to_pylist()
    write_tables(
        decoded_dir, report_files=files, sheet_rows=sheet_rows, saved_views=views
    )
    return data_dirs[request.param], Expected(decoded_dir)


def test_refresh_uses_latest_valid_run(spark, decoded):
    data_dir, reference = decoded
    expected_sql = """
        SELECT * EXCLUDE (live_change) FROM snapshot_kpi_timeline
        ANTI JOIN (FROM report_files SEMI JOIN run_files USING (file_id) WHERE size_bytes = 0)
            USING (feed_id, report_date, run_id)
        QUALIFY run_id = max(run_id) OVER (PARTITION BY feed_id, report_date)
    """
    assert_same_table(
        queries.refresh_dashboard(spark, data_dir).toArrow(),
        reference.query(expected_sql, ["snapshot_kpi_timeline"]),
    )


def test_ingestion_reports_outcome_for_every_file(spark, decoded):
    data_dir, reference = decoded
    expected_sql = """
        SELECT file_id,
            CASE WHEN file_id NOT IN (SELECT file_id FROM finished_reports) THEN 'ignored'
                 WHEN size_bytes = 0 THEN 'unreadable' ELSE 'loaded' END AS outcome,
            if(outcome = 'loaded', count(cells), NULL) AS rows_read,
            if(outcome = 'loaded', count(is_live), NULL) AS rows_kept,
            if(outcome = 'loaded', count(*) FILTER (is_live), NULL) AS live_rows
        FROM report_files
        LEFT JOIN sheet_rows USING (file_id)
        LEFT JOIN conform_report USING (file_id, source_row)
        GROUP BY file_id, outcome
    """
    assert_same_table(
        queries.ingest_workbooks(spark, data_dir).toArrow(),
        reference.query(expected_sql, ["conform_report", "finished_reports"]),
    )


def test_published_pages_and_served_views_match_decoded_workbooks(
    spark, decoded, output
):
    data_dir, reference = decoded
    outcomes_sql = """
        SELECT s.feed_id, s.report_date, s.run_id,
            coalesce(['unreadable', 'ok'][p.size_bytes + 1], 'missing') AS permit_state,
            coalesce(['unreadable', 'ok'][t.size_bytes + 1], 'missing') AS trip_state,
            CASE WHEN permit_state != 'ok' OR trip_state != 'ok' THEN 'failed'
                 WHEN s.run_id = max(if(p.size_bytes + t.size_bytes = 2, s.run_id, NULL))
                     OVER (PARTITION BY s.feed_id, s.report_date) THEN 'published'
                 ELSE 'superseded' END AS outcome
        FROM complete_snapshots s
        LEFT JOIN report_files p ON p.file_id = permit_file_id
        LEFT JOIN report_files t ON t.file_id = trip_file_id
    """
    expected_table = reference.query(outcomes_sql, ["complete_snapshots"])
    runs = queries.publish_pages(spark, data_dir, output).toArrow()
    assert_same_table(runs.select(expected_table.column_names), expected_table)

    served_df = queries.serve_dashboard(spark, data_dir, output)
    actual_rows = collect_sorted_rows(
        served_df, "feed_id", "report_date", "run_id", "view_id", "total"
    )
    ((view_count,),) = reference.rows("SELECT count(*) FROM saved_views")
    assert len(actual_rows) == view_count * runs["outcome"].to_pylist().count(
        "published"
    )
    expected_totals = reference.rows(
        """SELECT feed_id, report_date, run_id, view_id, coalesce(max(total), 0)
           FROM (FROM complete_snapshots, saved_views WHERE is_current)
           LEFT JOIN current_detail_pages USING (feed_id, report_date, view_id) GROUP BY ALL""",
        *("complete_snapshots", "current_detail_pages"),
    )
    published_keys = {row[:3] for row in actual_rows}
    assert {row for row in expected_totals if row[:3] in published_keys} <= set(
        actual_rows
    )


def test_refresh_and_reclaim_matches_python_replay_of_three_refreshes(spark, decoded):
    data_dir, reference = decoded
    valid_rows_sql = """SELECT file_id, cells FROM sheet_rows
              SEMI JOIN conform_report USING (file_id, source_row) ORDER BY source_row"""
    rows_by_file = defaultdict(list)
    files_by_feed_day = defaultdict(list)
    for file_id, cells in reference.rows(valid_rows_sql, "conform_report"):
        rows_by_file[file_id].append(cells)
    for file in reference.query(
        "FROM report_files ORDER BY modified_at, file_id"
    ).to_pylist():
        files_by_feed_day[file["feed_id"], file["report_date"]].append(file)

    def get_latest_valid_run(files):
        runs = defaultdict(dict)
        for file in files:
            if ".xls" in file["path"] and not file["path"].endswith(".crdownload"):
                runs[file["run_id"]][file["report"]] = file["size_bytes"] and file
        pairs = {
            run_id: [reports.get("permit"), reports.get("trip")]
            for run_id, reports in runs.items()
        }
        run_id = max(
            (run_id for run_id, pair in pairs.items() if all(pair)), default=None
        )
        return run_id, [
            (file["headers"] or [], rows_by_file[file["file_id"]])
            for file in pairs.get(run_id, [])
        ]

    expected_rows = []
    for (feed_id, day), files in files_by_feed_day.items():
        serving_run_id, content, seen_file_count, replaced = None, None, 0, False
        for refresh_number, hours in enumerate([15, 18, 10**6], start=1):
            cutoff = datetime(day.year, day.month, day.day) + timedelta(hours=hours)
            available_files = [file for file in files if file["modified_at"] < cutoff]
            (run_id, new_content), old_content, reclaimed = (
                get_latest_valid_run(available_files),
                content,
                replaced,
            )
            if run_id is not None and (
                serving_run_id is None or run_id >= serving_run_id
            ):
                serving_run_id, content = run_id, new_content
            replaced = old_content is not None and content != old_content
            totals = [len(rows) for _, rows in content] if content else [None, None]
            version_stats = (
                content != old_content,
                bool(content) + replaced,
                int(reclaimed),
            )
            if available_files:
                expected_rows.append(
                    (
                        refresh_number,
                        feed_id,
                        day,
                        len(available_files) - seen_file_count,
                        serving_run_id,
                        *totals,
                        *version_stats,
                    )
                )
            seen_file_count = len(available_files)
    assert collect_sorted_rows(queries.refresh_and_reclaim(spark, data_dir)) == sorted(
        expected_rows
    )
