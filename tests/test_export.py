"""Test that JSON records and page payloads round-trip to their source rows."""

import gzip
import json
import re
from datetime import datetime
from pathlib import Path

import pytest

from outagelens.jobs import archive, publishing
from outagelens.queries import preparation, refresh
from outagelens.sources.schemas import CELL_COLUMNS
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    create_df,
    make_report_file,
    make_permit,
    permit_cells,
    make_sheet_rows,
    make_trip,
    write_tables,
)

AS_OF = datetime(2024, 4, 4, 0, 5)


def get_derived_fields(row):
    def format_timestamp(ts):
        return ts and ts.isoformat(" ")

    if row["report"] == "permit":
        time_fields = {"datetime": format_timestamp(row["event_ts"])}
    else:
        duration = row["duration_min"] and pytest.approx(row["duration_min"])
        time_fields = {
            "start_dt": format_timestamp(row["event_ts"]),
            "end_dt": format_timestamp(row["end_ts"]),
        }
        time_fields["duration_min"] = duration
    return {**time_fields, "shift": row["shift"], "hour": row["hour"]}


def parse_json_strict(text):
    def reject_duplicate_keys(pairs):
        assert len(dict(pairs)) == len(pairs)
        return dict(pairs)

    return json.loads(text, object_pairs_hook=reject_duplicate_keys)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_json_records_contain_all_cells_and_derived_fields(
    spark, data_dirs, expected, output, data
):
    records = collect_sorted_rows(
        preparation.json_records(spark, data_dirs[data], output)
    )

    raw_cells = {
        (report, row["source_file"], row["source_row"]): {
            name: row[name] for name in CELL_COLUMNS[report]
        }
        for report in CELL_COLUMNS
        for row in expected[data].query(f"FROM {report}_rows").to_pylist()
    }
    expected_records = {}
    for row in expected[data].table("outages").to_pylist():
        key = (row["report"], row["source_file"], row["source_row"])
        expected_records[key] = [
            *raw_cells[key].items(),
            *get_derived_fields(row).items(),
        ]
    assert {
        record[:3]: list(parse_json_strict(record[3]).items()) for record in records
    } == expected_records
    stored_df = archive.open_json_store(spark, output).read("records")
    assert collect_sorted_rows(stored_df, "report", "json") == sorted(
        (r[0], r[3]) for r in records
    )


def test_rerun_overwrites_json_export(spark, output):
    permits_df = create_df(
        spark, "permit_rows", [make_permit(1, work_description="CAFÉ\nΩ")]
    )
    archive.export_json(
        permits_df, create_df(spark, "trip_rows", [make_trip(1)]), output
    )
    archive.export_json(permits_df, create_df(spark, "trip_rows", []), output)

    assert collect_sorted_rows(
        archive.open_json_store(spark, output).read("records"), "report"
    ) == [("permit",)]
    lines = (
        next(Path(output).glob("records/*/report=permit/*.txt"))
        .read_text("utf-8")
        .splitlines()
    )
    assert len(lines) == 1 and "CAFÉ\\nΩ" in lines[0]


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_page_payloads_contain_all_data_for_each_current_run(
    spark, data_dirs, expected, data
):
    pages = refresh.page_payloads(spark, data_dirs[data]).collect()

    reference = expected[data]
    files = reference.rows(
        """SELECT feed_id, report_date, run_id, report, file_id, headers, places
           FROM run_files JOIN shown_columns USING (file_id) WHERE is_current""",
        *("run_files", "shown_columns"),
    )
    rows = reference.query(
        "FROM conform_report JOIN sheet_rows USING (file_id, source_row) ORDER BY source_row",
        ["conform_report"],
    ).to_pylist()
    bindings = reference.rows(
        "SELECT file_id, role, position FROM bindings WHERE position IS NOT NULL",
        "bindings",
    )

    assert 2 * len(pages) == len(files)
    for *run_key, report, file_id, headers, column_numbers in files:
        (page,) = (page for page in pages if list(page[:3]) == run_key)
        payload = parse_json_strict(page.payload)
        file_rows = [row for row in rows if row["file_id"] == file_id]
        assert payload["as_of"] == "2024-04-15 00:05:00"
        role_positions = {
            role: position
            for bound_file_id, role, position in bindings
            if bound_file_id == file_id
        }
        assert payload["roles"][report].keys() == role_positions.keys()
        column_positions = [
            (payload["roles"][report][role], position)
            for role, position in role_positions.items()
        ]
        column_positions += zip(
            payload[f"{report}_columns"],
            (number - 1 for number in column_numbers),
            strict=True,
        )
        for name, position in column_positions:
            assert name == headers[position] or re.fullmatch(
                f"column_+{position}", name
            )
        assert page[f"{report}_records"] == len(file_rows)
        for record, row in zip(payload[f"{report}s"], file_rows, strict=True):
            assert_record_matches_row(record, row, headers or [])
            assert all(
                list(record)[position] == name for name, position in column_positions
            )
        if report == "permit":
            circles = sorted({row["circle"] for row in file_rows} - {None})
            assert payload["circles"] == page.circles == circles


def assert_record_matches_row(record, row, headers):
    derived_fields = get_derived_fields(row)
    cells = row["cells"] + [None] * (len(headers) - len(row["cells"]))
    assert list(record.values()) == [*cells, *derived_fields.values()]
    assert list(record)[len(cells) :] == list(derived_fields)
    for header, name in zip(headers, record):
        if (
            header is not None
            and headers.count(header) == 1
            and header not in derived_fields
        ):
            assert name == header


def test_large_page_preserves_row_order_and_overwrites_previous_page(spark, output):
    record_numbers = [str(number) for number in range(3000)]
    rows_df = create_df(
        spark, "sheet_rows", make_sheet_rows(20, *map(permit_cells, record_numbers))
    )
    for run_id in (1, 2):
        files_df = create_df(
            spark,
            "report_files",
            [make_report_file(run_id, "permit"), make_report_file(run_id, "trip")],
        )
        publishing.publish_pages(files_df, rows_df.repartition(5), output, AS_OF)

    ((payload_json,),) = collect_sorted_rows(
        publishing.open_page_store(spark, output).read("pages"), "payload"
    )
    assert [
        record["RECORD NO"] for record in parse_json_strict(payload_json)["permits"]
    ] == record_numbers
    assert parse_json_strict(payload_json)["trips"] == []


def test_role_resolves_to_bound_cell_with_duplicate_headers(spark, output):
    headers = ["REMARKS", *[None] * 30, "REMARKS"]
    files_df = create_df(
        spark,
        "report_files",
        [make_report_file(1, "permit"), make_report_file(1, "trip", headers=headers)],
    )
    rows_df = create_df(
        spark, "sheet_rows", make_sheet_rows(11, ["a remark", *[None] * 30, "250"])
    )
    payload = parse_json_strict(
        publishing.publish_pages(files_df, rows_df, output, AS_OF).first().payload
    )
    assert payload["trips"][0][payload["roles"]["trip"]["consumers"]] == "250"


def test_json_export_is_compressed_and_contains_all_returned_records(
    spark, tmp_path, output
):
    permits = [make_permit(n, work_description="CAFÉ") for n in range(500)]
    records_df = preparation.json_records(
        spark, write_tables(tmp_path, permit_rows=permits), output
    )
    compressed_bytes = b"".join(
        map(Path.read_bytes, Path(output).glob("records/*/report=permit/part-*"))
    )
    lines = gzip.decompress(compressed_bytes).decode().splitlines()
    assert len(lines) == 500 and len(compressed_bytes) < sum(map(len, lines)) / 5
    assert sorted(lines) == sorted(row.json for row in records_df.collect())
    stored_df = archive.open_json_store(spark, output).read("records")
    assert collect_sorted_rows(stored_df, "json") == collect_sorted_rows(
        records_df, "json"
    )
