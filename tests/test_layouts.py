"""Test role-to-column binding across different report layouts."""

from datetime import datetime

from outagelens.operators.charts import top_substations
from outagelens.operators.conform import conform_report
from outagelens.operators.layouts import BINDINGS, Binding, role_map
from outagelens.operators.selection import filter_circle
from outagelens.sources.frames import to_sheet_tables
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    create_df,
    make_report_file,
    permit_cells,
    make_sheet_rows,
)


def roles(spark, report, headers):
    bindings_df = role_map(
        create_df(spark, "report_files", [make_report_file(1, report, headers=headers)])
    )
    return {row.role: (row.method, row.position) for row in bindings_df.collect()}


def build_conformed_report(spark, files, rows):
    return conform_report(
        create_df(spark, "report_files", files), create_df(spark, "sheet_rows", rows)
    )


def test_header_order_takes_precedence_over_keyword_order(spark):
    bindings = roles(
        spark, "trip", [None, "Sub Division Status", "Uploaded By", "DIVISION", "MW"]
    )
    assert bindings["division"] == bindings["status"] == ("keyword", 1)
    assert bindings["load_mw"] == ("keyword", 2)
    assert bindings["circle"] == ("unbound", None)


def test_position_takes_precedence_over_keyword_when_in_range(spark):
    headers = ["ISOLATION", "CONSUMERS", *[None] * 30]
    bindings = roles(spark, "permit", headers)
    assert bindings["isolation_type"] == ("position", 31)
    assert bindings["consumers"] == ("keyword", 1)


def test_invalid_time_drops_row_but_missing_time_column_does_not(spark):
    files = [
        make_report_file(1, "permit"),
        make_report_file(1, "trip", headers=["NO", "STATUS", "END TIME"]),
    ]
    rows = make_sheet_rows(10, permit_cells("A"), permit_cells("B", time="late"))
    rows += make_sheet_rows(11, ["C", "live", "03/04/2024 10:00"])
    assert collect_sorted_rows(
        build_conformed_report(spark, files, rows),
        "record_no",
        "is_live",
        "event_ts",
        "end_ts",
    ) == [
        ("A", True, datetime(2024, 4, 3, 10), None),
        ("C", True, None, None),
    ]


def test_unbound_role_differs_from_null_cell(spark):
    files = [
        make_report_file(1, "permit", headers=["NO", "CIRCLE", "GSS"]),
        make_report_file(2, "permit", headers=["NO"]),
    ]
    records_df = build_conformed_report(
        spark,
        files,
        make_sheet_rows(10, ["null cell"]) + make_sheet_rows(20, ["no column"]),
    )
    assert collect_sorted_rows(filter_circle(records_df, "NORTH"), "record_no") == [
        ("no column",)
    ]
    assert collect_sorted_rows(top_substations(records_df)) == [(1, "Unknown", 1)]


def test_conforms_arbitrary_dataframe_with_custom_bindings(spark):
    headers = ["NO.", "n", "Crew's Zone", "STATUS", "STATUS", "NO. OF CONS. AFFECTED"]
    export_df = spark.createDataFrame(
        [("A", 7, "NORTH", "issued", "closed", 250)], headers
    )
    bindings = {
        **BINDINGS,
        "permit": {**BINDINGS["permit"], "circle": Binding(["crew's zone"])},
    }
    records_df = conform_report(
        *to_sheet_tables(export_df, "permit", row_number="n"), bindings
    )
    assert collect_sorted_rows(
        records_df, "source_row", "record_no", "circle", "is_live", "consumers"
    ) == [(7, "A", "NORTH", True, 250)]
