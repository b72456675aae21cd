"""Schema definitions for the input tables."""

from outagelens.reports import PERMIT, TRIP

# The data columns of an archived export, in source order. All are nullable strings.
CELL_COLUMNS = {
    PERMIT: (
        "record_no",
        "circle_name",
        "division_name",
        "gss_pss_name",
        "outage_type",
        "status",
        "ptw_issued_date",
        "ptw_issued_time",
        "load_mw",
        "feeder_name",
        "work_description",
        "ptw_returned_at",
        "backfeed_feeder",
        "previous_record_no",
        "area_type",
        *(f"field_{position}" for position in range(15, 31)),
        "isolation_type",
        "no_of_cons_affected",
    ),
    TRIP: (
        "record_no",
        "circle_name",
        "division_name",
        "status",
        "interruption_start_time",
        "interruption_end_time",
        "isolation_type",
        "load_mw",
        "gss_pss_name",
        "feeder_name",
        "cause",
        "remarks",
        "weather",
        "area_type",
        *(f"field_{position}" for position in range(14, 31)),
        "total_connected_consumers",
    ),
}

_LANDED_FILE_SCHEMA = (
    "file_id bigint, path string, feed_id bigint, report_date date, run_id bigint, "
    "report string, modified_at timestamp_ntz"
)


def _build_archive_schema(report: str) -> str:
    cell_ddl = ", ".join(f"{name} string" for name in CELL_COLUMNS[report])
    return f"source_file string, source_row bigint, report_date date, {cell_ddl}"


SCHEMAS = {
    "permit_rows": _build_archive_schema(PERMIT),
    "trip_rows": _build_archive_schema(TRIP),
    "report_files": f"{_LANDED_FILE_SCHEMA}, size_bytes bigint, headers array<string>",
    "sheet_rows": "file_id bigint, source_row bigint, cells array<string>",
    "seen_files": "path string, seen_at timestamp_ntz",
    "workbooks": f"{_LANDED_FILE_SCHEMA}, content binary",
    "feeder_register": (
        "entry_id bigint, feeder_name string, valid_from date, circle_name string, "
        "consumers_served bigint"
    ),
    "saved_views": (
        "view_id bigint, circle string, division string, isolation_type string, "
        "view_name string, search_text string"
    ),
}
