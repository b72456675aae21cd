"""Build small input tables of synthetic test data."""

import uuid
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from outagelens.sources.schemas import SCHEMAS

DAY = date(2024, 4, 3)

PERMIT_HEADERS = [
    "RECORD NO",
    "CIRCLE NAME",
    "STATUS",
    "PTW ISSUED DATE",
    "PTW ISSUED TIME",
    "NO. OF CONS. AFFECTED",
]
TRIP_HEADERS = [
    "RECORD NO",
    "CIRCLE NAME",
    "STATUS",
    "START TIME",
    "END TIME",
    "CONSUMERS",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}


def create_arrow_table(table_name, rows):
    """Create an Arrow input table from dictionaries, filling missing columns with null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def add_file(data_dir, table_name, rows):
    """Append a Parquet file to an input table and return its path."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(create_arrow_table(table_name, rows), path)
    return path


def write_tables(data_dir, files=1, **tables):
    """Write all input tables, splitting rows round-robin across files. Omitted tables are empty."""
    for table_name in SCHEMAS:
        for index in range(files):
            add_file(data_dir, table_name, tables.get(table_name, [])[index::files])
    return str(data_dir)


def make_permit(source_row, time="10:00", day="03/04/2024", **cells):
    metadata = {
        "source_file": "permits.xlsx",
        "source_row": source_row,
        "report_date": DAY,
    }
    return {**metadata, "ptw_issued_date": day, "ptw_issued_time": time, **cells}


def make_trip(source_row, start="03/04/2024 10:00", end=None, **cells):
    metadata = {
        "source_file": "trips.xlsx",
        "source_row": source_row,
        "report_date": DAY,
    }
    return {
        **metadata,
        "interruption_start_time": start,
        "interruption_end_time": end,
        **cells,
    }


def make_report_file(run_id, report, **overrides):
    """Build a ``report_files`` row for feed 1. The file ID is ``run_id * 10``, plus 1 for trips."""
    return {
        "file_id": run_id * 10 + (report == "trip"),
        "path": f"landing/{run_id}/{report}.xlsx",
        "feed_id": 1,
        "report_date": DAY,
        "run_id": run_id,
        "report": report,
        "modified_at": datetime(2024, 4, 3, 10, run_id),
        "size_bytes": 1,
        "headers": PERMIT_HEADERS if report == "permit" else TRIP_HEADERS,
        **overrides,
    }


def permit_cells(record_no, status="ISSUED", time="10:00", consumers="10"):
    return [record_no, "NORTH", status, "03/04/2024", time, consumers]


def make_trip_cells(record_no, status="LIVE", end=None, consumers="100"):
    return [record_no, "NORTH", status, "03/04/2024 09:00", end, consumers]


def make_sheet_rows(file_id, *rows):
    """Build the ``sheet_rows`` records for one file."""
    return [
        {"file_id": file_id, "source_row": row_number, "cells": cells}
        for row_number, cells in enumerate(rows, start=1)
    ]
