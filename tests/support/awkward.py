"""Generate small input tables with far more dirty values and ties than real exports.

All values are synthetic, and many are deliberately malformed. Names have low cardinality and
timestamps are coarse-grained, so duplicate keys, adjacent intervals and tied ranks are common.
"""

import random
from datetime import date, datetime, timedelta

from outagelens.operators.drilldown import VIEW_PREDICATES
from tests.support.xlsx_files import build_workbook

CIRCLES = [
    "NORTH",
    "NORTH",
    "NORTH",
    "north",
    "NORTH ",
    "SÜD",
    "Unknown",
    "ALL",
    "",
    None,
]
DIVISIONS = ["CENTRAL", "CENTRAL", "HILLS", "Ｚ", "😀", "Unknown", " ", "", None]
ISOLATIONS = ["FEEDER", "DT", "dt", "", None]
SUBSTATIONS = [
    "ABC",
    "ABC",
    "ABC",
    "abc ",
    "ABD",
    "ABDE",
    "BDE",
    "BAC",
    "A😀C",
    "Z",
    " ",
    "",
    None,
]
FEEDERS = ["F1", "F1", "F1", "F2", "f2", "F3", "", None]
OUTAGE_TYPES = ["PLANNED", "PLANNED", "Planned ", "EMERGENCY", "Unknown", " ", "", None]
STATUSES = [
    "ISSUED",
    "\tissued\u00a0",
    "LIVE",
    "\ufeffLive\n",
    "NOT ISSUED",
    "CLOSED",
    " ",
    None,
]
NUMBERS = [
    *(
        "7",
        "120",
        "0.125",
        "2.25 MW",
        "1,234",
        " 12,34,567 ",
        "1,23",
        ".5",
        "5.",
        "-2",
        "+3",
    ),
    *(
        "1e3x",
        "1e",
        "1e22",
        "1e400",
        "\u00a04",
        "0",
        ".",
        "NaN",
        "Infinity",
        "٣",
        "",
        None,
    ),
]
REMARKS = [
    "Tree on LINE",
    'said "50%_off"\n<b>',
    "log\\sheet .*",
    "CAFÉ Ω",
    "-",
    "",
    None,
]
INVALID_TIMESTAMPS = ["31/02/2024 10:00", "10/03/2024 24:00", "soon", " ", "", None]
DATE_FORMATS = ["%d/%m/%Y", "%d-%m-%Y", "%d.%m.%y", "%Y-%m-%d", "%d-%b-%Y"]
TIME_FORMATS = ["%H:%M:%S", "%H:%M", "%I:%M %p", "%H:%M:%S.%f"]

# The second day has a DST gap in the test time zone, and the third day starts a new week.
FIRST_DAY = datetime(2024, 3, 9)
REPORT_DATES = [
    date(2024, 3, 9),
    date(2024, 3, 10),
    date(2024, 3, 11),
    date(2024, 3, 18),
]

_COMMON_HEADERS = [
    "RECORD NO",
    "CIRCLE NAME",
    "DIVISION NAME",
    "STATUS",
    "LOAD (MW)",
    "GSS/PSS NAME",
]
HEADERS = {
    "permit": [
        *_COMMON_HEADERS,
        "PTW ISSUED DATE",
        "PTW ISSUED TIME",
        "OUTAGE TYPE",
        "ISOLATION",
    ],
    "trip": [*_COMMON_HEADERS, "START TIME", "Restoration Time", "ISOLATION"],
}
DECOY_HEADERS = [
    "SUB DIVISION",
    "UPLOADED\nBY",
    "SHIFT",
    "hour",
    "STATUS",
    "Customers",
    "column_3",
    None,
]


def generate_tables(seed=7):
    chance = random.Random(seed)
    files, rows = _generate_runs(chance)
    return {
        "permit_rows": _generate_archive(chance, _random_permit, 500),
        "trip_rows": _generate_archive(chance, _random_trip, 400),
        "report_files": files,
        "sheet_rows": rows,
        "seen_files": [
            {"path": file["path"], "seen_at": FIRST_DAY}
            for file in chance.choices(files, k=40)
        ],
        "workbooks": [
            {**file, "content": _generate_file_content(chance, file, rows)}
            for file in files
        ],
        "saved_views": [_random_view(chance, view_id) for view_id in range(40)],
    }


def _random_timestamp(chance):
    offset_seconds = chance.choice([0] * 8 + [0.25, 59])
    return FIRST_DAY + timedelta(
        minutes=30 * chance.randrange(144), seconds=offset_seconds
    )


def _random_end_time(chance, start):
    return start + timedelta(
        minutes=chance.choice([-30, 0, 1, 30, 30, 30, 60, 90] * 4 + [3000])
    )


def _format_timestamp(chance, timestamp):
    if chance.random() < 0.1:
        return chance.choice(INVALID_TIMESTAMPS)
    return timestamp.strftime(
        f"{chance.choice(DATE_FORMATS)} {chance.choice(TIME_FORMATS)}"
    )


def _random_common_cells(chance):
    return {
        "record_no": chance.choice([f"R{chance.randrange(150)}"] * 8 + ["", None]),
        "circle_name": chance.choice(CIRCLES),
        "division_name": chance.choice(DIVISIONS),
        "gss_pss_name": chance.choice(SUBSTATIONS),
        "feeder_name": chance.choice([*FEEDERS, *[f"G{chance.randrange(90)}"] * 5]),
        "isolation_type": chance.choice(ISOLATIONS),
        "status": chance.choice(STATUSES),
        "load_mw": chance.choice(NUMBERS),
    }


def _random_permit(chance):
    issued_at = _random_timestamp(chance)
    issued_date = issued_at.strftime(
        chance.choice([*DATE_FORMATS, "%Y-%m-%d 00:00:00"])
    )
    issued_time = issued_at.strftime(chance.choice(TIME_FORMATS))
    return {
        **_random_common_cells(chance),
        "outage_type": chance.choice(OUTAGE_TYPES),
        "ptw_issued_date": chance.choice(
            [issued_date] * 30 + ["10/03/2204", "10/03/1024", "", None]
        ),
        "ptw_issued_time": chance.choice([issued_time] * 30 + [" ", "24:00", None]),
        "ptw_returned_at": _format_timestamp(
            chance, _random_end_time(chance, issued_at)
        ),
        "work_description": chance.choice(REMARKS),
        "backfeed_feeder": chance.choice([f"G{chance.randrange(200)}", "", None, None]),
        "previous_record_no": chance.choice(
            [f"R{chance.randrange(155)}"] * 12 + ["", None]
        ),
        "no_of_cons_affected": chance.choice(NUMBERS),
    }


def _random_trip(chance):
    start = _random_timestamp(chance)
    return {
        **_random_common_cells(chance),
        "circle_name": chance.choice([*CIRCLES, "TRIPS ONLY"]),
        "division_name": chance.choice([*DIVISIONS, "TRIPS ONLY"]),
        "interruption_start_time": _format_timestamp(chance, start),
        "interruption_end_time": _format_timestamp(
            chance, _random_end_time(chance, start)
        ),
        "remarks": chance.choice(REMARKS),
        "total_connected_consumers": chance.choice(NUMBERS),
    }


def _generate_archive(chance, make_cells, num_rows):
    rows = []
    for row_number in range(1, num_rows + 1):
        day = chance.choice(REPORT_DATES)
        metadata = {"source_file": f"{chance.choice('bZé')}/{day}", "report_date": day}
        is_duplicate = rows and chance.random() < 0.05
        row = rows[-1] if is_duplicate else {**metadata, **make_cells(chance)}
        rows.append({**row, "source_row": row_number})
    undated_row = {
        "source_file": "undated",
        "source_row": 1,
        "report_date": date(2024, 3, 20),
    }
    return [*rows, undated_row]


def _layout(chance, report):
    headers = list(HEADERS.get(report, _COMMON_HEADERS))
    if chance.random() < 0.4:
        del headers[chance.randrange(1, len(headers))]
    for extra_header in chance.sample(DECOY_HEADERS, chance.randrange(4)):
        headers.insert(chance.randrange(1, len(headers) + 1), extra_header)
    min_columns = chance.choice([0, 0, 0, 31, 32, 33])
    headers += [
        chance.choice(["FIELD", "STATUS", None])
        for _ in range(len(headers), min_columns)
    ]
    return chance.choice([headers] * 15 + [[], None])


def _random_sheet_row(chance, headers):
    timestamp = _random_timestamp(chance)
    values_by_header = {
        "RECORD NO": ["A", "B", "C", "D", "a", "", None],
        "CIRCLE NAME": CIRCLES,
        "DIVISION NAME": DIVISIONS,
        "GSS/PSS NAME": SUBSTATIONS,
        "ISOLATION": ISOLATIONS,
        "OUTAGE TYPE": OUTAGE_TYPES,
        "STATUS": STATUSES,
        "PTW ISSUED DATE": [f"{timestamp:%d/%m/%Y}"] * 8 + [None],
        "PTW ISSUED TIME": [f"{timestamp:%H:%M}"] * 8 + [" "],
        "START TIME": [_format_timestamp(chance, timestamp)],
        "Restoration Time": [
            _format_timestamp(chance, _random_end_time(chance, timestamp))
        ],
    }
    return [
        chance.choice(values_by_header.get(header, NUMBERS))
        for header in headers or _COMMON_HEADERS
    ]


def _generate_next_export(chance, report, headers, rows):
    """Return the next run's export: often unchanged, otherwise with a new layout or modified rows."""
    change = chance.choice(
        ["none"] * 6 + ["layout", "add", "add", "edit", "drop", "shuffle"]
    )
    if change == "layout" or rows is None:
        headers = _layout(chance, report)
        return headers, [
            _random_sheet_row(chance, headers) for _ in range(chance.randrange(7))
        ]
    if change == "shuffle":
        return headers, chance.sample(rows, len(rows))
    retained_rows = rows[1:] if change in ("edit", "drop") else rows
    added_rows = [chance.choice([*rows[:1], _random_sheet_row(chance, headers)])]
    return headers, (
        retained_rows + added_rows if change in ("add", "edit") else retained_rows
    )


def _generate_runs(chance):
    files, sheet_rows = [], []
    for feed_id, day in ((feed, day) for feed in (1, 2, 3) for day in REPORT_DATES):
        exports = {}
        for run_id in sorted(chance.sample(range(1, 50), chance.randint(1, 9))):
            extra_reports = chance.choices(
                ["permit", "trip", "Trip", None], k=chance.choice([0, 0, 1])
            )
            for report in ["permit", "trip", *extra_reports]:
                exports[report] = _generate_next_export(
                    chance, report, *exports.get(report, (None, None))
                )
                headers, rows = exports[report]
                file_id = len(files) + 1
                extension = chance.choice(
                    [".xlsx"] * 20 + [".xlsx.crdownload", ".XLSX", ".pdf"]
                )
                delay_seconds = 300 * run_id + chance.choice(
                    [0, 0, 0, 120, 120.5, 300, 90_000]
                )
                files.append(
                    {
                        "file_id": file_id,
                        "path": f"landing/{file_id}{extension}",
                        "feed_id": feed_id,
                        "report_date": day,
                        "run_id": run_id,
                        "report": report,
                        "modified_at": FIRST_DAY
                        + timedelta(days=1, seconds=delay_seconds),
                        "size_bytes": 1,
                        "headers": headers,
                    }
                )
                row_step = chance.choice([1, 1, 3, 40_000])
                sheet_rows += [
                    {
                        "file_id": file_id,
                        "source_row": 1 + index * row_step,
                        "cells": cells,
                    }
                    for index, cells in enumerate(rows)
                ]
    orphan_row = {"file_id": -1, "source_row": 1, "cells": []}
    return files, [*sheet_rows, orphan_row]


def _generate_file_content(chance, file, sheet_rows):
    rows = (row["cells"] for row in sheet_rows if row["file_id"] == file["file_id"])
    content = build_workbook(file["headers"] or [], *rows)
    return chance.choice(
        [content] * 20 + [content[:200], b"", b"<html>Session expired</html>"]
    )


def _random_view(chance, view_id):
    return {
        "view_id": view_id,
        "circle": chance.choice([*CIRCLES, "TRIPS ONLY", "NOWHERE", *[None] * 8]),
        "division": chance.choice([*DIVISIONS, *[None] * 12]),
        "isolation_type": chance.choice([*ISOLATIONS, *[None] * 5]),
        "view_name": chance.choice(
            [*VIEW_PREDICATES, *VIEW_PREDICATES, "no such view"]
        ),
        "search_text": chance.choice(
            ["line", "%_", ".*", "\\", "é ω", " ", "northc", "", None]
        ),
    }
