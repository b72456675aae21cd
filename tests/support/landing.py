"""Write synthetic report files to a landing directory."""

import os
from pathlib import Path

from tests.support.tables import DAY, PERMIT_HEADERS, TRIP_HEADERS, permit_cells
from tests.support.xlsx_files import build_workbook


def write_landing_file(landing, run_id, report, content, copy=0, feed=1, day=DAY):
    """Write a report file with a 1970 mtime, so ingestion cannot rely on new files being recent."""
    partition_dir = Path(
        landing, f"feed={feed}/report_date={day}/run_id={run_id}/report={report}"
    )
    partition_dir.mkdir(parents=True, exist_ok=True)
    path = partition_dir / f"export ({copy}).xlsx"
    path.write_bytes(content)
    os.utime(path, (1000 + copy, 1000 + copy))
    return path


def write_landing_run(landing, run_id, permits, **file_options):
    """Write a complete run with the given number of permits and no trips."""
    rows = [permit_cells(f"P{index}") for index in range(permits)]
    return [
        write_landing_file(
            landing,
            run_id,
            "permit",
            build_workbook(PERMIT_HEADERS, *rows),
            **file_options,
        ),
        write_landing_file(
            landing, run_id, "trip", build_workbook(TRIP_HEADERS), **file_options
        ),
    ]


def get_data_size(output_dir):
    """Return the total size in bytes of the data files in an output directory."""
    return sum(path.stat().st_size for path in Path(output_dir).rglob("part-*"))
