"""Tests for parsing extra date formats and using them to recover quarantined rows."""

import random
import re
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from outagelens.cli import main
from outagelens.jobs import pages, recovery
from outagelens.operators.cleaning import parse_timestamps
from outagelens.sources.folders import Folder
from tests.support.compare import get_physical_plan, collect_sorted_rows
from tests.support.tables import (
    PERMIT_HEADERS,
    TRIP_HEADERS,
    create_df,
    make_report_file,
    make_permit,
    make_trip,
)
from tests.support.xlsx_files import build_workbook

EXTRA_DATE_FORMATS = ["Month d, yyyy", "yyyymmdd", "ddmmyyyy"]
EXTRA_DATE_FORMATS += ["Weekday, dth 'of' Mon yy", "m/d/yy", "(d+m)*yyyy"]


def read(spark, texts, date_formats):
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    parsed_df = parse_timestamps(df, "text", "ts", date_formats, form_into="form")
    assert parsed_df.columns == [
        "text",
        "form",
        "ts",
    ] and "EvalPython" not in get_physical_plan(parsed_df)
    return {
        text: (ts, date_format)
        for text, date_format, ts in collect_sorted_rows(parsed_df)
    }


def test_parsing_uses_first_valid_format_and_validates_times(spark):
    expected = {
        "April 3, 2024": (datetime(2024, 4, 3), EXTRA_DATE_FORMATS[0]),
        "  MARCH 10, 2024  2:30 am ": (
            datetime(2024, 3, 10, 2, 30),
            EXTRA_DATE_FORMATS[0],
        ),
        "20240403T14:30:59.25": (
            datetime(2024, 4, 3, 14, 30, 59, 250_000),
            EXTRA_DATE_FORMATS[1],
        ),
        "03042024": (datetime(2024, 4, 3), EXTRA_DATE_FORMATS[2]),
        "Wed, 3rd of Apr 24 7:05": (datetime(2024, 4, 3, 7, 5), EXTRA_DATE_FORMATS[3]),
        "4-13-24": (datetime(2024, 4, 13), EXTRA_DATE_FORMATS[4]),
        "(3+4)*2024": (datetime(2024, 4, 3), EXTRA_DATE_FORMATS[5]),
        "04/03/24": (datetime(2024, 3, 4), None),
    }
    invalid = [
        "February 30, 2024",
        "Apr 3, 2024",
        "Aprill 3, 2024",
        "2024043",
        "00000403",
    ]
    invalid += [
        "20240403 24:00",
        "April 3, 2024 13:00 PM",
        "3 April 2024",
        "20240403\n",
        None,
        "",
    ]
    expected |= dict.fromkeys(invalid, (None, None))
    assert read(spark, expected, EXTRA_DATE_FORMATS) == expected


def test_random_timestamps_round_trip_in_each_format(spark):
    rng, expected = random.Random(0), {}
    patterns = {
        "Month d, yyyy": "%B %d, %Y",
        "yyyymmdd": "%Y%m%d",
        "d Mon yyyy": "%d %b %Y",
    }
    for date_format in [*patterns] * 300:
        ts = datetime(1900, 1, 1) + timedelta(seconds=rng.randrange(6_000_000_000))
        expected[ts.strftime(f"{patterns[date_format]} %H:%M:%S")] = ts, date_format
    assert read(spark, expected, list(patterns)) == expected


@pytest.mark.parametrize(
    "form", ["yyyy/m", "d/d/yyyy", "DD/MM/YYYY", "d of Month yyyy", ""]
)
def test_invalid_date_format_is_rejected(spark, form):
    with pytest.raises(ValueError, match="date form"):
        read(spark, [], [form])


def test_rows_are_recovered_exactly_once_after_failed_commit(
    spark, output, monkeypatch
):
    next_day = date(2024, 4, 4)
    permits = [
        make_permit(1),
        make_permit(2, day="April 3, 2024", load_mw="2 MW"),
        make_permit(3, time=None),
    ]
    permits += [make_permit(4, day="4 April 2024", report_date=next_day)] * 2
    trips = [make_trip(1, "20240403 10:00", "April 3, 2024 10:45")]
    raw_dfs = create_df(spark, "permit_rows", permits), create_df(
        spark, "trip_rows", trips
    )
    store = recovery.load_archive(*raw_dfs, output)
    original_contents = {
        file: file.read_bytes() for file in Path(output, "permits").rglob("part-*")
    }

    def collect_outcomes():
        rows = collect_sorted_rows(recovery.get_row_outcomes(store.published()))
        return [(row[3], row[4], row[6]) for row in rows]

    undated = ("undated", None, None)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Folder, "move", None)
        recovery.recover_undated(store, EXTRA_DATE_FORMATS[:2])
    assert collect_outcomes() == [("loaded", None, None), *[undated] * 5]

    snapshot = recovery.recover_undated(store, EXTRA_DATE_FORMATS[:2])
    assert (
        recovery.recover_undated(store, EXTRA_DATE_FORMATS[:2]).number
        == snapshot.number
    )
    permit_outcomes = [
        ("loaded", None, None),
        ("recovered", EXTRA_DATE_FORMATS[0], None),
    ]
    trip_outcome = ("recovered", EXTRA_DATE_FORMATS[1], 45)
    assert collect_outcomes() == [
        *permit_outcomes,
        undated,
        undated,
        undated,
        trip_outcome,
    ]
    assert collect_sorted_rows(store.read("permits"), "source_row", "load_mw") == [
        (1, 0),
        (2, 2),
    ]

    main(["recover_undated", output, "d Month yyyy"])
    assert collect_outcomes() == [
        *permit_outcomes,
        undated,
        *[("recovered", "d Month yyyy", None)] * 2,
        trip_outcome,
    ]
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )


def test_extra_date_format_applies_to_dashboard_and_page(spark, output):
    cells = ["P1", "NORTH", "ISSUED", "April 3, 2024", "10:00"]
    files = [
        make_report_file(1, "permit", content=build_workbook(PERMIT_HEADERS, cells)),
        make_report_file(1, "trip", content=build_workbook(TRIP_HEADERS)),
    ]
    pages.publish_site(
        create_df(spark, "workbooks", files),
        output,
        datetime(2024, 4, 3),
        EXTRA_DATE_FORMATS[:1],
    )
    (run,) = pages.run_outcomes(spark, output).collect()
    assert run.permit_records == 1 and "2024-04-03 10:00:00" in run.payload


def test_codegen_methods_stay_under_jit_limit_with_many_date_formats(spark, capsys):
    df = spark.range(20240403, 20240404).selectExpr("string(id) AS text")
    date_formats = ["Month d, yyyy", "d Month yyyy", "dth Mon yy", "yyyymmdd"]
    parsed_df = parse_timestamps(df, "text", "moment", date_formats)
    parsed_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
    assert collect_sorted_rows(parsed_df, "moment") == [(datetime(2024, 4, 3),)]
