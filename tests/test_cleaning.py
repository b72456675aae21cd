"""Reading times, numbers and statuses from text. The broken texts are made up for the tests."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import concat, lit

from outagelens.functions.numbers import format_indian_number
from outagelens.functions.text import is_live
from outagelens.operators import cleaning
from outagelens.queries import preparation
from tests.support.compare import Expected, assert_same_table
from tests.support.tables import make_trip, write_tables

VALID_TIMESTAMPS = {
    "03/04/2024 14:30": datetime(2024, 4, 3, 14, 30),
    "3-4-2024 7:05:09": datetime(2024, 4, 3, 7, 5, 9),
    "03.04-2024 14:30:59.5": datetime(2024, 4, 3, 14, 30, 59, 500_000),
    "03-Apr-2024 02:15 PM": datetime(2024, 4, 3, 14, 15),
    "3-OCT-24t12:00:01 am": datetime(2024, 10, 3, 0, 0, 1),
    "03/04/99 12:30 PM": datetime(2099, 4, 3, 12, 30),
    "2024-04-03T22:00:59.123456": datetime(2024, 4, 3, 22, 0, 59, 123_456),
    "  2024/4/3   1:02  ": datetime(2024, 4, 3, 1, 2),
    "03/04/2024": datetime(2024, 4, 3),
    "04/13/2024 10:00": datetime(2024, 4, 13, 10),
    "29/02/2024 00:00": datetime(2024, 2, 29),
    "10/03/2024 02:30": datetime(2024, 3, 10, 2, 30),
    "10/3/2024 2:30 AM": datetime(2024, 3, 10, 2, 30),
    "01/01/0001": datetime(1, 1, 1),
    "10/10/1582 10:00": datetime(1582, 10, 10, 10),
    "31/12/9999 23:59:59.999999": datetime.max,
}
INVALID_TIMESTAMPS = [
    *(
        "31/02/2024 10:00",
        "29/02/2023",
        "00/04/2024 10:00",
        "13/13/2024",
        "04/13/24",
        "01/01/0000",
    ),
    *(
        "2024-13-01 10:00",
        "2024-Apr-03",
        "03-Abr-2024",
        "03-April-2024",
        "03/04/202",
        "٣/4/2024",
    ),
    *(
        "03/04/2024 24:00",
        "03/04/2024 10:60",
        "03/04/2024 10:00:60",
        "3/4/2024 10:00:60",
    ),
    *(
        "03/04/2024 10:5",
        "03/04/2024 10",
        "03/04/2024 10:00:00.1234567",
        "03/04/2024 10:00Z",
    ),
    *(
        "03/04/2024 13:00 PM",
        "03/04/2024 0:30 AM",
        "03/04/2024 1:00PM",
        "03/04/2024 1:00:00.25 PM",
    ),
    *(
        "03/04/2024T",
        "03/04/2024 10:00\n",
        "\t03/04/2024",
        "2024",
        "today",
        "nan nan",
        "",
        None,
    ),
]
NUMBER_CASES = {
    "12.5 MW": 12.5,
    "1,234": 1,
    ".5": 0.5,
    "5.": 5,
    "1e3x": 1000,
    "1e": 1,
    "1d": 1,
    "-2": -2,
    "+.5e-1": 0.05,
    "\u00a0\ufeff\n7": 7,
    "1.2.3": 1.2,
    "9.9e21": 9.9e21,
    **dict.fromkeys(
        ["0x1F", "NaN", "Infinity", "approx 40", "1e22", "-1e999", ".", "", None], 0
    ),
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(request, spark):
    other = spark.newSession()
    other.conf.set("spark.sql.ansi.enabled", request.param)
    return other


def texts(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def test_timestamps_are_read_day_first_and_strictly(session):
    parsed = cleaning.parse_timestamps(
        texts(session, [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]), "text", into="ts"
    )
    assert dict(parsed.collect()) == {
        **VALID_TIMESTAMPS,
        **dict.fromkeys(INVALID_TIMESTAMPS),
    }


@pytest.mark.parametrize(
    "query", [preparation.parse_timestamps, preparation.coerce_measures]
)
def test_mistyped_cells_are_read_as_the_plain_grammar_reads_them(
    spark, tmp_path, query
):
    chance = random.Random(3)

    def mistyped(texts):
        text = chance.choice([text for text in texts if text])
        for _ in range(chance.randint(1, 2)):
            at = chance.randint(0, len(text))
            typed = chance.choice([*"0123456789" * 2, *"/-.: TtPMe+,\t", "", "", ""])
            text = text[:at] + typed + text[at + chance.randint(0, 1) :]
        return text

    rows = [
        make_trip(
            number,
            mistyped(VALID_TIMESTAMPS),
            mistyped(INVALID_TIMESTAMPS),
            load_mw=mistyped(NUMBER_CASES),
        )
        for number in range(30_000)
    ]
    data_dir = write_tables(tmp_path, trip_rows=rows)
    assert_same_table(
        query(spark, data_dir).toArrow(), Expected(data_dir).table(query.__name__)
    )


def test_a_blank_time_is_not_midnight(spark):
    cases = {
        ("2024-04-03 00:00:00", "07:05:09"): datetime(2024, 4, 3, 7, 5, 9),
        (" 03/04/2024 ", " 7:05 PM "): datetime(2024, 4, 3, 19, 5),
        ("03/04/2024", None): None,
        ("03/04/2024", "  "): None,
        ("", "03/04/2024 10:00"): None,
        ("2024-04-03 08:00:00", "10:00"): None,
    }
    cells = spark.createDataFrame(list(cases), "day string, time string")
    combined = cleaning.combine_date_time(cells, "day", "time", into="ts")
    assert {(row.day, row.time): row.ts for row in combined.collect()} == cases


def test_measures_are_read_by_their_leading_number(session):
    numbers = cleaning.coerce_measures(texts(session, NUMBER_CASES), {"n": "text"})
    assert dict(numbers.collect()) == NUMBER_CASES


def test_shifts_ignore_seconds(spark):
    shifts = {
        "06:59:59": "C",
        "07:00": "A",
        "14:30:59": "A",
        "14:31": "B",
        "22:00:59": "B",
    }
    shifts |= {"22:01": "C", "00:00": "C", "never": None}
    moment = concat(lit("03/04/2024 "), "text")
    dated = cleaning.parse_timestamps(texts(spark, shifts), moment, into="event_ts")
    assert dict(cleaning.with_shift(dated).select("text", "shift").collect()) == shifts


def test_live_is_an_equality_after_stripping_any_white_space(spark):
    statuses = {"ISSUED": True, "\tissued ": True, "\ufeffIssued\r\n": True}
    statuses |= dict.fromkeys(["NOT ISSUED", "ISSUED.", "LIVE", "", None], False)
    flagged = texts(spark, statuses).select("text", is_live("text", "permit"))
    assert dict(flagged.collect()) == statuses


@pytest.mark.parametrize(
    "decimals, labels",
    [
        (
            0,
            {
                999.0: "999",
                999.5: "1,000",
                123456.0: "1,23,456",
                -2.5: "-3",
                -0.4: "0",
                0.0: "0",
            },
        ),
        (0, {1e15: "1,00,00,00,00,00,00,000", -123456.0: "-1,23,456"}),
        (1, {12345678.5: "1,23,45,678.5", 0.25: "0.3", 100.04: "100", -0.04: "0"}),
        (
            2,
            {
                1.005: "1.01",
                1000.0: "1,000",
                0.1: "0.1",
                -1234.567: "-1,234.57",
                1e-9: "0",
            },
        ),
    ],
)
def test_numbers_are_shown_in_lakh_grouping(session, decimals, labels):
    numbers = session.createDataFrame([(number,) for number in labels], "n double")
    assert (
        dict(numbers.select("n", format_indian_number("n", decimals)).collect())
        == labels
    )
