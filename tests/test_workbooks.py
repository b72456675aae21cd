"""Tests for workbook parsing. All test files, including the corrupt ones, are synthetic."""

import contextlib
import os
import random
import tracemalloc
import zipfile
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from outagelens.operators.runs import latest_report_files
from outagelens.queries import runs
from outagelens.sources import xlsx
from outagelens.sources.files import StorageError, open_seekable
from outagelens.sources.landing import read_landing
from outagelens.sources.workbooks import repartition_by_size, scan_workbooks
from tests.support import awkward
from tests.support import xlsx_files as build
from tests.support.compare import collect_sorted_rows
from tests.support.landing import write_landing_file
from tests.support.tables import DAY, create_df, make_report_file

SHARED_STRINGS_XML = "<si><t>plain</t></si><si><r><t>CAFÉ </t></r><r><t>Ω</t></r><rPh><t>hint</t></rPh></si>"


@pytest.mark.parametrize(
    "cell, text",
    [
        ('t="s"><v>0</v>', "plain"),
        ('t="s"><v>1</v>', "CAFÉ Ω"),
        ('t="inlineStr"><is><t xml:space="preserve"> a\n&lt;b </t></is>', " a\n<b "),
        ('t="str"><f>A2&amp;A3</f><v>joined</v>', "joined"),
        ('t="b"><v>1</v>', "TRUE"),
        ('t="e"><v>#DIV/0!</v>', "#DIV/0!"),
        ("><f>1+1</f><v>2.50</v>", "2.50"),
        (f's="{build.NUMBER_WITH_UNIT}"><v>45385</v>', "45385"),
        (f's="{build.DATE}"><v>45385</v>', "2024-04-03 00:00:00"),
        (f's="{build.CUSTOM_DATE}"><v>45385.999999</v>', "2024-04-04 00:00:00"),
        (f's="{build.TIME}"><v>0.29524305555555</v>', "07:05:09"),
        (f's="{build.DATE}"><v>1e30</v>', "1e30"),
        ('t="inlineStr"><is><t> NA</t></is>', " NA"),
        ('t="inlineStr"><is><t>N/A</t></is>', None),
        ('t="e"><v>#N/A</v>', None),
        (f's="{build.DATE}">', None),
    ],
)
def test_converts_each_cell_type_to_text(cell, text):
    content = build.build_workbook_from_xml(
        f"<row><c {cell}</c><c><v>1</v></c></row>", SHARED_STRINGS_XML
    )
    assert list(xlsx.sheet_rows(content)) == [(0, [text, "1"])]


def test_sparse_sheet_preserves_row_and_column_positions():
    wide_row = [*[None] * 27, "AB"]
    content = build.build_workbook(["A", None, "C", "NA"], [], ["null"], wide_row)
    assert list(xlsx.sheet_rows(content)) == [(0, ["A", None, "C"]), (3, wide_row)]


def test_supports_1904_date_system():
    row = f'<row><c s="{build.DATE}"><v>1</v></c></row>'
    content = build.build_workbook_from_xml(
        row, properties='<workbookPr date1904="1"/>'
    )
    assert list(xlsx.sheet_rows(content)) == [(0, ["1904-01-02 00:00:00"])]


def test_corrupt_files_are_reported_and_yield_no_rows(spark):
    valid_workbook = build.build_workbook(["HEADER"], ["value"])
    first_row = "<row><c><v>1</v></c></row>"
    corrupt_workbooks = [
        b"",
        b"<html>Session expired</html>",
        valid_workbook[: len(valid_workbook) // 2],
        valid_workbook.replace(b"second tab", b"flipped by"),
        build.build_workbook_from_xml(first_row + "<row>"),
        build.build_workbook_from_xml(first_row + '<row r="1"><c><v>9</v></c></row>'),
        build.build_workbook_from_xml(first_row + '<row><c t="s"><v>9</v></c></row>'),
        build.build_workbook_from_xml(
            first_row + '<row><c r="ZZZZZZ2"><v>9</v></c></row>'
        ),
        build.build_workbook_from_xml(
            first_row + '<row r="99999999999999999999"><c><v>9</v></c></row>'
        ),
    ]
    files = [
        make_report_file(run_id, "permit", content=content)
        for run_id, content in enumerate([valid_workbook, *corrupt_workbooks])
    ]
    files.append(
        make_report_file(
            50, "permit", content=valid_workbook, path="unfinished.xlsx.crdownload"
        )
    )

    scan = scan_workbooks(create_df(spark, "workbooks", files))

    assert collect_sorted_rows(scan.rows) == [(0, 0, ["HEADER"]), (0, 1, ["value"])]
    assert collect_sorted_rows(scan.unreadable, "path") == [
        (file["path"],) for file in files[1:-1]
    ]


def test_fuzzed_workbook_parses_correctly_or_raises_corrupt_file_error():
    rng = random.Random(5)
    valid_workbook = build.build_workbook(["HEADER"], ["value"])
    for _ in range(5000):
        content = bytearray(valid_workbook)
        content[rng.randrange(len(content))] = rng.randrange(256)
        with contextlib.suppress(*xlsx.CORRUPT_FILE_ERRORS):
            assert list(xlsx.sheet_rows(content)) == [(0, ["HEADER"]), (1, ["value"])]


def test_sheet_cells_round_trip(spark, data_dirs):
    def normalize_cells(cells):
        values = [None if cell in xlsx.MISSING_MARKERS else cell for cell in cells]
        while values and values[-1] is None:
            values.pop()
        return values

    tables = awkward.generate_tables()
    expected_rows = []
    for file in tables["workbooks"]:
        if file["path"].endswith(".xlsx") and len(file["content"]) > 200:
            rows = [
                r["cells"]
                for r in tables["sheet_rows"]
                if r["file_id"] == file["file_id"]
            ]
            indexed_rows = enumerate(
                map(normalize_cells, [file["headers"] or [], *rows])
            )
            expected_rows += [
                (file["file_id"], row_index, cells)
                for row_index, cells in indexed_rows
                if cells
            ]

    assert (
        collect_sorted_rows(runs.workbook_scan(spark, data_dirs["awkward"]))
        == expected_rows
    )


def test_unreadable_workbooks_lists_all_corrupt_completed_downloads(spark, data_dirs):
    corrupt_files = [
        (file["file_id"], file["path"])
        for file in awkward.generate_tables()["workbooks"]
        if file["path"].endswith(".xlsx") and len(file["content"]) <= 200
    ]
    unreadable_df = runs.unreadable_workbooks(spark, data_dirs["awkward"])
    assert collect_sorted_rows(unreadable_df, "file_id", "path") == corrupt_files


def test_empty_input_returns_empty_dataframe(spark, data_dirs):
    rows_df = runs.workbook_scan(spark, data_dirs["empty"])
    assert rows_df.columns == ["file_id", "source_row", "cells"] and rows_df.isEmpty()


def test_landing_listing_is_compatible_with_workbooks_table(spark, tmp_path):
    workbook_path = (
        tmp_path / "feed=7/report_date=2024-04-03/run_id=12/report=trip/trips.xlsx"
    )
    workbook_path.parent.mkdir(parents=True)
    workbook_path.write_bytes(build.build_workbook(["HEADER"]))
    os.utime(workbook_path, (86_400, 86_400))
    (tmp_path / "notes.txt").write_text("belongs to no run")

    files_df = read_landing(spark, str(tmp_path))

    assert collect_sorted_rows(
        files_df, "feed_id", "report_date", "run_id", "report", "modified_at"
    ) == [(7, DAY, 12, "trip", datetime(1970, 1, 2))]
    assert collect_sorted_rows(scan_workbooks(files_df).rows, "cells") == [
        (["HEADER"],)
    ]


def test_highest_copy_number_breaks_modification_time_ties(spark, tmp_path):
    folder = tmp_path / "feed=7/report_date=2024-04-03/run_id=12/report=trip"
    folder.mkdir(parents=True)
    for name in [
        "trips.xlsx",
        *(f"trips ({copy_number}).xlsx" for copy_number in range(1, 11)),
    ]:
        (folder / name).write_bytes(build.build_workbook())
        os.utime(folder / name, (86_400, 86_400))
    (latest_file,) = latest_report_files(read_landing(spark, str(tmp_path))).collect()
    assert latest_file.path.endswith("(10).xlsx")


def test_scan_by_path_matches_scan_of_content_column(spark, sample_dir, tmp_path):
    workbooks_df = spark.read.parquet(f"{sample_dir}/workbooks.parquet").withColumn(
        "path", lit(".xlsx")
    )
    for file_id, content in workbooks_df.select("file_id", "content").collect():
        write_landing_file(tmp_path, file_id, "trip", content)
    listing_df = read_landing(spark, str(tmp_path)).withColumn("file_id", col("run_id"))
    assert "content" not in listing_df.columns
    content_scan = scan_workbooks(workbooks_df)
    path_scan = scan_workbooks(listing_df)
    assert collect_sorted_rows(path_scan.rows) == collect_sorted_rows(content_scan.rows)
    assert (
        collect_sorted_rows(path_scan.unreadable, "file_id")
        == collect_sorted_rows(content_scan.unreadable, "file_id")
        != []
    )


def test_large_workbook_is_not_fully_loaded_into_memory(tmp_path):
    file = write_landing_file(
        tmp_path, 1, "trip", build.build_workbook(["HEADER"], ["value"])
    )
    with zipfile.ZipFile(file, "a") as archive:
        archive.writestr("xl/media/scan.bin", bytes(60 << 20))
    tracemalloc.start()
    rows = list(xlsx.sheet_rows(open_seekable(f"file:{file}")))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert rows == [(0, ["HEADER"]), (1, ["value"])] and peak_bytes < 8 << 20


def shared_cell(number):
    return f'<c t="s"><v>{number}</v></c>'


def test_memory_is_bounded_with_many_rows_and_shared_strings(monkeypatch):
    monkeypatch.setattr(xlsx, "_PLAIN_STRING_BYTES", 10_000)
    monkeypatch.setattr(xlsx, "_UNPACKED_BLOCKS", 4)
    texts = [
        f"permit {n}: " + "tree felling near the line, \u732b " * 4
        for n in range(30_000)
    ]
    content = build.build_workbook_from_xml(
        "".join(
            f"<row>{shared_cell(n)}{shared_cell(n // 7)}</row>"
            for n in range(len(texts))
        ),
        "".join(f"<si><t>{text}</t></si>" for text in texts),
    )
    tracemalloc.start()
    try:
        match_count = sum(
            cells == [texts[n], texts[n // 7]] for n, cells in xlsx.sheet_rows(content)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert match_count == len(texts) and peak_bytes < len(content) / 5


@pytest.mark.parametrize("plain_bytes", [1, 2000, 1 << 20])
def test_shared_strings_support_random_access_and_reject_invalid_indices(
    monkeypatch, plain_bytes
):
    monkeypatch.setattr(xlsx, "_PLAIN_STRING_BYTES", plain_bytes)
    monkeypatch.setattr(xlsx, "_STRING_BLOCK_BYTES", 300)
    monkeypatch.setattr(xlsx, "_XML_BYTES_PER_STEP", 50)
    texts = [f"{n}\n\N{GRINNING FACE}" * (n % 5) ** 3 for n in range(200)]
    shared_strings_xml = "".join(f"<si><t>{text}</t></si>" for text in texts)

    def read_shared_cells(*indices):
        row = f"<row>{''.join(map(shared_cell, indices))}</row>"
        return list(
            xlsx.sheet_rows(build.build_workbook_from_xml(row, shared_strings_xml))
        )

    lookup_indices = [*random.Random(0).sample(range(200), 200), 1]
    assert read_shared_cells(*lookup_indices) == [
        (0, [texts[n] or None for n in lookup_indices])
    ]
    for invalid_index in (-1, 200):
        with pytest.raises(xlsx.CORRUPT_FILE_ERRORS, match="no such shared string"):
            read_shared_cells(invalid_index)


def test_storage_error_is_not_treated_as_file_corruption(tmp_path):
    with pytest.raises(StorageError) as exc_info:
        open_seekable(f"file:{tmp_path}")
    assert not isinstance(exc_info.value, xlsx.CORRUPT_FILE_ERRORS)
    with pytest.raises(xlsx.CORRUPT_FILE_ERRORS):
        open_seekable(f"file:{tmp_path}/withdrawn.xlsx")


def test_repartition_by_size_balances_bytes_across_partitions(spark):
    size_expr = "if(id % 100 = 0, 5000000, 20000) AS size_bytes"
    listing_df = spark.range(2000).selectExpr(
        "id AS file_id", "string(id) AS path", size_expr
    )
    partitioned_df = repartition_by_size(listing_df, 10_000_000).select(
        "file_id", spark_partition_id()
    )
    file_sizes = dict(listing_df.drop("path").collect())
    partition_sizes = Counter()
    for file_id, partition_id in partitioned_df.collect():
        partition_sizes[partition_id] += file_sizes.pop(file_id)
    assert (
        not file_sizes
        and len(partition_sizes) == 15
        and max(partition_sizes.values()) < 15_000_000
    )
