import gzip
import zlib
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from outagelens.llm import queries
from outagelens.llm.warc import read_archives, restore_pages, write_archives
from tests.llm.corpus import run_sql, create_df, sort_rows

PAGE_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
)
NOON = datetime(2024, 5, 6, 12)


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def test_query_matches_reference_sql_at_size_threshold_and_with_skewed_payloads(
    spark, tmp_path
):
    payloads = [None, "", "a" * 999, "a" * 1000, "é" * 500, "é" * 499] * 3 + [
        "hot" * 400
    ] * 300
    pages = {
        "page_id": range(len(payloads)),
        "url": ["http://a.example/"] * len(payloads),
    }
    pq.write_table(pa.table(pages | {"html": payloads}), tmp_path / "pages.parquet")
    actual = queries.archived_pages(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual)) == run_sql(
        tmp_path, "pages", queries.ARCHIVED_PAGES_SQL
    )


def test_edge_case_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    # Synthetic payload and URL that mimic WARC record framing.
    warc_like_html = "<p>x</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 50_000
    rows = [
        (1, "http://a.example/\r\nWARC-Type: x", warc_like_html),
        (None, "http://b.example/", warc_like_html),
    ]
    rows += [(7, "http://c.example/", warc_like_html)] * 2 + [
        (2, None, None),
        (2, None, "é"),
    ]
    output_dir = tmp_path / "with space"
    files = write_archives(
        create_df(spark, rows, PAGE_SCHEMA, clashing=True), str(output_dir), NOON
    ).collect()
    assert (
        sum(file.responses for file in files),
        sum(file.revisits for file in files),
    ) == (3, 2)
    assert sort_rows(restore_pages(spark, str(output_dir)).collect()) == [
        (1, "http://a.example/%0D%0AWARC-Type:%20x", warc_like_html),
        (2, "about:blank", ""),
        (2, "about:blank", "é"),
        (7, "http://c.example/", warc_like_html),
        (None, "http://b.example/", warc_like_html),
    ]

    records = [
        record
        for file in files
        for record in iter_gzip_members((output_dir / file.file).read_bytes())
    ]
    assert len(records) == 5 + len(files)
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    revisit = next(record for record in records if b"WARC-Type: revisit" in record)
    assert len(revisit) < 1000
    assert b"WARC-Refers-To-Target-URI: http://c.example/\r\n" in revisit
    assert b"WARC-Date: 2024-05-06T12:00:00Z\r\n" in revisit


def test_rejects_overwrite_and_detects_corrupt_archives(spark, tmp_path):
    pages = create_df(spark, [(1, "http://a.example/", "<p>whole</p>")], PAGE_SCHEMA)
    (archive,) = write_archives(pages, str(tmp_path / "a"), NOON).collect()
    with pytest.raises(Exception, match="already exists"):
        write_archives(pages, str(tmp_path / "a"), NOON)
    # Write a copy of the archive with a deliberately corrupted payload.
    decompressed = gzip.decompress((tmp_path / "a" / archive.file).read_bytes())
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "damaged.warc").write_bytes(
        decompressed.replace(b"whole", b"holed")
    )
    with pytest.raises(Exception, match="is damaged"):
        read_archives(spark, str(tmp_path / "b")).collect()
