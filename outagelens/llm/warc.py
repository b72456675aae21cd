"""Read and write deduplicated WARC files, where revisit records reference a payload stored once.

Only headers are shuffled by payload digest. Tasks stream the archives one file at a time, on any
file system that both Spark and PyArrow support.
"""

import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, octet_length, sha1, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from outagelens.llm import warc_records
from outagelens.llm.rows import utf8_bytes, apply_keep_decisions, text_or_empty
from outagelens.plans.joins import join_aggregates
from outagelens.plans.reuse import materialize
from outagelens.sources.folders import Folder

# Below this payload size, a revisit record saves negligible space.
MIN_REVISIT_BYTES = 1000

_BATCH_BYTES = 8 << 20
_HEADER_BYTES = 1024
_RECORD_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload_digest", pa.string()),
        ("refers_to_record", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC records to a new folder.

    Among pages that share a payload of at least ``min_revisit_bytes``, the one with the largest id
    becomes the response and the others become revisits. All headers are newly generated and dated
    ``captured_at`` (treated as UTC if naive). Returns each ``file`` with its ``responses`` and
    ``revisits`` counts; this table is committed last, as ``manifest`` in the folder.

    The payload is the full html in UTF-8, or empty for null. A null id ranks lowest and is omitted
    from the headers, and a missing URL is written as ``about:blank``. Rows with the same id, URL
    and html are deduplicated into one capture. Other columns are ignored, and empty input produces
    no archives.
    """
    timestamp = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    warc_date = f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"
    spark = pages.sparkSession
    uri = Folder(spark, folder).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (row for batch in batches for row in batch.to_pylist())
        if first := next(captures, None):
            yield pa.RecordBatch.from_pylist(
                [_write_warc_file(uri, warc_date, chain([first], captures))]
            )

    pages = pages.select(
        col("page_id").cast("long"), text_or_empty("url").alias("url"), "html"
    )
    headers = materialize(_find_originals(pages, min_revisit_bytes))
    keep_decisions = headers.selectExpr("row_key", "original IS NULL AS kept")
    duplicate_decisions = headers.where("rows > 1").selectExpr(
        "row_key", "false AS kept"
    )
    responses = apply_keep_decisions(
        pages, _capture_key(), keep_decisions.unionByName(duplicate_decisions)
    ).select(*_header_columns(), utf8_bytes("html").alias("payload"))
    revisits = headers.where("original IS NOT NULL").drop("rows")
    manifest = responses.unionByName(revisits, allowMissingColumns=True).mapInArrow(
        write_partition, "file string, responses long, revisits long"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from the ``.warc.gz`` and ``.warc`` files in a folder.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_digest`` (SHA-1 in hex)
    and ``refers_to_record``. Responses also have ``payload_bytes`` and, if ``payloads`` is set,
    ``payload``. A corrupt file or a payload digest mismatch fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path.as_py() for batch in batches for path in batch["path"]):
            for row in _read_warc_file(path):
                rows.append(row if payloads else row | {"payload": None})
                buffered_bytes += _HEADER_BYTES + len(rows[-1].get("payload") or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    warc_files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}"
    )
    records = warc_files.select("path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records if payloads else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit from ``read_archives`` with the payload of the response it references.

    Adds ``refers_to``, the page id of that response, which is null for responses. If the response
    is missing, both ``refers_to`` and the payload are null. Adaptive query execution handles the
    skew from heavily duplicated payloads by splitting their revisits across tasks.
    """
    records = materialize(records)
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    join_keys = ["payload_digest", "refers_to_record"]
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr(
        "payload_digest",
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        *payload_columns,
    )
    resolved = (
        records.where("record_type = 'revisit'")
        .drop(*payload_columns)
        .join(originals, join_keys, "left")
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def restore_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the pages from a folder of archives. Pass them to ``write_archives`` to deduplicate."""
    resolved = resolve_revisits(read_archives(spark, folder))
    return resolved.selectExpr("page_id", "url", "string(payload) AS html")


def _capture_key() -> Column:
    return struct("page_id", xxhash64("url", text_or_empty("html")).alias("variant"))


def _header_columns() -> list[Column]:
    return [
        _capture_key().alias("row_key"),
        col("url"),
        sha1(utf8_bytes("html")).alias("payload_digest"),
        octet_length(text_or_empty("html")).alias("payload_bytes"),
    ]


def _find_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each capture's headers, with the key and URL of the ``original`` it revisits, if any."""
    headers = materialize(
        pages.groupBy(*_header_columns()).agg(count("*").alias("rows"))
    )
    payload_keys = ["payload_digest", "payload_bytes"]
    originals = (
        headers.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy(*payload_keys)
        .agg(
            F.max(struct("row_key", "url")).alias("original"),
            count("*").alias("captures"),
        )
        .where("captures > 1")
        .drop("captures")
    )
    return join_aggregates(headers, originals, payload_keys, "left").withColumn(
        "original", expr("if(original.row_key = row_key, NULL, original)")
    )


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _build_capture_record(capture: dict, warc_date: str) -> bytes:
    original = capture["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(warc_date, *capture["row_key"].values()),
        "WARC-Date": warc_date,
        "WARC-Target-URI": warc_records.encode_target_uri(capture["url"]),
        "WARC-Page-ID": capture["row_key"]["page_id"],
        "WARC-Payload-Digest": warc_records.format_digest(capture["payload_digest"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": warc_records.REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(warc_date, *original["row_key"].values()),
            "WARC-Refers-To-Target-URI": warc_records.encode_target_uri(
                original["url"]
            ),
            "WARC-Refers-To-Date": warc_date,
        }
    block = warc_records.build_http_headers(capture["payload_bytes"]) + (
        capture["payload"] or b""
    )
    return warc_records.encode_record(headers, block)


def _write_warc_file(uri: str, warc_date: str, captures: Iterator[dict]) -> dict:
    """Write to a hidden temporary file and rename it, so task retries leave one complete file."""
    task_context = TaskContext.get()
    filesystem, folder = warc_records.resolve_filesystem(uri)
    filename = f"part-{task_context.partitionId():06d}.warc.gz"
    temp_path = f"{folder}/.{filename}.{task_context.taskAttemptId()}.tmp"
    warcinfo_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(warc_date, uri, filename),
        "WARC-Date": warc_date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    summary = {"file": filename, "responses": 0, "revisits": 0}
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        stream.write(
            warc_records.encode_record(
                warcinfo_headers, b"format: WARC File Format 1.1\r\n"
            )
        )
        for capture in captures:
            stream.write(_build_capture_record(capture, warc_date))
            summary["revisits" if capture["original"] else "responses"] += 1
    filesystem.move(temp_path, f"{folder}/{filename}")
    return summary


def _read_warc_file(uri: str) -> Iterator[dict]:
    filesystem, path = warc_records.resolve_filesystem(uri)
    with filesystem.open_input_stream(path, compression="detect") as stream:
        for headers, block in warc_records.iter_records(
            io.BufferedReader(stream, 1 << 20)
        ):
            if headers["warc-type"] not in ("response", "revisit"):
                continue
            row = {
                "record_id": headers["warc-record-id"],
                "record_type": headers["warc-type"],
                "page_id": (
                    int(headers["warc-page-id"]) if "warc-page-id" in headers else None
                ),
                "url": headers.get("warc-target-uri"),
                "payload_digest": warc_records.parse_digest(
                    headers.get("warc-payload-digest")
                ),
                "refers_to_record": headers.get("warc-refers-to"),
            }
            if row["record_type"] == "response":
                payload = warc_records.extract_http_payload(block)
                digest = hashlib.sha1(payload).hexdigest()
                if row["payload_digest"] not in (None, digest):
                    raise ValueError(
                        f"The payload of {row['record_id']} in {uri} is damaged."
                    )
                row |= {
                    "payload_digest": digest,
                    "payload_bytes": len(payload),
                    "payload": payload,
                }
            yield row
