"""Serialization and file system helpers for WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
import string
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_LEVEL = 3
_GZIP_WBITS = 31


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path, for use inside a task."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a standalone gzip member, omitting headers whose value is None."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).hexdigest()),
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    )
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header_bytes + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        _GZIP_LEVEL,
        _GZIP_WBITS,
    )


def iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (with lowercase names) and block from a decompressed stream."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(
                f"Expected the start of a WARC record, not {version[:40]!r}."
            )
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if stream.read(len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR:
            raise ValueError(f"Record {headers.get('warc-record-id')} is cut short.")
        yield headers, block


def build_http_headers(payload_bytes: int) -> bytes:
    """Build the status line and headers of an HTTP response with an HTML payload."""
    lines = "HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"
    return (
        "\r\n".join([*lines, f"Content-Length: {payload_bytes}"]).encode()
        + _HEADER_TERMINATOR
    )


def extract_http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP message."""
    return block.partition(_HEADER_TERMINATOR)[2]


def encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header, or return ``about:blank`` if it is missing."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def format_digest(sha1_hex: str) -> str:
    """Convert a hex SHA-1 digest to the WARC ``sha1:<base32>`` format."""
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def parse_digest(labelled_digest: str | None) -> str | None:
    """Parse a ``sha1:<value>`` digest to lowercase hex. Return None if missing or not SHA-1."""
    algorithm, _, value = (labelled_digest or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        value.lower()
        if len(value) == 40
        else base64.b32decode(value, casefold=True).hex()
    )
