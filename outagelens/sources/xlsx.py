"""Read the first sheet of one .xlsx file as rows of text.

This module only depends on the standard library, so it can be pickled by value with the task and
nothing needs to be installed on the executors.
"""

import io
import posixpath
import re
import sys
import zipfile
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import lru_cache
from string import ascii_uppercase, digits
from xml.etree import ElementTree

# Strings that exports use for a missing value.
MISSING_MARKERS = frozenset(
    {"", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None"}
)

# All exceptions that reading a truncated, corrupt or non-workbook file can raise.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    ValueError,
    RuntimeError,
    OSError,
)

_ROW_NUMBER_LIMIT = 2**32
_XML_BYTES_PER_STEP = 1 << 14
_PLAIN_STRING_BYTES = 4 << 20
_STRING_BLOCK_BYTES = 1 << 14
_UNPACKED_BLOCKS = 256

# The column limit and the built-in date and time format IDs defined by ECMA-376.
_MAX_COLUMNS = 16_384
_DATE_FORMAT_IDS = frozenset([*range(14, 23), *range(45, 48)])

_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
_DATE_LETTERS = re.compile("[dmyhs]", re.IGNORECASE)


def sheet_rows(workbook: bytes | io.IOBase) -> Iterator[tuple[int, list[str | None]]]:
    """Yield the zero-based index and the cells of each non-empty row in the first sheet."""
    file = workbook if isinstance(workbook, io.IOBase) else io.BytesIO(workbook)
    with file, zipfile.ZipFile(file) as archive:
        if archive.testzip() is not None:
            raise zipfile.BadZipFile("a part fails its checksum")
        book = _Workbook(archive)
        row_number = 0
        for row in _iter_elements(archive, book.first_sheet, "*/{*}sheetData", "row"):
            prev_row_number, row_number = row_number, int(row.get("r", row_number + 1))
            if not prev_row_number < row_number < _ROW_NUMBER_LIMIT:
                raise ValueError(f"row {row_number} can't follow row {prev_row_number}")
            cells = book.cells(row)
            if cells:
                yield row_number - 1, cells


class _SharedStrings:
    """The shared string table, kept compressed in memory except for the first few megabytes.

    Strings are indexed by first occurrence. So frequent values fall in the uncompressed prefix, and
    the rest are mostly accessed sequentially, which decompresses each block once.
    """

    def __init__(self, texts: Iterator[str]):
        self._plain = _take_up_to_bytes(texts, _PLAIN_STRING_BYTES)
        self._firsts = [len(self._plain)]
        compressed_blocks = []
        while block := _take_up_to_bytes(texts, _STRING_BLOCK_BYTES):
            # NUL is a safe delimiter because XML can't contain it.
            compressed_blocks.append(zlib.compress("\0".join(block).encode(), 1))
            self._firsts.append(self._firsts[-1] + len(block))

        @lru_cache(_UNPACKED_BLOCKS)
        def decompress_block(block_index: int) -> list[str]:
            return zlib.decompress(compressed_blocks[block_index]).decode().split("\0")

        self._unpacked = decompress_block

    def __getitem__(self, number: int) -> str:
        if 0 <= number < len(self._plain):
            return self._plain[number]
        if not 0 <= number < self._firsts[-1]:
            raise IndexError(f"no such shared string: {number}")
        block_index = bisect_right(self._firsts, number) - 1
        return self._unpacked(block_index)[number - self._firsts[block_index]]


def _take_up_to_bytes(texts: Iterator[str], size: int) -> list[str]:
    """Consume strings until their total memory use reaches or exceeds ``size`` bytes."""
    chunk = []
    for text in texts:
        chunk.append(text)
        size -= sys.getsizeof(text)
        if size <= 0:
            break
    return chunk


class _Workbook:
    """The shared strings, styles and date system needed to decode the first sheet's cells."""

    def __init__(self, archive: zipfile.ZipFile):
        main_part = _read_relationships(archive, "")["officeDocument"]
        part_paths = _read_relationships(archive, main_part)
        root = ElementTree.fromstring(archive.read(main_part))

        sheet = root.findall("{*}sheets/{*}sheet")[0]
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        self.first_sheet = part_paths[attributes["id"]]

        is_1904_epoch = any(
            p.get("date1904") in ("1", "true") for p in root.findall("{*}workbookPr")
        )
        self.day_zero = (
            datetime(1904, 1, 1) if is_1904_epoch else datetime(1899, 12, 30)
        )

        strings_part = part_paths.get("sharedStrings")
        string_items = (
            _iter_elements(archive, strings_part, "*", "si") if strings_part else ()
        )
        self.strings = _SharedStrings(map(_parse_rich_text, string_items))
        self.date_styles = set()
        if "styles" in part_paths:
            self.date_styles = _find_date_styles(
                ElementTree.fromstring(archive.read(part_paths["styles"]))
            )

    def cells(self, row: ElementTree.Element) -> list[str | None]:
        """Return a row's values as strings, from column A to the last non-empty cell."""
        namespace = row.tag.removesuffix("row")
        values, col_index = {}, -1
        for cell in row.findall(namespace + "c"):
            cell_ref = cell.get("r")
            col_index = (
                _parse_column_index(cell_ref.rstrip(digits))
                if cell_ref
                else col_index + 1
            )
            text = self._text(cell, namespace)
            if text not in MISSING_MARKERS:
                values[col_index] = text
        return [values.get(index) for index in range(max(values, default=-1) + 1)]

    def _text(self, cell: ElementTree.Element, namespace: str) -> str:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(_parse_rich_text, cell.findall(namespace + "is")))
        raw_value = cell.findtext(namespace + "v")
        if not raw_value:
            return ""
        if cell_type == "s":
            return self.strings[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value == "1" else "FALSE"
        if cell_type == "n" and int(cell.get("s", 0)) in self.date_styles:
            return self._date_text(raw_value)
        return raw_value

    def _date_text(self, raw_value: str) -> str:
        days = float(raw_value)
        try:
            timestamp = self.day_zero + timedelta(seconds=(days * 86_400 + 0.5) // 1)
        except (OverflowError, ValueError):
            return raw_value
        return (
            timestamp.time().isoformat() if 0 <= days < 1 else timestamp.isoformat(" ")
        )


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of the relationships of ``part``, keyed by both ID and type."""
    directory, filename = posixpath.split(part)
    rels = ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{filename}.rels"))
    )
    paths = {}
    for rel in rels:
        path = posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.attrib["Type"])] = path
    return paths


def _iter_elements(
    archive: zipfile.ZipFile, part: str, parent_path: str, name: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements called ``name`` under ``parent_path``, discarding each after use."""
    builder = ElementTree.TreeBuilder()
    # Parse into a synthetic root element so the tree is accessible before parsing finishes.
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)

    def drain_children(completed: slice) -> Iterator[ElementTree.Element]:
        for parent in document.findall(parent_path):
            yield from (
                child for child in parent[completed] if child.tag.endswith("}" + name)
            )
            del parent[completed]

    with archive.open(part) as stream:
        while chunk := stream.read(_XML_BYTES_PER_STEP):
            parser.feed(chunk)
            yield from drain_children(slice(-1))
    parser.close()
    yield from drain_children(slice(None))


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Concatenate the plain and rich text runs of a string item, excluding phonetic runs."""
    namespace = item.tag[: item.tag.find("}") + 1]
    runs = [item, *item.findall(namespace + "r")]
    return "".join([run.findtext(namespace + "t", "") for run in runs])


def _find_date_styles(styles: ElementTree.Element) -> set[int]:
    """Return the indexes of the cell styles that format a number as a date or a time."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[int(custom_format.attrib["numFmtId"])] = bool(
            _DATE_LETTERS.search(format_code)
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    )
    return {
        index
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _parse_column_index(letters: str) -> int:
    """Convert column letters such as ``AB`` to a zero-based index."""
    col_number = 0
    for letter in letters:
        col_number = col_number * 26 + ascii_uppercase.index(letter) + 1
    if not 0 < col_number <= _MAX_COLUMNS:
        raise ValueError(f"no such column: {letters}")
    return col_number - 1
