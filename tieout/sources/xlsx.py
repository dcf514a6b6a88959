"""Parse the cells of an xlsx workbook. Runs inside Spark tasks and depends only on the standard library."""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
import zlib
from collections import Counter
from collections.abc import Collection, Iterator
from datetime import date, timedelta
from xml.etree import ElementTree

# Exceptions raised when parsing a truncated, encrypted or otherwise corrupt workbook.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


class Workbook:
    """An in-memory xlsx file whose sheets are parsed lazily, row by row."""

    def __init__(self, content: bytes) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        root = self._parse("xl/workbook.xml")
        rels = self._parse("xl/_rels/workbook.xml.rels")
        parts = {
            rel.get("Id"): posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            )[1:]
            for rel in rels
        }
        self._sheets = {
            sheet.get("name"): parts[value]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, value in sheet.attrib.items()
            if attribute.endswith("}id")
        }
        string_parts = [
            parts[rel.get("Id")]
            for rel in rels
            if rel.get("Type", "").endswith("/sharedStrings")
        ]
        self._strings = [
            _extract_text(item)
            for part in string_parts
            for item in self._stream(part, "si")
        ]
        uses_1904_epoch = any(
            item.get("date1904") in ("1", "true")
            for item in root.iterfind("{*}workbookPr")
        )
        self._day_zero = date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30)

    @property
    def sheet_names(self) -> list[str]:
        """The sheet names in tab order."""
        return list(self._sheets)

    def headers(self, sheet: str, header_row: int) -> dict[int, str]:
        """Return the non-empty headers by column number. Duplicates are suffixed with ``.1``, ``.2`` and so on."""
        row_no, cells = next(
            (row for row in self._rows(sheet) if row[0] >= header_row), (0, {})
        )
        counts: Counter[str] = Counter()
        headers = {}
        for column, (text, _) in sorted(cells.items()) if row_no == header_row else ():
            headers[column] = f"{text}.{counts[text]}" if counts[text] else text
            counts[text] += 1
        return headers

    def records(
        self, sheet: str, header_row: int, dates: Collection[str]
    ) -> Iterator[tuple[int, dict[str, str]]]:
        """Yield the row number and cells, keyed by header, of each non-empty row below the header row.

        Numbers are returned as their raw text, except in the ``dates`` columns, where they are converted to yyyy-MM-dd.
        """
        headers = self.headers(sheet, header_row)
        for row_no, cells in self._rows(sheet):
            if row_no > header_row and cells:
                yield row_no, {
                    headers[column]: (
                        self._day(text)
                        if is_number and headers[column] in dates
                        else text
                    )
                    for column, (text, is_number) in cells.items()
                    if column in headers
                }

    def _rows(self, sheet: str) -> Iterator[tuple[int, dict[int, tuple[str, bool]]]]:
        row_no = 0
        for row in self._stream(self._sheets[sheet], "row"):
            row_no = int(row.get("r", row_no + 1))
            column = 0
            cells = {}
            namespace = row.tag.removesuffix("row")
            for cell in row.findall(f"{namespace}c"):
                column = _parse_column_number(cell.get("r", "")) or column + 1
                cell_type = cell.get("t", "n")
                text = cell.findtext(f"{namespace}v")
                if cell_type == "inlineStr":
                    text = "".join(map(_extract_text, cell.findall(f"{namespace}is")))
                elif cell_type == "s" and text:
                    text = self._strings[int(text)]
                if text:
                    cells[column] = (text, cell_type == "n")
            yield row_no, cells

    def _day(self, serial: str) -> str:
        try:
            return (self._day_zero + timedelta(math.floor(float(serial)))).isoformat()
        except (ValueError, OverflowError):
            return serial

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _stream(self, part: str, tag: str) -> Iterator[ElementTree.Element]:
        suffix = f"}}{tag}"
        with self._archive.open(part) as xml:
            for _, element in ElementTree.iterparse(xml):
                if element.tag.endswith(suffix):
                    yield element
                    element.clear()


def _extract_text(item: ElementTree.Element) -> str:
    """Return the plain text of a string item, concatenating rich text runs and skipping phonetic hints."""
    namespace = item.tag[: item.tag.index("}") + 1]
    text = "".join(
        run.findtext(f"{namespace}t", "")
        for run in (item, *item.findall(f"{namespace}r"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
