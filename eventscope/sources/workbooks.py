"""Parallel reading of spreadsheet workbooks (.xlsx).

Workbooks are rows of a table with their bytes in a binary column, so Spark
spreads them over tasks.  Each task opens its files (an .xlsx is a zip of XML
parts) with the standard library and streams the sheet's XML.

Columns are matched by their header in every file, so files may order them
differently.  A file that can't be read to its end gives a single row with the
reason, and none of its data.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_LINKED = ("{http://schemas.openxmlformats.org/officeDocument/2006/"
           "relationships}id")
_LINK = ("{http://schemas.openxmlformats.org/package/2006/relationships}"
         "Relationship")
_LETTERS = re.compile("[A-Z]+")

# What broken archives, broken XML and missing parts raise.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError,
              LookupError, ValueError, NotImplementedError, RuntimeError)

# Rows per Arrow batch emitted by a task.
BATCH_ROWS = 10_000


def _column_index(ref: str) -> int:
    index = 0
    for letter in _LETTERS.match(ref).group():
        index = index * 26 + ord(letter) - 64
    return index - 1


def _text(node: ET.Element) -> str:
    """Plain or formatted text, without the phonetic guides beside it."""
    parts = node.findall(f"{_MAIN}t") + node.findall(f"{_MAIN}r/{_MAIN}t")
    return "".join(t.text or "" for t in parts)


class Workbook:
    """An opened workbook; ``sheet`` is a name or a 0-based position."""

    def __init__(self, data: bytes, sheet: str | int = 0):
        self.parts = zipfile.ZipFile(io.BytesIO(data))
        book = ET.fromstring(self.parts.read("xl/workbook.xml"))
        sheets = book.findall(f"{_MAIN}sheets/{_MAIN}sheet")
        found = [s for i, s in enumerate(sheets)
                 if sheet in (i, s.get("name"))]
        if not found:
            raise LookupError(f"no sheet {sheet!r}")
        links = ET.fromstring(self.parts.read("xl/_rels/workbook.xml.rels"))
        target = {link.get("Id"): link.get("Target").lstrip("/")
                  for link in links.iter(_LINK)}[found[0].get(_LINKED)]
        self.part = target if target.startswith("xl/") else f"xl/{target}"
        options = book.find(f"{_MAIN}workbookPr")
        old_mac = options is not None and options.get("date1904") in ("1", "true")
        self.day_zero = dt.date(1904, 1, 1) if old_mac else dt.date(1899, 12, 30)
        self.shared = []
        if "xl/sharedStrings.xml" in self.parts.namelist():
            self.shared = [_text(item) for item in ET.fromstring(
                self.parts.read("xl/sharedStrings.xml"))]

    def _value(self, cell: ET.Element) -> str | None:
        kind = cell.get("t")
        if kind == "inlineStr":
            inline = cell.find(f"{_MAIN}is")
            return None if inline is None else _text(inline) or None
        value = cell.findtext(f"{_MAIN}v")
        if not value or kind == "e":
            return None
        return (self.shared[int(value)] or None) if kind == "s" else value

    def rows(self) -> Iterator[tuple[int, dict[int, str]]]:
        """Number and filled cells, by column, of every row with any.

        Row elements are dropped once read, so memory holds one row and not the
        sheet.
        """
        number, body = 0, None
        with self.parts.open(self.part) as part:
            for event, node in ET.iterparse(part, events=("start", "end")):
                if node.tag == f"{_MAIN}sheetData":
                    body = node
                if event == "start" or node.tag != f"{_MAIN}row":
                    continue
                number = int(node.get("r", number + 1))
                cells, at = {}, -1
                for cell in node.iter(f"{_MAIN}c"):
                    at = _column_index(cell.get("r")) if cell.get("r") \
                        else at + 1
                    value = self._value(cell)
                    if value is not None:
                        cells[at] = value
                if cells:
                    yield number, cells
                body.remove(node)

    def as_date(self, value: str) -> dt.date | None:
        """Date cells hold days since day zero; text may hold an ISO date."""
        try:
            return self.day_zero + dt.timedelta(days=int(float(value)))
        except (ValueError, OverflowError):
            pass
        try:
            return dt.date.fromisoformat(value[:10])
        except ValueError:
            return None


def _as_number(value: str) -> float | None:
    try:
        return float(value)
    except ValueError:
        return None


def _data_rows(book: Workbook, header_row: int, footer: str | None
               ) -> Iterator[tuple[int, dict[int, str]]]:
    """Filled rows below the header, without the footer and the row above it.

    The sheet is read to its end before the first row comes, so a file that
    breaks off gives none.
    """
    last, cells = 0, {}
    for last, cells in book.rows():
        pass
    end = last - 1 if footer is not None and cells.get(0) == footer else last + 1
    for number, cells in book.rows():
        if header_row < number < end:
            yield number, cells


def scan_workbooks(files: DataFrame, columns: dict[str, str],
                   sheet: str | int = 0, header_row: int = 1,
                   footer: str | None = None) -> DataFrame:
    """Rows of one sheet of every workbook.

    ``files`` has ``source_file`` and ``content``.  ``columns`` names the
    columns to read: header -> ``"name type"`` with type string, double or
    date.  ``header_row`` is the number of the row with the headers.  Where the
    last filled row starts with ``footer``, it and the row above it are left out.

    Returns ``source_file``, ``sheet_row``, the named columns and ``problem``.
    Empty cells, absent columns and values of another type are null.  An
    unreadable workbook, or one without the sheet, gives one row with only
    ``source_file`` and ``problem``.
    """
    schema = T.StructType.fromDDL(
        ", ".join(["source_file string", "sheet_row int", *columns.values(),
                   "problem string"]))
    arrow = to_arrow_schema(schema)
    fields = dict(zip(columns, schema.fields[2:-1]))

    def emit(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in
             zip(zip(*rows), arrow)], schema=arrow)

    def read(name: str, data: bytes) -> Iterator[list]:
        book = Workbook(data, sheet)
        convert: dict[type, Callable] = {T.DateType: book.as_date,
                                         T.DoubleType: _as_number}
        headers = next((cells for number, cells in book.rows()
                        if number == header_row), {})
        at = {header: i for i, header in reversed(headers.items())}
        wanted = [(at.get(header), convert.get(type(field.dataType), str))
                  for header, field in fields.items()]
        for number, cells in _data_rows(book, header_row, footer):
            yield [name, number, *[turn(cells[i]) if i in cells else None
                                   for i, turn in wanted], None]

    def parse(batches):
        held = []
        for batch in batches:
            for name, data in zip(batch.column("source_file").to_pylist(),
                                  batch.column("content")):
                try:
                    for row in read(name, data.as_py() or b""):
                        held.append(row)
                        if len(held) >= BATCH_ROWS:
                            yield emit(held)
                            held = []
                except UNREADABLE as problem:
                    held.append([name, *[None] * (len(fields) + 1),
                                 f"{type(problem).__name__}: {problem}"])
        if held:
            yield emit(held)

    return files.select("source_file", "content").mapInArrow(parse, schema)


def workbook_files(spark: SparkSession, folder: str, file_glob: str = "*.xlsx"
                   ) -> DataFrame:
    """The workbooks of a folder as a table for ``scan_workbooks``."""
    return spark.read.format("binaryFile").option(
        "pathGlobFilter", file_glob).load(folder).select(
        F.element_at(F.split("path", "/"), -1).alias("source_file"), "content")
