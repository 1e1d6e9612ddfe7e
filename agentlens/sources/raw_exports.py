"""Raw export files, CSV or Excel, read into records of text cells.

The input has one row per file (``content_id``, ``path``, ``content``). Spark
deals out the files; each is parsed where it lies, and gives one row per record
below its header. Files that repeat, and records that repeat, all stay.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.sources import catalog

Cells = list[str | None]

ENCODINGS = ("utf-8", "gbk", "latin-1")
DELIMITERS = ",;\t|"
#: The kind under which files are listed that could not be read.
UNREADABLE = "unreadable"
RECORD_SCHEMA = "content_id bigint, kind string, record_no int, header array<string>, cells array<string>, error string"

_PARSED = "content_id bigint, path string, record_no int, header array<string>, cells array<string>, error string"
_TEXTS = pa.list_(pa.string())
_PARSED_ARROW = pa.schema(
    [("content_id", pa.int64()), ("path", pa.string()), ("record_no", pa.int32()), ("header", _TEXTS), ("cells", _TEXTS), ("error", pa.string())]
)
#: Records that a task hands over at once.
_BATCH = 2_000

#: Number formats that show a date or a time, by the ids that every workbook knows without naming them.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
#: What a worksheet can raise that is cut off, encrypted or no workbook at all.
_DAMAGE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, LookupError, ValueError, ArithmeticError, EOFError, RuntimeError, OSError)


def csv_records(contents: DataFrame) -> DataFrame:
    """The records of all CSV files among the data exports, in the columns of RECORD_SCHEMA."""
    return _records(contents, "csv", csv_rows)


def workbook_records(contents: DataFrame) -> DataFrame:
    """The records of the first sheet of every workbook among the data exports, in the columns of RECORD_SCHEMA.

    A file that can't be read gives one row of the kind UNREADABLE, with the reason in ``error``, and no records.
    """
    return _records(contents, "xlsx", workbook_rows)


def _records(contents: DataFrame, extension: str, rows_of: Callable[[bytes], Iterable[Cells]]) -> DataFrame:
    def found_in(content: bytes) -> Iterator[tuple[int | None, Cells | None, Cells | None, str | None]]:
        try:
            deque(rows_of(content), maxlen=0)  # a damaged file shows before its first record is handed over
        except _DAMAGE as e:
            return iter([(None, None, None, f"{type(e).__name__}: {e}")])
        return _below_header(rows_of(content))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                content_id, path, content = (column[i].as_py() for column in batch.columns)
                for found in batched(found_in(content or b""), _BATCH):
                    rows = [dict(zip(_PARSED_ARROW.names, (content_id, path, *x))) for x in found]
                    yield pa.RecordBatch.from_pylist(rows, _PARSED_ARROW)

    files = contents.where(catalog.is_data_file("path") & F.lower("path").endswith(f".{extension}"))
    parsed = files.select("content_id", "path", "content").mapInArrow(parse, _PARSED)
    parsed = parsed.withColumn("joined", F.array_join("header", ",", ""))
    kind = F.when(F.col("error").isNotNull(), UNREADABLE).otherwise(F.expr(catalog.kind_sql("path", "joined")))
    return parsed.select("content_id", kind.alias("kind"), "record_no", "header", "cells", "error")


def _below_header(rows: Iterable[Cells]) -> Iterator[tuple[int, Cells, Cells, None]]:
    """Number the records below the first row that isn't blank, and pad them to its length."""
    filled = (row for row in rows if any(cell and cell.strip() for cell in row))
    header = next(filled, [])
    for number, row in enumerate(filled, 1):
        yield number, header, row + [None] * (len(header) - len(row)), None


def csv_rows(content: bytes) -> list[Cells]:
    """All rows of a CSV file; its encoding and delimiter are found from what it holds, and empty cells are None."""
    text = _decoded(content).removeprefix("﻿")
    first = next((line for line in text.split("\n") if line.strip()), "")
    delimiter = re.escape(max(DELIMITERS, key=first.count))
    cell = re.compile(rf'(?:"([^"]*+(?:""[^"]*+)*+)"|([^{delimiter}\n]*?))({delimiter}|\r?\n|\Z)')
    rows: list[Cells] = [[]]
    for quoted, plain, end in _matches(cell, text):
        rows[-1].append((quoted.replace('""', '"') if quoted is not None else plain) or None)
        if end.endswith("\n"):
            rows.append([])
    return rows


def _decoded(content: bytes) -> str:
    for encoding in ENCODINGS:
        try:
            return content.decode(encoding)
        except UnicodeDecodeError:
            continue
    raise ValueError("no encoding fits")


def _matches(pattern: re.Pattern, text: str) -> Iterator[tuple[str | None, ...]]:
    """The groups of matches that follow each other without a gap, up to the one that ends with the text."""
    at = 0
    while match := pattern.match(text, at):
        yield match.groups()
        at = match.end()
        if not match[match.lastindex]:
            return


def workbook_rows(content: bytes) -> Iterator[Cells]:
    """The rows of a workbook's first sheet as text, from column A to the last filled cell.

    The sheet is read row by row, so only its table of shared texts is held in memory.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        parts = set(book.namelist())

        def part(name: str) -> ElementTree.Element:
            return ElementTree.fromstring(book.read(name)) if name in parts else ElementTree.Element("none")

        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        first = workbook.find("{*}sheets/{*}sheet")
        if first is None:
            return
        link = next(value for name, value in first.attrib.items() if name.endswith("}id"))
        targets = {x.get("Id"): x.get("Target") for x in part("xl/_rels/workbook.xml.rels")}
        sheet = posixpath.normpath(posixpath.join("/xl", targets[link]))[1:]
        texts = "xl/sharedStrings.xml"
        shared = [_rich_text(x) for x in _elements(book, texts, "si")] if texts in parts else []
        dates = _date_styles(part("xl/styles.xml"))
        settings = workbook.find("{*}workbookPr")
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        for row in _elements(book, sheet, "row"):
            yield _row(row, shared, dates, from_1904)


def _elements(book: zipfile.ZipFile, part: str, name: str) -> Iterator[ElementTree.Element]:
    """All elements of a name in a part of a workbook, one after the other; each is let go before the next is read."""
    above: list[ElementTree.Element] = []
    with book.open(part) as file:
        for event, element in ElementTree.iterparse(file, ("start", "end")):
            if event == "start":
                above.append(element)
                continue
            above.pop()
            if element.tag.rpartition("}")[2] == name:
                yield element
                above[-1].clear()


def _row(row: ElementTree.Element, shared: list[str], dates: list[bool], from_1904: bool) -> Cells:
    cells: dict[int, str] = {}
    at = -1
    for cell in row.iterfind("{*}c"):
        at = _column(cell.get("r")) if cell.get("r") else at + 1
        if text := _cell_text(cell, shared, dates, from_1904):
            cells[at] = text
    return [cells.get(i) for i in range(max(cells, default=-1) + 1)]


def _column(place: str) -> int:
    """The column of a place such as AB12, from 0."""
    number = 0
    for letter in place.rstrip("0123456789"):
        number = number * 26 + ord(letter.upper()) - ord("A") + 1
    return number - 1


def _cell_text(cell: ElementTree.Element, shared: list[str], dates: list[bool], from_1904: bool) -> str | None:
    kind, value = cell.get("t", "n"), cell.findtext("{*}v")
    if kind == "inlineStr":
        inline = cell.find("{*}is")
        return None if inline is None else _rich_text(inline)
    if not value or kind == "e":
        return None
    if kind == "s":
        return shared[int(value)]
    if kind == "str":
        return _unescaped(value)
    if kind == "b":
        return str(value.strip() in ("1", "true"))
    if kind == "d":
        return f"{dt.datetime.fromisoformat(value):%Y-%m-%d %H:%M:%S}"
    style = int(cell.get("s", 0))
    return _date_text(float(value), from_1904) if style < len(dates) and dates[style] else number_text(value)


def number_text(value: str) -> str:
    """A stored number as a plain decimal in its shortest form: 12.0 gives 12, 1.5E-3 gives 0.0015."""
    value = value.strip()
    if re.fullmatch(r"-?\d+", value):
        return str(int(value))
    text = f"{Decimal(repr(float(value))):f}"
    text = text.rstrip("0").rstrip(".") if "." in text else text
    return "0" if text == "-0" else text


def _date_text(days: float, from_1904: bool) -> str:
    """A count of days as a date and time. Up to day 60, which never was, the 1900 calendar is a day behind."""
    start = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 31 if days < 60 else 30)
    return str(start + dt.timedelta(seconds=round(days * 86_400)))


def _date_styles(styles: ElementTree.Element) -> list[bool]:
    """For each cell style whether its number format shows a date or a time."""
    own = {x.get("numFmtId"): x.get("formatCode", "") for x in styles.iterfind("{*}numFmts/{*}numFmt")}

    def shows_date(number: str) -> bool:
        if number not in own:
            return int(number) in _DATE_FORMATS
        code = re.sub(r'"[^"]*"|\\.|_.|\*.|\[(?!h+\]|m+\]|s+\])[^\]]*\]', "", own[number].lower())
        return "general" not in code and re.search("[ymdhs]", code) is not None

    return [shows_date(x.get("numFmtId", "0")) for x in styles.iterfind("{*}cellXfs/{*}xf")]


def _rich_text(item: ElementTree.Element) -> str:
    """The text of an item, which may be in runs of different fonts; reading aids above it are left out."""
    return _unescaped("".join(x.text or "" for x in (*item.findall("{*}t"), *item.findall("{*}r/{*}t"))))


def _unescaped(text: str) -> str:
    """Workbooks write characters that XML can't hold as _x000D_."""
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda x: chr(int(x[1], 16)), text)
