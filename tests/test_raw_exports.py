"""Raw CSV files and workbooks, as a download folder holds them. All files here are made up for the tests."""

from __future__ import annotations

import io
import os
import tracemalloc
import zipfile

import pytest

from agentlens.plans import jobs
from agentlens.sources.raw_exports import csv_rows, number_text, workbook_rows

SCHEMA = "content_id bigint, path string, content binary"
MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows: str, shared: str = "", first: str = "b") -> bytes:
    """A workbook of two sheets, a and b, of which `first` has the rows and comes first in the book's own order."""
    other = "a" if first == "b" else "b"
    empty = f'<worksheet {MAIN}><sheetData><row><c t="str"><v>note</v></c></row></sheetData></worksheet>'
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets><sheet name="1" r:id="{first}"/><sheet name="2" r:id="{other}"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/><Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/><numFmt numFmtId="165" formatCode="0.00&quot; days&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="22"/><xf numFmtId="165"/></cellXfs></styleSheet>',
        f"xl/worksheets/sheet{'1' if first == 'a' else '2'}.xml": f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>",
        f"xl/worksheets/sheet{'2' if first == 'a' else '1'}.xml": empty,
    }
    if shared:
        parts["xl/sharedStrings.xml"] = f"<sst {MAIN}>{shared}</sst>"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        for name, text in parts.items():
            book.writestr(name, text)
    return out.getvalue()


@pytest.mark.parametrize(
    "content, rows",
    [
        ("﻿a;b,c;d\r\n1;;3\r\n".encode(), [["a", "b,c", "d"], ["1", None, "3"], [None]]),
        ('a,b\n"x, ""y""\r\nz", 2 \n'.encode(), [["a", "b"], ['x, "y"\r\nz', " 2 "], [None]]),
        ("日期|渠道".encode("gbk"), [["日期", "渠道"]]),
        (b"Paran\xe1,2", [["Paran\xe1", "2"]]),
        ('5" pipe\t"open\n""\t"a"b'.encode(), [['5" pipe', '"open'], [None, '"a"b']]),
        (b"", [[None]]),
    ],
)
def test_csv_cells(content, rows):
    assert csv_rows(content) == rows


def test_workbook_cells():
    shared = "<si><t> text </t></si><si><r><t>two</t></r><r><t> runs_x000D_</t></r><rPh><t>aid</t></rPh></si>"
    rows = (
        '<row r="1"><c r="B1" t="s"><v>0</v></c><c r="D1" t="s"><v>1</v></c><c r="E1" s="1"/></row><row r="3"/>'
        '<row r="4"><c t="inlineStr"><is><t>in</t></is></c><c><v>12.0</v></c><c s="1"><v>45931</v></c><c s="2"><v>45931.75</v></c>'
        '<c s="3"><v>1.50</v></c><c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c><c t="str"><f>A1</f><v>made</v></c></row>'
    )
    want = [[None, " text ", None, "two runs\r"], [], ["in", "12", "2025-10-01 00:00:00", "2025-10-01 18:00:00", "1.5", "True", None, "made"]]
    assert list(workbook_rows(workbook(rows, shared))) == want
    assert list(workbook_rows(workbook(rows, shared, first="a"))) == want


def test_large_workbooks_are_read_row_by_row():
    def peak(count: int) -> int:
        content = workbook("".join(f'<row><c><v>{i}</v></c><c t="str"><v>text {i}</v></c></row>' for i in range(count)))
        tracemalloc.start()
        assert sum(1 for _ in workbook_rows(content)) == count
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(100_000) < 1.5 * peak(5_000)


def test_numbers_are_plain():
    found = [number_text(x) for x in ("12.0", "1E3", "1.5E-7", "0.1", "-0.0", "12345678901234567", "0.30000000000000004")]
    assert found == ["12", "1000", "0.00000015", "0.1", "0", "12345678901234567", "0.30000000000000004"]


def test_files_become_records_by_kind(spark, tmp_path):
    sheet = workbook('<row><c t="str"><v>k</v></c></row><row><c><v>7</v></c><c><v>8</v></c></row>')
    files = [
        (1, "downloads/P/operation_export_1.csv", b"\n , \na,a,\n1\n,\n1,2,3,4\n"),
        (2, "downloads/P/operation_export_2.CSV.crdownload", b"a\n1\n"),
        (3, "downloads/P/nothing.csv", b""),
        (4, "downloads/P/unknown.CSV", b"x\n1\n"),
        (5, "downloads/P/operation_export_3.xlsx", sheet),
        (6, "downloads/P/operation_export_4.xlsx", sheet[:200]),
        (7, "downloads/P/operation_export_5.XLSX", b""),
    ]
    spark.createDataFrame(files, SCHEMA).write.parquet(str(tmp_path / "export_contents.parquet"))
    found = [tuple(r) for r in jobs.csv_ingest(spark, str(tmp_path), str(tmp_path / "csv")).orderBy("content_id", "record_no").collect()]
    header = ["a", "a", None]
    assert [(x[0], *x[2:]) for x in found] == [(1, 1, header, ["1", None, None]), (1, 2, header, ["1", "2", "3", "4"]), (4, 1, ["x"], ["1"])]
    assert found[0][1] is not None and found[2][1] is None
    books = jobs.workbook_ingest(spark, str(tmp_path), str(tmp_path / "books")).collect()
    assert [(r.content_id, r.record_no, r.header, r.cells) for r in books] == [(5, 1, ["k"], ["7", "8"])]
    bad = spark.read.parquet(str(tmp_path / "books" / "kind=unreadable")).collect()
    assert {r.content_id for r in bad} == {6, 7} and all(r.error for r in bad)


@pytest.mark.parametrize("ingest", [jobs.csv_ingest, jobs.workbook_ingest])
def test_no_files(spark, tmp_path, ingest):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "export_contents.parquet"))
    assert ingest(spark, str(tmp_path), str(tmp_path / "out")).isEmpty()


def test_landed_files_are_read(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for ingest in (jobs.csv_ingest, jobs.workbook_ingest):
        rows = ingest(spark, folder)
        assert rows.count() > 0
        assert rows.where("size(cells) < size(header)").isEmpty()
        assert rows.groupBy("content_id", "record_no").count().where("count > 1").isEmpty()
