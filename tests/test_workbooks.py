"""Workbook ingestion: exact round trip of workbooks built here, and per-file status."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape

import pytest

from tendero.sources import workbooks as wb
from tendero.sources.xlsx import UnreadableWorkbook, read_first_sheet

HEADER = ["place", "canal", "total_amount", "order_id", "customer_id", "order_date", "product_id",
          "product_name", "category", "price", "quantity", "email"]


def _col(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def make_workbook(rows: list[list[object]], shared: bool = True) -> bytes:
    """A minimal .xlsx: first sheet from ``rows`` (None = no cell), a second sheet with a note."""
    strings: list[str] = []

    def cell(r: int, c: int, v: object) -> str:
        ref = f"{_col(c)}{r}"
        if v is None:
            return ""
        if isinstance(v, datetime):
            serial = (v - datetime(1899, 12, 30)).total_seconds() / 86400
            return f'<c r="{ref}" s="1"><v>{serial!r}</v></c>'
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{float(v)!r}</v></c>'
        if shared and c % 2 == 0:
            strings.append(str(v))
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{escape(str(v))}</t></is></c>'

    sheet_rows = "".join(
        f'<row r="{r}">' + "".join(cell(r, c, v) for c, v in enumerate(row)) + "</row>"
        for r, row in enumerate(rows, start=1)
    )
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sst = "".join(f"<si><t>{escape(s)}</t></si>" for s in strings)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr(
            "xl/workbook.xml",
            f'<workbook {ns} {rel_ns}><sheets><sheet name="Ventas" sheetId="1" r:id="rId1"/>'
            f'<sheet name="Notas" sheetId="2" r:id="rId2"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{sheet_rows}</sheetData></worksheet>")
        z.writestr(
            "xl/worksheets/sheet2.xml",
            f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>nota</t></is></c></row>'
            "</sheetData></worksheet>",
        )
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
    return buf.getvalue()


# Invented order lines, made up for this test.
GOOD_ROWS = [
    HEADER,
    ["Cerro Ámbar", "web", 148.8, 10001000001, 777, datetime(2024, 3, 5, 6, 40, 44), 200284, "Té verde ñandú ", "Bebidas", 6.2, 24, "a@b.pe"],
    [None, None, None, None, None, None, None, None, None, None, None, None],
    ["LIMA ", None, -6.2, 10001000002, None, datetime(2025, 1, 1), 200284, "TÉ VERDE", "bebidas", 6.2, -1, None],
    [None, "app", None, 10001000003, 12, None, None, "Pan 😀", None, None, 0, "c@d.pe"],
]


def test_reader_handles_sparse_cells_and_both_string_kinds():
    names, rows = read_first_sheet(make_workbook(GOOD_ROWS))
    assert names == HEADER
    assert len(rows) == 3
    assert rows[0][0] == "Cerro Ámbar" and rows[2][7] == "Pan 😀"


def test_unreadable_bytes_raise():
    # Deliberately corrupted bytes, made up for this test.
    with pytest.raises(UnreadableWorkbook):
        read_first_sheet(b"PK\x03\x04 truncated")


def test_folder_ingestion_round_trip(spark):
    missing_email = [[c for c in row if c != "email"][: len(HEADER) - 1] for row in GOOD_ROWS[:2]]
    missing_email[0] = [h for h in HEADER if h != "email"]
    # Workbooks made up for this test; roto.xlsx is deliberately truncated.
    files = spark.createDataFrame(
        [
            ("/up/ventas_1.xlsx", datetime(2025, 1, 1), 1, make_workbook(GOOD_ROWS)),
            ("/up/ventas_2.xlsx", datetime(2025, 1, 2), 1, make_workbook(GOOD_ROWS[:2], shared=False)),
            ("/up/roto.xlsx", datetime(2025, 1, 3), 1, make_workbook(GOOD_ROWS)[:100]),
            ("/up/incompleto.xlsx", datetime(2025, 1, 4), 1, make_workbook(missing_email)),
        ],
        "path string, modification_time timestamp_ntz, length long, content binary",
    )
    result = wb.ingest_workbooks(files)
    status = {r["path"]: (r["status"], r["missing_columns"], r["data_rows"]) for r in result.status.collect()}
    assert status == {
        "/up/ventas_1.xlsx": ("ok", [], 3),
        "/up/ventas_2.xlsx": ("ok", [], 1),
        "/up/roto.xlsx": ("unreadable", [], None),
        "/up/incompleto.xlsx": ("missing_columns", ["email"], 1),
    }
    quarantined = {r["path"] for r in result.quarantined.collect()}
    assert quarantined == {"/up/roto.xlsx", "/up/incompleto.xlsx"}
    lines = sorted(
        (tuple(r) for r in result.lines.where("source_path = '/up/ventas_1.xlsx'").collect()),
        key=lambda t: t[2],
    )
    assert lines == [
        ("/up/ventas_1.xlsx", 777, 10001000001, datetime(2024, 3, 5, 6, 40, 44), 200284, "Té verde ñandú ",
         "Bebidas", 6.2, 24, 148.8, "Cerro Ámbar", "a@b.pe"),
        ("/up/ventas_1.xlsx", None, 10001000002, datetime(2025, 1, 1), 200284, "TÉ VERDE", "bebidas", 6.2, -1,
         -6.2, "LIMA ", None),
        ("/up/ventas_1.xlsx", 12, 10001000003, None, None, "Pan 😀", None, None, 0, None, None, "c@d.pe"),
    ]
    assert result.lines.count() == 4


def test_folder_listing_from_binary_files(spark):
    folder = tempfile.mkdtemp(prefix="uploads-")
    os.makedirs(os.path.join(folder, "p000"))
    with open(os.path.join(folder, "p000", "ventas_a.xlsx"), "wb") as fh:
        fh.write(make_workbook(GOOD_ROWS))
    with open(os.path.join(folder, "ventas_b.xlsx"), "wb") as fh:
        fh.write(b"not a workbook")  # deliberately unreadable, made up for this test
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("ignored: not a workbook name")
    files = wb.read_workbook_folder(spark, folder)
    assert files.columns == ["path", "modification_time", "length", "content"]
    result = wb.ingest_workbooks(files)
    status = sorted((os.path.basename(r["path"]), r["status"]) for r in result.status.collect())
    assert status == [("ventas_a.xlsx", "ok"), ("ventas_b.xlsx", "unreadable")]
    assert result.lines.count() == 3
