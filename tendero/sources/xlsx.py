"""Reading the first sheet of an ``.xlsx`` workbook with the standard library.

A workbook is a zip of XML parts. The first sheet is found through
``xl/workbook.xml`` and its relationships; cells hold numbers, shared strings
(``t="s"``), inline strings (``t="inlineStr"``), formula strings
(``t="str"``) or booleans (``t="b"``). Dates are numbers with a date format,
counted in days from 1899-12-30. This is the per-file helper that the
workbook ingestion runs inside Spark tasks; it never sees more than one file.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree as ET

NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
SERIAL_EPOCH = datetime(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


class UnreadableWorkbook(ValueError):
    """The content is not a readable workbook; the message says why."""


def _column_index(letters: str) -> int:
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _text_of(elem) -> str:
    return "".join(t.text or "" for t in elem.iter(f"{NS_MAIN}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = wb.find(f"{NS_MAIN}sheets")
    if sheets is None or len(sheets) == 0:
        raise UnreadableWorkbook("workbook has no sheets")
    rid = sheets[0].get(f"{NS_REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{NS_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise UnreadableWorkbook("first sheet has no part")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{NS_MAIN}si")]


def _cell_value(c, strings: list[str]):
    kind = c.get("t")
    if kind == "inlineStr":
        node = c.find(f"{NS_MAIN}is")
        return _text_of(node) if node is not None else None
    v = c.find(f"{NS_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind in ("str", "e", "d"):
        return v.text
    if kind == "b":
        return v.text == "1"
    return float(v.text)


def iter_first_sheet(content: bytes) -> Iterator[tuple[int, dict[int, object]]]:
    """Yield ``(row_number, {column_index: value})`` for each row of the first sheet.

    Raises ``UnreadableWorkbook`` when the bytes are not a workbook.
    """
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        sheet = _first_sheet_path(z)
        strings = _shared_strings(z)
        handle = z.open(sheet)
    except UnreadableWorkbook:
        raise
    except (zipfile.BadZipFile, KeyError, ET.ParseError, OSError, ValueError, EOFError, NotImplementedError, zlib.error) as exc:
        raise UnreadableWorkbook(f"{type(exc).__name__}: {exc}") from exc
    try:
        next_row = 1
        for _, elem in ET.iterparse(handle, events=("end",)):
            if elem.tag != f"{NS_MAIN}row":
                continue
            row_no = int(elem.get("r") or next_row)
            next_row = row_no + 1
            cells: dict[int, object] = {}
            pos = 0
            for c in elem.iter(f"{NS_MAIN}c"):
                ref = c.get("r")
                m = _CELL_REF.match(ref) if ref else None
                col = _column_index(m.group(1)) if m else pos
                pos = col + 1
                value = _cell_value(c, strings)
                if value is not None and value != "":
                    cells[col] = value
            elem.clear()
            yield row_no, cells
    except (zipfile.BadZipFile, ET.ParseError, OSError, ValueError, EOFError, IndexError, zlib.error) as exc:
        raise UnreadableWorkbook(f"{type(exc).__name__}: {exc}") from exc


def read_first_sheet(content: bytes) -> tuple[list[str], list[dict[int, object]]]:
    """Header names of row 1 (by column index) and the non-empty rows below it."""
    header: dict[int, object] = {}
    rows: list[dict[int, object]] = []
    for row_no, cells in iter_first_sheet(content):
        if row_no == 1:
            header = cells
        elif row_no > 1 and cells:
            rows.append(cells)
    width = max(header) + 1 if header else 0
    names = [str(header[i]) if i in header else "" for i in range(width)]
    return names, rows


def serial_to_timestamp(value) -> datetime | None:
    """Spreadsheet serial date (days since 1899-12-30) to a timestamp rounded to the second."""
    if value is None or isinstance(value, bool):
        return None
    if isinstance(value, str):
        try:
            return datetime.fromisoformat(value.strip()).replace(tzinfo=None)
        except ValueError:
            try:
                value = float(value)
            except ValueError:
                return None
    try:
        return SERIAL_EPOCH + timedelta(seconds=round(float(value) * 86400))
    except (OverflowError, ValueError):  # not a number, or no date of the calendar
        return None


def to_int(value) -> int | None:
    if value is None or isinstance(value, bool):
        return None
    try:
        return int(round(float(value)))
    except (TypeError, ValueError):
        return None


def to_float(value) -> float | None:
    if value is None or isinstance(value, bool):
        return None
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


def to_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, float):
        return str(int(value)) if value.is_integer() else repr(value)
    return str(value)
