"""Executor-side reader for ``.xlsx`` workbooks: raw cells, no type conversion.

A workbook is a zip of XML parts. ``open_workbook`` reads all wanted sheets
once to see that nothing is damaged, then again to hand out their rows one by
one, so it never holds more than a few of them. A cell is ``(text, number)``:
text for shared, inline and formula strings, number for numeric cells.
Conversions and validity checks are left to Spark expressions, so this module
only decodes the file format.
"""

from __future__ import annotations

import io
import math
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from xml.parsers import expat

_SPREADSHEET = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_MAIN = f"{{{_SPREADSHEET}}}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d*)")


class UnreadableWorkbook(Exception):
    """The bytes are not a workbook this reader can decode."""


def _column_index(letters: str) -> int:
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx


# Elements of sheets and shared strings, as the parser names them.
_ROW, _CELL, _VALUE, _INLINE, _ITEM, _TEXT, _PHONETIC = (f"{_SPREADSHEET} {name}" for name in ("row", "c", "v", "is", "si", "t", "rPh"))


class _Texts:
    """Gather the texts of XML elements as a parser passes them; phonetic hints are left out.

    ``item`` is the element that holds a text, ``part`` the one that spells it.
    ``done`` grows by one entry per item.
    """

    def __init__(self, item: str, part: str):
        self.item, self.part, self.done = item, part, []
        self.text: str | None = None
        self._listening = self._phonetic = False

    def start(self, name: str, attributes: dict[str, str]) -> None:
        if name == self.part:
            self._listening = not self._phonetic
        elif name == self.item:
            self.text = None
        elif name == _INLINE:
            self.text = ""
        elif name == _PHONETIC:
            self._phonetic = True

    def data(self, text: str) -> None:
        if self._listening:
            self.text = (self.text or "") + text

    def end(self, name: str) -> None:
        if name == self.part:
            self._listening = False
        elif name == _PHONETIC:
            self._phonetic = False
        elif name == self.item:
            self.done.append(self.text)


class _Rows(_Texts):
    """Gather the rows of a worksheet as ``(row number, {column number: cell})``."""

    def __init__(self, shared: list[str]):
        super().__init__(_CELL, _VALUE)
        self._shared = shared
        self._row = self._column = 0
        self._kind = "n"
        self._cells: dict[int, tuple[str | None, float | None]] = {}

    def start(self, name: str, attributes: dict[str, str]) -> None:
        if name == _CELL:
            self.text = None
            place = _CELL_REF.match(attributes.get("r", ""))
            self._column = _column_index(place[1]) if place else self._column + 1
            self._kind = attributes.get("t", "n")
            self.part = _TEXT if self._kind == "inlineStr" else _VALUE
        elif name == _ROW:
            self._row = int(attributes.get("r") or self._row + 1)
            self._column, self._cells = 0, {}
        else:
            super().start(name, attributes)

    def end(self, name: str) -> None:
        if name == _CELL:
            self._cells[self._column] = self._cell()
        elif name == _ROW:
            self.done.append((self._row, self._cells))
        else:
            super().end(name)

    def _cell(self) -> tuple[str | None, float | None]:
        raw = self.text
        if raw is None:
            return None, None
        if self._kind == "s":
            return self._shared[int(raw)], None
        if self._kind == "n":
            try:
                number = float(raw)
            except ValueError:
                return raw, None
            if math.isfinite(number):
                return None, number
        return raw, None


def _read(part, reader: _Texts) -> Iterator:
    """What the reader gathers from an XML part, piece by piece."""
    parser = expat.ParserCreate(namespace_separator=" ")
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = reader.start, reader.end, reader.data
    while piece := part.read(1 << 16):
        parser.Parse(piece)
        yield from reader.done
        reader.done.clear()
    parser.Parse(b"", True)


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    with zf.open("xl/sharedStrings.xml") as part:
        return [text or "" for text in _read(part, _Texts(_ITEM, _TEXT))]


def sheet_parts(zf: zipfile.ZipFile) -> dict[str, str]:
    """Sheet name -> worksheet part name, in workbook order."""
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {}
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        target = rel.get("Target", "")
        targets[rel.get("Id")] = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    parts = {}
    sheets = workbook.find(f"{_MAIN}sheets")
    for sheet in [] if sheets is None else sheets:
        rid = sheet.get(f"{_REL}id")
        if rid in targets:
            parts[sheet.get("name")] = targets[rid]
    return parts


def read_sheet(zf: zipfile.ZipFile, part: str, shared: list[str], headers: dict[str, str]) -> Iterator[tuple[int, dict]]:
    """Yield ``(row_number, {column: (text, number)})`` for rows 2 onward.

    Row 1 maps column letters to names through ``headers`` (exact match).
    """
    names: dict[int, str] = {}
    with zf.open(part) as data:
        for row_no, cells in _read(data, _Rows(shared)):
            if row_no == 1:
                names |= {col: headers[text] for col, (text, _) in cells.items() if text in headers}
            else:
                yield row_no, {names[c]: v for c, v in cells.items() if c in names}


def open_workbook(content: bytes, headers: dict[str, str], sheets: list[str] | None) -> tuple[list[str], Iterator[tuple[str, int, dict]]]:
    """Return ``(sheet_names, rows)`` where rows yields ``(sheet, row_number, cells)``.

    ``sheets=None`` reads every sheet; otherwise only the named ones present.
    Raises ``UnreadableWorkbook`` when any part cannot be decoded, before the
    first row is handed out, so that a damaged file contributes no partial
    rows. Memory grows with the workbook's distinct texts, not with its rows.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        parts = sheet_parts(zf)
        shared = _shared_strings(zf)
        wanted = {name: part for name, part in parts.items() if sheets is None or name in sheets}
        for part in wanted.values():
            for _ in read_sheet(zf, part, shared, headers):
                pass
    except Exception as exc:  # uploads can be damaged in any way, and one must not stop the others
        raise UnreadableWorkbook(str(exc)) from exc
    return list(parts), ((name, *row) for name, part in wanted.items() for row in read_sheet(zf, part, shared, headers))
