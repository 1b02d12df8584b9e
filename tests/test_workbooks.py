"""Round trip: rows -> generated workbooks -> ingest -> the same rows."""

import datetime as dt
import io
import tracemalloc
import zipfile
from xml.sax.saxutils import escape

import pytest

from clvspark.schema import WORKBOOK_HEADERS
from clvspark.sources.workbooks import ingest_workbooks
from clvspark.sources.xlsx import UnreadableWorkbook, open_workbook

HEADERS = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _col(i):
    return chr(ord("A") + i)


def _sheet_xml(rows, shared):
    out = [f'<?xml version="1.0" encoding="UTF-8"?><worksheet {NS}><sheetData>']
    for r, row in enumerate(rows, start=1):
        out.append(f'<row r="{r}">')
        for c, value in enumerate(row):
            ref = f"{_col(c)}{r}"
            if value is None:
                continue
            if isinstance(value, tuple) and value[0] == "inline":
                out.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(value[1])}</t></is></c>')
            elif isinstance(value, str):
                if value not in shared:
                    shared.append(value)
                out.append(f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>')
            else:
                out.append(f'<c r="{ref}"><v>{value!r}</v></c>')
        out.append("</row>")
    out.append("</sheetData></worksheet>")
    return "".join(out)


def make_workbook(sheets: dict[str, list]) -> bytes:
    shared: list[str] = []
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        entries, rels = [], []
        for i, (name, rows) in enumerate(sheets.items(), start=1):
            zf.writestr(f"xl/worksheets/sheet{i}.xml", _sheet_xml([HEADERS] + rows, shared))
            entries.append(f'<sheet name="{escape(name)}" sheetId="{i}" r:id="rId{i}"/>')
            rels.append(
                f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                f'relationships/worksheet" Target="worksheets/sheet{i}.xml"/>'
            )
        zf.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets>{"".join(entries)}</sheets></workbook>')
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(rels) + "</Relationships>",
        )
        items = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
        zf.writestr("xl/sharedStrings.xml", f"<sst {NS}>{items}</sst>")
    return buf.getvalue()


SERIAL = (dt.datetime(2010, 3, 1, 10, 30) - dt.datetime(1899, 12, 30)).total_seconds() / 86400

# Made-up sheet rows for the tests: good rows, text that does not convert,
# omitted cells and an inline string.
ROWS_2009 = [
    [5000001, 85123, "MUG", 6, SERIAL, 2.55, 12345, "United Kingdom"],
    ["C5000002", "POST", ("inline", "POSTAGE"), -1, SERIAL, 18.0, 12345, "France"],
    [5000003, "85123A", None, 2, "2010-03-02 09:15:00", 1.25, None, None],
    [5000004, 85123, "MUG", "12 pcs", SERIAL, 2.55, 12345, "United Kingdom"],
    [5000005, 85123, "MUG", 1, "31/02/2010", 2.55, 12345, "United Kingdom"],
    [5000006, 85123, "MUG", 1, SERIAL, "£2.55", 12345, "United Kingdom"],
    [5000007, 85123, "MUG", 1, SERIAL, 2.55, "ABC", "United Kingdom"],
]
ROWS_2010 = [[5100001, 22222, "LAMP", 1, SERIAL + 300, 30.0, 54321, "Spain"]]


@pytest.fixture()
def files(spark):
    good = make_workbook({"Year 2009-2010": ROWS_2009, "Year 2010-2011": ROWS_2010})
    only_2010 = make_workbook({"Year 2010-2011": ROWS_2010})
    when = dt.datetime(2011, 12, 12)
    rows = [
        ("/up/a.xlsx", when, len(good), good),
        ("/up/b.xlsx", when, len(good), good),  # byte-identical re-upload
        ("/up/c.xlsx", when, len(only_2010), only_2010),
        ("/up/d.xlsx", when, 10, good[:10]),  # truncated upload
    ]
    return spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length bigint, content binary")


def test_sheet_ingest_and_rejects(files):
    lines, rejects, release = ingest_workbooks(files, ["Year 2009-2010"])
    got = {r["sheet_row"]: r for r in lines.collect()}
    assert set(got) == {2, 3, 4}
    first = got[2]
    assert (first["path"], first["invoice"], first["stock_code"], first["quantity"]) == ("/up/a.xlsx", "5000001", "85123", 6.0)
    assert first["invoice_ts"] == dt.datetime(2010, 3, 1, 10, 30)
    assert (first["price"], first["customer_id"], first["country"]) == (2.55, 12345, "United Kingdom")
    assert (got[3]["invoice"], got[3]["description"], got[3]["quantity"]) == ("C5000002", "POSTAGE", -1.0)
    assert got[4]["invoice_ts"] == dt.datetime(2010, 3, 2, 9, 15)
    assert got[4]["description"] is None and got[4]["customer_id"] is None
    reasons = {(r["path"], r["sheet_row"]): r["reason"] for r in rejects.collect()}
    assert reasons == {
        ("/up/b.xlsx", None): "duplicate_file",
        ("/up/c.xlsx", None): "missing_sheet",
        ("/up/d.xlsx", None): "unreadable",
        ("/up/a.xlsx", 5): "bad_quantity",
        ("/up/a.xlsx", 6): "bad_date",
        ("/up/a.xlsx", 7): "bad_price",
        ("/up/a.xlsx", 8): "bad_customer",
    }
    release()


def test_all_sheets_ingest(files):
    lines, rejects, release = ingest_workbooks(files, None)
    got = sorted((r["path"], r["sheet"], r["sheet_row"]) for r in lines.collect())
    assert got == [
        ("/up/a.xlsx", "Year 2009-2010", 2),
        ("/up/a.xlsx", "Year 2009-2010", 3),
        ("/up/a.xlsx", "Year 2009-2010", 4),
        ("/up/a.xlsx", "Year 2010-2011", 2),
        ("/up/c.xlsx", "Year 2010-2011", 2),
    ]
    release()


def test_damaged_uploads_are_rejected_one_by_one(spark):
    """Files broken on purpose for the test don't stop the good one."""
    rows = [["1", "S", "mug", 2.0, 40000.5, 3.0, 7.0, "France"]]
    good = make_workbook({"Y": rows})
    packed = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(good)) as source, zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as target:
        for name in source.namelist():
            target.writestr(name, source.read(name))
    packed = packed.getvalue()
    at = packed.index(b"xl/worksheets/sheet1.xml") + len("xl/worksheets/sheet1.xml")
    corrupt = packed[:at] + b"\xff\xff\xff\xff" + packed[at + 4 :]
    version = bytearray(good)
    version[good.index(b"PK\x01\x02") + 6] = 99
    late = make_workbook({"Y": [*rows, ["2", "S", "mug", 2.0, 1e13, 3.0, 7.0, "France"], ["3", "S", "mug", 2.0, 40000.5, 3.0, 1e30, "France"]]})
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(good)) as source, zipfile.ZipFile(buffer, "w") as target:
        for name in source.namelist():
            target.writestr(name, source.read(name).replace(b'<c r="E2"><v>40000.5', b'<c r="E2" t="d"><v>2009-07-06T12:00:00'))
    iso = buffer.getvalue()
    uploads = {"/a": good, "/b": corrupt, "/c": bytes(version), "/d": late, "/e": iso}
    now = dt.datetime(2011, 1, 1)
    files = spark.createDataFrame([(p, now, len(c), bytearray(c)) for p, c in uploads.items()], "path string, modified_at timestamp_ntz, length long, content binary")
    lines, rejects, release = ingest_workbooks(files, ["Y"])
    assert sorted(r.path for r in lines.collect()) == ["/a", "/d"]
    assert {(r.path, r.sheet_row, r.reason) for r in rejects.collect()} == {
        ("/b", None, "unreadable"), ("/c", None, "unreadable"), ("/d", 3, "bad_date"), ("/d", 4, "bad_customer"), ("/e", 2, "bad_date"),
    }
    release()


def test_of_equal_uploads_the_earliest_counts_in_a_stream(spark):
    book = make_workbook({"Y": [["1", "S", "mug", 2.0, 40000.5, 3.0, 7.0, "France"]]})
    rows = [(path, dt.datetime(2011, 1, day), len(book), bytearray(book)) for path, day in (("/a", 2), ("/b", 1))]
    files = spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length long, content binary")
    for order, kept in ((("path",), "/a"), (("modified_at", "path"), "/b")):
        lines, _, release = ingest_workbooks(files, ["Y"], order=order)
        assert [r.path for r in lines.collect()] == [kept]
        release()


def _rewritten(book: bytes, old: bytes, new: bytes, compression=zipfile.ZIP_STORED) -> bytes:
    """The same workbook with some XML replaced in all parts."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as source, zipfile.ZipFile(out, "w", compression) as target:
        for name in source.namelist():
            target.writestr(name, source.read(name).replace(old, new))
    return out.getvalue()


def test_memory_does_not_grow_with_rows():
    def peak(rows: int) -> int:
        book = make_workbook({"Y": [[i, "S", "mug", 2.0, 40000.5, 3.0, 7.0, "France"] for i in range(rows)]})
        book = _rewritten(book, b"", b"", zipfile.ZIP_DEFLATED)
        tracemalloc.start()
        _, found = open_workbook(book, WORKBOOK_HEADERS, None)
        assert sum(1 for _ in found) == rows
        size = tracemalloc.get_traced_memory()[1] - len(book)
        tracemalloc.stop()
        return size

    assert peak(20_000) < 1.2 * peak(2_000)


def test_damage_in_the_last_row_shows_before_the_first():
    """Workbooks broken on purpose: a text that doesn't exist, and XML that breaks off."""
    book = make_workbook({"Y": [[i, "S", "mug", 2.0, 40000.5, 3.0, 7.0, "France"] for i in range(5_000)]})
    for old, new in ((b'<c r="B5001" t="s"><v>', b'<c r="B5001" t="s"><v>99'), (b"</sheetData>", b"")):
        with pytest.raises(UnreadableWorkbook):
            open_workbook(_rewritten(book, old, new), WORKBOOK_HEADERS, ["Y"])


def test_texts_in_runs_without_phonetic_hints():
    book = make_workbook({"Y": [[1, "S", "mug", 2.0, 40000.5, 3.0, 7.0, ("inline", "France")]]})
    book = _rewritten(book, b"<t>mug</t>", b"<r><t>m</t></r><r><t>ug</t></r><rPh><t>mag</t></rPh>")
    _, rows = open_workbook(_rewritten(book, b"<is><t>France</t></is>", b"<is/>"), WORKBOOK_HEADERS, None)
    ((_, _, cells),) = rows
    assert (cells["description"], cells["country"]) == (("mug", None), ("", None))
