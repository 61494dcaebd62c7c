"""CSV exports, headed CSV round trips and workbook decoding."""

import csv
import io
import os
import zipfile
from datetime import datetime
from decimal import Decimal

import pytest

from basketlens.operators.cleaning import clean_transactions
from basketlens.sources.csv_exports import (
    EXPORT_HEADER, parse_export_lines, read_headed_csv, scan_export_lines, write_headed_csv)
from basketlens.sources.tables import read_clean_csv_lines
from basketlens.sources.workbooks import workbook_lines

from helpers import raw_lines


def _brute_parse(lines):
    """Python's csv module over each file's body lines."""
    out = []
    for r in lines:
        if r["line_no"] == 1:
            continue
        (fields,) = list(csv.reader([r["line"]]))
        out.append((r["path"], r["line_no"], fields))
    return out


def test_export_lines_match_python_csv(spark, sf001):
    lines = read_clean_csv_lines(spark, sf001)
    got = {(r["path"], r["line_no"]): r for r in scan_export_lines(lines).collect()}
    expect = _brute_parse(lines.collect())
    assert len(got) == len(expect)
    for path, line_no, f in expect:
        r = got[(path, line_no)]
        assert r["invoice"] == (f[0] or None)
        assert r["description"] == (f[2] or None)
        assert r["quantity"] == int(f[3])
        assert r["invoice_ts"] == datetime.strptime(f[4], "%Y-%m-%d %H:%M:%S")
        assert r["price"] == Decimal(f[5]).quantize(Decimal("0.001"))
        assert r["customer_id"] == (f[6] or None)
        assert r["total_price"] == float(f[8])


def test_export_quoting(spark):
    # Made-up export lines with quoting, spaces and empty fields.
    header = ",".join(EXPORT_HEADER)
    body = [
        '5001,111,"BOX, ""LARGE""",2,2010-01-01 10:00:00,1.5,12345,United Kingdom,3.0',
        "5002,112,  spaced  ,1,2010-01-02 11:00:00,2.25,12346,France,2.25",
        "5003,113,,1,2010-01-03 12:00:00,0.1,12347,Spain,0.1",
    ]
    rows = [("f.csv", 1, header)] + [("f.csv", i + 2, b) for i, b in enumerate(body)]
    df = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    got = {r["line_no"]: r for r in parse_export_lines(df).collect()}
    assert got[2]["description"] == 'BOX, "LARGE"'
    assert got[3]["description"] == "  spaced  "
    assert got[4]["description"] is None
    with pytest.raises(ValueError):
        scan_export_lines(spark.createDataFrame([("g.csv", 1, "a,b")], "path string, line_no bigint, line string"))


def test_headed_csv_round_trip_keeps_odd_text(spark, tmp_dir):
    # Made-up descriptions covering the hard cases of CSV text.
    odd = ['7" frame, red', "  lead and trail  ", "CAFÉ CRÈME", None, "", 'quote "only"', "x" * 2000,
           "two\nlines", "old\rbreak", "both\r\n", "\u0001", "\u0001\u0001x", "\n"]
    rows = [(f"{9000 + i}", 1, "2010-01-01 09:00:00", "1.25", 100.0 + i, d) for i, d in enumerate(odd)]
    clean = clean_transactions(raw_lines(spark, rows))
    path = os.path.join(tmp_dir, "clean_csv")
    write_headed_csv(clean, path)
    back = read_headed_csv(spark, path)
    assert back.columns == clean.columns
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


# ----------------------------------------------------------- workbooks
_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
HEADERS = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]


def _sheet_xml(rows, strings, inline_desc=False):
    out = []
    for rn, cells in rows:
        parts = []
        for col, value in cells:
            ref = f"{col}{rn}"
            if value is None:
                continue
            if isinstance(value, str):
                if inline_desc and col == "C" and rn > 1:
                    parts.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>')
                else:
                    if value not in strings:
                        strings.append(value)
                    parts.append(f'<c r="{ref}" t="s"><v>{strings.index(value)}</v></c>')
            else:
                parts.append(f'<c r="{ref}"><v>{value}</v></c>')
        out.append(f'<row r="{rn}">{"".join(parts)}</row>')
    return f'<?xml version="1.0"?><worksheet {_NS}><sheetData>{"".join(out)}</sheetData></worksheet>'


def _workbook(sheets, inline_desc=False):
    """A minimal .xlsx: (name, rows) per sheet, rows as (row number, [(column, value)])."""
    strings: list[str] = []
    xml_sheets = [(_sheet_xml(rows, strings, inline_desc), name) for name, rows in sheets]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(
            f'<sheet name="{name}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (_, name) in enumerate(xml_sheets))
        z.writestr("xl/workbook.xml", f'<?xml version="1.0"?><workbook {_NS} {_RNS}><sheets>{entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(xml_sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<?xml version="1.0"?><Relationships '
                   f'xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, (xml, _) in enumerate(xml_sheets):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)
        sst = "".join(f'<si><t xml:space="preserve">{s}</t></si>' for s in strings)
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst {_NS}>{sst}</sst>')
    return buf.getvalue()


def _header_row():
    return (1, list(zip("ABCDEFGH", HEADERS)))


def test_workbook_decoding(spark):
    first = [
        _header_row(),
        (2, [("A", 489434), ("B", 85048), ("C", " LED LIGHT "), ("D", 12), ("E", 40148.3125), ("F", 6.95),
             ("G", 13085.0), ("H", "United Kingdom")]),
        (3, [("A", "C489449"), ("B", "22087A"), ("C", "PAPER, BUNTING"), ("D", -12), ("E", 40148.5),
             ("F", 2.95), ("H", "Germany")]),
        (5, [("A", 489435), ("D", 1), ("E", 40149.0), ("F", 0.0)]),
    ]
    decoy = [(1, [("A", "notes only")])]
    later = [_header_row(), (2, [("A", 999999), ("D", 1), ("E", 40600.0), ("F", 1.0), ("G", 1.0)])]
    a = _workbook([("Notes", decoy), ("Year 2009-2010", first), ("Year 2010-2011", later)])
    b = _workbook([("Year 2009-2010", first[:2])], inline_desc=True)
    files = spark.createDataFrame([("a.xlsx", a), ("b.xlsx", b)], "path string, content binary")
    got = {(r["path"], r["row_num"]): r for r in workbook_lines(files).collect()}
    assert sorted(got) == [("a.xlsx", 2), ("a.xlsx", 3), ("a.xlsx", 5), ("b.xlsx", 2)]
    r = got[("a.xlsx", 2)]
    assert (r["invoice"], r["stock_code"], r["description"], r["quantity"]) == ("489434", "85048", " LED LIGHT ", 12)
    assert r["invoice_date"] == datetime(2009, 12, 1, 7, 30)
    assert r["price"] == Decimal("6.950") and r["customer_id"] == 13085.0 and r["country"] == "United Kingdom"
    r = got[("a.xlsx", 3)]
    assert (r["invoice"], r["stock_code"], r["description"], r["customer_id"]) == (
        "C489449", "22087A", "PAPER, BUNTING", None)
    r = got[("a.xlsx", 5)]
    assert r["stock_code"] is None and r["description"] is None and r["price"] == Decimal("0.000")
    assert got[("b.xlsx", 2)]["description"] == " LED LIGHT "


def test_workbook_without_sheet_fails(spark):
    bad = _workbook([("Year 2010-2011", [_header_row()])])
    files = spark.createDataFrame([("bad.xlsx", bad)], "path string, content binary")
    with pytest.raises(Exception, match="Year 2009-2010"):
        workbook_lines(files).collect()
