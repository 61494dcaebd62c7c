"""Workbook (.xlsx) ingestion.

Spark has no spreadsheet source, and a workbook is a zip archive that
cannot be split, so each file is decoded by one task, which opens
the archive with the standard library (``mapInArrow``), resolves the sheet by name through
the workbook's relationships, streams the sheet XML, and emits one row per
sheet row with each cell's raw text.  Typing (integer digits, serial dates,
3-decimal prices) then happens in Spark expressions.  Files are decoded where
they are read and handed over in batches that Spark bounds in bytes
(``spark.sql.execution.arrow.maxBytesPerBatch``), so their contents are never
shuffled.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The decoder runs in Python workers, which need not have this package
# installed: ship this module's code with the task instead of importing it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_SHEET = "Year 2009-2010"

# Sheet headers of a store export and our column names for them.
HEADER_COLUMNS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_LETTERS = re.compile(r"[A-Z]+")
_CHUNK_ROWS = 5000

RAW_FIELDS = [f"{c}__{kind}" for c in HEADER_COLUMNS.values() for kind in ("s", "n")]
RAW_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("row_num", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in RAW_FIELDS]
)


class MissingSheetError(ValueError):
    pass


def _col_index(ref: str) -> int:
    letters = _LETTERS.match(ref).group(0)
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _text_of(elem) -> str:
    return "".join(t.text or "" for t in elem.iter(f"{_MAIN}t"))


def _sheet_member(zf: zipfile.ZipFile, sheet: str) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rel_id = None
    for s in wb.iter(f"{_MAIN}sheet"):
        if s.get("name") == sheet:
            rel_id = s.get(f"{_REL}id")
            break
    if rel_id is None:
        raise MissingSheetError(f"sheet {sheet!r} not found")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for r in rels.iter(f"{_PKG_REL}Relationship"):
        if r.get("Id") == rel_id:
            target = r.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise MissingSheetError(f"sheet {sheet!r} has no part")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _, elem in ET.iterparse(fh):
            if elem.tag == f"{_MAIN}si":
                out.append(_text_of(elem))
                elem.clear()
    return out


def iter_sheet_rows(content: bytes, sheet: str) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
    """Yield (row number, {column index: (kind, text)}) for each sheet row.

    ``kind`` is ``'s'`` for text cells (shared, inline or formula strings)
    and ``'n'`` for numbers; blank cells are absent.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        member = _sheet_member(zf, sheet)
        strings = _shared_strings(zf)
        with zf.open(member) as fh:
            row_no = 0
            for _, elem in ET.iterparse(fh):
                if elem.tag != f"{_MAIN}row":
                    continue
                row_no = int(elem.get("r")) if elem.get("r") else row_no + 1
                cells: dict[int, tuple[str, str]] = {}
                col = -1
                for c in elem.iter(f"{_MAIN}c"):
                    ref = c.get("r")
                    col = _col_index(ref) if ref else col + 1
                    kind = c.get("t", "n")
                    if kind == "inlineStr":
                        is_elem = c.find(f"{_MAIN}is")
                        if is_elem is None:
                            continue
                        cells[col] = ("s", _text_of(is_elem))
                        continue
                    v = c.find(f"{_MAIN}v")
                    if v is None or v.text is None:
                        continue
                    if kind == "s":
                        cells[col] = ("s", strings[int(v.text)])
                    elif kind in ("str", "e"):
                        cells[col] = ("s", v.text)
                    elif kind == "b":
                        cells[col] = ("n", v.text)
                    else:
                        cells[col] = ("n", v.text)
                elem.clear()
                yield row_no, cells


_ARROW_SCHEMA = pa.schema(
    [pa.field("path", pa.string()), pa.field("row_num", pa.int64())]
    + [pa.field(f, pa.string()) for f in RAW_FIELDS]
)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)


def _decode_files(sheet: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                content = contents[i].as_py()
                rows: list[dict] = []
                header: dict[int, str] | None = None
                try:
                    for row_no, cells in iter_sheet_rows(content, sheet):
                        if header is None:
                            header = {
                                j: HEADER_COLUMNS[text]
                                for j, (_, text) in cells.items()
                                if text in HEADER_COLUMNS
                            }
                            missing = [h for h, name in HEADER_COLUMNS.items() if name not in header.values()]
                            if missing:
                                raise ValueError(f"{path}: sheet {sheet!r} has no column {', '.join(missing)}")
                            continue
                        if not cells:
                            continue
                        rec = {"path": path, "row_num": row_no}
                        for j, (kind, text) in cells.items():
                            name = header.get(j)
                            if name is not None:
                                rec[f"{name}__{kind}"] = text
                        rows.append(rec)
                        if len(rows) >= _CHUNK_ROWS:
                            yield _batch(rows)
                            rows = []
                except MissingSheetError as exc:
                    raise MissingSheetError(f"{path}: {exc}") from None
                if rows:
                    yield _batch(rows)

    return decode


def _integer_text(name: str) -> Column:
    """Text cells as they are; number cells as their integer digits."""
    num = F.col(f"{name}__n")
    return F.coalesce(F.col(f"{name}__s"), num.cast("decimal(38,0)").cast("string"))


def _number(name: str, dtype: str) -> Column:
    """The number in a cell.  Blank text is missing; other text that is not a
    number is an error, so that no line is lost unseen."""
    value = F.coalesce(F.col(f"{name}__n"), F.col(f"{name}__s"))
    number = value.try_cast(dtype)
    unreadable = F.raise_error(F.concat(F.lit(f"unreadable {name}: "), value)).cast(dtype)
    return F.when(number.isNotNull() | (F.coalesce(F.trim(value), F.lit("")) == ""), number).otherwise(unreadable)


# Day 0 of spreadsheet serial dates.
SERIAL_EPOCH = "1899-12-30 00:00:00"


def _serial_date(name: str) -> Column:
    """Day number since 1899-12-30 (fraction = time of day), to the nearest second."""
    days = _number(name, "double")
    seconds = F.round(days * F.lit(86400.0), 0).cast("decimal(18,0)")
    return F.lit(SERIAL_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def typed_lines(raw: DataFrame) -> DataFrame:
    """Typed invoice lines from raw decoded cells."""
    return raw.select(
        "path",
        "row_num",
        _integer_text("invoice").alias("invoice"),
        _integer_text("stock_code").alias("stock_code"),
        F.coalesce(F.col("description__s"), F.col("description__n")).alias("description"),
        _number("quantity", "decimal(38,6)").cast("long").alias("quantity"),
        _serial_date("invoice_date").alias("invoice_date"),
        _number("price", "decimal(12,3)").alias("price"),
        _number("customer_id", "double").alias("customer_id"),
        F.coalesce(F.col("country__s"), F.col("country__n")).alias("country"),
    )


def workbook_lines(files: DataFrame, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Typed lines of sheet ``sheet`` of every workbook in ``files`` (path, content).

    The job fails if any file lacks the sheet.
    """
    return typed_lines(files.select("path", "content").mapInArrow(_decode_files(sheet), RAW_SCHEMA))


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``.xlsx`` file under ``folder`` as (path, content); a missing folder fails."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
