"""Cleaned CSV exports: parsing, reading and writing.

The export format is headed, comma-separated CSV with minimal quoting: a
field holding a comma or a double quote is quoted and its quotes doubled; an
empty field is null.  Text is kept exactly, including leading and trailing
spaces.  Spark's CSV reader and writer do this with ``quote='"'``,
``escape='"'`` and whitespace trimming switched off in both directions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header line of a cleaned export, as the exports write it.
EXPORT_HEADER = [
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
    "Total Price",
]

# Our column names and types for the export's columns, in header order.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("price", T.DecimalType(12, 3)),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("total_price", T.DoubleType()),
    ]
)

EXPORT_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EXPORT_SCHEMA.fields)

EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Options shared by reading and writing, so that a round trip is lossless.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def _read_options(time_format: str) -> dict[str, str]:
    opts = dict(CSV_OPTIONS)
    opts["emptyValue"] = ""
    opts["timestampNTZFormat"] = time_format
    return opts


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Typed invoice lines from export files held as text lines.

    ``lines`` has (path, line_no, line); the lines of one path, in line_no
    order, form one file.  Line 1 of each file is its header and gives no
    row; every other line gives one row.  Parsing runs in the JVM with the
    built-in CSV parser (``from_csv``), line by line, so files of any size
    split across tasks.
    """
    opts = _read_options(EXPORT_TIME_FORMAT)
    opts.pop("encoding")
    parsed = lines.where(F.col("line_no") > 1).select(
        "path", "line_no", F.from_csv(F.col("line"), EXPORT_DDL, opts).alias("r")
    )
    return parsed.select("path", "line_no", *[F.col(f"r.{f.name}").alias(f.name) for f in EXPORT_SCHEMA.fields])


def check_export_headers(lines: DataFrame, header: list[str] | None = None) -> None:
    """Fail when any file's first line is not the expected header.

    Only ``line_no = 1`` rows are read; the predicate reaches the Parquet
    scan, so row groups without first lines are skipped.
    """
    expected = ",".join(header or EXPORT_HEADER)
    bad = lines.where((F.col("line_no") == 1) & (F.col("line") != F.lit(expected))).select("path").limit(1).collect()
    if bad:
        raise ValueError(f"unexpected CSV header in {bad[0]['path']}")


def scan_export_lines(lines: DataFrame, header: list[str] | None = None, check_header: bool = True) -> DataFrame:
    """Validate headers, then parse export lines into typed rows."""
    if check_header:
        check_export_headers(lines, header)
    return parse_export_lines(lines)


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder (or glob) of headed export CSV files with declared types."""
    return spark.read.options(**_read_options(EXPORT_TIME_FORMAT)).option("header", "true").schema(
        EXPORT_SCHEMA
    ).csv(path)


# Clean lines written by the cleaning job: export-style headers and our types.
CLEAN_LINE_HEADERS = [
    ("invoice", "Invoice", T.StringType()),
    ("stock_code", "StockCode", T.StringType()),
    ("description", "Description", T.StringType()),
    ("quantity", "Quantity", T.LongType()),
    ("invoice_ts", "InvoiceDate", T.TimestampNTZType()),
    ("price", "Price", T.DecimalType(12, 3)),
    ("customer_id", "Customer ID", T.StringType()),
    ("country", "Country", T.StringType()),
    ("source_file", "Source File", T.StringType()),
    ("row_num", "Row Number", T.LongType()),
    ("loaded_at", "Loaded At", T.TimestampNTZType()),
    ("total_price", "Total Price", T.DecimalType(33, 3)),
]

# What a cleaned export holds: no facts about the landing.
EXPORT_LINE_HEADERS = [h for h in CLEAN_LINE_HEADERS if h[1] in EXPORT_HEADER]

# Text may hold line breaks, so a file is read by one task; this bounds it.
ROWS_PER_FILE = 1_000_000

# Written timestamps carry microseconds so every value survives the trip.
CLEAN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_headed_csv(df: DataFrame, path: str, headers: list[tuple[str, str, T.DataType]] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as a headed CSV folder.

    Columns are renamed to their headers; nulls are written as empty fields
    and empty strings as ``""`` so that the two stay distinct.  Text that
    begins with the control character U+0001 gets one more of it, which
    :func:`read_headed_csv` takes away.
    """
    spec = headers or CLEAN_LINE_HEADERS

    def protect(c: str, t: T.DataType):
        if not isinstance(t, T.StringType):
            return F.col(c)
        return F.when(F.startswith(F.col(c), F.lit(_EMPTY_MARK)), F.concat(F.lit(_EMPTY_MARK), c)).otherwise(F.col(c))

    out = df.select(*[protect(c, t).alias(h) for c, h, t in spec if c in df.columns])
    opts = dict(CSV_OPTIONS)
    opts.pop("mode")
    out.write.mode("overwrite").options(**opts).options(
        header="true", lineSep="\n", timestampNTZFormat=CLEAN_TIME_FORMAT, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


# Quoted empty fields ("") are read as this marker and turned back into
# empty strings, because the reader would otherwise fold them into null.
_EMPTY_MARK = "\u0001"


def read_headed_csv(spark: SparkSession, path: str, headers: list[tuple[str, str, T.DataType]] | None = None) -> DataFrame:
    """Read a folder written by :func:`write_headed_csv` back with declared types.

    Empty fields are null and quoted empty fields are empty strings, so both
    survive a round trip.
    """
    spec = headers or CLEAN_LINE_HEADERS
    schema = T.StructType([T.StructField(h, t) for _, h, t in spec])
    opts = _read_options(CLEAN_TIME_FORMAT)
    opts["emptyValue"] = _EMPTY_MARK
    opts |= {"header": "true", "enforceSchema": "false", "multiLine": "true", "lineSep": "\n"}
    df = spark.read.options(**opts).schema(schema).csv(path)

    def restore(c: str, h: str, t: T.DataType):
        col = F.col(f"`{h}`")
        if isinstance(t, T.StringType):
            col = F.when(F.startswith(col, F.lit(_EMPTY_MARK)), F.substring(col, 2, 2**31 - 1)).otherwise(col)
        return col.alias(c)

    return df.select(*[restore(c, h, t) for c, h, t in spec])
