"""Landed tables, read from Parquet with declared schemas.

Declaring the schema keeps types stable (``timestamp_ntz`` wall-clock times,
``decimal(12,3)`` prices) whatever the writer inferred, and lets Catalyst
prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Invoice lines as landed from store exports: one row per landed sheet row.
RETAIL_LINES_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", T.DecimalType(12, 3)),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("row_num", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Raw workbook files: one row per .xlsx file.
RETAIL_WORKBOOKS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Cleaned CSV exports held as text: one row per line of a file.
CLEAN_CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

_SCHEMAS = {
    "retail_lines": RETAIL_LINES_SCHEMA,
    "retail_workbooks": RETAIL_WORKBOOKS_SCHEMA,
    "clean_csv_lines": CLEAN_CSV_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_lines")


def read_clean_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clean_csv_lines")


def read_retail_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_workbooks")
