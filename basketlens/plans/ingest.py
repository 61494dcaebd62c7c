"""Workbook ingestion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import rfm as rfm_ops
from basketlens.operators.cleaning import clean_transactions
from basketlens.session import output_path
from basketlens.sources import sinks
from basketlens.sources.csv_exports import EXPORT_LINE_HEADERS, read_headed_csv, write_headed_csv
from basketlens.sources.tables import read_retail_workbooks
from basketlens.sources.workbooks import DEFAULT_SHEET, read_workbook_folder, workbook_lines


def ingest_workbook_table(files: DataFrame, out_path: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Decode every workbook's sheet and write the typed lines as a Parquet table."""
    sinks.write_parquet(workbook_lines(files, sheet), out_path)
    return files.sparkSession.read.parquet(out_path)


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines of sheet 'Year 2009-2010' of every landed workbook."""
    return ingest_workbook_table(read_retail_workbooks(spark, data_dir), output_path(spark, data_dir, "workbook_lines"))


def workbook_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook files straight to per-buyer RFM: ingestion, cleaning and RFM."""
    lines = workbook_lines(read_retail_workbooks(spark, data_dir))
    return rfm_ops.rfm(clean_transactions(lines))


def clean_workbooks(files: DataFrame, out_path: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Write the clean lines of all workbooks (path, content) as headed CSV
    files, replacing ``out_path``, and return what they hold."""
    write_headed_csv(clean_transactions(workbook_lines(files, sheet)), out_path, EXPORT_LINE_HEADERS)
    return read_headed_csv(files.sparkSession, out_path, EXPORT_LINE_HEADERS)


def clean_workbook_folder(spark: SparkSession, folder: str, out_path: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """From a folder of raw workbooks to a folder of cleaned CSV files."""
    return clean_workbooks(read_workbook_folder(spark, folder), out_path, sheet)


def clean_workbooks_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean lines of every landed workbook, by way of CSV files."""
    return clean_workbooks(read_retail_workbooks(spark, data_dir), output_path(spark, data_dir, "clean_workbooks_csv"))
