"""Cleaning jobs over the landed invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import cleaning, profile
from basketlens.operators import rfm as rfm_ops
from basketlens.plans.common import clean_lines, raw_lines
from basketlens.session import output_path
from basketlens.sources import sinks
from basketlens.sources.csv_exports import read_headed_csv, write_headed_csv


def drop_anonymous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that name a buyer."""
    return cleaning.drop_anonymous(raw_lines(spark, data_dir))


def keep_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with positive quantity and price."""
    return cleaning.keep_sales(raw_lines(spark, data_dir))


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with their exact revenue."""
    return cleaning.with_line_total(raw_lines(spark, data_dir))


def normalize_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw buyer numbers and their canonical text ids."""
    return cleaning.normalize_customer_ids(raw_lines(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean invoice lines."""
    return clean_lines(spark, data_dir)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and rejected lines apart; return the rejected lines."""
    out = output_path(spark, data_dir, "cleaning")
    clean_path, rejected_path = f"{out}/clean_lines", f"{out}/rejected_lines"
    cleaning.split_clean_and_rejected(raw_lines(spark, data_dir), clean_path, rejected_path)
    return spark.read.parquet(rejected_path)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the raw lines, clean lines and RFM table."""
    return profile.table_shape(raw_lines(spark, data_dir))


def load_and_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table's first five rows in file order; its row and column
    counts are saved as the one-row table ``raw_shape``."""
    raw = raw_lines(spark, data_dir)
    sinks.write_parquet(profile.raw_shape(raw), output_path(spark, data_dir, "raw_shape"))
    return profile.preview(raw)


def clean_and_first_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the lines, save them as a headed CSV, and build the first RFM table."""
    clean = clean_lines(spark, data_dir)
    write_headed_csv(clean, output_path(spark, data_dir, "clean_lines_csv"))
    return rfm_ops.rfm(clean)


def clean_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean lines as a headed CSV folder and read them back typed."""
    path = output_path(spark, data_dir, "clean_lines_roundtrip")
    write_headed_csv(clean_lines(spark, data_dir), path)
    return read_headed_csv(spark, path)
