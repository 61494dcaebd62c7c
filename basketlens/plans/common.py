"""Shared inputs of the jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators.cleaning import clean_transactions
from basketlens.sources.tables import read_retail_lines

log = logging.getLogger("basketlens")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_retail_lines(spark, data_dir)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_transactions(read_retail_lines(spark, data_dir))
