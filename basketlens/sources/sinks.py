"""Sinks: headed CSV folders, Parquet tables and saved models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.sources.csv_exports import CSV_OPTIONS


def write_csv(df: DataFrame, path: str, headers: list[tuple[str, str]]) -> str:
    """Overwrite ``path`` with ``df`` as a headed CSV folder, columns renamed to headers."""
    opts = {k: v for k, v in CSV_OPTIONS.items() if k != "mode"}
    df.select(*[F.col(c).alias(h) for c, h in headers]).write.mode("overwrite").options(**opts).option(
        "header", "true"
    ).csv(path)
    return path


def write_parquet(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with ``df`` as Parquet; returns the path."""
    df.write.mode("overwrite").parquet(path)
    return path


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline (feature assembly and model), replacing ``path``."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
