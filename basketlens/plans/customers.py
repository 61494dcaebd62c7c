"""Per-buyer reports over the landed invoice lines: anchors, RFM and the
90-day churn windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import adjust, anchors, features, profile
from basketlens.operators import rfm as rfm_ops
from basketlens.plans.common import clean_lines


def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RFM anchor: latest clean invoice time + 24 hours."""
    return anchors.reference_date(clean_lines(spark, data_dir))


def cutoff_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn cutoff: latest clean invoice time - 90 days."""
    return anchors.cutoff_date(clean_lines(spark, data_dir))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last clean invoice time."""
    return anchors.date_range(clean_lines(spark, data_dir))


def elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from each clean line to the reference date."""
    return rfm_ops.line_elapsed_days(clean_lines(spark, data_dir))


def rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per buyer."""
    return rfm_ops.rfm(clean_lines(spark, data_dir))


def positive_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM rows with positive spend and at least one invoice."""
    return rfm_ops.positive_rfm(rfm_ops.rfm(clean_lines(spark, data_dir)))


def log_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + x) of recency, frequency and monetary for kept buyers."""
    return rfm_ops.log_rfm(rfm_ops.rfm(clean_lines(spark, data_dir)))


def history_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines strictly before the churn cutoff."""
    return features.history_window(clean_lines(spark, data_dir))


def target_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines at or after the churn cutoff."""
    return features.target_window(clean_lines(spark, data_dir))


def rfm_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM from history lines, recency measured to the cutoff."""
    return features.rfm_at_cutoff(clean_lines(spark, data_dir))


def line_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line mean quantity and revenue before the cutoff."""
    return features.line_averages(clean_lines(spark, data_dir))


def script_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four churn features and the label per buyer with history."""
    return features.script_features(clean_lines(spark, data_dir))


def notebook_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM at the cutoff, label and per-line means per buyer with history."""
    return features.notebook_features(clean_lines(spark, data_dir))


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when a buyer with history bought nothing in the target window."""
    return features.churn_labels(clean_lines(spark, data_dir))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers who bought in the target window."""
    return features.active_customers(clean_lines(spark, data_dir))


def churned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers with history and no purchase in the target window."""
    return features.churned_customers(clean_lines(spark, data_dir))


def retained_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers with history who bought again in the target window."""
    return features.retained_customers(clean_lines(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of buyers with history who churned and who stayed."""
    return profile.label_distribution(features.churn_labels(clean_lines(spark, data_dir)))


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall churn rate of buyers with history, with percentage text."""
    return profile.churn_rate(features.churn_labels(clean_lines(spark, data_dir)))


def adjust_inflation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines in latest-month money, with high outliers capped and flagged."""
    return adjust.adjust_lines(clean_lines(spark, data_dir))


def adjusted_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM per buyer in the prices of the first month, with capped line values."""
    return adjust.adjusted_rfm(clean_lines(spark, data_dir))
