"""Retention jobs: rule lists, the scored churn report, outreach and
loyalist lists, and churn-timing reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import churn_models, features, lifetime, purchases, retention
from basketlens.operators import rfm as rfm_ops
from basketlens.operators.anchors import CHURN_HORIZON_DAYS, RFM_ANCHOR_DAYS, latest
from basketlens.functions import shift_days
from basketlens.plans.churn import fit_boosted, split_features, tuned_model, tuned_model_path
from basketlens.plans.common import clean_lines, raw_lines
from basketlens.plans.segments import invoices_as_lines, segment_table
from basketlens.session import output_path, work_dir
from basketlens.sources import sinks

REPORT_COLUMNS = [
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "avg_quantity",
    "avg_line_total",
    "churn_probability",
    "prediction",
    "segment",
]


def current_features(clean: DataFrame) -> DataFrame:
    """The five churn features over all clean lines, recency to the RFM anchor."""
    anchor = shift_days(latest(clean, "invoice_ts"), RFM_ANCHOR_DAYS)
    return features.customer_windows(clean, cutoff=anchor).select(
        "customer_id", *features.NOTEBOOK_FEATURES
    )


def scored_buyers(clean: DataFrame, model_path: str) -> DataFrame:
    """Every buyer's current features, churn probability and prediction."""
    return churn_models.score(tuned_model(clean, model_path), current_features(clean), prob_col="churn_probability")


def churn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability and segment of every buyer, saved as a table.

    Segments have one row per kept buyer, so the join is one-to-one."""
    clean = clean_lines(spark, data_dir)
    segments = segment_table(clean).select("customer_id", "segment")
    report = scored_buyers(clean, tuned_model_path(spark, data_dir)).join(segments, "customer_id", "left")
    return spark.read.parquet(
        sinks.write_parquet(report.select(*REPORT_COLUMNS), output_path(spark, data_dir, "churn_report"))
    )


#: Days before the latest line at which past churn reports are drawn up.
REPORT_CUTOFF_DAYS = (360, 270, 180, 90)


def churn_report_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and observed churn by segment, as of four earlier days.

    The tuned model is fitted once, on the lines before the earliest cutoff.
    At each cutoff, buyers are scored and segmented by the lines before it; a
    buyer churned who bought nothing in the 90 days from it on.  ``segment`` is
    null for buyers that segmentation leaves out.  The lines are read once,
    into one row per invoice."""
    work_dir(spark)
    invoices = features.invoice_rollup(clean_lines(spark, data_dir)).checkpoint()
    cutoffs = [shift_days(latest(invoices, "invoice_ts"), -days) for days in REPORT_CUTOFF_DAYS]
    time = F.col("invoice_ts")
    known = features.invoice_windows(invoices.where(time < cutoffs[0]))
    model = fit_boosted(split_features(known.select("customer_id", *features.NOTEBOOK_FEATURES, "is_churn")))

    def report(cutoff: Column) -> DataFrame:
        rows = features.invoice_windows(invoices.where(time <= shift_days(cutoff, CHURN_HORIZON_DAYS)), cutoff=cutoff)
        scored = churn_models.score(model, rows.select("cutoff_ts", "customer_id", *features.NOTEBOOK_FEATURES, "is_churn"))
        segments = segment_table(invoices_as_lines(invoices.where(time < cutoff))).select("customer_id", "segment")
        return (
            scored.join(segments, "customer_id", "left")
            .groupBy(F.col("cutoff_ts").alias("cutoff"), "segment")
            .agg(
                F.count(F.lit(1)).alias("customers"),
                F.avg("probability").alias("predicted_churn"),
                F.avg("is_churn").alias("observed_churn"),
            )
        )

    return reduce(DataFrame.unionByName, map(report, cutoffs))


def vip_outreach(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 highest-spending buyers the churn model flags."""
    return retention.vip_outreach(scored_buyers(clean_lines(spark, data_dir), tuned_model_path(spark, data_dir)))


def safe_loyalists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers on no retention or outreach list."""
    return retention.safe_loyalists(rfm_ops.rfm(clean_lines(spark, data_dir)), vip_outreach(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new buyers buy again in every later month."""
    return retention.cohort_retention(clean_lines(spark, data_dir))


def lapsed_one_time_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One purchase, silent for more than 45 days: the welcome-back list."""
    return retention.lapsed_one_time_buyers(rfm_ops.rfm(clean_lines(spark, data_dir)))


def low_frequency_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One or two purchases: the second-purchase offer list."""
    return retention.low_frequency_buyers(rfm_ops.rfm(clean_lines(spark, data_dir)))


def silent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silent for more than 60 days: the re-engagement list."""
    return retention.silent_customers(rfm_ops.rfm(clean_lines(spark, data_dir)))


def retention_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rule lists in one table."""
    return retention.retention_lists(rfm_ops.rfm(clean_lines(spark, data_dir)))


def second_purchase_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by whether buyers bought again within 45 days."""
    return retention.second_purchase_churn(clean_lines(spark, data_dir))


def sliding_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly churn snapshots with 9 months of history and a 3-month label."""
    return retention.sliding_snapshots(clean_lines(spark, data_dir))


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of buyers still silent on each day after a purchase."""
    return purchases.repurchase_curve(clean_lines(spark, data_dir))


def second_purchase_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products to offer each one-time buyer."""
    return purchases.second_purchase_offers(clean_lines(spark, data_dir))


def net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines net of the units that buyers returned."""
    return purchases.net_sales(raw_lines(spark, data_dir))


def lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and spend expected of every buyer over the next 90 days."""
    work_dir(spark)
    return lifetime.lifetime_value(clean_lines(spark, data_dir))
