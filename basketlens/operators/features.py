"""Point-in-time churn features and labels.

The cutoff C is the latest clean invoice time minus 90 x 24 hours.  History
is the clean lines strictly before C; the target window is the lines at or
after C (a line exactly at C is target).  Features come from history only,
so target lines never change a feature; a buyer is churned (1) when it has
no target line.  Buyers first seen in the target window get no feature row.

Plan: the clean lines are first rolled up to invoice grain
(buyer, invoice, invoice time) with a map-side partial aggregate.  Every
per-buyer table here and the cutoff itself read that rollup, so the lines are
scanned once and a hot buyer reaches the per-buyer shuffle as one partial row
per task.  All averages are per line (not per invoice), repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions import elapsed_days, shift_days
from basketlens.operators.anchors import CHURN_HORIZON_DAYS, cutoff_ts, latest


def history_window(clean: DataFrame, days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """Clean lines strictly before the cutoff."""
    return clean.where(F.col("invoice_ts") < cutoff_ts(clean, "invoice_ts", days))


def target_window(clean: DataFrame, days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """Clean lines at or after the cutoff."""
    return clean.where(F.col("invoice_ts") >= cutoff_ts(clean, "invoice_ts", days))


def invoice_rollup(clean: DataFrame, total_col: str = "total_price") -> DataFrame:
    """Clean lines rolled up to (customer_id, invoice, invoice_ts).

    ``lines`` counts lines, ``quantity`` and ``spend`` sum them exactly, so
    every per-line mean and sum of the lines can be rebuilt from it.
    """
    spend = F.sum(total_col)
    return clean.groupBy("customer_id", "invoice", "invoice_ts").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        spend.alias("spend"),
    )


def customer_windows(
    clean: DataFrame,
    days: int = CHURN_HORIZON_DAYS,
    total_col: str = "total_price",
    cutoff: Column | None = None,
) -> DataFrame:
    """``invoice_windows`` of clean lines; the cutoff is ``days`` before the latest by default."""
    return invoice_windows(invoice_rollup(clean, total_col), days, cutoff)


def invoice_windows(inv: DataFrame, days: int = CHURN_HORIZON_DAYS, cutoff: Column | None = None) -> DataFrame:
    """One row per buyer with history: every history feature and the label.

    ``inv`` is a table as of ``invoice_rollup``.
    Columns: customer_id, cutoff_ts, first_ts, last_ts (of history), recency,
    frequency, spend (exact), monetary, lines, quantity, avg_quantity,
    avg_line_total, is_churn.
    """
    cut = cutoff if cutoff is not None else shift_days(latest(inv, "invoice_ts"), -days)
    # The cutoff is projected once, so the scalar subquery runs once.
    inv = inv.withColumn("_cutoff", cut)
    c = F.col("_cutoff")
    hist = F.col("invoice_ts") < c
    per = inv.groupBy("customer_id").agg(
        F.max("_cutoff").alias("_cutoff"),
        F.min(F.when(hist, F.col("invoice_ts"))).alias("first_ts"),
        F.max(F.when(hist, F.col("invoice_ts"))).alias("last_ts"),
        F.count_distinct(F.when(hist, F.col("invoice"))).alias("frequency"),
        F.sum(F.when(hist, F.col("spend"))).alias("spend"),
        F.sum(F.when(hist, F.col("lines"))).alias("lines"),
        F.sum(F.when(hist, F.col("quantity"))).alias("quantity"),
        F.max(F.when(~hist, F.lit(1))).alias("in_target"),
    )
    return per.where(F.col("last_ts").isNotNull()).select(
        "customer_id",
        c.alias("cutoff_ts"),
        "first_ts",
        "last_ts",
        elapsed_days("last_ts", c).alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        "spend",
        F.col("spend").cast("double").alias("monetary"),
        "lines",
        "quantity",
        (F.col("quantity").cast("double") / F.col("lines")).alias("avg_quantity"),
        (F.col("spend").cast("double") / F.col("lines")).alias("avg_line_total"),
        F.when(F.col("in_target").isNull(), 1).otherwise(0).cast("int").alias("is_churn"),
    )


def customer_activity(clean: DataFrame, days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """One row per buyer: whether it has history and whether it has target lines."""
    inv = invoice_rollup(clean)
    inv = inv.withColumn("_cutoff", shift_days(latest(inv, "invoice_ts"), -days))
    hist = F.col("invoice_ts") < F.col("_cutoff")
    return inv.groupBy("customer_id").agg(
        F.max(hist).alias("has_history"),
        F.max(~hist).alias("has_target"),
    )


def rfm_at_cutoff(clean: DataFrame, days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    return customer_windows(clean, days).select("customer_id", "recency", "frequency", "monetary")


def line_averages(clean: DataFrame, days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    return customer_windows(clean, days).select("customer_id", "avg_quantity", "avg_line_total")


def churn_labels(clean: DataFrame, days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    return customer_windows(clean, days).select("customer_id", "is_churn")


SCRIPT_FEATURES = ["recency", "frequency", "avg_line_total", "avg_quantity"]
NOTEBOOK_FEATURES = ["recency", "frequency", "monetary", "avg_quantity", "avg_line_total"]


def script_features(clean: DataFrame, days: int = CHURN_HORIZON_DAYS, total_col: str = "total_price") -> DataFrame:
    """The training script's table: four features and the label."""
    return customer_windows(clean, days, total_col).select("customer_id", *SCRIPT_FEATURES, "is_churn")


def notebook_features(clean: DataFrame, days: int = CHURN_HORIZON_DAYS, total_col: str = "total_price") -> DataFrame:
    """The notebook's table: RFM at the cutoff, label, per-line means."""
    return customer_windows(clean, days, total_col).select(
        "customer_id", "recency", "frequency", "monetary", "is_churn", "avg_quantity", "avg_line_total"
    )


def active_customers(clean: DataFrame, days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """Distinct buyers with a target-window line, with or without history."""
    return customer_activity(clean, days).where("has_target").select("customer_id")


def churned_customers(clean: DataFrame, days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """Buyers with history and no target-window line."""
    return customer_activity(clean, days).where("has_history AND NOT has_target").select("customer_id")


def retained_customers(clean: DataFrame, days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """Buyers with history that bought again in the target window."""
    return customer_activity(clean, days).where("has_history AND has_target").select("customer_id")


# DuckDB statements (``clean`` is the clean-lines statement).
_WINDOWS_CTE = """
WITH clean AS ({clean}),
cut AS (SELECT max(invoice_ts) - INTERVAL 90 DAY AS c FROM clean),
hist AS (SELECT clean.* FROM clean, cut WHERE invoice_ts < c),
targ AS (SELECT DISTINCT customer_id FROM clean, cut WHERE invoice_ts >= c),
feat AS (
  SELECT h.customer_id,
         date_sub('day', max(invoice_ts), any_value(c)) AS recency,
         CAST(count(DISTINCT invoice) AS BIGINT) AS frequency,
         CAST(sum(total_price) AS DOUBLE) AS monetary,
         CAST(sum(quantity) AS DOUBLE) / count(*) AS avg_quantity,
         CAST(sum(total_price) AS DOUBLE) / count(*) AS avg_line_total,
         CAST(CASE WHEN max(t.customer_id) IS NULL THEN 1 ELSE 0 END AS INTEGER) AS is_churn
  FROM hist h CROSS JOIN cut LEFT JOIN targ t ON h.customer_id = t.customer_id
  GROUP BY h.customer_id)
"""

HISTORY_WINDOW_SQL = """
WITH clean AS ({clean}), cut AS (SELECT max(invoice_ts) - INTERVAL 90 DAY AS c FROM clean)
SELECT clean.* FROM clean, cut WHERE invoice_ts < c
"""

TARGET_WINDOW_SQL = """
WITH clean AS ({clean}), cut AS (SELECT max(invoice_ts) - INTERVAL 90 DAY AS c FROM clean)
SELECT clean.* FROM clean, cut WHERE invoice_ts >= c
"""

RFM_AT_CUTOFF_SQL = _WINDOWS_CTE + "SELECT customer_id, recency, frequency, monetary FROM feat"
LINE_AVERAGES_SQL = _WINDOWS_CTE + "SELECT customer_id, avg_quantity, avg_line_total FROM feat"
CHURN_LABELS_SQL = _WINDOWS_CTE + "SELECT customer_id, is_churn FROM feat"
SCRIPT_FEATURES_SQL = (
    _WINDOWS_CTE + "SELECT customer_id, recency, frequency, avg_line_total, avg_quantity, is_churn FROM feat"
)
NOTEBOOK_FEATURES_SQL = (
    _WINDOWS_CTE
    + "SELECT customer_id, recency, frequency, monetary, is_churn, avg_quantity, avg_line_total FROM feat"
)
ACTIVE_CUSTOMERS_SQL = _WINDOWS_CTE + "SELECT customer_id FROM targ"
CHURNED_CUSTOMERS_SQL = _WINDOWS_CTE + "SELECT customer_id FROM feat WHERE is_churn = 1"
RETAINED_CUSTOMERS_SQL = _WINDOWS_CTE + "SELECT customer_id FROM feat WHERE is_churn = 0"
RULE_PREDICTIONS_SQL = (
    _WINDOWS_CTE + "SELECT customer_id, is_churn, CASE WHEN recency > 60 THEN 1 ELSE 0 END AS prediction FROM feat"
)
