"""Recency, frequency and monetary value per buyer.

* recency: whole 24-hour periods from the buyer's latest clean line to the
  reference date R (latest clean line overall + 24 h), so at least 1;
* frequency: distinct non-null invoice numbers, compared as exact text;
* monetary: sum of line totals, repeats included (returns were dropped).

Plan: one scan of the lines and one grouped aggregate.  The distinct count
shuffles on (buyer, invoice) after a map-side partial aggregate, so a buyer
holding a large share of all lines is spread over many tasks; the final
shuffle on buyer carries one partial row per task.  R is a scalar subquery
that reads the invoice times once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions import elapsed_days, shift_days
from basketlens.operators.anchors import RFM_ANCHOR_DAYS, latest, reference_ts

RFM_COLUMNS = ["customer_id", "recency", "frequency", "monetary"]


def customer_totals(clean: DataFrame) -> DataFrame:
    """Per buyer: latest invoice time, distinct invoices, exact spend."""
    return clean.groupBy("customer_id").agg(
        F.max("invoice_ts").alias("last_ts"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum("total_price").alias("spend"),
    )


def rfm(clean: DataFrame, anchor_days: int = RFM_ANCHOR_DAYS) -> DataFrame:
    """RFM table of the clean lines: customer_id, recency, frequency, monetary."""
    totals = customer_totals(clean)
    anchor = shift_days(latest(totals, "last_ts"), anchor_days)
    return totals.select(
        "customer_id",
        elapsed_days("last_ts", anchor).alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("spend").cast("double").alias("monetary"),
    )


def positive_rfm(rfm_table: DataFrame) -> DataFrame:
    """Buyers fit for log scaling: monetary > 0 and frequency > 0."""
    return rfm_table.where((F.col("monetary") > 0) & (F.col("frequency") > 0))


def with_logs(rfm_table: DataFrame) -> DataFrame:
    """Kept buyers (positive spend, some invoice) with raw and log values."""
    return positive_rfm(rfm_table).select(
        *rfm_table.columns,
        F.log1p(F.col("recency").cast("double")).alias("recency_log"),
        F.log1p(F.col("frequency").cast("double")).alias("frequency_log"),
        F.log1p("monetary").alias("monetary_log"),
    )


def log_rfm(rfm_table: DataFrame) -> DataFrame:
    """ln(1 + x) of recency, frequency and monetary, kept buyers only."""
    return positive_rfm(rfm_table).select(
        "customer_id",
        F.log1p(F.col("recency").cast("double")).alias("recency_log"),
        F.log1p(F.col("frequency").cast("double")).alias("frequency_log"),
        F.log1p("monetary").alias("monetary_log"),
    )


def line_elapsed_days(clean: DataFrame, anchor_days: int = RFM_ANCHOR_DAYS) -> DataFrame:
    """Per clean line: whole days from its invoice time to the reference date."""
    anchor = reference_ts(clean, "invoice_ts", anchor_days)
    return clean.select(
        "source_file",
        "row_num",
        F.col("invoice_ts").alias("invoice_date"),
        elapsed_days("invoice_ts", anchor).alias("days"),
    )


def monthly_rfm(invoices: DataFrame) -> DataFrame:
    """RFM of every buyer at the start of each month, from the lines before it.

    ``invoices`` is a table as of ``features.invoice_rollup``.  Snapshots are
    the midnights that start a month, after the first line of all and not
    after the last.  Buyers are left out until they have an invoice number.

    A buyer's lines are first added up by month, so running totals meet a few
    rows for each buyer; a total holds until the month of the next purchase.
    """
    month = F.trunc(F.col("invoice_ts").cast("date"), "MONTH").alias("month")
    numbered = invoices.where("invoice is not null").groupBy("customer_id", "invoice").agg(F.min("invoice_ts").alias("invoice_ts"))
    months = (
        invoices.select("customer_id", month, "invoice_ts", "spend")
        .unionByName(numbered.select("customer_id", month, F.lit(1).alias("invoices")), allowMissingColumns=True)
        .groupBy("customer_id", "month")
        .agg(F.max("invoice_ts").alias("last_ts"), F.sum("spend").alias("spend"), F.sum("invoices").alias("invoices"))
    )
    upto = Window.partitionBy("customer_id").orderBy("month")
    last_month = F.trunc(latest(invoices, "invoice_ts").cast("date"), "MONTH")
    totals = months.select(
        "customer_id",
        F.max("last_ts").over(upto).alias("last_ts"),
        F.sum("invoices").over(upto).alias("frequency"),
        F.sum("spend").over(upto).cast("double").alias("monetary"),
        F.add_months("month", 1).alias("start"),
        F.coalesce(F.lead("month").over(upto), last_month).alias("end"),
    )
    snapshots = F.explode(F.sequence("start", "end", F.expr("interval 1 month")))
    return (
        totals.where((F.col("start") <= F.col("end")) & (F.col("frequency") > 0))
        .withColumn("snapshot", snapshots)
        .withColumn("snapshot", F.col("snapshot").cast("timestamp_ntz"))
        .select("snapshot", "customer_id", elapsed_days("last_ts", "snapshot").alias("recency"), "frequency", "monetary")
    )


# DuckDB statements (``clean`` is the clean-lines statement).
RFM_SQL = """
WITH clean AS ({clean}),
per AS (
  SELECT customer_id, max(invoice_ts) AS last_ts, count(DISTINCT invoice) AS frequency,
         sum(total_price) AS spend
  FROM clean GROUP BY customer_id),
anchor AS (SELECT max(last_ts) + INTERVAL 1 DAY AS r FROM per)
SELECT customer_id, date_sub('day', last_ts, r) AS recency,
       CAST(frequency AS BIGINT) AS frequency, CAST(spend AS DOUBLE) AS monetary
FROM per, anchor
"""

POSITIVE_RFM_SQL = """
SELECT * FROM ({rfm}) t WHERE monetary > 0 AND frequency > 0
"""

LOG_RFM_SQL = """
SELECT customer_id, ln(1 + recency) AS recency_log, ln(1 + frequency) AS frequency_log,
       ln(1 + monetary) AS monetary_log
FROM ({rfm}) t WHERE monetary > 0 AND frequency > 0
"""

ELAPSED_DAYS_SQL = """
WITH clean AS ({clean}),
anchor AS (SELECT max(invoice_ts) + INTERVAL 1 DAY AS r FROM clean)
SELECT source_file, row_num, invoice_ts AS invoice_date, date_sub('day', invoice_ts, r) AS days
FROM clean, anchor
"""
