"""A stored per-buyer RFM table kept current as invoice lines land.

The store has two Parquet tables:

* ``invoices``, a partition for each landing month (``batch``): that month's
  lines summed by buyer and invoice;
* ``customers``, one row per buyer: one aggregate over all of ``invoices``.

Merging a month replaces its partition, so a month that is merged again, after
a crash or a late correction, never counts twice.  An invoice whose lines land
in several months counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.cleaning import clean_transactions
from basketlens.sources import sinks


def merge_landed(lines: DataFrame, store_dir: str) -> None:
    """Merge raw lines of one or more landing months into the store.

    ``lines`` holds all lines of each month that it has any clean lines of.
    Other months stay as they are stored."""
    batch = F.coalesce(F.date_format("loaded_at", "yyyy-MM"), F.lit("unknown")).alias("batch")
    invoices = clean_transactions(lines).groupBy(batch, "customer_id", "invoice").agg(
        F.min("invoice_ts").alias("first_ts"), F.max("invoice_ts").alias("last_ts"), F.sum("total_price").alias("spend")
    )
    # A few files of even size for each month, whatever the number of tasks.
    writer = invoices.hint("rebalance", F.col("batch")).write.mode("overwrite").partitionBy("batch")
    writer.option("partitionOverwriteMode", "dynamic").parquet(f"{store_dir}/invoices")
    by_invoice = lines.sparkSession.read.parquet(f"{store_dir}/invoices").groupBy("customer_id", "invoice").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("spend").alias("spend")
    )
    customers = by_invoice.groupBy("customer_id").agg(
        F.min("first_ts").alias("first_invoice_ts"),
        F.max("last_ts").alias("last_invoice_ts"),
        F.count("invoice").alias("frequency"),
        F.sum("spend").cast("double").alias("monetary"),
    )
    sinks.write_parquet(customers, f"{store_dir}/customers")


def stored_rfm(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored table: first and last purchase, invoices and spend per buyer."""
    return spark.read.parquet(f"{store_dir}/customers")


def landing_months(lines: DataFrame) -> list[str]:
    """Calendar months of ``loaded_at`` present in ``lines``, in order (a short list)."""
    days = lines.select(F.col("loaded_at").cast("date").alias("day")).distinct()
    rows = days.select(F.date_format("day", "yyyy-MM").alias("m")).distinct().orderBy("m").collect()
    return [r["m"] for r in rows if r["m"] is not None]


def landed_in(month: str, last: str | None = None) -> Column:
    """Whether a line landed in a month (yyyy-MM), or from it to the month ``last``,
    as a range that scans can skip by."""
    start, end = (F.lit(f"{m}-01 00:00:00").cast("timestamp_ntz") for m in (month, last or month))
    return (F.col("loaded_at") >= start) & (F.col("loaded_at") < end + F.make_ym_interval(F.lit(0), F.lit(1)))


# DuckDB statement of the table after all batches (a full recompute).
RFM_UPSERT_SQL = """
WITH clean AS ({clean})
SELECT customer_id, min(invoice_ts) AS first_invoice_ts, max(invoice_ts) AS last_invoice_ts,
       CAST(count(DISTINCT invoice) AS BIGINT) AS frequency, CAST(sum(total_price) AS DOUBLE) AS monetary
FROM clean GROUP BY customer_id
"""
