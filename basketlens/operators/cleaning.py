"""Cleaning of raw invoice lines.

A clean line names a buyer (buyer number neither null nor NaN), has a
positive quantity and a positive unit price.  Returns, zero quantities, free
items and bad-debt adjustments are dropped, not netted; genuine repeated
lines are kept.  All filters are narrow, so cleaning adds no shuffle and the
predicates reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions import customer_id_text, line_total, names_customer

# Reasons a raw line is rejected, in the order the checks run.
REJECT_ANONYMOUS = "anonymous"
REJECT_QUANTITY = "non_positive_quantity"
REJECT_PRICE = "non_positive_price"


def _positive(name: str) -> Column:
    """A plain comparison, which Parquet scans can apply; ``where`` drops nulls."""
    return F.col(name) > 0


def is_sale() -> Column:
    """Positive quantity and positive price; a null in either fails."""
    return F.coalesce((F.col("quantity") > 0) & (F.col("price") > 0), F.lit(False))


def is_clean() -> Column:
    return names_customer("customer_id") & is_sale()


def drop_anonymous(raw: DataFrame) -> DataFrame:
    """Keep lines that name a buyer; NaN counts as missing."""
    return raw.where(names_customer("customer_id"))


def keep_sales(raw: DataFrame) -> DataFrame:
    """Keep lines with quantity > 0 and price > 0 (nulls fail)."""
    return raw.where(_positive("quantity") & _positive("price"))


def with_line_total(raw: DataFrame) -> DataFrame:
    """Add ``total_price`` = quantity x price, exact; null if either is null."""
    return raw.withColumn("total_price", line_total("quantity", "price"))


def normalize_customer_ids(raw: DataFrame) -> DataFrame:
    """Distinct present raw buyer numbers and their canonical text ids."""
    return (
        raw.where(names_customer("customer_id"))
        .select(F.col("customer_id").alias("raw_customer_id"))
        .distinct()
        .select("raw_customer_id", customer_id_text("raw_customer_id").alias("customer_id"))
    )


def clean_transactions(raw: DataFrame, time_col: str = "invoice_date") -> DataFrame:
    """Clean lines: filters, canonical buyer id, ``invoice_ts`` and ``total_price``.

    Columns keep their input order; ``time_col`` is renamed ``invoice_ts``,
    ``customer_id`` becomes text, and ``total_price`` is appended.  Extra
    input columns pass through unchanged.
    """
    cols = []
    for name in raw.columns:
        if name == "customer_id":
            cols.append(customer_id_text("customer_id").alias("customer_id"))
        elif name == time_col:
            cols.append(F.col(time_col).alias("invoice_ts"))
        else:
            cols.append(F.col(name))
    cols.append(line_total("quantity", "price").alias("total_price"))
    return raw.where(names_customer("customer_id") & _positive("quantity") & _positive("price")).select(*cols)


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Raw lines cleaning removes, each with the first rule it fails.

    Together with :func:`clean_transactions` it partitions the input: every
    raw line is either kept or rejected, never both.
    """
    reason = (
        F.when(~names_customer("customer_id"), F.lit(REJECT_ANONYMOUS))
        .when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), F.lit(REJECT_QUANTITY))
        .when(~F.coalesce(F.col("price") > 0, F.lit(False)), F.lit(REJECT_PRICE))
    )
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def split_clean_and_rejected(raw: DataFrame, clean_path: str, rejected_path: str) -> None:
    """Write the clean lines and the rejected lines to separate Parquet tables."""
    clean_transactions(raw).write.mode("overwrite").parquet(clean_path)
    rejected_lines(raw).write.mode("overwrite").parquet(rejected_path)


# DuckDB statement of the clean lines, used to check the jobs in tests.
CLEAN_LINES_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date AS invoice_ts, price,
       CAST(CAST(trunc(customer_id) AS HUGEINT) AS VARCHAR) AS customer_id,
       country, source_file, row_num, loaded_at,
       CAST(quantity AS DECIMAL(20,0)) * price AS total_price
FROM retail_lines
WHERE customer_id IS NOT NULL AND NOT isnan(customer_id)
  AND quantity > 0 AND price > 0
"""

DROP_ANONYMOUS_SQL = """
SELECT * FROM retail_lines WHERE customer_id IS NOT NULL AND NOT isnan(customer_id)
"""

KEEP_SALES_SQL = """
SELECT * FROM retail_lines WHERE quantity > 0 AND price > 0
"""

LINE_TOTAL_SQL = """
SELECT *, CAST(quantity AS DECIMAL(20,0)) * price AS total_price FROM retail_lines
"""

NORMALIZE_CUSTOMER_ID_SQL = """
SELECT DISTINCT customer_id AS raw_customer_id,
       CAST(CAST(trunc(customer_id) AS HUGEINT) AS VARCHAR) AS customer_id
FROM retail_lines
WHERE customer_id IS NOT NULL AND NOT isnan(customer_id)
"""

REJECTED_LINES_SQL = """
SELECT * FROM (
  SELECT *, CASE
      WHEN customer_id IS NULL OR isnan(customer_id) THEN 'anonymous'
      WHEN NOT coalesce(quantity > 0, false) THEN 'non_positive_quantity'
      WHEN NOT coalesce(price > 0, false) THEN 'non_positive_price'
    END AS reason
  FROM retail_lines) t
WHERE reason IS NOT NULL
"""
