"""Table profiles: shapes, previews, label balance and churn rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions import customer_id_text
from basketlens.operators.cleaning import clean_transactions, is_clean
from basketlens.operators.rfm import RFM_COLUMNS


def table_shape(raw: DataFrame) -> DataFrame:
    """Rows and columns of the raw lines, the clean lines and the RFM table.

    All three row counts come from one scan of the raw lines: the clean count
    is a conditional count and the RFM row count is the exact number of
    distinct clean buyer ids.  Column counts are read from the schemas.
    """
    n_raw = len(raw.columns)
    n_clean = len(clean_transactions(raw).columns)
    n_rfm = len(RFM_COLUMNS)
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count(F.when(is_clean(), F.lit(1))).alias("clean"),
        F.count_distinct(F.when(is_clean(), customer_id_text("customer_id"))).alias("rfm"),
    )
    rows = F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("rows"), F.lit(n_raw).alias("columns")),
        F.struct(F.lit("clean").alias("stage"), F.col("clean").alias("rows"), F.lit(n_clean).alias("columns")),
        F.struct(F.lit("rfm").alias("stage"), F.col("rfm").alias("rows"), F.lit(n_rfm).alias("columns")),
    )
    return counts.select(F.inline(rows)).select(
        "stage", F.col("rows").cast("long"), F.col("columns").cast("int")
    )


def preview(raw: DataFrame, n: int = 5, order: tuple[str, ...] = ("source_file", "row_num")) -> DataFrame:
    """First ``n`` rows in file order (a top-k: each task keeps only ``n`` rows)."""
    return raw.orderBy(*order).limit(n)


def raw_shape(raw: DataFrame) -> DataFrame:
    """One row: total row count and column count of a table."""
    return raw.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(raw.columns)))


def label_distribution(labels: DataFrame, label: str = "is_churn") -> DataFrame:
    """Per label present: number of buyers and their share of all buyers."""
    total = labels.select(F.count(F.lit(1))).scalar()
    return (
        labels.groupBy(label)
        .agg(F.count(F.lit(1)).alias("customers"))
        .select(
            F.col(label).cast("int").alias(label),
            "customers",
            (F.col("customers") / total).alias("share"),
        )
    )


def percent_text(numerator, denominator):
    """``100 * n / d`` rounded half up to two decimals, with a ``%`` sign.

    Integer arithmetic keeps the rounding exact (no binary fractions).
    """
    hundredths = F.floor((numerator * F.lit(20000) + denominator) / (F.lit(2) * denominator))
    hundredths = F.when(denominator > 0, hundredths.cast("long"))
    return F.concat(
        (hundredths / 100).cast("long").cast("string"),
        F.lit("."),
        F.lpad((hundredths % 100).cast("string"), 2, "0"),
        F.lit("%"),
    )


def churn_rate(labels: DataFrame, label: str = "is_churn") -> DataFrame:
    """One row: buyers with history, mean label, and the rate as text."""
    agg = labels.agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col(label)).cast("long").alias("churned"),
    )
    return agg.select(
        "customers",
        (F.col("churned") / F.col("customers")).alias("churn_rate"),
        percent_text(F.col("churned"), F.col("customers")).alias("churn_rate_text"),
    )


TABLE_SHAPE_SQL = """
WITH clean AS ({clean})
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS rows, 11 AS columns FROM retail_lines
UNION ALL SELECT 'clean', CAST(count(*) AS BIGINT), 12 FROM clean
UNION ALL SELECT 'rfm', CAST(count(DISTINCT customer_id) AS BIGINT), 4 FROM clean
"""

PREVIEW_SQL = """
SELECT * FROM retail_lines ORDER BY source_file, row_num LIMIT 5
"""

LABEL_DISTRIBUTION_SQL = """
WITH labels AS ({labels})
SELECT is_churn, CAST(count(*) AS BIGINT) AS customers,
       count(*) / (SELECT count(*) FROM labels) AS share
FROM labels GROUP BY is_churn
"""

CHURN_RATE_SQL = """
WITH labels AS ({labels}),
a AS (SELECT count(*) AS n, sum(is_churn) AS c FROM labels),
b AS (SELECT n, c, CAST(floor((c * 20000 + n) / (2 * n)) AS BIGINT) AS h FROM a)
SELECT CAST(n AS BIGINT) AS customers, c / n AS churn_rate,
       CAST(h // 100 AS VARCHAR) || '.' || lpad(CAST(h % 100 AS VARCHAR), 2, '0') || '%' AS churn_rate_text
FROM b
"""
