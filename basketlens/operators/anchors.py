"""Global time anchors of the clean lines.

* reference date R = latest clean invoice time + 24 hours (RFM anchor);
* cutoff C = latest clean invoice time - 90 x 24 hours (churn split).

Anchors come from clean lines only, so a later return or anonymous sale does
not move them, and they keep the time of day.  Inside a query they are
scalar subqueries: Catalyst computes them once, and when the subquery reads
the same aggregate as the main query, adaptive execution reuses its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions import shift_days

RFM_ANCHOR_DAYS = 1
CHURN_HORIZON_DAYS = 90


def latest(df: DataFrame, col: str = "invoice_ts") -> Column:
    """Scalar subquery: the latest value of ``col`` in ``df``."""
    return df.select(F.max(col)).scalar()


def earliest(df: DataFrame, col: str = "invoice_ts") -> Column:
    return df.select(F.min(col)).scalar()


def reference_ts(clean: DataFrame, col: str = "invoice_ts", days: int = RFM_ANCHOR_DAYS) -> Column:
    return shift_days(latest(clean, col), days)


def cutoff_ts(clean: DataFrame, col: str = "invoice_ts", days: int = CHURN_HORIZON_DAYS) -> Column:
    return shift_days(latest(clean, col), -days)


def reference_date(clean: DataFrame, days: int = RFM_ANCHOR_DAYS) -> DataFrame:
    """One row: ``reference_ts`` = latest clean invoice time + ``days``."""
    return clean.agg(shift_days(F.max("invoice_ts"), days).alias("reference_ts"))


def cutoff_date(clean: DataFrame, days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """One row: ``cutoff_ts`` = latest clean invoice time - ``days``."""
    return clean.agg(shift_days(F.max("invoice_ts"), -days).alias("cutoff_ts"))


def date_range(clean: DataFrame) -> DataFrame:
    """One row: first and last clean invoice time."""
    return clean.agg(F.min("invoice_ts").alias("first_ts"), F.max("invoice_ts").alias("last_ts"))


# DuckDB statements over the clean lines (``clean`` is CLEAN_LINES_SQL).
REFERENCE_DATE_SQL = """
WITH clean AS ({clean})
SELECT max(invoice_ts) + INTERVAL 1 DAY AS reference_ts FROM clean
"""

CUTOFF_DATE_SQL = """
WITH clean AS ({clean})
SELECT max(invoice_ts) - INTERVAL 90 DAY AS cutoff_ts FROM clean
"""

DATE_RANGE_SQL = """
WITH clean AS ({clean})
SELECT min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts FROM clean
"""
