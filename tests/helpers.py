"""Small-table builders shared by the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from basketlens.sources.tables import RETAIL_LINES_SCHEMA


def ts(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def raw_lines(spark, rows):
    """Raw invoice lines from (invoice, quantity, time, price, customer_id[, description]) tuples."""
    out = []
    for i, r in enumerate(rows):
        invoice, qty, when, price, cust = r[:5]
        desc = r[5] if len(r) > 5 else "ITEM"
        out.append(
            (
                invoice,
                "10001",
                desc,
                qty,
                ts(when),
                None if price is None else Decimal(price),
                cust,
                "United Kingdom",
                "landing/test.xlsx",
                i + 2,
                ts(when),
            )
        )
    return spark.createDataFrame(out, RETAIL_LINES_SCHEMA)


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
