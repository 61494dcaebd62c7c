"""Money arithmetic, exact in decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_total(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """Revenue of one invoice line: quantity x unit price, exact.

    A bigint quantity times a ``decimal(12,3)`` price is a ``decimal(33,3)``;
    sums of it stay exact, so totals do not depend on row order.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q.cast("decimal(20,0)") * p
