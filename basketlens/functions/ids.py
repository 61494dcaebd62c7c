"""Buyer number handling.

Store exports carry the buyer number as a whole-valued double (``14000.0``);
anonymous sales leave it null or NaN.  Downstream tables key buyers by the
decimal text of the integer part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this magnitude a double's integer part fits a bigint exactly; at or
# above 2**53 every double is already whole, so a decimal cast is exact there.
_LONG_SAFE = 1e18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def names_customer(customer_id: Column | str = "customer_id") -> Column:
    """True when the raw buyer number is present: neither null nor NaN."""
    c = _col(customer_id)
    return c.isNotNull() & ~F.isnan(c)


def customer_id_text(customer_id: Column | str = "customer_id") -> Column:
    """Decimal text of the integer part, truncated toward zero.

    ``104233.0`` gives ``'104233'`` and ``-7.5`` gives ``'-7'``: no decimal
    point, exponent, leading zeros or plus sign.  Null and NaN give null.
    """
    c = _col(customer_id)
    return (
        F.when(~names_customer(c), F.lit(None).cast("string"))
        .when(F.abs(c) < F.lit(_LONG_SAFE), c.cast("long").cast("string"))
        .otherwise(c.cast("decimal(38,0)").cast("string"))
    )
