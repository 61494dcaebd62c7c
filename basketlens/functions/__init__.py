"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from basketlens.functions.dates import elapsed_days, shift_days
from basketlens.functions.ids import customer_id_text, names_customer
from basketlens.functions.money import line_total

__all__ = [
    "customer_id_text",
    "elapsed_days",
    "line_total",
    "names_customer",
    "shift_days",
]
