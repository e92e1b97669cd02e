"""Column expressions used across the jobs; all are built-in Spark functions."""

from shopvalue.functions.cleaning import (
    checked_invoice_date,
    is_cancelled,
    keep_line,
    line_total,
    normalize_customer_id,
    parse_invoice_date,
    to_price,
)
from shopvalue.functions.scoring import segment_rule
from shopvalue.functions.numeric import round_money

__all__ = [
    "checked_invoice_date",
    "is_cancelled",
    "keep_line",
    "line_total",
    "normalize_customer_id",
    "parse_invoice_date",
    "to_price",
    "segment_rule",
    "round_money",
]
