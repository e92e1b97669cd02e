"""Rounding helpers that keep money exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopvalue.schemas import REPORT_MONEY_TYPE


def round_money(c, to_type=REPORT_MONEY_TYPE) -> Column:
    """Round a decimal (or double) half up to 2 places as a decimal.

    Money is summed as exact decimals and only rounded at the end, so the
    result does not depend on partitioning or summation order.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, 2).cast(to_type)
