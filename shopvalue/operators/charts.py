"""Chart data: the tables behind the report's figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.functions.numeric import round_money
from shopvalue.operators.ranking import global_rank
from shopvalue.operators.reports import MONTH_FORMAT


def segment_share(segmented: DataFrame) -> DataFrame:
    """Customers and percentage share (half up, 1 place) per segment, largest first."""
    counts = segmented.groupBy("Segment").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))  # one row
    return (
        counts.crossJoin(F.broadcast(total))
        .select(
            "Segment",
            "n",
            # tenths of a percent, rounded once, in whole numbers
            (F.expr("(2000 * n + _total) div (2 * _total)") / 10).alias("pct"),
        )
        .orderBy(F.desc("n"), F.asc("Segment"))
    )


def actual_vs_predicted(holdout: DataFrame) -> DataFrame:
    """Holdout rows indexed from 0 by actual log value (ties by id), with residuals."""
    ranked, _ = global_rank(holdout, [F.asc("CLV_actual"), F.asc("CustomerID")], "_k")
    return ranked.select(
        (F.col("_k") - 1).alias("idx"),
        "CustomerID",
        F.col("CLV_actual").alias("actual"),
        F.col("CLV_predicted_log").alias("predicted"),
        (F.col("CLV_actual") - F.col("CLV_predicted_log")).alias("residual"),
    )


def top_customers(scored: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the highest unrounded prediction, ties by id."""
    return (
        scored.orderBy(F.desc("CLV_predicted"), F.asc("CustomerID"))
        .limit(n)
        .select("CustomerID", "CLV_predicted", "Segment")
    )


def monthly_revenue_by_segment(tx: DataFrame, segmented: DataFrame) -> DataFrame:
    """Revenue and distinct customers per (month, segment).

    Lines are first reduced to one row per (customer, month) with partial
    aggregation, so a customer with a third of all lines contributes at most
    one row per month and task to the shuffle; only then are they joined to
    the customer table (one row per customer on both sides).
    """
    per_customer_month = (
        tx.where(F.col("InvoiceDate").isNotNull())
        .groupBy("CustomerID", F.date_format("InvoiceDate", MONTH_FORMAT).alias("month"))
        .agg(F.sum("TotalPrice").alias("_revenue"))
    )
    return (
        per_customer_month.join(segmented.select("CustomerID", "Segment"), "CustomerID", "left")
        .groupBy("month", "Segment")
        .agg(round_money(F.sum("_revenue")).alias("revenue"), F.count(F.lit(1)).alias("customers"))
        .orderBy("month", "Segment")
    )
