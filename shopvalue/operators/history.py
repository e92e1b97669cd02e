"""What happened to sales and customers over time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopvalue.functions.cleaning import normalize_customer_id, parse_invoice_date
from shopvalue.operators.basket import holders
from shopvalue.operators.reports import MONTH_FORMAT
from shopvalue.session import checkpoint, ship_package

SALE_KEY = ["CustomerID", "StockCode"]


def cancelled_sales(raw: DataFrame, tx: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    """Each cancelled raw line with the sale it reverses.

    The sale is the customer's latest clean line of the same product at or
    before the cancellation (of several at that time, the smallest invoice
    number).  Sales and cancellations of one customer and product are put in
    order of time, and each cancellation takes the last sale before it, so no
    pairs are formed.  Lines that lack a customer, product or readable date
    match nothing; every cancelled line is returned once.
    """
    cancelled = raw.where(F.col("InvoiceNo").startswith(cancel_prefix)).select(
        "InvoiceNo",
        "StockCode",
        F.col("Quantity").cast("int").alias("Quantity"),
        normalize_customer_id("CustomerID").alias("CustomerID"),
        parse_invoice_date("InvoiceDate").alias("cancelled_at"),
    )
    complete = F.col("CustomerID").isNotNull() & F.col("StockCode").isNotNull() & F.col("cancelled_at").isNotNull()
    sales = tx.where(F.col("StockCode").isNotNull() & F.col("InvoiceDate").isNotNull())
    sales = sales.groupBy(*SALE_KEY, "InvoiceDate").agg(F.min("InvoiceNo").alias("sale_invoice"))
    sold = sales.select(
        *SALE_KEY, F.col("InvoiceDate").alias("_at"), F.struct("sale_invoice", F.col("InvoiceDate").alias("sold_at")).alias("_sale")
    )
    events = cancelled.where(complete).withColumn("_at", F.col("cancelled_at")).unionByName(sold, allowMissingColumns=True)
    past = Window.partitionBy(*SALE_KEY).orderBy("_at", F.col("_sale").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    matched = events.withColumn("_last", F.last("_sale", ignorenulls=True).over(past)).where(F.col("_sale").isNull())
    columns = ["InvoiceNo", "StockCode", "Quantity", "CustomerID", "cancelled_at"]
    found = matched.select(*columns, "_last.sale_invoice", "_last.sold_at")
    return found.unionByName(cancelled.where(~complete), allowMissingColumns=True)


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Customers still buying, by month of first purchase and months since.

    Lines are first summed per customer and month, so a customer with very many
    lines weighs no more than any other.  These sums are stored, as first months,
    cohort sizes and activity are all made of them.
    """
    active = tx.where(F.col("InvoiceDate").isNotNull()).groupBy(
        "CustomerID", F.trunc("InvoiceDate", "month").alias("_month")
    ).agg(F.sum("TotalPrice").alias("_spend"))
    active = checkpoint(active)
    first = active.groupBy("CustomerID").agg(F.min("_month").alias("_first"))
    sizes = first.groupBy("_first").agg(F.count("*").alias("cohort_size"))
    months = (F.year("_month") - F.year("_first")) * 12 + F.month("_month") - F.month("_first")
    by_month = active.join(first, "CustomerID").groupBy("_first", months.cast("int").alias("months_since")).agg(
        F.count("*").alias("active_customers"), F.sum("_spend").alias("_revenue")
    )
    return by_month.join(sizes, "_first").select(
        F.date_format("_first", MONTH_FORMAT).alias("cohort"),
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        F.round("_revenue", 2).cast("decimal(38,2)").alias("revenue"),
    ).orderBy("cohort", "months_since")


def product_recommendations(tx: DataFrame, rules: DataFrame, valued: DataFrame) -> DataFrame:
    """Products that go with what a customer owns and that they lack.

    A rule applies when all codes of its antecedent are among the customer's.
    The rules, whose number depends on their support, go to every task, which
    tries them on many customers at once; of those that offer the same product
    the surest counts.
    """
    ship_package(tx.sparkSession)
    surest = sorted(rules.select("confidence", "consequent", "antecedent").collect(), reverse=True)
    names = sorted({code for r in surest for code in (r["consequent"], *r["antecedent"])})

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {name: i for i, name in enumerate(names)}
        for batch in batches:
            held = holders(batch.column("items"), names)
            settled = held.copy()  # owned, or offered by a surer rule
            for confidence, consequent, antecedent in surest:
                applies = np.bitwise_and.reduce(held[[place[code] for code in antecedent]]) & ~settled[place[consequent]]
                if applies.any():
                    settled[place[consequent]] |= applies
                    customers = batch.column("CustomerID").take(pa.array(np.flatnonzero(np.unpackbits(applies, count=batch.num_rows))))
                    codes, sure = pa.array([consequent] * len(customers), pa.string()), pa.array([confidence] * len(customers), pa.float64())
                    yield pa.RecordBatch.from_arrays([customers, codes, sure], names=[*SALE_KEY, "confidence"])

    owned = tx.where(F.col("StockCode").isin(names)).groupBy("CustomerID").agg(F.collect_set("StockCode").alias("items"))
    # Stored, as sorting samples its input and would try all rules twice.
    new = checkpoint(owned.mapInArrow(offer, "CustomerID string, StockCode string, confidence double"))
    return new.join(valued.select("CustomerID", "CLV_predicted"), "CustomerID").select(
        "CustomerID", "StockCode", "confidence", "CLV_predicted"
    ).orderBy(F.desc("CLV_predicted"), "CustomerID", F.desc("confidence"), "StockCode")


def retention_campaign(churn: DataFrame, scored: DataFrame, offers: DataFrame) -> DataFrame:
    """Whom to contact first: the value at stake and the product to offer, one row per customer.

    ``churn`` has a ``churn_probability``, ``scored`` a ``Segment`` and
    ``CLV_predicted``, and ``offers`` products with a confidence; the surest
    offer is made, ties going to the code that sorts first.
    """
    best = offers.groupBy("CustomerID").agg(F.min(F.struct(-F.col("confidence"), "StockCode"))["StockCode"].alias("offer"))
    customers = churn.select("CustomerID", "churn_probability").join(scored.select("CustomerID", "Segment", "CLV_predicted"), "CustomerID")
    at_risk = (F.col("churn_probability") * F.col("CLV_predicted")).alias("value_at_risk")
    return customers.join(best, "CustomerID", "left").select(
        "CustomerID", "Segment", "churn_probability", "CLV_predicted", at_risk, "offer"
    ).orderBy(F.desc("value_at_risk"), "CustomerID")


def win_back_alerts(purchases: DataFrame, latest: DataFrame, vips: DataFrame, days: int = 60) -> DataFrame:
    """Each pause of ``days`` or more in a VIP's purchases, also one that still lasts.

    ``purchases`` holds ``CustomerID`` and ``InvoiceDate``, ``latest`` one row
    with the latest ``InvoiceDate`` of any customer, up to which time has passed.
    """
    following = F.lead("InvoiceDate").over(Window.partitionBy("CustomerID").orderBy("InvoiceDate"))
    due = (F.col("InvoiceDate") + F.make_dt_interval(F.lit(days))).alias("alert_at")
    pauses = purchases.select("CustomerID", "InvoiceDate").distinct().select(
        "CustomerID", F.col("InvoiceDate").alias("last_purchase"), due, following.alias("returned_at")
    )
    now = latest.agg(F.max("InvoiceDate").alias("_now"))
    missed = pauses.where(F.col("returned_at").isNull() | (F.col("returned_at") > F.col("alert_at")))
    reached = missed.crossJoin(F.broadcast(now)).where(F.col("alert_at") <= F.col("_now"))  # one row
    return reached.join(vips.select("CustomerID", "CLV_predicted"), "CustomerID").select(*pauses.columns, "CLV_predicted")
