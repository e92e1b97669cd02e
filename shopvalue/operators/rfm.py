"""Recency / frequency / monetary per customer.

The aggregate runs in two levels: first per (customer, invoice), then per
customer.  The first level spreads even a wholesale customer holding a third
of all lines over its many invoices, and partial aggregation on each task
collapses a huge invoice before it is shuffled.  The second level shuffles one
partial row per (task, customer).  The reference time G is a one-row aggregate
of the customer maxima, joined back by broadcast (its size is exactly one row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.operators.cleaning import CLEAN_LINES_SQL

from shopvalue.schemas import MONETARY_TYPE

RECENCY_MODES = ("elapsed", "calendar", "midnight")


def reference_date(tx: DataFrame) -> DataFrame:
    """One row: the latest clean invoice time plus exactly one day (null if none)."""
    return tx.agg((F.max("InvoiceDate") + F.expr("INTERVAL 1 DAY")).alias("reference_date"))


def customer_activity(tx: DataFrame) -> DataFrame:
    """Per customer: latest invoice time ``L``, distinct invoices and exact spend."""
    per_invoice = tx.groupBy("CustomerID", "InvoiceNo").agg(
        F.max("InvoiceDate").alias("_last"),
        F.sum("TotalPrice").alias("_spend"),
    )
    return per_invoice.groupBy("CustomerID").agg(
        F.max("_last").alias("LastPurchase"),
        F.count("InvoiceNo").alias("Frequency"),  # null invoice numbers do not count
        F.sum("_spend").cast(MONETARY_TYPE).alias("Monetary"),
    )


def recency_days(last, latest, mode: str = "elapsed"):
    """Recency of a customer whose latest purchase is ``last``, given the overall latest ``latest``.

    * ``elapsed``:  whole 24-hour periods from last to latest + 1 day (at least 1)
    * ``calendar``: calendar days between the two dates, plus 1
    * ``midnight``: whole 24-hour periods from last to the midnight after latest's date
    """
    last, latest = F.col(last) if isinstance(last, str) else last, F.col(latest) if isinstance(latest, str) else latest
    if mode == "elapsed":
        return F.extract(F.lit("DAY"), latest - last) + 1
    if mode == "calendar":
        return (F.datediff(F.to_date(latest), F.to_date(last)) + 1).cast("long")
    if mode == "midnight":
        midnight = F.date_add(F.to_date(latest), 1).cast("timestamp_ntz")
        return F.extract(F.lit("DAY"), midnight - last)
    raise ValueError(f"unknown recency mode {mode!r}; expected one of {RECENCY_MODES}")


def rfm(tx: DataFrame, mode: str = "elapsed") -> DataFrame:
    """The RFM table: one row per cleaned customer id ('' included).

    Recency is null for a customer none of whose lines has a date.  Monetary
    is the exact, unrounded decimal sum, repeats included.
    """
    activity = customer_activity(tx)
    # The one-row side aggregates every column of `activity`, so column
    # pruning leaves both branches with the same plan and the customer
    # aggregate (and its shuffle) is computed once and reused.
    latest = activity.agg(
        F.max("LastPurchase").alias("_latest"), F.max("Frequency").alias("_f"), F.max("Monetary").alias("_m")
    ).select("_latest")
    return activity.crossJoin(F.broadcast(latest)).select(
        "CustomerID",
        recency_days("LastPurchase", "_latest", mode).cast("long").alias("Recency"),
        F.col("Frequency").cast("long").alias("Frequency"),
        "Monetary",
    )


def rfm_report(tx: DataFrame, mode: str) -> DataFrame:
    """RFM with spend rounded half up to cents, largest spenders first."""
    return (
        rfm(tx, mode)
        .select("CustomerID", "Recency", "Frequency", F.round("Monetary", 2).cast("decimal(38,2)").alias("Monetary"))
        .orderBy(F.desc("Monetary"), F.asc("CustomerID"))
    )


def modelled_customers(customers: DataFrame) -> DataFrame:
    """The customers that scoring and modelling use: those with a recency."""
    return customers.where(F.col("Recency").isNotNull())


RFM_SQL = """
WITH clean AS ({clean}),
g AS (SELECT max(InvoiceDate) AS g FROM clean)
SELECT CustomerID,
       CAST(floor((epoch((SELECT g FROM g)) - epoch(max(InvoiceDate))) / 86400) + 1 AS BIGINT) AS Recency,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Frequency,
       CAST(sum(TotalPrice) AS DECIMAL(38,4)) AS Monetary
FROM clean
GROUP BY CustomerID
"""

REFERENCE_DATE_SQL = """
WITH clean AS ({clean})
SELECT max(InvoiceDate) + INTERVAL 1 DAY AS reference_date FROM clean
"""

RFM_CALENDAR_SQL = """
WITH clean AS ({clean}),
g AS (SELECT max(InvoiceDate) AS g FROM clean)
SELECT CustomerID,
       CAST(date_diff('day', CAST(max(InvoiceDate) AS DATE), CAST((SELECT g FROM g) AS DATE)) + 1 AS BIGINT) AS Recency,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Frequency,
       CAST(round(sum(TotalPrice), 2) AS DECIMAL(38,2)) AS Monetary
FROM clean
GROUP BY CustomerID
ORDER BY Monetary DESC, CustomerID
"""

RFM_MIDNIGHT_SQL = """
WITH clean AS ({clean}),
g AS (SELECT max(InvoiceDate) AS g FROM clean)
SELECT CustomerID,
       CAST(floor((epoch(CAST(CAST((SELECT g FROM g) AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)) - epoch(max(InvoiceDate))) / 86400) AS BIGINT) AS Recency,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Frequency,
       CAST(round(sum(TotalPrice), 2) AS DECIMAL(38,2)) AS Monetary
FROM clean
GROUP BY CustomerID
ORDER BY Monetary DESC, CustomerID
"""

# The reference queries above, with the cleaning rules filled in.
RFM_SQL = RFM_SQL.format(clean=CLEAN_LINES_SQL)
REFERENCE_DATE_SQL = REFERENCE_DATE_SQL.format(clean=CLEAN_LINES_SQL)
RFM_CALENDAR_SQL = RFM_CALENDAR_SQL.format(clean=CLEAN_LINES_SQL)
RFM_MIDNIGHT_SQL = RFM_MIDNIGHT_SQL.format(clean=CLEAN_LINES_SQL)

# Common table expressions ``clean``, ``g`` and ``rfm`` for reference queries
# that start from the customer table.
RFM_CTES_SQL = (
    "clean AS (" + CLEAN_LINES_SQL + "),\n"
    "g AS (SELECT max(InvoiceDate) AS g FROM clean),\n"
    "rfm AS (SELECT CustomerID,\n"
    "  CAST(floor((epoch((SELECT g FROM g)) - epoch(max(InvoiceDate))) / 86400) + 1 AS BIGINT) AS Recency,\n"
    "  CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Frequency,\n"
    "  CAST(sum(TotalPrice) AS DECIMAL(38,4)) AS Monetary\n"
    "  FROM clean GROUP BY CustomerID)"
)
