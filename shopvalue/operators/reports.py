"""Reports over clean transaction lines: counts, ranges, country and month views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.operators.cleaning import CLEAN_LINES_SQL

from shopvalue.functions.numeric import round_money
from shopvalue.operators.ranking import global_rank
from shopvalue.schemas import CLEAN_COLUMNS

MONTH_FORMAT = "yyyy-MM"


def total_transactions(tx: DataFrame) -> DataFrame:
    """Clean lines (not invoices), repeats counted each time."""
    return tx.agg(F.count(F.lit(1)).alias("total_transactions"))


def unique_customers(tx: DataFrame) -> DataFrame:
    """Exact number of distinct cleaned customer ids."""
    return tx.agg(F.count_distinct("CustomerID").alias("unique_customers"))


def date_range(tx: DataFrame) -> DataFrame:
    """Earliest and latest clean invoice time."""
    return tx.agg(F.min("InvoiceDate").alias("earliest"), F.max("InvoiceDate").alias("latest"))


def exploration_report(tx: DataFrame) -> DataFrame:
    """Line count, distinct customers and date range in one pass."""
    return tx.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("CustomerID").alias("unique_customers"),
        F.min("InvoiceDate").alias("earliest"),
        F.max("InvoiceDate").alias("latest"),
    )


def country_revenue(tx: DataFrame) -> DataFrame:
    """Exact revenue and distinct customers per exact Country text (null is a group)."""
    return tx.groupBy("Country").agg(
        round_money(F.sum("TotalPrice")).alias("total_revenue"),
        F.count_distinct("CustomerID").alias("customers"),
    )


def top_countries(tx: DataFrame, n: int = 10) -> DataFrame:
    """The n countries with the highest rounded revenue, ties by Country (null last)."""
    return country_revenue(tx).orderBy(F.desc("total_revenue"), F.asc_nulls_last("Country")).limit(n)


def approx_country_customers(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact revenue and HyperLogLog++ distinct customers per country.

    Avoids the (Country, CustomerID) shuffle an exact distinct count needs;
    each task sends one fixed-size sketch per country.
    """
    return tx.groupBy("Country").agg(
        round_money(F.sum("TotalPrice")).alias("total_revenue"),
        F.approx_count_distinct("CustomerID", rsd).alias("approx_customers"),
    )


def approx_unique_customers(tx: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers (standard error ``rsd``)."""
    return tx.agg(F.approx_count_distinct("CustomerID", rsd).alias("approx_unique_customers"))


def with_month(tx: DataFrame) -> DataFrame:
    return tx.withColumn("month", F.date_format("InvoiceDate", MONTH_FORMAT))


def monthly_revenue(tx: DataFrame) -> DataFrame:
    """Revenue per yyyy-MM month; undated lines form one null month, listed first."""
    return (
        with_month(tx)
        .groupBy("month")
        .agg(round_money(F.sum("TotalPrice")).alias("monthly_revenue"))
        .orderBy(F.asc_nulls_first("month"))
    )


def monthly_active_customers(tx: DataFrame) -> DataFrame:
    """Per dated month: distinct customers, distinct invoices and revenue.

    Lines are first reduced to one row per (month, customer, invoice) with
    partial aggregation; the two distinct counts then run over those rows,
    so the expansion Spark uses for several distinct aggregates never sees
    individual lines.
    """
    per_invoice = (
        with_month(tx.where(F.col("InvoiceDate").isNotNull()))
        .groupBy("month", "CustomerID", "InvoiceNo")
        .agg(F.sum("TotalPrice").alias("_revenue"))
    )
    return (
        per_invoice.groupBy("month")
        .agg(
            F.count_distinct("CustomerID").alias("active_customers"),
            F.count_distinct("InvoiceNo").alias("invoices"),
            round_money(F.sum("_revenue")).alias("revenue"),
        )
        .orderBy("month")
    )


def transaction_ids(tx: DataFrame) -> DataFrame:
    """Number clean lines 1..n by all nine columns ascending, nulls first.

    Identical repeated lines take consecutive ids, in an order nobody can tell
    apart, so the result is repeatable.  Computed by the distributed global
    rank, never by a single-task window.
    """
    order = [F.asc_nulls_first(c) for c in CLEAN_COLUMNS]
    ranked, _ = global_rank(tx, order, "id")
    return ranked.select("id", *CLEAN_COLUMNS)


TOTAL_TRANSACTIONS_SQL = "WITH clean AS ({clean}) SELECT count(*) AS total_transactions FROM clean"

UNIQUE_CUSTOMERS_SQL = "WITH clean AS ({clean}) SELECT count(DISTINCT CustomerID) AS unique_customers FROM clean"

DATE_RANGE_SQL = "WITH clean AS ({clean}) SELECT min(InvoiceDate) AS earliest, max(InvoiceDate) AS latest FROM clean"

EXPLORATION_REPORT_SQL = """
WITH clean AS ({clean})
SELECT count(*) AS total_transactions, count(DISTINCT CustomerID) AS unique_customers,
       min(InvoiceDate) AS earliest, max(InvoiceDate) AS latest
FROM clean
"""

TOP_COUNTRIES_SQL = """
WITH clean AS ({clean})
SELECT Country, CAST(round(sum(TotalPrice), 2) AS DECIMAL(38,2)) AS total_revenue,
       count(DISTINCT CustomerID) AS customers
FROM clean
GROUP BY Country
ORDER BY total_revenue DESC, Country ASC NULLS LAST
LIMIT 10
"""

MONTHLY_REVENUE_SQL = """
WITH clean AS ({clean})
SELECT strftime(InvoiceDate, '%Y-%m') AS month,
       CAST(round(sum(TotalPrice), 2) AS DECIMAL(38,2)) AS monthly_revenue
FROM clean
GROUP BY 1
ORDER BY month ASC NULLS FIRST
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = """
WITH clean AS ({clean})
SELECT strftime(InvoiceDate, '%Y-%m') AS month,
       count(DISTINCT CustomerID) AS active_customers,
       count(DISTINCT InvoiceNo) AS invoices,
       CAST(round(sum(TotalPrice), 2) AS DECIMAL(38,2)) AS revenue
FROM clean
WHERE InvoiceDate IS NOT NULL
GROUP BY 1
ORDER BY month
"""

TRANSACTION_IDS_SQL = """
WITH clean AS ({clean})
SELECT row_number() OVER (ORDER BY InvoiceNo NULLS FIRST, StockCode NULLS FIRST, Description NULLS FIRST,
         Quantity NULLS FIRST, InvoiceDate NULLS FIRST, UnitPrice NULLS FIRST, CustomerID NULLS FIRST,
         Country NULLS FIRST, TotalPrice NULLS FIRST) AS id,
       *
FROM clean
"""

# The reference queries above, with the cleaning rules filled in.
TOTAL_TRANSACTIONS_SQL = TOTAL_TRANSACTIONS_SQL.format(clean=CLEAN_LINES_SQL)
UNIQUE_CUSTOMERS_SQL = UNIQUE_CUSTOMERS_SQL.format(clean=CLEAN_LINES_SQL)
DATE_RANGE_SQL = DATE_RANGE_SQL.format(clean=CLEAN_LINES_SQL)
EXPLORATION_REPORT_SQL = EXPLORATION_REPORT_SQL.format(clean=CLEAN_LINES_SQL)
TOP_COUNTRIES_SQL = TOP_COUNTRIES_SQL.format(clean=CLEAN_LINES_SQL)
MONTHLY_REVENUE_SQL = MONTHLY_REVENUE_SQL.format(clean=CLEAN_LINES_SQL)
MONTHLY_ACTIVE_CUSTOMERS_SQL = MONTHLY_ACTIVE_CUSTOMERS_SQL.format(clean=CLEAN_LINES_SQL)
TRANSACTION_IDS_SQL = TRANSACTION_IDS_SQL.format(clean=CLEAN_LINES_SQL)
