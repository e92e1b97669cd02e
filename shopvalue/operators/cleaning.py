"""Cleaning raw invoice lines, and the views that explain what cleaning does.

All of it is narrow (no shuffle) except the per-text profiles, which are
plain grouped counts with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.functions.cleaning import (
    cleaning_tests,
    is_cancelled,
    keep_line,
    line_total,
    normalize_customer_id,
    checked_invoice_date,
    parse_invoice_date,
    positive_price,
    positive_quantity,
    to_price,
)
from shopvalue.schemas import RAW_COLUMNS, RAW_SCHEMA


PARTS_PER_SCAN_TASK = 32  # a task can read over ten million lines, as they compress well


def conform_raw(raw: DataFrame) -> DataFrame:
    """Select the eight raw columns by name, cast to the raw types.

    Extra columns are dropped; a missing column fails with its name.
    """
    cols = []
    for field in RAW_SCHEMA.fields:
        if field.name not in raw.columns:
            raise ValueError(f"raw invoice lines lack column {field.name!r}")
        cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def clean_transactions(raw: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    """Drop cancelled, customer-less, non-positive-quantity and bad-price lines,
    then parse dates, normalise customer ids and add ``TotalPrice``.

    Filters run before the date is parsed, so a dropped line never fails the
    job; a kept line whose date text cannot be read does.  Repeated lines are
    kept.  Works on text dates (CSV, sheets) and on typed dates (workbooks).
    """
    keep = keep_line(cancel_prefix)
    kept = raw.where(keep)
    date_type = dict(raw.dtypes).get("InvoiceDate")
    if date_type == "string":
        # Parse once into its own column, then check it: the check reads the
        # column instead of re-running the parser.
        kept = kept.withColumn("_parsed_date", parse_invoice_date("InvoiceDate"))
        invoice_date = checked_invoice_date("InvoiceDate", "_parsed_date", kept=keep)
    else:
        invoice_date = F.col("InvoiceDate").cast("timestamp_ntz")
    price = to_price("UnitPrice")
    return kept.select(
        F.col("InvoiceNo").cast("string").alias("InvoiceNo"),
        F.col("StockCode").cast("string").alias("StockCode"),
        F.col("Description").cast("string").alias("Description"),
        F.col("Quantity").cast("int").alias("Quantity"),
        invoice_date.alias("InvoiceDate"),
        price.alias("UnitPrice"),
        normalize_customer_id("CustomerID").alias("CustomerID"),
        F.col("Country").cast("string").alias("Country"),
        line_total("Quantity", price).alias("TotalPrice"),
    )


FUNNEL_STEPS = ["loaded", "not_cancelled", "has_customer", "positive_quantity", "positive_price"]


def funnel_counts(cancel_prefix: str = "C") -> list:
    """Aggregates s1..s5: all lines, then lines passing each test and every earlier one."""
    aggs = [F.count(F.lit(1)).alias("s1")]
    cond = None
    for i, (_, test) in enumerate(cleaning_tests(cancel_prefix), start=2):
        cond = test if cond is None else cond & test
        aggs.append(F.count_if(cond).alias(f"s{i}"))
    return aggs


def cleaning_funnel(raw: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    """Rows at load and after each successive cleaning test, in one pass.

    One aggregate of cumulative conditional counts (partial aggregation on
    every task, a single row shuffled), then unpivoted to five rows.
    """
    counts = raw.agg(*funnel_counts(cancel_prefix))
    rows = F.array(
        *[
            F.struct(F.lit(i).cast("int").alias("step_no"), F.lit(name).alias("step"), F.col(f"s{i}").cast("long").alias("n_rows"))
            for i, name in enumerate(FUNNEL_STEPS, start=1)
        ]
    )
    return counts.select(F.inline(rows))


def rejected_lines(raw: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    """Every raw line cleaning drops, with the first test it fails as ``reason``."""
    reason = (
        F.when(is_cancelled(prefix=cancel_prefix), F.lit("cancelled"))
        .when(F.col("CustomerID").isNull(), F.lit("no_customer"))
        .when(~positive_quantity(), F.lit("bad_quantity"))
        .when(~positive_price(), F.lit("bad_price"))
    )
    return raw.select(*RAW_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def repeated_lines(raw: DataFrame) -> DataFrame:
    """Distinct raw lines that occur more than once, with their number of copies.

    Grouping treats null = null and NaN = NaN.  As few lines repeat, they are
    shuffled before they are grouped, into parts whose number follows the input:
    a task then holds its part's lines, not those of a whole stretch of files.
    """
    parts = PARTS_PER_SCAN_TASK * max(1, raw.rdd.getNumPartitions())
    return (
        raw.repartition(parts, *RAW_COLUMNS)
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def invoice_date_texts(raw: DataFrame) -> DataFrame:
    """Each distinct non-null date text, the timestamp it denotes (or null), and its line count."""
    return (
        raw.where(F.col("InvoiceDate").isNotNull())
        .groupBy("InvoiceDate")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select("InvoiceDate", parse_invoice_date("InvoiceDate").alias("parsed"), "n_lines")
    )


def customer_id_texts(raw: DataFrame) -> DataFrame:
    """Each distinct non-null raw customer-id text, its normalised form and line count."""
    return (
        raw.where(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select("CustomerID", normalize_customer_id("CustomerID").alias("CustomerID_clean"), "n_lines")
    )


# Reference SQL (DuckDB) for the cleaning rules, over a view ``invoice_lines``.
# Other reference queries build on it as a CTE named ``clean``.
CLEAN_LINES_SQL = r"""
SELECT
  InvoiceNo, StockCode, Description, Quantity,
  COALESCE(
    CASE WHEN regexp_full_match(InvoiceDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
         THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END
  ) AS InvoiceDate,
  CAST(UnitPrice AS DECIMAL(18,4)) AS UnitPrice,
  regexp_replace(regexp_replace(CustomerID, '\.0$', ''), '^\s+|\s+$', '', 'g') AS CustomerID,
  Country,
  CAST(CAST(Quantity AS DECIMAL(10,0)) * CAST(UnitPrice AS DECIMAL(18,4)) AS DECIMAL(28,4)) AS TotalPrice
FROM invoice_lines
WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false)
  AND CustomerID IS NOT NULL
  AND Quantity > 0
  AND UnitPrice > 0 AND NOT isnan(UnitPrice)
"""

CLEANING_FUNNEL_SQL = r"""
SELECT * FROM (VALUES
  (1, 'loaded', (SELECT count(*) FROM invoice_lines)),
  (2, 'not_cancelled', (SELECT count(*) FROM invoice_lines WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false))),
  (3, 'has_customer', (SELECT count(*) FROM invoice_lines WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false) AND CustomerID IS NOT NULL)),
  (4, 'positive_quantity', (SELECT count(*) FROM invoice_lines WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false) AND CustomerID IS NOT NULL AND Quantity > 0)),
  (5, 'positive_price', (SELECT count(*) FROM invoice_lines WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false) AND CustomerID IS NOT NULL AND Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice)))
) AS t(step_no, step, n_rows)
"""

REJECTED_LINES_SQL = r"""
SELECT * FROM (
  SELECT *,
    CASE WHEN coalesce(starts_with(InvoiceNo, 'C'), false) THEN 'cancelled'
         WHEN CustomerID IS NULL THEN 'no_customer'
         WHEN NOT coalesce(Quantity > 0, false) THEN 'bad_quantity'
         WHEN NOT coalesce(UnitPrice > 0 AND NOT isnan(UnitPrice), false) THEN 'bad_price'
    END AS reason
  FROM invoice_lines
) WHERE reason IS NOT NULL
"""

REPEATED_LINES_SQL = r"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       count(*) AS copies
FROM invoice_lines
GROUP BY ALL
HAVING count(*) > 1
"""

INVOICE_DATE_TEXTS_SQL = r"""
SELECT InvoiceDate,
  COALESCE(
    CASE WHEN regexp_full_match(InvoiceDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
         THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END
  ) AS parsed,
  count(*) AS n_lines
FROM invoice_lines
WHERE InvoiceDate IS NOT NULL
GROUP BY InvoiceDate
"""

CUSTOMER_ID_TEXTS_SQL = r"""
SELECT CustomerID,
  regexp_replace(regexp_replace(CustomerID, '\.0$', ''), '^\s+|\s+$', '', 'g') AS CustomerID_clean,
  count(*) AS n_lines
FROM invoice_lines
WHERE CustomerID IS NOT NULL
GROUP BY CustomerID
"""
