"""What the product codes stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCT_NAMES_SQL = r"""
WITH texts AS (
  SELECT StockCode, Description, trim(regexp_replace(Description, '[\s\x{00A0}\x{0085}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{3000}]+', ' ', 'g')) AS tidy
  FROM invoice_lines WHERE StockCode IS NOT NULL
), names AS (
  SELECT StockCode, lower(tidy) AS same, tidy, count(*) AS n
  FROM texts WHERE regexp_matches(tidy, '[\p{L}\p{Nd}]') GROUP BY ALL
), merged AS (
  SELECT StockCode, same, sum(n) AS total, first(tidy ORDER BY n DESC, tidy) AS name FROM names GROUP BY ALL
), best AS (
  SELECT StockCode, first(name ORDER BY total DESC, same) AS name FROM merged GROUP BY StockCode
)
SELECT StockCode, any_value(name) AS name, count(*) AS n_lines, count(DISTINCT Description) AS spellings
FROM texts LEFT JOIN best USING (StockCode) GROUP BY StockCode
"""


def merged_product_names(raw: DataFrame) -> DataFrame:
    """One readable name for each product code, whatever spellings its lines carry.

    Texts that differ only in white space or case are one name, and the name on
    most lines wins, in its commonest form; texts without a letter or digit are
    no names.  Ties go to the text that sorts first.  Lines are counted per
    spelling before anything else, so a product with very many lines costs a sum.
    """
    tidy = F.trim(F.regexp_replace("Description", r"(?U)\s+", " "))
    spelled = raw.where(F.col("StockCode").isNotNull()).groupBy("StockCode", "Description").agg(F.count("*").alias("_n"))
    texts = spelled.withColumn("_text", F.when(tidy.rlike(r"[\p{L}\p{Nd}]"), tidy))
    forms = texts.groupBy("StockCode", F.lower("_text").alias("_same"), "_text").agg(
        F.sum("_n").alias("_n"), F.count("Description").alias("_spellings")
    )
    names = forms.groupBy("StockCode", "_same").agg(
        F.sum("_n").alias("_n"), F.sum("_spellings").alias("_spellings"), F.min(F.struct(-F.col("_n"), "_text")).alias("_best")
    )
    winner = F.min(F.when(F.col("_same").isNotNull(), F.struct(-F.col("_n"), "_same", F.col("_best._text").alias("name"))))
    return names.groupBy("StockCode").agg(
        winner["name"].alias("name"), F.sum("_n").alias("n_lines"), F.sum("_spellings").alias("spellings")
    )
