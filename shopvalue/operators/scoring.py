"""Quintile scores and rule-based segments.

* Recency is scored on its value: the four inner quintile edges come from an
  exact ``percentile`` aggregate (its buffer holds one entry per distinct
  recency, bounded by the number of days in the data's span) and are joined
  back as one broadcast row.
* Frequency and spend are scored on their ordinal rank, ties broken by
  customer id; the four customers at the quintile borders decide it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.functions.scoring import segment_rule
from shopvalue.operators.rfm import RFM_CTES_SQL
from shopvalue.operators.ranking import global_rank, values_at_ranks

QUINTILE_EDGES = [0.2, 0.4, 0.6, 0.8]


def recency_edges(customers: DataFrame) -> DataFrame:
    """One row: min, max, n and the inner quintile edges of Recency, times 5.

    For integer values every interpolated quintile edge is a multiple of 0.2,
    so 5 x edge is an exact integer once floating-point noise is rounded off;
    comparisons against 5 x Recency are then exact.
    """
    r = F.col("Recency")
    stats = customers.where(r.isNotNull()).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(r).alias("_min"),
        F.max(r).alias("_max"),
        F.percentile(r, F.array(*[F.lit(p) for p in QUINTILE_EDGES])).alias("_edges"),
    )
    edges5 = F.transform(F.col("_edges"), lambda e: F.round(e * 5).cast("long"))
    all5 = F.concat(F.array(F.col("_min") * 5), edges5, F.array(F.col("_max") * 5))
    distinct_edges = F.size(F.array_distinct(all5)) == 6
    checked = (
        F.when(F.col("_n") < 2, F.raise_error(F.lit("recency quintiles need at least two customers")))
        .when(~distinct_edges, F.raise_error(F.concat(F.lit("recency quintile edges are not distinct: "), F.to_json(F.col("_edges")))))
        .otherwise(edges5)
    )
    return stats.select(checked.alias("_edges5"))


def recency_score(customers: DataFrame) -> DataFrame:
    """Add R_score = 5 - (number of inner edges strictly below Recency).

    A value on an edge joins the lower bin and equal values share a score;
    fails when the six edges (min, four quintiles, max) are not distinct.
    """
    edges = recency_edges(customers)
    five_r = F.col("Recency") * 5
    score = (F.lit(5) - F.size(F.filter(F.col("_edges5"), lambda e: e < five_r))).cast("int")
    return (
        customers.crossJoin(F.broadcast(edges))  # exactly one row
        .withColumn("R_score", score)
        .drop("_edges5")
    )


def rank_score(customers: DataFrame, value: str, score_col: str) -> DataFrame:
    """Add a quintile score of the rank of ``value`` (ties by CustomerID).

    A customer's score is 1 plus the number of inner quintile borders before
    them.  The border s of 4 is the customer at rank floor(s(n - 1) / 5) + 1,
    so four keys decide all scores.  Fails when there are fewer than two
    customers.
    """
    borders = range(1, 5)
    found, n = values_at_ranks(customers, value, "CustomerID", lambda n: [s * (n - 1) // 5 + 1 for s in borders])
    if n < 2:
        raise ValueError(f"{score_col} needs at least two customers, got {n}")
    kind = dict(customers.dtypes)[value]
    score = F.lit(1)
    for s in borders:
        border, customer = found[s * (n - 1) // 5 + 1]
        border = F.lit(border).cast(kind)
        after = (F.col(value) > border) | ((F.col(value) == border) & (F.col("CustomerID") > F.lit(customer)))
        score = score + after.cast("int")
    return customers.withColumn(score_col, score.cast("int"))


def frequency_score(customers: DataFrame) -> DataFrame:
    return rank_score(customers, "Frequency", "F_score")


def monetary_score(customers: DataFrame) -> DataFrame:
    return rank_score(customers, "Monetary", "M_score")


def ordinal_ranks(customers: DataFrame) -> DataFrame:
    """Frequency and spend ranks 1..n of each customer, ties in customer-id order."""
    by_f, _ = global_rank(customers.select("CustomerID", "Frequency", "Monetary"),
                          [F.asc("Frequency"), F.asc("CustomerID")], "frequency_rank")
    by_m, _ = global_rank(by_f, [F.asc("Monetary"), F.asc("CustomerID")], "monetary_rank")
    return by_m.select("CustomerID", "frequency_rank", "monetary_rank")


def add_segment(scored: DataFrame) -> DataFrame:
    """Add RFM_Score (sum of the three scores) and the rule-based Segment."""
    return scored.withColumn(
        "RFM_Score", (F.col("R_score") + F.col("F_score") + F.col("M_score")).cast("int")
    ).withColumn("Segment", segment_rule())


def segment_customers(customers: DataFrame) -> DataFrame:
    """Score modelled customers on R, F and M quintiles and assign segments.

    Expects customers with non-null Recency; keeps every input column.
    """
    with_f = rank_score(recency_score(customers), "Frequency", "F_score")
    return add_segment(rank_score(with_f, "Monetary", "M_score"))


def assign_segment(export: DataFrame) -> DataFrame:
    """Recompute RFM_Score and Segment from the three stored scores of each row."""
    return export.select(
        "CustomerID",
        "R_score",
        "F_score",
        "M_score",
        (F.col("R_score") + F.col("F_score") + F.col("M_score")).cast("int").alias("RFM_Score"),
        segment_rule().alias("Segment"),
    )


SEGMENT_RULE_SQL = """
CASE WHEN R_score >= 4 AND F_score >= 4 AND M_score >= 4 THEN 'VIP'
     WHEN R_score >= 3 AND F_score >= 3 AND M_score >= 3 THEN 'Loyal'
     WHEN R_score >= 3 AND F_score <= 2 THEN 'Potential'
     WHEN R_score <= 2 AND (F_score >= 3 OR M_score >= 3) THEN 'At-Risk'
     ELSE 'Lost' END
"""

ASSIGN_SEGMENT_SQL = f"""
SELECT CustomerID, R_score, F_score, M_score,
       CAST(R_score + F_score + M_score AS INTEGER) AS RFM_Score,
       coalesce({SEGMENT_RULE_SQL}, 'Lost') AS Segment
FROM segment_export
"""

# Scores over the modelled customers of a CTE ``rfm``.
SCORES_CTE_SQL = """
score_base AS (SELECT * FROM rfm WHERE Recency IS NOT NULL),
edges AS (
  SELECT count(*) AS n,
         round(5 * quantile_cont(Recency, 0.2)) AS e1, round(5 * quantile_cont(Recency, 0.4)) AS e2,
         round(5 * quantile_cont(Recency, 0.6)) AS e3, round(5 * quantile_cont(Recency, 0.8)) AS e4
  FROM score_base
),
ranked AS (
  SELECT m.*,
         row_number() OVER (ORDER BY Frequency, CustomerID) AS kf,
         row_number() OVER (ORDER BY Monetary, CustomerID) AS km,
         e.n, e.e1, e.e2, e.e3, e.e4
  FROM score_base m CROSS JOIN edges e
),
scored AS (
  SELECT CustomerID, Recency, Frequency, Monetary,
         CAST(5 - ((e1 < 5 * Recency)::INT + (e2 < 5 * Recency)::INT + (e3 < 5 * Recency)::INT + (e4 < 5 * Recency)::INT) AS INTEGER) AS R_score,
         CAST(greatest(1, (5 * (kf - 1) + n - 2) // (n - 1)) AS INTEGER) AS F_score,
         CAST(greatest(1, (5 * (km - 1) + n - 2) // (n - 1)) AS INTEGER) AS M_score
  FROM ranked
),
segmented AS (
  SELECT *, CAST(R_score + F_score + M_score AS INTEGER) AS RFM_Score,
         """ + SEGMENT_RULE_SQL + """ AS Segment
  FROM scored
)"""


def _scores_sql(select: str) -> str:
    return "WITH " + RFM_CTES_SQL + ",\n" + SCORES_CTE_SQL + "\n" + select


RECENCY_SCORE_SQL = _scores_sql("SELECT CustomerID, Recency, R_score FROM segmented")
FREQUENCY_SCORE_SQL = _scores_sql("SELECT CustomerID, Frequency, F_score FROM segmented")
MONETARY_SCORE_SQL = _scores_sql("SELECT CustomerID, Monetary, M_score FROM segmented")
ORDINAL_RANK_SQL = _scores_sql("SELECT CustomerID, kf AS frequency_rank, km AS monetary_rank FROM ranked")
SEGMENT_CUSTOMERS_SQL = _scores_sql(
    "SELECT CustomerID, Recency, Frequency, Monetary, R_score, F_score, M_score, RFM_Score, Segment FROM segmented"
)
SEGMENT_SHARE_SQL = _scores_sql(
    "SELECT Segment, count(*) AS n, ((2000 * count(*) + (SELECT count(*) FROM segmented)) // (2 * (SELECT count(*) FROM segmented))) / 10 AS pct "
    "FROM segmented GROUP BY Segment ORDER BY n DESC, Segment"
)

MONTHLY_REVENUE_BY_SEGMENT_SQL = _scores_sql(
    "SELECT strftime(c.InvoiceDate, '%Y-%m') AS month, s.Segment, "
    "CAST(round(sum(c.TotalPrice), 2) AS DECIMAL(38,2)) AS revenue, count(DISTINCT c.CustomerID) AS customers "
    "FROM clean c LEFT JOIN segmented s USING (CustomerID) WHERE c.InvoiceDate IS NOT NULL "
    "GROUP BY 1, 2 ORDER BY month, Segment"
)
