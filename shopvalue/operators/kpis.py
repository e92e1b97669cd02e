"""Dashboard reports over the stored ``customer_segments`` table, and checks of
a delivered scored-customer export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.functions.numeric import round_money
from shopvalue.functions.scoring import segment_rule
from shopvalue.sources.segments import STORED_SEGMENTS_CTE_SQL
from shopvalue.operators.scoring import SEGMENT_RULE_SQL


def exact_mean(c: str):
    """Mean of the non-null values as exact sum / count (null when there are none).

    Decimal division keeps 12 or more places, so the one rounding to cents
    that follows is the only one (``avg`` would round at 6 places first).
    """
    return F.try_divide(F.sum(c), F.count(c).cast("decimal(20,0)"))


def _kpi_columns():
    return {
        "total_portfolio_clv": round_money(F.sum("CLV_predicted")),
        "avg_clv_per_customer": round_money(exact_mean("CLV_predicted")),
        "vip_count": F.count_if(F.col("Segment") == "VIP"),
        "at_risk_count": F.count_if(F.col("Segment") == "At-Risk"),
    }


def kpi(stored: DataFrame, name: str) -> DataFrame:
    """One of the four KPI cards as a one-row table."""
    return stored.agg(_kpi_columns()[name].alias(name))


def bi_kpi_report(stored: DataFrame) -> DataFrame:
    """All four KPI cards in one row, from a single pass over the table."""
    return stored.agg(*[c.alias(n) for n, c in _kpi_columns().items()])


def segment_distribution(stored: DataFrame) -> DataFrame:
    """Customers and average predicted value per stored segment, largest first."""
    return (
        stored.groupBy("Segment")
        .agg(F.count(F.lit(1)).alias("customer_count"), round_money(exact_mean("CLV_predicted")).alias("avg_clv"))
        .orderBy(F.desc("customer_count"), F.asc_nulls_last("Segment"))
    )


def rfm_score_distribution(stored: DataFrame) -> DataFrame:
    """Stored customers per stored RFM_Score, ascending with null first."""
    return (
        stored.groupBy("RFM_Score")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.asc_nulls_first("RFM_Score"))
    )


def top_customers_report(stored: DataFrame, n: int = 10) -> DataFrame:
    """The n stored customers with the highest prediction (nulls last), ties by id."""
    return (
        stored.orderBy(F.desc_nulls_last("CLV_predicted"), F.asc("CustomerID"))
        .limit(n)
        .select(
            "CustomerID",
            "Segment",
            round_money("Monetary").alias("actual_spend"),
            round_money("CLV_predicted").alias("predicted_clv"),
        )
    )


def validate_segment_export(export: DataFrame) -> DataFrame:
    """One row per distinct (CustomerID, problem) found in a delivered export."""
    counts = export.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("_copies"))
    repeated = counts.where(F.col("_copies") > 1).select("CustomerID", F.lit("repeated_id").alias("problem"))

    def out_of_range(c):
        return F.col(c).isNull() | (F.col(c) < 1) | (F.col(c) > 5)

    total = F.col("R_score") + F.col("F_score") + F.col("M_score")
    checks = [
        ("empty_id", F.col("CustomerID") == ""),
        ("score_out_of_range", out_of_range("R_score") | out_of_range("F_score") | out_of_range("M_score")),
        ("total_mismatch", F.col("RFM_Score").isNull() | ~F.coalesce(F.col("RFM_Score") == total, F.lit(False))),
        ("segment_mismatch", ~F.coalesce(F.col("Segment") == segment_rule(), F.lit(False))),
        ("missing_prediction", F.col("CLV_predicted").isNull()),
        ("negative_prediction", F.coalesce(F.col("CLV_predicted") < 0, F.lit(False))),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda p: p.isNotNull()
    )
    row_problems = export.select("CustomerID", F.explode(problems).alias("problem"))
    return row_problems.unionByName(repeated).distinct()


def segment_migration(old: DataFrame, new: DataFrame) -> DataFrame:
    """Customers per (old_segment, new_segment) pair, matched by exact id.

    A full outer join on CustomerID: both sides hold one row per customer.
    """
    o = old.select("CustomerID", F.col("Segment").alias("old_segment"), F.lit(True).alias("_in_old"))
    n = new.select("CustomerID", F.col("Segment").alias("new_segment"), F.lit(True).alias("_in_new"))
    return (
        o.join(n, "CustomerID", "full_outer")
        .groupBy("old_segment", "new_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


PORTFOLIO_CLV_SQL = STORED_SEGMENTS_CTE_SQL + """
SELECT CAST(round(sum(CLV_predicted), 2) AS DECIMAL(38,2)) AS total_portfolio_clv FROM customer_segments"""

AVERAGE_CLV_SQL = STORED_SEGMENTS_CTE_SQL + """
SELECT CAST(round(avg(CAST(CLV_predicted AS DECIMAL(38,10))), 2) AS DECIMAL(38,2)) AS avg_clv_per_customer FROM customer_segments"""

VIP_COUNT_SQL = STORED_SEGMENTS_CTE_SQL + """
SELECT count(*) AS vip_count FROM customer_segments WHERE Segment = 'VIP'"""

AT_RISK_COUNT_SQL = STORED_SEGMENTS_CTE_SQL + """
SELECT count(*) AS at_risk_count FROM customer_segments WHERE Segment = 'At-Risk'"""

BI_KPI_REPORT_SQL = STORED_SEGMENTS_CTE_SQL + """
SELECT CAST(round(sum(CLV_predicted), 2) AS DECIMAL(38,2)) AS total_portfolio_clv,
       CAST(round(avg(CAST(CLV_predicted AS DECIMAL(38,10))), 2) AS DECIMAL(38,2)) AS avg_clv_per_customer,
       count(*) FILTER (WHERE Segment = 'VIP') AS vip_count,
       count(*) FILTER (WHERE Segment = 'At-Risk') AS at_risk_count
FROM customer_segments"""

SEGMENT_DISTRIBUTION_SQL = STORED_SEGMENTS_CTE_SQL + """
SELECT Segment, count(*) AS customer_count,
       CAST(round(avg(CAST(CLV_predicted AS DECIMAL(38,10))), 2) AS DECIMAL(38,2)) AS avg_clv
FROM customer_segments GROUP BY Segment
ORDER BY customer_count DESC, Segment ASC NULLS LAST"""

RFM_SCORE_DISTRIBUTION_SQL = STORED_SEGMENTS_CTE_SQL + """
SELECT RFM_Score, count(*) AS cnt FROM customer_segments GROUP BY RFM_Score ORDER BY RFM_Score ASC NULLS FIRST"""

TOP_CUSTOMERS_REPORT_SQL = STORED_SEGMENTS_CTE_SQL + """
SELECT CustomerID, Segment, CAST(Monetary AS DECIMAL(38,2)) AS actual_spend,
       CAST(CLV_predicted AS DECIMAL(38,2)) AS predicted_clv
FROM customer_segments ORDER BY CLV_predicted DESC NULLS LAST, CustomerID LIMIT 10"""

VALIDATE_SEGMENT_EXPORT_SQL = """
SELECT DISTINCT CustomerID, problem FROM (
  SELECT CustomerID, 'repeated_id' AS problem FROM segment_export GROUP BY CustomerID HAVING count(*) > 1
  UNION ALL SELECT CustomerID, 'empty_id' FROM segment_export WHERE CustomerID = ''
  UNION ALL SELECT CustomerID, 'score_out_of_range' FROM segment_export
    WHERE R_score IS NULL OR F_score IS NULL OR M_score IS NULL
       OR R_score NOT BETWEEN 1 AND 5 OR F_score NOT BETWEEN 1 AND 5 OR M_score NOT BETWEEN 1 AND 5
  UNION ALL SELECT CustomerID, 'total_mismatch' FROM segment_export
    WHERE RFM_Score IS NULL OR NOT coalesce(RFM_Score = R_score + F_score + M_score, false)
  UNION ALL SELECT CustomerID, 'segment_mismatch' FROM segment_export
    WHERE NOT coalesce(Segment = coalesce(""" + SEGMENT_RULE_SQL + """, 'Lost'), false)
  UNION ALL SELECT CustomerID, 'missing_prediction' FROM segment_export WHERE CLV_predicted IS NULL
  UNION ALL SELECT CustomerID, 'negative_prediction' FROM segment_export WHERE CLV_predicted < 0
)"""


def _migration_sql() -> str:
    from shopvalue.operators.scoring import SCORES_CTE_SQL
    from shopvalue.operators.rfm import RFM_CTES_SQL
    from shopvalue.sources.segments import LOAD_SEGMENTS_SQL
    return ("WITH " + RFM_CTES_SQL + ",\n" + SCORES_CTE_SQL + ",\nstored AS (" + LOAD_SEGMENTS_SQL + ")\n"
            "SELECT o.Segment AS old_segment, n.Segment AS new_segment, count(*) AS customers "
            "FROM stored o FULL OUTER JOIN segmented n USING (CustomerID) GROUP BY ALL")


SEGMENT_MIGRATION_SQL = _migration_sql()
