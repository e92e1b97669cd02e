"""Loading a delivered scored-customer export into ``customer_segments``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.schemas import STORED_MONEY_TYPE, STORED_SEGMENT_COLUMNS

STORED_TYPES = {
    "CustomerID": "string",
    "Recency": "bigint",
    "Frequency": "bigint",
    "Monetary": STORED_MONEY_TYPE.simpleString(),
    "CLV_predicted": STORED_MONEY_TYPE.simpleString(),
    "R_score": "int",
    "F_score": "int",
    "M_score": "int",
    "RFM_Score": "int",
    "Segment": "string",
}


@dataclass
class SegmentLoad:
    stored: DataFrame  # one row per customer, the ten stored columns
    quarantine: DataFrame  # every row of a customer id that occurs more than once


def to_stored_columns(scored: DataFrame) -> DataFrame:
    """Select the ten stored columns by name; money rounded half up to cents."""
    missing = [c for c in STORED_SEGMENT_COLUMNS if c not in scored.columns]
    if missing:
        raise ValueError(f"scored customers lack columns {missing}")
    cols = []
    for c in STORED_SEGMENT_COLUMNS:
        x = F.col(c)
        if c in ("Monetary", "CLV_predicted"):
            x = F.round(x.cast("decimal(38,10)") if dict(scored.dtypes)[c].startswith("decimal") else x, 2)
        cols.append(x.cast(STORED_TYPES[c]).alias(c))
    return scored.select(*cols)


def load_segments(export: DataFrame) -> SegmentLoad:
    """Keep customers that occur once; quarantine every row of repeated ids.

    Columns are read by name, never by position.  The unique rows come out of
    one grouped aggregate (no join): a group of size one carries its only row.
    The quarantine is a semi join against the repeated ids.
    """
    stored_cols = to_stored_columns(export)
    grouped = stored_cols.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.any_value(F.struct(*[c for c in STORED_SEGMENT_COLUMNS if c != "CustomerID"])).alias("_row"),
    )
    stored = grouped.where(F.col("_copies") == 1).select("CustomerID", "_row.*")
    repeated = grouped.where(F.col("_copies") > 1).select("CustomerID")
    quarantine = export.join(repeated, "CustomerID", "left_semi")
    return SegmentLoad(stored, quarantine)


LOAD_SEGMENTS_SQL = """
SELECT CustomerID, Recency, Frequency,
       CAST(Monetary AS DECIMAL(18,2)) AS Monetary, CAST(CLV_predicted AS DECIMAL(18,2)) AS CLV_predicted,
       R_score, F_score, M_score, RFM_Score, Segment
FROM segment_export
WHERE CustomerID IN (SELECT CustomerID FROM segment_export GROUP BY CustomerID HAVING count(*) = 1)
"""

# Reference SQL prefix: the stored table as a CTE ``customer_segments``.
STORED_SEGMENTS_CTE_SQL = "WITH customer_segments AS (" + LOAD_SEGMENTS_SQL + ")"
