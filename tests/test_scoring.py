"""Quintile scores and segments on hand-derived cases."""

import itertools
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from shopvalue.operators import scoring

RFM_DDL = "CustomerID string, Recency bigint, Frequency bigint, Monetary decimal(38,4)"


def test_seven_customers(spark):
    rows = [("1", 1, 9, 900), ("10", 5, 2, 300), ("2", 10, 2, 50), ("3", 20, 4, 400),
            ("4", 40, 1, 700), ("5", 80, 6, 100), ("6", 160, 1, 20)]
    df = spark.createDataFrame([(c, r, f, Decimal(m)) for c, r, f, m in rows], RFM_DDL)
    got = {r.CustomerID: (r.R_score, r.F_score, r.M_score, r.Segment) for r in scoring.segment_customers(df).collect()}
    assert got == {
        "1": (5, 5, 5, "VIP"), "10": (5, 2, 3, "Potential"), "2": (4, 3, 1, "Lost"), "3": (3, 4, 4, "Loyal"),
        "4": (2, 1, 5, "At-Risk"), "5": (1, 5, 2, "At-Risk"), "6": (1, 1, 1, "Lost"),
    }


def test_recency_edges_join_lower_bin(spark):
    rec = [1, 2, 2, 3, 4, 5, 6]
    df = spark.createDataFrame([(str(i), r, 1, Decimal(1)) for i, r in enumerate(rec)], RFM_DDL)
    got = [r.R_score for r in scoring.recency_score(df).orderBy("CustomerID").collect()]
    assert got == [5, 5, 5, 3, 2, 1, 1]


def test_rank_score_is_not_ntile(spark):
    df = spark.createDataFrame([(str(i), 1, i, Decimal(i)) for i in range(1, 8)], RFM_DDL)
    got = [r.F_score for r in scoring.frequency_score(df).orderBy("Frequency").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_ties_break_by_text_order(spark):
    df = spark.createDataFrame([("2", 1, 3, Decimal(1)), ("10", 1, 3, Decimal(1)), ("1", 1, 1, Decimal(1))], RFM_DDL)
    ranks = {r.CustomerID: (r.frequency_rank, r.monetary_rank) for r in scoring.ordinal_ranks(df).collect()}
    assert ranks == {"1": (1, 1), "10": (2, 2), "2": (3, 3)}


def test_all_125_triples(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame([(str(i), r, f, m) for i, (r, f, m) in enumerate(triples)],
                               "CustomerID string, R_score int, F_score int, M_score int")
    counts = {r.Segment: r["count"] for r in scoring.assign_segment(df).groupBy("Segment").count().collect()}
    assert counts == {"VIP": 8, "Loyal": 19, "Potential": 30, "At-Risk": 42, "Lost": 26}


def test_null_score_falls_to_lost(spark):
    df = spark.createDataFrame([("a", None, 5, 5), ("b", 5, 5, 2)], "CustomerID string, R_score int, F_score int, M_score int")
    got = {r.CustomerID: (r.RFM_Score, r.Segment) for r in scoring.assign_segment(df).collect()}
    assert got == {"a": (None, "Lost"), "b": (12, "Lost")}


def test_degenerate_inputs_fail(spark):
    one = spark.createDataFrame([("1", 3, 1, Decimal(1))], RFM_DDL)
    with pytest.raises(ValueError):
        scoring.frequency_score(one)
    same = spark.createDataFrame([(str(i), 7, i, Decimal(i)) for i in range(10)], RFM_DDL)
    with pytest.raises(PySparkException, match="not distinct"):
        scoring.recency_score(same).collect()


def test_scores_do_not_depend_on_partitioning(spark):
    rows = [(str(i), i % 37 + 1, i % 5, Decimal(i % 11)) for i in range(300)]
    a = spark.createDataFrame(rows, RFM_DDL)
    b = a.repartition(13)
    cols = ["CustomerID", "R_score", "F_score", "M_score", "Segment"]
    assert sorted(scoring.segment_customers(a).select(*cols).collect()) == sorted(
        scoring.segment_customers(b).select(*cols).collect())
