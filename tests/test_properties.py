"""Properties that must hold on any data, checked on the stored tables and on random inputs."""

import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopvalue import jobs
from shopvalue.operators import scoring

RFM_DDL = "CustomerID string, Recency bigint, Frequency bigint, Monetary decimal(38,4)"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def test_funnel_never_rises_and_ends_at_clean_count(spark, data):
    funnel = [r.n_rows for r in jobs.cleaning_funnel(spark, data).orderBy("step_no").collect()]
    assert funnel == sorted(funnel, reverse=True)
    assert funnel[-1] == jobs.clean_lines(spark, data).count()
    rejected = jobs.rejected_lines(spark, data).groupBy("reason").count().collect()
    assert sum(r["count"] for r in rejected) == funnel[0] - funnel[-1]


def test_spend_sums_to_revenue_and_months_add_up(spark, data):
    tx = jobs.clean_lines(spark, data)
    total = tx.agg(F.sum("TotalPrice")).first()[0]
    assert jobs.rfm(spark, data).agg(F.sum("Monetary")).first()[0] == total
    months = jobs.monthly_revenue(spark, data).agg(F.sum("monthly_revenue")).first()[0]
    assert abs(months - total) <= Decimal("0.005") * jobs.monthly_revenue(spark, data).count()


def test_counts_sum_to_customers(spark, data):
    n = jobs.modelled_customers(spark, data).count()
    assert jobs.segment_share(spark, data).agg(F.sum("n")).first()[0] == n
    hist = jobs.rfm_histograms(spark, data).groupBy("metric").agg(F.sum("n").alias("n")).collect()
    assert {r.metric: r.n for r in hist} == {"Recency": n, "Frequency": n, "Monetary": n}
    assert jobs.unique_customers(spark, data).first()[0] == jobs.rfm(spark, data).count()


def test_frequency_never_exceeds_lines(spark, data):
    lines = jobs.clean_lines(spark, data).groupBy("CustomerID").count()
    joined = jobs.rfm(spark, data).join(lines, "CustomerID")
    assert joined.where(F.col("Frequency") > F.col("count")).count() == 0


def quintile(rank, n):
    """1 plus the inner fifths of the way from the first rank to the last that lie before it."""
    return 1 + sum(5 * (rank - 1) > s * (n - 1) for s in (1, 2, 3, 4))


@pytest.mark.parametrize("n", [7, 11, 36, 80])
def test_scores_follow_ranks(spark, n):
    rng = np.random.default_rng(n)
    rows = [(f"{i:03d}", i * i + 1, int(rng.integers(1, 6)), Decimal(int(rng.integers(1, 50)))) for i in range(n)]
    got = {r.CustomerID: r for r in scoring.segment_customers(spark.createDataFrame(rows, RFM_DDL).repartition(3)).collect()}
    for column, score in ((2, "F_score"), (3, "M_score")):
        ordered = sorted(rows, key=lambda row: (row[column], row[0]))
        assert [got[row[0]][score] for row in ordered] == [quintile(k, n) for k in range(1, n + 1)]
