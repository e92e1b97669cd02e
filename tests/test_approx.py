"""Approximate reports stay within their stated error bounds of the exact ones."""

import math
import os

import pytest

from shopvalue import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_unique_customers(spark, data):
    exact = jobs.unique_customers(spark, data).first()[0]
    approx = jobs.approx_unique_customers(spark, data).first()[0]
    assert abs(approx - exact) <= 0.02 * exact


def test_approx_country_customers(spark, data):
    exact = {r.Country: (r.total_revenue, r.customers) for r in
             jobs.reports.country_revenue(jobs.clean_lines(spark, data)).collect()}
    approx = {r.Country: (r.total_revenue, r.approx_customers) for r in jobs.approx_country_customers(spark, data).collect()}
    assert set(exact) == set(approx)
    for country, (revenue, n) in exact.items():
        assert approx[country][0] == revenue
        assert abs(approx[country][1] - n) <= math.ceil(0.05 * n)


def test_approx_rfm_summary_quartile_ranks(spark, data):
    exact = {r.metric: r for r in jobs.rfm_summary(spark, data).collect()}
    approx = {r.metric: r for r in jobs.approx_rfm_summary(spark, data).collect()}
    customers = jobs.rfm(spark, data).collect()
    for metric in ("Recency", "Frequency", "Monetary"):
        e, a = exact[metric], approx[metric]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        assert a["mean"] == pytest.approx(e["mean"], abs=0.011)
        values = sorted(float(getattr(c, metric)) for c in customers if getattr(c, metric) is not None)
        n = len(values)
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            lo = values[max(0, math.floor((p - 0.01) * (n - 1)))]
            hi = values[min(n - 1, math.ceil((p + 0.01) * (n - 1)))]
            assert round(lo, 2) - 0.01 <= a[col] <= round(hi, 2) + 0.01
