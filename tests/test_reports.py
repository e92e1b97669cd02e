"""Reports on small hand-made tables, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from shopvalue.operators import charts, kpis, reports
from shopvalue.plans import batch

TX = "InvoiceNo string, CustomerID string, InvoiceDate timestamp_ntz, TotalPrice decimal(28,4), Country string"
STORED = "CustomerID string, Monetary decimal(18,2), CLV_predicted decimal(18,2), RFM_Score int, Segment string"


def at(month, day=1, hour=9):
    return dt.datetime(2024, month, day, hour)


@pytest.fixture(scope="module")
def lines(spark):
    # made-up lines: a repeat, a tie between countries, nulls and an invoice that two customers share
    rows = [
        ("1", "a", at(1), D("10.005"), "France"), ("1", "a", at(1), D("10.005"), "France"), ("1", "b", at(1, 3), D("5"), "Spain"),
        ("2", "a", at(2), D("20"), "France"), (None, "c", at(2, 9), D("35.01"), "Spain"), ("3", "c", None, D("1"), None),
        ("4", "", at(2, 9, 8), D("1"), "Eire"),
    ]
    return spark.createDataFrame(rows, TX)


@pytest.fixture(scope="module")
def stored(spark):
    rows = [("a", D("1.00"), D("10.01"), 15, "VIP"), ("b", D("2.00"), D("10.01"), 15, "VIP"), ("c", None, None, 3, "Lost"),
            ("d", D("4.00"), D("0.00"), None, "At-Risk"), ("e", D("5.00"), D("0.02"), 3, None)]
    return spark.createDataFrame(rows, STORED)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_counts_and_dates(lines):
    assert rows_of(reports.exploration_report(lines)) == [(7, 4, at(1), at(2, 9))]
    assert rows_of(reports.total_transactions(lines)) == [(7,)] and rows_of(reports.unique_customers(lines)) == [(4,)]
    assert rows_of(reports.date_range(lines)) == [(at(1), at(2, 9))]
    assert rows_of(reports.date_range(lines.where("InvoiceNo = '3'"))) == [(None, None)]


def test_countries_and_months(lines):
    # rounded revenues tie at 40.01, so the name decides
    assert rows_of(reports.top_countries(lines)) == [
        ("France", D("40.01"), 1), ("Spain", D("40.01"), 2), ("Eire", D("1.00"), 1), (None, D("1.00"), 1)
    ]
    assert rows_of(reports.top_countries(lines, 1)) == [("France", D("40.01"), 1)]
    assert rows_of(reports.monthly_active_customers(lines)) == [("2024-01", 2, 1, D("25.01")), ("2024-02", 3, 2, D("56.01"))]


def test_revenue_by_segment(spark, lines):
    segments = spark.createDataFrame([("a", "VIP"), ("b", "VIP"), ("c", "Lost"), ("", "Lost")], "CustomerID string, Segment string")
    found = {(r.month, r.Segment): tuple(r)[2:] for r in charts.monthly_revenue_by_segment(lines.where("InvoiceDate is not null"), segments).collect()}
    assert {k: sorted(map(float, v)) for k, v in found.items()} == {
        ("2024-01", "VIP"): [2.0, 25.01], ("2024-02", "VIP"): [1.0, 20.0], ("2024-02", "Lost"): [2.0, 36.01]
    }


def test_dashboard_cards(stored):
    # the mean leaves out the null: 20.04 / 4
    assert rows_of(kpis.bi_kpi_report(stored)) == [(D("20.04"), D("5.01"), 2, 1)]
    assert [rows_of(kpis.kpi(stored, n)) for n in ("total_portfolio_clv", "avg_clv_per_customer", "vip_count", "at_risk_count")] == [
        [(D("20.04"),)], [(D("5.01"),)], [(2,)], [(1,)]
    ]
    assert rows_of(kpis.bi_kpi_report(stored.where("false"))) == [(None, None, 0, 0)]


def test_dashboard_tables(stored):
    assert rows_of(kpis.segment_distribution(stored)) == [
        ("VIP", 2, D("10.01")), ("At-Risk", 1, D("0.00")), ("Lost", 1, None), (None, 1, D("0.02"))
    ]
    assert rows_of(kpis.rfm_score_distribution(stored)) == [(None, 1), (3, 2), (15, 2)]
    assert [r[0] for r in rows_of(kpis.top_customers_report(stored))] == ["a", "b", "e", "d", "c"]
    assert rows_of(kpis.top_customers_report(stored, 1)) == [("a", "VIP", D("1.00"), D("10.01"))]


def test_export_problems(spark):
    rows = [("ok", 5, 5, 5, 15, "VIP", 1.0), ("twice", 5, 5, 5, 15, "VIP", 1.0), ("twice", 5, 5, 5, 15, "VIP", 1.0), ("", 1, 1, 1, 3, "Lost", -0.5),
            ("sum", 1, 1, 1, 4, "Lost", 1.0), ("range", 0, None, 6, 6, "Lost", None), ("stale", 5, 5, 5, 15, "Loyal", 1.0)]
    export = spark.createDataFrame(rows, "CustomerID string, R_score int, F_score int, M_score int, RFM_Score int, Segment string, CLV_predicted double")
    assert sorted(rows_of(kpis.validate_segment_export(export))) == [
        ("", "empty_id"), ("", "negative_prediction"), ("range", "missing_prediction"), ("range", "score_out_of_range"),
        ("range", "segment_mismatch"), ("range", "total_mismatch"), ("stale", "segment_mismatch"), ("sum", "total_mismatch"), ("twice", "repeated_id"),
    ]


def test_migration_and_refresh(spark, stored):
    new = spark.createDataFrame([("a", "Lost"), ("b", "VIP"), ("z", "VIP"), ("e", None)], "CustomerID string, Segment string")
    assert sorted(rows_of(kpis.segment_migration(stored, new)), key=str) == sorted(
        [("VIP", "Lost", 1), ("VIP", "VIP", 1), (None, "VIP", 1), ("Lost", None, 1), ("At-Risk", None, 1), (None, None, 1)], key=str
    )
    columns = "CustomerID string, Recency bigint, Frequency bigint, Monetary decimal({0}), CLV_predicted {1}, R_score int, F_score int, M_score int, RFM_Score int, Segment string"
    old = spark.createDataFrame([(c, 9, 1, D("1.00"), D("2.00"), 1, 1, 1, 3, "Lost") for c in "ab"], columns.format("18,2", "decimal(18,2)"))
    fresh = spark.createDataFrame([(c, 1, 2, D("3.0050"), 4.005, 5, 5, 5, 15, "VIP") for c in "bc"], columns.format("38,4", "double"))
    merged = batch.refresh_customer_segments(old, fresh)
    assert sorted((r.CustomerID, r.Recency, r.Monetary, r.Segment) for r in merged.collect()) == [
        ("a", 9, D("1.00"), "Lost"), ("b", 1, D("3.01"), "VIP"), ("c", 1, D("3.01"), "VIP")
    ]
