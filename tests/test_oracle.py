"""Each job against its reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from shopvalue import jobs
from shopvalue.operators import cleaning, forecasting, kpis, model, products, reports, rfm, scoring, statistics
from shopvalue.plans import batch, storage
from shopvalue.sources import segments

CASES = {
    "cleaning_funnel": cleaning.CLEANING_FUNNEL_SQL,
    "rejected_lines": cleaning.REJECTED_LINES_SQL,
    "repeated_lines": cleaning.REPEATED_LINES_SQL,
    "parse_invoice_date": cleaning.INVOICE_DATE_TEXTS_SQL,
    "normalize_customer_id": cleaning.CUSTOMER_ID_TEXTS_SQL,
    "clean_lines": cleaning.CLEAN_LINES_SQL,
    "exploration_report": reports.EXPLORATION_REPORT_SQL,
    "top_countries": reports.TOP_COUNTRIES_SQL,
    "monthly_revenue": reports.MONTHLY_REVENUE_SQL,
    "monthly_active_customers": reports.MONTHLY_ACTIVE_CUSTOMERS_SQL,
    "transaction_ids": reports.TRANSACTION_IDS_SQL,
    "reference_date": rfm.REFERENCE_DATE_SQL,
    "rfm": rfm.RFM_SQL,
    "rfm_calendar": rfm.RFM_CALENDAR_SQL,
    "rfm_midnight": rfm.RFM_MIDNIGHT_SQL,
    "segment_customers": scoring.SEGMENT_CUSTOMERS_SQL,
    "ordinal_rank": scoring.ORDINAL_RANK_SQL,
    "segment_share": scoring.SEGMENT_SHARE_SQL,
    "assign_segment": scoring.ASSIGN_SEGMENT_SQL,
    "train_test_split": model.TRAIN_TEST_SPLIT_SQL,
    "fit_linear_model": model.FIT_LINEAR_MODEL_SQL,
    "regression_metrics": model.REGRESSION_METRICS_SQL,
    "train_clv_model": model.TRAIN_CLV_MODEL_SQL,
    "actual_vs_predicted": model.ACTUAL_VS_PREDICTED_SQL,
    "rfm_summary": statistics.RFM_SUMMARY_SQL,
    "stored_segments": segments.LOAD_SEGMENTS_SQL,
    "bi_kpi_report": kpis.BI_KPI_REPORT_SQL,
    "segment_distribution": kpis.SEGMENT_DISTRIBUTION_SQL,
    "rfm_score_distribution": kpis.RFM_SCORE_DISTRIBUTION_SQL,
    "top_customers_report": kpis.TOP_CUSTOMERS_REPORT_SQL,
    "validate_segment_export": kpis.VALIDATE_SEGMENT_EXPORT_SQL,
    "segment_migration": kpis.SEGMENT_MIGRATION_SQL,
    "monthly_revenue_by_segment": scoring.MONTHLY_REVENUE_BY_SEGMENT_SQL,
    "scored_customers": model.SCORED_CUSTOMERS_SQL,
    "top_customers": model.TOP_CUSTOMERS_SQL,
    "correlation_matrix": model.CORRELATION_MATRIX_SQL,
    "cap_at_quantile": statistics.CAP_AT_QUANTILE_SQL,
    "rfm_histograms": statistics.RFM_HISTOGRAMS_SQL,
    "refresh_customer_segments": batch.REFRESH_CUSTOMER_SEGMENTS_SQL,
    "store_transactions": storage.STORE_TRANSACTIONS_SQL,
    "rfm_incremental_merge": rfm.RFM_SQL,
    "future_clv_model": forecasting.FUTURE_CLV_MODEL_SQL,
    "merged_product_names": products.PRODUCT_NAMES_SQL,
    "chart_data_export": batch.CHART_DATA_EXPORT_SQL,
}

ORDERED = {"top_customers", "top_countries", "monthly_revenue", "rfm_calendar", "rfm_midnight", "segment_distribution",
           "rfm_score_distribution", "top_customers_report", "monthly_active_customers", "segment_share"}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return repr(tuple(f"{v:.6g}" if isinstance(v, float) else v for v in row))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _rows_equal(got, want):
    return len(got) == len(want) and all(
        len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)) for g, w in zip(got, want)
    )


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in ["invoice_lines", "segment_export"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return path, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, dataset, name):
    path, con = dataset
    got = [tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, path).collect()]
    want = [tuple(_norm(x) for x in r) for r in con.sql(CASES[name]).fetchall()]
    if name not in ORDERED:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert _rows_equal(got, want), (got[:3], want[:3])
