"""Physical-plan checks: pruning, pushdown, no Python on the hot path, no single-task windows."""

from shopvalue import jobs
from shopvalue.operators import scoring


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rfm_prunes_columns_and_pushes_filters(spark, small_dir):
    text = plan_of(jobs.rfm(spark, small_dir))
    assert "PushedFilters: [IsNotNull(CustomerID)]" in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scan and all("Description" not in s and "Country" not in s and "StockCode" not in s for s in scan)


def test_cleaning_and_rfm_stay_in_the_jvm(spark, small_dir):
    for df in (jobs.clean_lines(spark, small_dir), jobs.rfm(spark, small_dir), jobs.monthly_revenue(spark, small_dir)):
        text = plan_of(df)
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in text


def test_ranked_jobs_have_no_global_window(spark, small_dir):
    customers = jobs.modelled_customers(spark, small_dir)
    for df in (scoring.segment_customers(customers), jobs.transaction_ids(spark, small_dir)):
        text = plan_of(df)
        assert "Window" not in text
        lines = text.splitlines()
        for place, line in enumerate(lines):  # only partial sums may meet in one task
            assert "SinglePartition" not in line or "partial_" in lines[place + 1]


def test_customer_aggregate_is_two_level(spark, small_dir):
    text = plan_of(jobs.rfm(spark, small_dir))
    assert "hashpartitioning(CustomerID" in text and "InvoiceNo" in text


# ordered within one customer (and product), or over the days of the calendar
KEYED_WINDOWS = {"cancelled_sales", "segment_history", "time_to_next_purchase"}
PYTHON_JOBS = {"read_invoice_csv", "load_transactions", "rfm_full_history", "full_history_lines", "repeat_purchase_value"}


def test_no_job_has_a_global_window_cartesian_product_or_row_udf(spark, small_dir):
    from shopvalue.__main__ import available_jobs

    for name, job in sorted(available_jobs().items()):
        text = plan_of(job(spark, small_dir))
        if name not in KEYED_WINDOWS:
            assert "Window" not in text, name
        assert "CartesianProduct" not in text, name
        assert "BatchEvalPython" not in text, name
        if name not in PYTHON_JOBS:
            assert "MapInArrow" not in text and "ArrowEvalPython" not in text, name
        for line in text.splitlines():
            if "BroadcastNestedLoopJoin" in line:
                assert "BuildRight" in line or "BuildLeft" in line, name
