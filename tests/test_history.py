"""Hand-made cases for histories, roundings, exports and concurrent writes."""

import datetime as dt
import tempfile
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal


from shopvalue import jobs
from shopvalue.operators import charts, cleaning, history, rfm, statistics
from shopvalue.plans import storage
from shopvalue.schemas import RAW_SCHEMA


def line(invoice, code, quantity, date, customer, price=2.0):
    return (invoice, code, None, quantity, date, price, customer, "France")


def test_cancelled_lines_find_their_sale(spark):
    rows = [
        line("2", "A", 1, "2023-01-05 10:00:00", "7"),
        line("1", "A", 1, "2023-01-05 10:00:00", " 7 "),
        line("3", "A", 1, "2023-01-09 10:00:00", "7.0"),
        line("C4", "A", -1, "2023-01-06 10:00:00", "7"),
        line("C4", "A", -1, "2023-01-06 10:00:00", "7"),
        line("C5", "A", -9, "1/9/2023 10:00", "7.0"),
        line("C6", "A", -1, "2023-01-01 10:00:00", "7"),
        line("C7", "B", -1, "unknown", "7"),
        line("C8", "A", -1, "2023-02-01 10:00:00", None),
        line("c9", "A", 1, "2023-03-01 10:00:00", "8"),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    got = sorted((r["InvoiceNo"], r["sale_invoice"]) for r in history.cancelled_sales(raw, cleaning.clean_transactions(raw)).collect() if r["sale_invoice"])
    assert got == [("C4", "1"), ("C4", "1"), ("C5", "3")]
    assert history.cancelled_sales(raw, cleaning.clean_transactions(raw)).count() == 6


def test_retention_by_cohort(spark):
    rows = [
        line("1", "A", 1, "2023-11-30 10:00:00", "1"), line("2", "A", 2, "2024-01-01 10:00:00", "1"),
        line("3", "A", 1, "2023-11-01 10:00:00", "2"), line("4", "A", 1, "2023-12-01 10:00:00", "3"),
        line("5", "A", 1, None, "4"),
    ]
    got = [tuple(r) for r in history.cohort_retention(cleaning.clean_transactions(spark.createDataFrame(rows, RAW_SCHEMA))).collect()]
    assert got == [
        ("2023-11", 0, 2, 2, 1.0, Decimal("4.00")), ("2023-11", 2, 2, 1, 0.5, Decimal("4.00")), ("2023-12", 0, 1, 1, 1.0, Decimal("2.00")),
    ]


def test_recommendations_are_new_products(spark):
    tx = spark.createDataFrame([("1", "A"), ("1", "B"), ("2", "A"), ("3", "A"), ("3", "B"), ("3", "C")], "CustomerID string, StockCode string")
    rules = spark.createDataFrame([(["A", "B"], "C", 0.5), (["A"], "C", 0.4), (["A"], "B", 0.9)], "antecedent array<string>, consequent string, confidence double")
    valued = spark.createDataFrame([("1", 5.0), ("2", 9.0), ("3", 1.0)], "CustomerID string, CLV_predicted double")
    got = [tuple(r)[:3] for r in history.product_recommendations(tx, rules, valued).collect()]
    assert got == [("2", "B", 0.9), ("2", "C", 0.4), ("1", "C", 0.5)]


def test_share_is_rounded_once(spark):
    share = charts.segment_share(spark.range(102_167).selectExpr("if(id < 25695, 'VIP', 'Lost') as Segment"))
    assert {r["Segment"]: r["pct"] for r in share.collect()} == {"VIP": 25.1, "Lost": 74.9}  # 25.1499995 %


def test_quartile_on_half_a_cent(spark):
    rows = [("1", 1, 1, Decimal("1000.00")), ("2", 2, 2, Decimal("1000.09"))]
    summary = statistics.rfm_summary(spark.createDataFrame(rows, "CustomerID string, Recency long, Frequency long, Monetary decimal(38,4)"))
    assert {r["metric"]: r["q50"] for r in summary.collect()}["Monetary"] == 1000.04


def test_recency_ignores_daylight_saving(spark):
    rows = [line("1", "A", 1, "2024-03-10 02:30:00", "1"), line("2", "A", 1, "2024-06-01 02:30:00", "2")]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # has no 02:30 that day
    try:
        table = rfm.rfm(cleaning.clean_transactions(spark.createDataFrame(rows, RAW_SCHEMA))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r["CustomerID"]: r["Recency"] for r in table} == {"1": 84, "2": 1}


def test_csv_keeps_every_text(spark):
    # made-up values that a careless export would change
    texts = [" lead", "trail ", "\t7", "", None, 'a "b"', "x,y", "two\nlines", '"', "NA", "null"]
    df = spark.createDataFrame([(i, t, Decimal("1.5000"), dt.datetime(2023, 1, 2)) for i, t in enumerate(texts)], "id int, t string, d decimal(18,4), at timestamp_ntz")
    path = tempfile.mkdtemp(prefix="run-") + "/csv"
    storage.write_csv(df, path)
    assert sorted(storage.read_csv_export(spark, path, df.schema).collect()) == sorted(df.collect())


def test_jobs_sharing_outputs_run_side_by_side(spark, small_dir):
    clean = jobs.clean_lines(spark, small_dir).count()
    work = [jobs.clv_batch_run, jobs.clean_transactions, jobs.store_transactions, jobs.export_csv, jobs.chart_data_export]
    with ThreadPoolExecutor(5) as pool:
        batch, lines, stored, exports, chart = pool.map(lambda job: job(spark, small_dir).collect(), work)
    assert len(lines) == stored[0][0] == clean == {r["dataset"]: r["n_rows"] for r in exports}["cleaned_data"]
    assert len(batch) == jobs.segment_customers(spark, small_dir).count() and len(chart) == 5
    assert spark.table("transactions").count() == clean
