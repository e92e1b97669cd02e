"""Jobs without reference SQL, checked by brute force, recomputation or held-out accuracy."""

import csv
import hashlib
import io
import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from shopvalue import jobs, tables
from shopvalue.operators import forecasting, rfm
from shopvalue.schemas import RAW_COLUMNS

NULLS = {"", "NA", "N/A", "nan", "NaN", "NULL", "null", "#N/A"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def python_csv_rows(spark, data):
    rows = []
    for f in tables.invoice_files(spark, data).select("content").toLocalIterator():
        reader = csv.DictReader(io.StringIO(bytes(f.content).decode("ISO-8859-1"), newline=""))
        for rec in reader:
            r = {c: (None if rec[c] in NULLS else rec[c]) for c in RAW_COLUMNS}
            r["Quantity"] = None if r["Quantity"] is None else int(r["Quantity"])
            r["UnitPrice"] = None if r["UnitPrice"] is None else float(r["UnitPrice"])
            rows.append(tuple(r[c] for c in RAW_COLUMNS))
    return rows


def test_csv_reader_matches_python_csv(spark, data):
    got = sorted(jobs.read_invoice_csv(spark, data).collect(), key=repr)
    want = sorted(python_csv_rows(spark, data), key=repr)
    assert [tuple(r) for r in got] == want


def test_full_history_matches_sql_over_the_union(spark, data):
    con = duckdb.connect()
    con.sql(f"CREATE TABLE sheet AS SELECT * FROM '{data}/invoice_lines.parquet'")
    con.sql("CREATE TABLE files (InvoiceNo VARCHAR, StockCode VARCHAR, Description VARCHAR, Quantity INTEGER, "
            "InvoiceDate VARCHAR, UnitPrice DOUBLE, CustomerID VARCHAR, Country VARCHAR)")
    con.executemany("INSERT INTO files VALUES (?, ?, ?, ?, ?, ?, ?, ?)", python_csv_rows(spark, data))
    con.sql("CREATE VIEW invoice_lines AS SELECT * FROM sheet UNION ALL SELECT * FROM files")
    want = sorted(con.sql(rfm.RFM_SQL).fetchall(), key=repr)
    got = sorted((tuple(r) for r in jobs.rfm_full_history(spark, data).collect()), key=repr)
    assert got == want


def test_future_model_matches_numpy(spark, data):
    forecast = forecasting.future_clv_model(jobs.clean_lines(spark, data))
    rows = forecast.customers.collect()
    n = len(rows)
    k = math.ceil(0.2 * n)
    order = sorted(rows, key=lambda r: (hashlib.md5(f"42:{r.CustomerID}".encode()).hexdigest(), r.CustomerID))
    test_ids = {r.CustomerID for r in order[:k]}

    def scaled(vals):
        lo, hi = min(vals), max(vals)
        return [0.0 if hi == lo else (v - lo) / (hi - lo) for v in vals]

    feats = np.column_stack([scaled([float(r.Recency) for r in rows]), scaled([float(r.Frequency) for r in rows]),
                             scaled([float(r.Monetary) for r in rows])])
    y = np.array([math.log1p(float(r.future_spend)) for r in rows])
    train = np.array([r.CustomerID not in test_ids for r in rows])
    x = np.column_stack([np.ones(train.sum()), feats[train]])
    beta, *_ = np.linalg.lstsq(x, y[train], rcond=None)
    coefs = forecast.coefficients
    assert [coefs["intercept"], coefs["recency"], coefs["frequency"], coefs["monetary"]] == pytest.approx(list(beta), abs=1e-6)
    fitted = np.column_stack([np.ones(n), feats]) @ beta
    assert [r.CLV_predicted_log for r in rows] == pytest.approx(list(fitted), abs=1e-6)


def test_churn_beats_chance_on_holdout(spark, data):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = jobs.churn_prediction(spark, data)
    test = scored.where("is_test").select(F.col("churned").cast("double").alias("label"),
                                          F.col("churn_probability").alias("rawPrediction"))
    if test.select("label").distinct().count() < 2:
        pytest.skip("holdout has a single class")
    auc = BinaryClassificationEvaluator().evaluate(test)
    assert auc > 0.5
    assert scored.count() == scored.select("CustomerID").distinct().count()


def test_retrain_search_starts_from_the_value_model(spark, data):
    search = jobs.model_retrain_search(spark, data).orderBy("step").collect()
    base = jobs.regression_metrics(spark, data).first()
    assert (search[0].mae, search[0].mse, search[0].r2) == (base.mae, base.mse, base.r2)
    assert all(not r.reached_goal for r in search[:-1])
