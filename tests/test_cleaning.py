"""Hand-derived cleaning and recency cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from shopvalue.operators import cleaning, rfm
from shopvalue.schemas import RAW_SCHEMA


def raw_rows():
    # (InvoiceNo, Quantity, InvoiceDate, UnitPrice, CustomerID); made-up lines
    rows = [
        ("1001", 2, "2011-12-09 12:50:00", 2.50, "10"),
        ("1001", 2, "2011-12-09 12:50:00", 2.50, "10"),
        ("C1002", 1, "2011-12-20 09:00:00", 2.50, "10"),
        ("c1003", 1, "2011-11-01 09:00:00", 4.00, "10.0"),
        (None, 3, "2011-12-01 00:00:00", 1.00, "3"),
        ("1004", 1, "2011-12-02 09:00:00", 1.00, None),
        ("1005", 0, "2011-12-02 09:00:00", 1.00, "4"),
        ("1006", -3, "2011-12-02 09:00:00", 1.00, "4"),
        ("1007", 1, "2011-12-02 09:00:00", 0.00, "4"),
        ("1008", 1, "2011-12-02 09:00:00", None, "4"),
        ("1009", 1, "2011-12-08 15:00:00", 0.001, " 2 "),
        ("1010", 5, "12/8/2011 9:00", 1.20, "2.0 "),
    ]
    return [(i, "S", "D", q, d, p, c, "UK") for i, q, d, p, c in rows]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(raw_rows(), RAW_SCHEMA)


def test_funnel(raw):
    got = [(r.step_no, r.step, r.n_rows) for r in cleaning.cleaning_funnel(raw).orderBy("step_no").collect()]
    assert [n for _, _, n in got] == [12, 11, 10, 8, 6]
    assert [s for _, s, _ in got] == ["loaded", "not_cancelled", "has_customer", "positive_quantity", "positive_price"]


def test_clean_lines_and_ids(raw):
    tx = cleaning.clean_transactions(raw).collect()
    assert len(tx) == 6
    ids = sorted(r.CustomerID for r in tx)
    assert ids == ["10", "10", "10", "2", "2.0", "3"]
    tiny = [r for r in tx if r.CustomerID == "2"][0]
    assert tiny.UnitPrice == Decimal("0.0010") and tiny.TotalPrice == Decimal("0.0010")
    us = [r for r in tx if r.CustomerID == "2.0"][0]
    assert us.InvoiceDate == dt.datetime(2011, 12, 8, 9, 0)


def test_rejected_reasons_add_up(raw):
    rej = {r.InvoiceNo: r.reason for r in cleaning.rejected_lines(raw).collect()}
    assert rej == {"C1002": "cancelled", "1004": "no_customer", "1005": "bad_quantity",
                   "1006": "bad_quantity", "1007": "bad_price", "1008": "bad_price"}


@pytest.mark.parametrize(
    "mode,expected",
    [
        ("elapsed", {"10": 1, "2": 1, "2.0": 2, "3": 9}),
        ("calendar", {"10": 1, "2": 2, "2.0": 2, "3": 9}),
        ("midnight", {"10": 0, "2": 1, "2.0": 1, "3": 9}),
    ],
)
def test_three_recencies(raw, mode, expected):
    table = rfm.rfm(cleaning.clean_transactions(raw), mode).collect()
    assert {r.CustomerID: r.Recency for r in table} == expected


def test_rfm_frequency_and_spend(raw):
    table = {r.CustomerID: r for r in rfm.rfm(cleaning.clean_transactions(raw)).collect()}
    assert {k: v.Frequency for k, v in table.items()} == {"10": 2, "2": 1, "2.0": 1, "3": 0}
    assert {k: v.Monetary for k, v in table.items()} == {
        "10": Decimal("14.0000"), "2": Decimal("0.0010"), "2.0": Decimal("6.0000"), "3": Decimal("3.0000")}


def test_unreadable_kept_date_fails(spark):
    # made-up line whose date names an impossible day
    bad = spark.createDataFrame([("1", "S", "D", 1, "2023-02-30 10:00:00", 1.0, "5", "UK")], RAW_SCHEMA)
    with pytest.raises(PySparkException, match="unreadable InvoiceDate"):
        cleaning.clean_transactions(bad).collect()


def test_unreadable_dropped_date_never_fails(spark):
    dropped = spark.createDataFrame(
        [("C1", "S", "D", 1, "unknown", 1.0, "5", "UK"), ("2", "S", "D", 1, "unknown", 1.0, None, "UK")], RAW_SCHEMA)
    tx = cleaning.clean_transactions(dropped)
    assert tx.where("InvoiceDate IS NOT NULL").count() == 0


def test_customer_id_normalisation(spark):
    texts = ["7.0", " 7 ", "7.0 ", "\t7", "   ", "7.00", "a.0b"]
    df = spark.createDataFrame([(t,) for t in texts], "CustomerID string")
    got = {r.CustomerID: r.CustomerID_clean for r in cleaning.customer_id_texts(df).collect()}
    assert got == {"7.0": "7", " 7 ": "7", "7.0 ": "7.0", "\t7": "7", "   ": "", "7.00": "7.00", "a.0b": "a.0b"}


def test_date_texts(spark):
    texts = ["2023-11-14 09:05:00", "11/14/2023 9:05", "1/2/2023 07:29", "2023-02-30 10:00:00", "unknown",
             "2024-11-31", "13/1/2023 9:05", "2023-11-14 09:05:00 "]
    df = spark.createDataFrame([(t,) for t in texts], "InvoiceDate string")
    got = {r.InvoiceDate: r.parsed for r in cleaning.invoice_date_texts(df).collect()}
    assert got["2023-11-14 09:05:00"] == dt.datetime(2023, 11, 14, 9, 5)
    assert got["11/14/2023 9:05"] == dt.datetime(2023, 11, 14, 9, 5)
    assert got["1/2/2023 07:29"] == dt.datetime(2023, 1, 2, 7, 29)
    for bad in ["2023-02-30 10:00:00", "unknown", "2024-11-31", "13/1/2023 9:05", "2023-11-14 09:05:00 "]:
        assert got[bad] is None


def test_repeated_lines_nan_equal(spark):
    rows = [("1", "S", "D", 1, "t", float("nan"), None, "UK")] * 3 + [("2", "S", "D", 1, "t", 1.0, "4", "UK")]
    got = cleaning.repeated_lines(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert len(got) == 1 and got[0].copies == 3


def test_dates_are_read_by_a_cast_but_only_in_the_two_shapes(spark):
    # made-up date texts: a cast alone would read all but the last
    texts = ["2023-11-14T09:05:00", "2023-1-4 9:05:00", "2023-11-14 09:05:00 +01:00", "2023-11-14", "1/2/2023 07:29 Z"]
    df = spark.createDataFrame([(t,) for t in texts], "InvoiceDate string")
    dates = cleaning.invoice_date_texts(df)
    assert [r.parsed for r in dates.collect()] == [None] * 5
    assert "gettimestamp" not in dates._jdf.queryExecution().optimizedPlan().toString()  # a pattern parser is slow


def test_repeated_lines_are_grouped_in_parts_that_follow_the_input(spark):
    # made-up lines, each of them twice
    rows = [(str(i % 500), "S", "D", 1, "t", 1.0, "4", "UK") for i in range(1000)]
    for tasks in (1, 3):
        found = cleaning.repeated_lines(spark.createDataFrame(rows, RAW_SCHEMA).repartition(tasks))
        assert found.count() == 500 and {r.copies for r in found.collect()} == {2}
        assert found.rdd.getNumPartitions() == tasks * cleaning.PARTS_PER_SCAN_TASK
