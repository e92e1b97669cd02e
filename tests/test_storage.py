"""Round trips through the stored tables and the CSV exports."""

import datetime as dt
import tempfile
import time
from decimal import Decimal

from pyspark.sql import functions as F

from shopvalue.operators import cleaning, rfm
from shopvalue.plans import storage
from shopvalue.schemas import CLEAN_COLUMNS, RAW_SCHEMA
from shopvalue.sources.segments import load_segments


def sample_lines(spark):
    # made-up lines with a quoted comma, a quote, a line break, a non-ASCII letter and a null
    rows = [
        ("1", "A1", 'MUG, "BIG"', 2, "2023-01-02 10:00:00", 1.5, "7", "United Kingdom"),
        ("2", "B2", "TWO\nLINES", 1, "1/3/2023 9:05", 0.001, " 8 ", "Côte d'Ivoire"),
        ("3", "C3", None, 4, None, 2.25, "9.0", None),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_export_round_trip(spark):
    tx = cleaning.clean_transactions(sample_lines(spark)).select(*CLEAN_COLUMNS)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    summary = storage.export_csv({"cleaned_data": tx}, out).first()
    assert summary.header == ",".join(CLEAN_COLUMNS) and summary.n_rows == 3
    back = storage.read_csv_export(spark, f"{out}/cleaned_data", tx.schema)
    assert sorted(back.collect()) == sorted(tx.collect())


def test_store_twice_is_not_doubled(spark):
    tx = cleaning.clean_transactions(sample_lines(spark))
    storage.store_transactions(tx, "transactions_roundtrip")
    counted = storage.store_transactions(tx, "transactions_roundtrip").first().stored_rows
    assert counted == 3
    stored = spark.table("transactions_roundtrip")
    assert dict(stored.dtypes)["InvoiceDate"] == "timestamp_ntz"
    assert stored.where(F.col("InvoiceDate") == F.lit(dt.datetime(2023, 1, 3, 9, 5))).count() == 1


def test_funnel_observed_during_write(spark):
    stored = storage.clean_and_store(sample_lines(spark), "transactions_observed")
    assert stored.count() == 3


def test_scored_csv_by_header(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up scored export with permuted columns and a repeated id
    header = "Segment,CustomerID,Recency,Frequency,Monetary,CLV_actual,CLV_predicted_log,CLV_predicted,R_score,F_score,M_score,RFM_Score"
    lines = [header, "VIP,1,3,9,100.005,4.6,5.0,147.412,5,5,5,15", "Lost,2,30,1,10,2.3,2.0,6.39,1,1,1,3",
             "Lost,2,30,1,10,2.3,2.0,6.39,1,1,1,3"]
    with open(f"{out}/scored.csv", "w") as f:
        f.write("\n".join(lines) + "\n")
    loaded = load_segments(storage.read_scored_csv(spark, f"{out}/scored.csv"))
    rows = loaded.stored.collect()
    assert len(rows) == 1 and rows[0].Segment == "VIP" and rows[0].Monetary == Decimal("100.01")
    assert rows[0].CLV_predicted == Decimal("147.41")
    assert loaded.quarantine.count() == 2


def test_create_tables(spark):
    storage.create_tables(spark, "shop_db")
    assert {t.name for t in spark.catalog.listTables("shop_db")} >= {"transactions", "customer_segments"}


def test_rfm_of_stored_table_matches(spark):
    tx = storage.clean_and_store(sample_lines(spark), "transactions_rfm")
    got = {r.CustomerID: r.Monetary for r in rfm.rfm(tx).collect()}
    assert got == {"7": Decimal("3.0000"), "8": Decimal("0.0010"), "9": Decimal("9.0000")}


def test_replace_table_survives_a_forgotten_catalog(spark):
    tx = cleaning.clean_transactions(sample_lines(spark))
    storage.replace_table(tx, "transactions_forgotten")
    spark.catalog.dropTempView("transactions_forgotten")  # no-op; the table stays
    # a new session's in-memory catalog no longer knows the table, but its files remain
    spark.sql("DROP TABLE transactions_forgotten")  # an external table: files are kept
    again = storage.replace_table(tx, "transactions_forgotten")
    assert again.count() == 3


def test_views_answer_sql(spark, small_dir):
    from shopvalue import tables

    names = tables.register_views(spark, small_dir)
    assert "clean_transactions" in names
    n = spark.sql("SELECT count(*) FROM clean_transactions").first()[0]
    assert n == cleaning.clean_transactions(tables.invoice_lines(spark, small_dir)).count()


def test_versions_take_turns(spark, monkeypatch):
    def folder_of(number):
        frame = storage.replace_table(spark.range(number), "taking_turns")
        assert spark.table("taking_turns").count() == number
        return frame, frame.inputFiles()[0].rsplit("/", 2)[1]

    first, one = folder_of(1)
    second, two = folder_of(2)
    _, three = folder_of(3)
    assert len({one, two, three}) == 3
    assert (first.count(), second.count()) == (1, 2)  # replaced versions stay readable meanwhile
    later = time.time() + 3 * storage.KEEP_SECONDS
    monkeypatch.setattr(storage.time, "time", lambda: later)
    assert [folder_of(n)[1] for n in (4, 5, 6)] == [one, two, three]


def test_large_exports_are_cut_into_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "ROWS_PER_CSV", 10)
    storage.write_csv(spark.range(25).coalesce(1), f"{tmp_path}/out")
    assert len(list((tmp_path / "out").glob("*.csv"))) == 3
    assert storage.read_csv_export(spark, f"{tmp_path}/out", spark.range(1).schema).count() == 25
