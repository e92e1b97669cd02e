"""How arriving files are grouped into batches, and what a batch costs."""

import os
import time

from pyspark.sql import functions as F

from shopvalue.schemas import RAW_SCHEMA
from shopvalue.streaming import jobs as stream


def test_small_files_share_a_batch(spark, tmp_path):
    # made-up lines; the last invoice repeats the first one's number
    rows = [(str(i % 5), "A", "d", 2, "2024-01-01 10:00:00", 1.5, "7.0", "UK") for i in range(6)]
    spark.createDataFrame(rows, RAW_SCHEMA).repartition(6).write.parquet(f"{tmp_path}/landing")
    query = stream.stream_rfm(stream.read_line_stream(spark, f"{tmp_path}/landing"), f"{tmp_path}/out", f"{tmp_path}/progress")
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [6]
    found = stream.read_rfm(spark, f"{tmp_path}/out").collect()
    assert [(r.CustomerID, r.Frequency, float(r.Monetary)) for r in found] == [("7", 5, 18.0)]


def _arrive(spark, folder, rows):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_files_count_that_are_much_older_than_those_read_before(spark, tmp_path):
    # made-up lines of two months; the second file is 30 days older than the first
    folder, line = f"{tmp_path}/landing", ("A", "d", 2, "2024-01-01 10:00:00", 1.5, "7.0", "UK")
    _arrive(spark, folder, [("1", *line)])
    first = set(os.listdir(folder))
    stream.stream_monthly_revenue(stream.read_line_stream(spark, folder), f"{tmp_path}/out", f"{tmp_path}/progress")
    _arrive(spark, folder, [("2", *line)])
    old = time.time() - 30 * 86400
    for name in set(os.listdir(folder)) - first:
        os.utime(f"{folder}/{name}", (old, old))
    stream.stream_monthly_revenue(stream.read_line_stream(spark, folder), f"{tmp_path}/out", f"{tmp_path}/progress")
    found = stream.read_latest(spark, f"{tmp_path}/out").collect()
    assert [(r.month, float(r.monthly_revenue)) for r in found] == [("2024-01", 6.0)]


def test_few_vips_are_sent_to_the_lines_however_large_the_stored_table(spark, tmp_path, capfd):
    # made-up lines and customers
    _arrive(spark, f"{tmp_path}/landing", [(str(i), "A", "d", 2, "2024-01-01 10:00:00", 1.5, str(i % 9), "UK") for i in range(30)])
    spark.range(20_000).select(
        F.col("id").cast("string").alias("CustomerID"),
        F.lit(1.5).cast("decimal(18,2)").alias("CLV_predicted"),
        F.when(F.col("id") == 7, "VIP").otherwise("Lost").alias("Segment"),
    ).write.parquet(f"{tmp_path}/segments")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        lines, segments = stream.read_line_stream(spark, f"{tmp_path}/landing"), spark.read.parquet(f"{tmp_path}/segments")
        query = stream.stream_vip_orders(lines, segments, "few_vip_orders", f"{tmp_path}/progress")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = query._jsq.explainInternal(False)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert {r.InvoiceNo for r in spark.table("few_vip_orders").collect()} == {"7", "16", "25"}


def test_purchase_times_are_read_from_their_text_once(spark):
    # made-up lines: two purchases of a VIP, one of them twice, one without a date, and another customer's
    dates = ["1/2/2024 9:00", "1/2/2024 9:00", "1/5/2024 9:00", None]
    lines = [("1", "A", "d", 1, d, 1.0, "7", "UK") for d in dates] + [("2", "A", "d", 1, "3/1/2024 9:00", 1.0, "8", "UK")]
    times = stream.purchase_times(spark.createDataFrame(lines, RAW_SCHEMA), spark.createDataFrame([("7",)], "CustomerID string"))
    assert times._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(InvoiceDate") == 1
    found = sorted((r.CustomerID or "", f"{r.InvoiceDate:%m-%d}") for r in times.collect())
    assert found == [("", "03-01"), ("7", "01-02"), ("7", "01-05")]
