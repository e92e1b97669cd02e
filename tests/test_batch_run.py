"""The end-to-end batch run: outputs, and reruns that replace rather than add."""

import tempfile

from shopvalue import jobs, tables
from shopvalue.plans import batch, storage
from shopvalue.schemas import SCORED_COLUMNS


def test_rerun_replaces_every_output(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = tables.invoice_lines(spark, small_dir)
    first = batch.clv_batch_run(raw, out, transactions_table="transactions_batch")
    first_rows = sorted(first.scored.collect())
    first_exports = {r.dataset: r.n_rows for r in first.exports.collect()}
    second = batch.clv_batch_run(raw, out, transactions_table="transactions_batch")
    assert sorted(second.scored.collect()) == first_rows
    assert {r.dataset: r.n_rows for r in second.exports.collect()} == first_exports
    assert spark.table("transactions_batch").count() == first_exports["cleaned_data"]
    assert first.scored.columns == SCORED_COLUMNS
    for name in batch.CHART_TABLES:
        assert spark.read.parquet(f"{out}/charts/{name}").count() > 0
    scored_back = storage.read_scored_csv(spark, f"{out}/exports/customer_segments")
    assert scored_back.count() == first_exports["customer_segments"]


def test_metrics_are_reported(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = batch.clv_batch_run(tables.invoice_lines(spark, small_dir), out, transactions_table="transactions_metrics")
    assert set(run.metrics) == {"mae", "mse", "r2"}
    assert run.training.holdout.count() == -(-run.scored.count() * 2 // 10)


def test_jobs_leave_one_set_of_files_at_a_known_place(spark, small_dir):
    place = f"{jobs.output_dir(spark)}/exports"
    for job in (jobs.export_csv, jobs.clv_batch_run, jobs.clv_batch_run, jobs.export_csv):
        result = job(spark, small_dir)
    rows = {r.dataset: r.n_rows for r in result.collect()}
    assert set(rows) == {"cleaned_data", "rfm_table", "customer_segments"}
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(jobs.output_dir(spark)).select("path").collect()
    folders = {r.path.rsplit("/", 1)[0].removeprefix("file:") for r in found if "/exports/" in r.path}
    assert folders == {f"{place.removeprefix('file:')}/{name}" for name in rows}
    assert storage.read_scored_csv(spark, f"{place}/customer_segments").count() == rows["customer_segments"]
    assert not spark.sparkContext._jsc.getPersistentRDDs()
