"""Streaming jobs over arriving invoice lines and delivered files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.operators import cleaning, history, kpis
from shopvalue.operators.incremental import RfmState, build_state, merge_lines, rfm_from_state
from shopvalue.operators.reports import MONTH_FORMAT
from shopvalue.operators.rfm import modelled_customers
from shopvalue.plans.batch import score_customers
from shopvalue.plans.storage import replace_table
from shopvalue.schemas import RAW_SCHEMA
from shopvalue.functions.numeric import round_money
from shopvalue.session import checkpoint
from shopvalue.sources.files import read_invoice_csv


BYTES_PER_BATCH = 1 << 30  # of arriving files; enough to keep a cluster busy


def read_line_stream(
    spark: SparkSession, source_dir: str, bytes_per_batch: int = BYTES_PER_BATCH, name_filter: str = "*"
) -> DataFrame:
    """Raw invoice lines arriving as Parquet files in ``source_dir``.

    A backlog is read in batches of a certain size, however many files it came
    in, so all tasks have work and the cost of a batch is paid seldom.  Files
    count whatever their age, also if much newer ones were read before.
    ``name_filter`` is a glob pattern for the names of the files to read.
    """
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("maxFileAge", "36500d")
        .option("pathGlobFilter", name_filter)
        .parquet(source_dir)
    )


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def _append(rows: DataFrame, table: str, checkpoint_dir: str, available_now: bool):
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    query = (writer.trigger(availableNow=True) if available_now else writer).toTable(table)
    if available_now:
        query.awaitTermination()
    return query


def stream_clean_transactions(raw: DataFrame, table: str, checkpoint_dir: str, available_now: bool = True):
    """Append cleaned lines to ``table``, which is created if absent.

    The file sink records each committed batch in its metadata log; a batch
    replayed after a restart is written under the same batch id and the
    reader only sees committed files, so every line lands exactly once.
    """
    return _append(cleaning.clean_transactions(raw), table, checkpoint_dir, available_now)


def stream_file_ingest(files: DataFrame, table: str, checkpoint_dir: str, available_now: bool = True):
    """Parse arriving export files and append their raw lines to ``table``, tagged with file name."""
    return _append(read_invoice_csv(files, with_file_name=True), table, checkpoint_dir, available_now)


def _vips(segments: DataFrame) -> DataFrame:
    """The stored VIPs and their value.

    They are written down once, not found anew for every batch.  The planner then
    knows how few they are, and sends them to the lines rather than shuffling all lines.
    """
    return checkpoint(segments.where(F.col("Segment") == "VIP").select("CustomerID", "CLV_predicted"))


def stream_vip_orders(raw: DataFrame, segments: DataFrame, table: str, checkpoint_dir: str, available_now: bool = True):
    """Append one alert to ``table`` for every order of a stored VIP customer.

    The orders seen are kept as state (one entry per VIP order), so lines of an
    order that arrive much later or repeat raise no second alert.
    """
    orders = cleaning.clean_transactions(raw).where(F.col("InvoiceNo").isNotNull()).select("InvoiceNo", "CustomerID")
    alerts = orders.join(_vips(segments), "CustomerID").select("InvoiceNo", "CustomerID", "CLV_predicted")
    return _append(alerts.dropDuplicates(["InvoiceNo", "CustomerID"]), table, checkpoint_dir, available_now)


def _replace_output(out_dir: str, shape):
    """Write each micro-batch's complete result to its own ``batch_id=N`` folder.

    A batch replayed after a restart rewrites only its own folder, so the
    output is idempotent and earlier results stay readable; readers take the
    latest batch with :func:`read_latest`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}")

    return write


def read_latest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result of the latest batch written by a complete-mode streaming job."""
    stored = spark.read.parquet(out_dir)
    latest = stored.agg(F.max("batch_id")).first()[0]  # partition values only
    return stored.where(F.col("batch_id") == latest).drop("batch_id")


def stream_cleaning_funnel(raw: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Running counts of raw lines and of lines passing each cleaning test.

    A global streaming aggregate (state: five counters) in complete mode;
    each batch replaces the output with the current totals.
    """
    counts = cleaning.cleaning_funnel(raw)
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_replace_output(out_dir, lambda b: b))
    )
    return _run(writer, available_now)


def stream_monthly_revenue(raw: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Monthly revenue kept current as lines arrive; back-dated lines update their month.

    No watermark: the state is one sum per month, bounded by the calendar,
    so no line is ever dropped for lateness.
    """
    monthly = (
        cleaning.clean_transactions(raw)
        .withColumn("month", F.date_format("InvoiceDate", MONTH_FORMAT))
        .groupBy("month")
        .agg(F.sum("TotalPrice").alias("_revenue"))
    )
    def shape(batch: DataFrame) -> DataFrame:
        return batch.select("month", round_money("_revenue").alias("monthly_revenue"))

    writer = (
        monthly.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_replace_output(out_dir, shape))
    )
    return _run(writer, available_now)


def _latest_version(spark: SparkSession, path: str, before: int) -> int | None:
    """The highest ``batch_id=N`` folder under ``path`` with N < ``before``, if any."""
    try:
        versions = spark.read.parquet(path).select("batch_id").distinct()
    except AnalysisException:  # the folder does not exist before the first version
        return None
    return versions.where(F.col("batch_id") < before).agg(F.max("batch_id")).first()[0]


def _state_before(spark: SparkSession, state_dir: str, batch_id: int) -> RfmState | None:
    customers_dir, invoices_dir = f"{state_dir}/customers", f"{state_dir}/invoices"
    latest = _latest_version(spark, customers_dir, batch_id)
    if latest is None:
        return None
    customers = spark.read.parquet(customers_dir).where(F.col("batch_id") == latest).drop("batch_id")
    invoices = spark.read.parquet(invoices_dir).where(F.col("batch_id") <= latest).drop("batch_id")
    return RfmState(customers, invoices)


def _merge_batch(state_dir: str):
    """Fold one micro-batch of clean lines into the versioned RFM state.

    Version N of the customer rows is written to ``customers/batch_id=N`` and
    the invoices first seen in batch N to ``invoices/batch_id=N``; version N
    is built from the latest version before N only, so a batch replayed after
    a restart rebuilds exactly the same version.
    """

    def merge(tx: DataFrame, batch_id: int) -> None:
        previous = _state_before(tx.sparkSession, state_dir, batch_id)
        if previous is None:
            state = build_state(tx)
            customers, new_invoices = state.customers, state.invoices
        else:
            customers, new_invoices = merge_lines(previous, tx)
        new_invoices.write.mode("overwrite").parquet(f"{state_dir}/invoices/batch_id={batch_id}")
        customers.write.mode("overwrite").parquet(f"{state_dir}/customers/batch_id={batch_id}")

    return merge


def stream_rfm(raw: DataFrame, state_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Live RFM: each micro-batch of new lines is merged into the stored state.

    Only the new lines are aggregated; they are joined to the invoice index on
    (customer, invoice), so an invoice whose lines arrive in several batches
    counts once and a hot customer spreads over its invoices.  Back-dated
    lines simply update their customer; nothing is dropped for lateness.
    Read the current table with :func:`read_rfm`.
    """
    tx = cleaning.clean_transactions(raw)
    writer = tx.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(_merge_batch(state_dir))
    return _run(writer, available_now)


def read_rfm(spark: SparkSession, state_dir: str) -> DataFrame:
    """The RFM table of the latest committed state version."""
    state = _state_before(spark, state_dir, 1 << 62)
    return rfm_from_state(state)


def purchase_times(raw: DataFrame, vips: DataFrame) -> DataFrame:
    """One row per VIP and time of purchase, and one without a customer: the latest time of all others.

    Lines without a date are dropped by their text, as a test of the parsed date
    would parse it twice.
    """
    dated = cleaning.clean_transactions(raw.where("InvoiceDate is not null")).select("CustomerID", "InvoiceDate")
    bought = dated.join(vips.select(F.col("CustomerID").alias("_vip")), F.col("CustomerID") == F.col("_vip"), "left")
    time = F.when(F.col("_vip").isNotNull(), F.col("InvoiceDate"))
    return bought.groupBy(F.col("_vip").alias("CustomerID"), time.alias("_at")).agg(F.max("InvoiceDate").alias("InvoiceDate")).drop("_at")


def stream_win_back_alerts(
    raw: DataFrame, segments: DataFrame, table: str, state_dir: str, checkpoint_dir: str, days: int = 60, available_now: bool = True
):
    """Keep ``table`` current with the pauses of ``days`` or more in stored VIPs' purchases.

    A pause ends with time, not with a line of the customer's own, and a
    back-dated line can refute an alert.  So the VIPs' purchase times are kept
    (each batch adds its own), and the alerts are made of them anew.  Lines of
    other customers only move the clock.
    """
    vips = _vips(segments)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark, times = batch.sparkSession, checkpoint(purchase_times(batch, vips))
        times.where("CustomerID is not null").write.mode("overwrite").parquet(f"{state_dir}/purchases/batch_id={batch_id}")
        times.agg(F.max("InvoiceDate").alias("InvoiceDate")).write.mode("overwrite").parquet(f"{state_dir}/latest/batch_id={batch_id}")
        purchases, latest = (spark.read.parquet(f"{state_dir}/{name}") for name in ("purchases", "latest"))
        replace_table(history.win_back_alerts(purchases, latest, vips, days), table)

    return _run(raw.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(refresh), available_now)


DASHBOARD_COLUMNS = ["CustomerID", "Recency", "Frequency", "Monetary", "CLV_predicted", "R_score", "F_score", "M_score", "RFM_Score", "Segment"]


def _add_part(rows: DataFrame, table: str, folder: str, batch_id: int) -> DataFrame:
    """Add a batch's rows to ``table`` as a partition and return them as stored; a replayed batch replaces its own."""
    spark, part = rows.sparkSession, f"{folder}/batch_id={batch_id}"
    rows.write.mode("overwrite").parquet(part)
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
        spark.sql(f"CREATE TABLE {table} ({columns}, batch_id BIGINT) USING parquet PARTITIONED BY (batch_id) LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (batch_id = {batch_id})")
    spark.catalog.refreshTable(table)
    return spark.read.schema(rows.schema).parquet(part)


def stream_dashboard(
    files: DataFrame, sheet: DataFrame, state_dir: str, checkpoint_dir: str, database: str = "default", available_now: bool = True
):
    """Keep the dashboard's tables current as export files arrive.

    The history starts with the lines of ``sheet``.  Each batch of files adds
    its clean lines to table ``transactions``, is merged into the stored RFM
    state, and then all customers are modelled and scored anew: tables
    ``customer_segments`` and ``dashboard_kpis`` are replaced as a whole.  The
    work of a refresh grows with the new lines and the customers, not with the
    history.  Everything is stored by batch number, so a batch replayed after a
    restart counts once.
    """
    merge = _merge_batch(state_dir)

    def add(raw: DataFrame, batch_id: int) -> None:
        merge(_add_part(cleaning.clean_transactions(raw), f"{database}.transactions", f"{state_dir}/transactions", batch_id), batch_id)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        add(read_invoice_csv(batch), batch_id)
        customers = rfm_from_state(_state_before(batch.sparkSession, state_dir, batch_id + 1))
        _, scored = score_customers(checkpoint(modelled_customers(customers)))
        segments = replace_table(scored.select(*DASHBOARD_COLUMNS), f"{database}.customer_segments")
        replace_table(kpis.bi_kpi_report(segments), f"{database}.dashboard_kpis")

    if _state_before(files.sparkSession, state_dir, 0) is None:
        add(sheet, -1)
    return _run(files.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(refresh), available_now)
