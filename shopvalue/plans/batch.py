"""The end-to-end customer-value batch run and the jobs built around it."""

from __future__ import annotations

import logging
import time
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.operators import charts, rfm as rfm_ops, scoring, statistics
from shopvalue.operators.model import ClvTraining, train_clv_model
from shopvalue.plans import storage
from shopvalue.schemas import CLEAN_COLUMNS, RFM_COLUMNS, SCORED_COLUMNS
from shopvalue.sources.segments import to_stored_columns

log = logging.getLogger("shopvalue")


@contextmanager
def _stage(name: str):
    start = time.monotonic()
    yield
    log.info("stage %-8s %.1f s", name, time.monotonic() - start)


CHART_TABLES = ["rfm_histograms", "segment_share", "actual_vs_predicted", "correlation_matrix", "top_customers"]


@dataclass
class BatchRun:
    """What one batch run produced."""

    transactions: DataFrame  # the stored clean lines
    rfm: DataFrame  # every customer
    training: ClvTraining
    scored: DataFrame  # modelled customers, 12 columns
    metrics: dict
    exports: DataFrame
    charts: dict[str, DataFrame]
    funnel: list[tuple[str, int]]  # lines left after each cleaning step


def run_figures(run: BatchRun) -> DataFrame:
    """What a run reports, one row per stage and figure."""
    names = {"mae": "MAE", "mse": "MSE", "r2": "R²"}
    rows = [("clean", step, float(n)) for step, n in run.funnel]
    rows.append(("store", "stored_rows", float(run.transactions.count())))
    rows.append(("rfm", "unique_customers", float(run.rfm.count())))
    rows += [("model", names[k], None if v is None else float(v)) for k, v in run.metrics.items()]
    rows += [("segment", r["Segment"], float(r["count"])) for r in run.scored.groupBy("Segment").count().collect()]
    return run.scored.sparkSession.createDataFrame(rows, "stage string, figure string, value double")


def chart_data(scored: DataFrame, training: ClvTraining) -> dict[str, DataFrame]:
    """The data behind the five report figures."""
    return {
        "rfm_histograms": statistics.rfm_histograms(scored.select(*RFM_COLUMNS)),
        "segment_share": charts.segment_share(scored),
        "actual_vs_predicted": charts.actual_vs_predicted(training.holdout),
        "correlation_matrix": statistics.correlation_matrix(scored),
        "top_customers": charts.top_customers(scored),
    }


def write_chart_data(tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write each chart table as Parquet under ``out_dir``/charts/<name>, replacing it.

    As with the exports, jobs of one application take turns.
    """
    spark = next(iter(tables.values())).sparkSession
    written = {}
    with storage.taking_turns(out_dir):
        for name, df in tables.items():
            path = f"{out_dir.rstrip('/')}/charts/{name}"
            df.write.mode("overwrite").parquet(path)
            written[name] = spark.read.schema(df.schema).parquet(path)
    return written


def score_customers(customers: DataFrame) -> tuple[ClvTraining, DataFrame]:
    """Model and segment the modelled customers; returns the training and the
    scored table (materialised once, read by every later stage)."""
    training = train_clv_model(customers)
    scored = storage.snapshot(scoring.segment_customers(training.customers).select(*SCORED_COLUMNS))
    return training, scored


def clv_batch_run(
    raw: DataFrame,
    out_dir: str,
    transactions_table: str = "transactions",
    cancel_prefix: str = "C",
) -> BatchRun:
    """Load, clean, store, compute RFM, model, segment, export and chart in one run.

    Every output is replaced, so a rerun (also after a failed, partial run)
    ends in the same state as one clean run.  The clean lines are read back
    from the stored table and the customer table is stored between stages, so
    the raw input is scanned once.
    """
    with _stage("clean"):
        tx, funnel = storage.clean_store_report(raw, transactions_table, cancel_prefix)
    with _stage("rfm"):
        customers = storage.snapshot(rfm_ops.rfm(tx))
        modelled = rfm_ops.modelled_customers(customers)
    with _stage("score"):
        training, scored = score_customers(modelled)
        metrics = training.metrics.first().asDict()
    storage.replace_table(training.metrics, f"{transactions_table}_model_metrics")
    log.info("holdout MAE %s, MSE %s, R2 %s", metrics["mae"], metrics["mse"], metrics["r2"])
    with _stage("export"):
        exports = storage.export_csv(
            {"cleaned_data": tx.select(*CLEAN_COLUMNS), "rfm_table": customers,
             "customer_segments": scored.select(*SCORED_COLUMNS)},
            f"{out_dir.rstrip('/')}/exports",
        )
    with _stage("charts"):
        chart_tables = write_chart_data(chart_data(scored, training), out_dir)
    return BatchRun(tx, customers, training, scored.select(*SCORED_COLUMNS), metrics, exports, chart_tables, funnel)


def refresh_customer_segments(stored: DataFrame, fresh_scored: DataFrame) -> DataFrame:
    """Upsert freshly scored customers into the stored segments by customer id.

    A fresh row replaces the stored one; stored customers the new run lacks
    keep their row.  A full outer join on CustomerID, one row per customer on
    each side; running it twice gives the same table.
    """
    new = to_stored_columns(fresh_scored)
    cols = [c for c in new.columns if c != "CustomerID"]
    s = stored.select("CustomerID", F.struct(*cols).alias("_old"))
    n = new.select("CustomerID", F.struct(*cols).alias("_new"))
    merged = s.join(n, "CustomerID", "full_outer").select(
        "CustomerID", F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col("_old")).alias("_row")
    )
    return merged.select("CustomerID", *[F.col(f"_row.{c}").alias(c) for c in cols])


def _refresh_sql() -> str:
    from shopvalue.operators.model import SCORED_CUSTOMERS_SQL
    from shopvalue.sources.segments import LOAD_SEGMENTS_SQL
    fresh = SCORED_CUSTOMERS_SQL.replace("SELECT * FROM scored_customers",
        "SELECT CustomerID, Recency, Frequency, CAST(Monetary AS DECIMAL(18,2)) AS Monetary, "
        "CAST(CLV_predicted AS DECIMAL(18,2)) AS CLV_predicted, R_score, F_score, M_score, RFM_Score, Segment "
        "FROM scored_customers")
    return ("SELECT * FROM (" + fresh + ") UNION ALL SELECT * FROM (" + LOAD_SEGMENTS_SQL + ") s "
            "WHERE s.CustomerID NOT IN (SELECT CustomerID FROM (" + fresh + "))")


REFRESH_CUSTOMER_SEGMENTS_SQL = _refresh_sql()


def _chart_counts_sql() -> str:
    from shopvalue.operators.scoring import _scores_sql

    return _scores_sql(
        "SELECT * FROM (VALUES ('rfm_histograms', 120)) t(chart, n_rows) "
        "UNION ALL SELECT 'segment_share', count(DISTINCT Segment) FROM segmented "
        "UNION ALL SELECT 'actual_vs_predicted', CAST(ceil(0.2 * count(*)) AS BIGINT) FROM segmented "
        "UNION ALL SELECT 'correlation_matrix', 49 "
        "UNION ALL SELECT 'top_customers', least(10, count(*)) FROM segmented"
    )


# Row counts of the five chart tables (three metrics x 40 bins, one row per
# segment, the holdout fifth, 7 x 7 correlations, ten top customers).
CHART_DATA_EXPORT_SQL = _chart_counts_sql()
