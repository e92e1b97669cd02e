"""Named jobs: each takes ``(spark, data_dir)``, reads the tables stored in
``data_dir`` and returns the job's result as a DataFrame.

These are the entry points a scheduler or notebook calls.  Jobs that write
tables use the session's current database; jobs that write files put them
under the session's warehouse folder; streaming jobs keep their progress
under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue import tables
from shopvalue.operators import cleaning, reports
from shopvalue.operators import rfm as rfm_ops
from shopvalue.operators import scoring
from shopvalue.operators import model as model_ops
from shopvalue.session import checkpoint


# -- cleaning ---------------------------------------------------------------

def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines of the stored invoice_lines (lazy; no table written)."""
    return cleaning.clean_transactions(tables.invoice_lines(spark, data_dir))


def stored_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who bought what, when and for how much: clean lines stored once for jobs that read them several times."""
    return checkpoint(clean_lines(spark, data_dir).select("InvoiceNo", "StockCode", "InvoiceDate", "CustomerID", "TotalPrice"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines at load and after each cleaning test, as five rows."""
    return cleaning.cleaning_funnel(tables.invoice_lines(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line cleaning drops, with the first rule it fails, stored as table ``rejected_lines``."""
    from shopvalue.plans.storage import replace_table
    return replace_table(cleaning.rejected_lines(tables.invoice_lines(spark, data_dir)), "rejected_lines")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that occur more than once, with their number of copies."""
    return cleaning.repeated_lines(tables.invoice_lines(spark, data_dir))


def parse_invoice_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text with the timestamp it denotes (null if unreadable)."""
    return cleaning.invoice_date_texts(tables.invoice_lines(spark, data_dir))


def normalize_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw customer-id text with its normalised form."""
    return cleaning.customer_id_texts(tables.invoice_lines(spark, data_dir))


# -- line reports -----------------------------------------------------------

def total_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of clean lines."""
    return reports.total_transactions(clean_lines(spark, data_dir))


def unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct cleaned customer ids."""
    return reports.unique_customers(clean_lines(spark, data_dir))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct customers."""
    return reports.approx_unique_customers(clean_lines(spark, data_dir))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest clean invoice time."""
    return reports.date_range(clean_lines(spark, data_dir))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean line count, distinct customers and date range in one row."""
    return reports.exploration_report(clean_lines(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten countries with the highest clean revenue, with distinct customers."""
    return reports.top_countries(clean_lines(spark, data_dir))


def approx_country_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and estimated distinct customers for every country."""
    return reports.approx_country_customers(clean_lines(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean revenue per month, undated lines as a null month."""
    return reports.monthly_revenue(clean_lines(spark, data_dir))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: distinct customers, distinct invoices and revenue."""
    return reports.monthly_active_customers(clean_lines(spark, data_dir))


def transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines numbered 1..n in the order of all their columns."""
    return reports.transaction_ids(clean_lines(spark, data_dir))


# -- RFM --------------------------------------------------------------------

def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """One day after the latest clean invoice time."""
    return rfm_ops.reference_date(clean_lines(spark, data_dir))


def rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency (elapsed days), frequency and spend per customer."""
    return rfm_ops.rfm(clean_lines(spark, data_dir))


def rfm_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM with calendar-day recency and spend in cents, largest spenders first."""
    return rfm_ops.rfm_report(clean_lines(spark, data_dir), "calendar")


def rfm_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM with recency to the midnight after the latest purchase, largest spenders first."""
    return rfm_ops.rfm_report(clean_lines(spark, data_dir), "midnight")


def modelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM rows with a recency, stored for the several passes that scoring needs."""
    return checkpoint(rfm_ops.modelled_customers(rfm(spark, data_dir)))


# -- scoring and segments ---------------------------------------------------

def recency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency quintile score per customer (5 = most recent)."""
    return scoring.recency_score(modelled_customers(spark, data_dir)).select("CustomerID", "Recency", "R_score")


def frequency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency rank quintile score per customer."""
    return scoring.frequency_score(modelled_customers(spark, data_dir)).select("CustomerID", "Frequency", "F_score")


def monetary_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend rank quintile score per customer."""
    return scoring.monetary_score(modelled_customers(spark, data_dir)).select("CustomerID", "Monetary", "M_score")


def ordinal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and spend ranks 1..n, ties in customer-id order."""
    return scoring.ordinal_ranks(modelled_customers(spark, data_dir))


SEGMENTED_COLUMNS = ["CustomerID", "Recency", "Frequency", "Monetary", "R_score", "F_score", "M_score", "RFM_Score", "Segment"]


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """R, F and M scores and the rule-based segment of every customer."""
    return scoring.segment_customers(modelled_customers(spark, data_dir)).select(*SEGMENTED_COLUMNS)


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and percentage share per segment."""
    from shopvalue.operators.charts import segment_share as share
    return share(scoring.segment_customers(modelled_customers(spark, data_dir)))


def monthly_revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and customers per month and segment."""
    from shopvalue.operators.charts import monthly_revenue_by_segment as by_segment
    segments = scoring.segment_customers(modelled_customers(spark, data_dir))
    return by_segment(clean_lines(spark, data_dir), segments)


def assign_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total score and segment recomputed from a delivered export's scores."""
    return scoring.assign_segment(tables.segment_export(spark, data_dir))


# -- modelling --------------------------------------------------------------

def log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + spend) per customer."""
    return model_ops.log_target(rfm(spark, data_dir)).select(
        "CustomerID", F.col("Monetary").cast("double").alias("Monetary"), "CLV_actual"
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency and frequency scaled to [0, 1], with the bounds."""
    customers = modelled_customers(spark, data_dir)
    scaler = model_ops.MinMaxScaler.fit(customers, ["Recency", "Frequency"])
    (rmin, rmax), (fmin, fmax) = scaler.bounds["Recency"], scaler.bounds["Frequency"]
    return scaler.transform(customers).select(
        "CustomerID",
        "Recency_scaled",
        "Frequency_scaled",
        F.lit(rmin).cast("long").alias("recency_min"),
        F.lit(rmax).cast("long").alias("recency_max"),
        F.lit(fmin).cast("long").alias("frequency_min"),
        F.lit(fmax).cast("long").alias("frequency_max"),
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded 80/20 test flag per modelled customer."""
    return model_ops.add_test_flag(modelled_customers(spark, data_dir)).select("CustomerID", "is_test")


def clv_training(spark: SparkSession, data_dir: str) -> model_ops.ClvTraining:
    """The modelling stage over the stored invoice lines."""
    return model_ops.train_clv_model(modelled_customers(spark, data_dir))


def fit_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients and scaling bounds of the value model."""
    return clv_training(spark, data_dir).model_frame(spark)


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted log value of the held-out customers."""
    return clv_training(spark, data_dir).holdout


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout MAE, MSE and R² of the value model."""
    return clv_training(spark, data_dir).metrics


def predict_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and currency value prediction for every modelled customer."""
    return clv_training(spark, data_dir).customers.select("CustomerID", "CLV_predicted_log", "CLV_predicted")


MODELLED_COLUMNS = ["CustomerID", "Recency", "Frequency", "Monetary", "CLV_actual", "CLV_predicted_log", "CLV_predicted"]


def train_clv_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM plus target and predictions for every modelled customer; logs the
    coefficients, scaling bounds and holdout metrics."""
    import logging
    training = clv_training(spark, data_dir)
    m = training.metrics.first()
    logging.getLogger("shopvalue").info(
        "value model: intercept %.6f, coefficients %s, bounds %s; holdout MAE %s, MSE %s, R2 %s",
        training.model.intercept, training.model.coefficients, training.scaler.bounds, m["mae"], m["mse"], m["r2"],
    )
    return training.customers.select(*MODELLED_COLUMNS)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out customers indexed by actual value, with residuals."""
    from shopvalue.operators.charts import actual_vs_predicted as avp
    return avp(clv_training(spark, data_dir).holdout)


def scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelled customers with predictions, scores and segments (12 columns)."""
    from shopvalue.schemas import SCORED_COLUMNS
    training = clv_training(spark, data_dir)
    return scoring.segment_customers(training.customers).select(*SCORED_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among RFM, predicted value and the scores."""
    from shopvalue.operators.statistics import correlation_matrix as corr
    return corr(scored_customers(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten customers with the highest predicted value."""
    from shopvalue.operators.charts import top_customers as top
    return top(scored_customers(spark, data_dir))


# -- distributions ----------------------------------------------------------

def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of R, F and M."""
    from shopvalue.operators.statistics import rfm_summary as summary
    return summary(checkpoint(rfm(spark, data_dir)))


def approx_rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """As rfm_summary with approximate quartiles."""
    from shopvalue.operators.statistics import approx_rfm_summary as summary
    return summary(rfm(spark, data_dir))


def cap_at_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and spend capped at their 99th percentiles."""
    from shopvalue.operators.statistics import cap_at_quantile as cap
    return cap(checkpoint(rfm(spark, data_dir)))


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """40-bin histograms of recency, capped frequency and capped spend."""
    from shopvalue.operators.statistics import rfm_histograms as hist
    return hist(modelled_customers(spark, data_dir))


# -- the stored segments table ------------------------------------------------

def stored_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_segments as loaded from the delivered export (not written)."""
    from shopvalue.sources.segments import load_segments as load
    return load(tables.segment_export(spark, data_dir)).stored


def portfolio_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total stored predicted value."""
    from shopvalue.operators.kpis import kpi
    return kpi(stored_segments(spark, data_dir), "total_portfolio_clv")


def average_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average stored predicted value per customer."""
    from shopvalue.operators.kpis import kpi
    return kpi(stored_segments(spark, data_dir), "avg_clv_per_customer")


def vip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored customers in the VIP segment."""
    from shopvalue.operators.kpis import kpi
    return kpi(stored_segments(spark, data_dir), "vip_count")


def at_risk_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored customers in the At-Risk segment."""
    from shopvalue.operators.kpis import kpi
    return kpi(stored_segments(spark, data_dir), "at_risk_count")


def bi_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four KPI cards in one row."""
    from shopvalue.operators.kpis import bi_kpi_report as report
    return report(stored_segments(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored customers and average predicted value per segment."""
    from shopvalue.operators.kpis import segment_distribution as dist
    return dist(stored_segments(spark, data_dir))


def rfm_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored customers per total RFM score."""
    from shopvalue.operators.kpis import rfm_score_distribution as dist
    return dist(stored_segments(spark, data_dir))


def top_customers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten stored customers with the highest predicted value, with actual spend."""
    from shopvalue.operators.kpis import top_customers_report as report
    return report(stored_segments(spark, data_dir))


def validate_segment_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems found in a delivered scored-customer export."""
    from shopvalue.operators.kpis import validate_segment_export as validate
    return validate(tables.segment_export(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per (stored segment, fresh segment) pair."""
    from shopvalue.operators.kpis import segment_migration as migration
    new = scoring.segment_customers(modelled_customers(spark, data_dir))
    return migration(stored_segments(spark, data_dir), new)


# -- stored tables, exports and the batch run ---------------------------------

def output_dir(spark: SparkSession) -> str:
    """The folder of the (shared) warehouse that holds the file outputs; each run replaces the last one's."""
    from shopvalue.session import warehouse_dir
    return f"{warehouse_dir(spark)}/shopvalue"


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stored invoice lines, report the funnel and replace table ``transactions``."""
    from shopvalue.plans.storage import clean_and_store
    return clean_and_store(tables.invoice_lines(spark, data_dir))


def store_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace table transactions with the clean lines and count them back."""
    from shopvalue.plans.storage import store_transactions as store
    return store(clean_lines(spark, data_dir))


def load_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ``customer_segments`` from the delivered export; quarantine repeated ids."""
    from shopvalue.plans.storage import store_segments
    return store_segments(tables.segment_export(spark, data_dir)).stored


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean-line, RFM and scored-customer CSV exports, replacing earlier ones."""
    from shopvalue.plans.batch import score_customers
    from shopvalue.plans.storage import export_csv as export
    from shopvalue.schemas import CLEAN_COLUMNS
    tx = clean_lines(spark, data_dir)
    customers = checkpoint(rfm_ops.rfm(tx))
    _, scored = score_customers(rfm_ops.modelled_customers(customers))
    return export(
        {"cleaned_data": tx.select(*CLEAN_COLUMNS), "rfm_table": customers, "customer_segments": scored},
        f"{output_dir(spark)}/exports",
    )


def clv_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch run; returns the scored customers it exported."""
    from shopvalue.plans.batch import clv_batch_run as run
    return run(tables.invoice_lines(spark, data_dir), output_dir(spark)).scored


def chart_data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five chart tables; returns one row per table with its row count."""
    from shopvalue.plans.batch import chart_data, score_customers, write_chart_data
    from shopvalue.plans.storage import taking_turns
    training, scored = score_customers(modelled_customers(spark, data_dir))
    with taking_turns(output_dir(spark)):
        written = write_chart_data(chart_data(scored, training), output_dir(spark))
        counts = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(counts, "chart string, n_rows bigint")


def refresh_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a fresh scoring run into ``customer_segments`` (loaded from the export)."""
    from shopvalue.plans.batch import refresh_customer_segments as refresh
    from shopvalue.plans.storage import replace_table, snapshot, store_segments
    stored = store_segments(tables.segment_export(spark, data_dir)).stored
    merged = snapshot(refresh(stored, scored_customers(spark, data_dir)))
    return replace_table(merged, "customer_segments")


# -- delivered files ----------------------------------------------------------

def read_invoice_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines parsed from the delivered CSV exports."""
    from shopvalue.sources.files import read_invoice_csv as read
    return read(tables.invoice_files(spark, data_dir))


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered file (reader chosen by suffix); report rows and columns."""
    import logging
    from shopvalue.sources.files import load_summary, load_transactions as load
    summary = load_summary(load(tables.invoice_files(spark, data_dir)))
    row = summary.first()  # the files are parsed once; the result is this row
    logging.getLogger("shopvalue").info("raw rows %d, columns %s", row["raw_rows"], row["column_names"])
    return spark.createDataFrame([row], summary.schema)


def full_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet lines plus the lines of the delivered CSV exports, as raw rows."""
    from shopvalue.sources.files import load_transactions as load
    from shopvalue.operators.cleaning import conform_raw
    return conform_raw(tables.invoice_lines(spark, data_dir)).unionByName(
        load(tables.invoice_files(spark, data_dir))
    )


def rfm_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM over sheet lines and delivered exports together."""
    return rfm_ops.rfm(cleaning.clean_transactions(full_history_lines(spark, data_dir)))


# -- baskets, incremental merge and forward-looking models ---------------------

def basket_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sets bought together in at least 2% of invoices."""
    from shopvalue.operators.basket import frequent_itemsets
    return frequent_itemsets(clean_lines(spark, data_dir))


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rules between frequent product sets."""
    from shopvalue.operators.basket import basket_rules as rules
    return rules(clean_lines(spark, data_dir))


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that at least 2% of customers buy one after another, within 30 days each."""
    from shopvalue.operators.sequences import purchase_sequences as sequences
    return sequences(clean_lines(spark, data_dir))


def rfm_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stored RFM state from lines before the cutoff, then merge the rest in.

    The state is written as tables ``rfm_state_customers`` / ``rfm_state_invoices``
    after each batch, so the merge reads what was stored, as a later run would.
    """
    from shopvalue.functions.cleaning import ntz_literal
    from shopvalue.operators.forecasting import DEFAULT_CUTOFF
    from shopvalue.operators.incremental import RfmState, build_state, merge_state, rfm_from_state
    from shopvalue.plans.storage import replace_table
    tx = stored_sales(spark, data_dir)
    cutoff = ntz_literal(DEFAULT_CUTOFF)
    first = tx.where(F.col("InvoiceDate") < cutoff)
    second = tx.where((F.col("InvoiceDate") >= cutoff) | F.col("InvoiceDate").isNull())
    state = build_state(first)
    stored = RfmState(replace_table(state.customers, "rfm_state_customers"),
                      replace_table(state.invoices, "rfm_state_invoices"))
    merged = merge_state(stored, second)  # reads the stored version, which replacing leaves in place
    stored = RfmState(replace_table(merged.customers, "rfm_state_customers"),
                      replace_table(merged.invoices, "rfm_state_invoices"))
    return rfm_from_state(stored)


def future_clv_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of spend after a cutoff from RFM before it."""
    from shopvalue.operators.forecasting import future_clv_model as forecast
    return forecast(clean_lines(spark, data_dir)).customers


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a customer buys nothing after a cutoff."""
    from shopvalue.operators.forecasting import churn_prediction as churn
    return churn(stored_sales(spark, data_dir))


def model_retrain_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value-model variants tried until holdout R² reaches the goal."""
    from shopvalue.operators.forecasting import model_retrain_search as search
    return search(modelled_customers(spark, data_dir))


# -- history and reports of a run ----------------------------------------------

def cancelled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled lines with the sale each one reverses."""
    from shopvalue.operators.history import cancelled_sales as trace
    return trace(tables.invoice_lines(spark, data_dir), clean_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers still buying in the months after their first purchase."""
    from shopvalue.operators.history import cohort_retention as retention
    return retention(clean_lines(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products to offer each customer, most valuable customers first."""
    from shopvalue.operators.basket import basket_rules as rules
    from shopvalue.operators.history import product_recommendations as recommend
    tx = stored_sales(spark, data_dir)
    valued = model_ops.train_clv_model(checkpoint(rfm_ops.modelled_customers(rfm_ops.rfm(tx)))).customers
    return recommend(tx, rules(tx), valued)


def batch_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures of one batch run, stored as table ``batch_run_report``;
    the RFM summary is stored beside it as ``rfm_summary``."""
    from shopvalue.operators.statistics import rfm_summary as summary
    from shopvalue.plans.batch import clv_batch_run as run, run_figures
    from shopvalue.plans.storage import replace_table
    result = run(tables.invoice_lines(spark, data_dir), output_dir(spark))
    replace_table(summary(rfm_ops.modelled_customers(result.rfm)), "rfm_summary")
    return replace_table(run_figures(result), "batch_run_report")


def build_report_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and fill both dashboard tables; describe every column they hold."""
    from shopvalue.plans.batch import clv_batch_run as run
    from shopvalue.plans.storage import create_tables, describe_columns, replace_table
    from shopvalue.sources.segments import to_stored_columns
    create_tables(spark)
    result = run(tables.invoice_lines(spark, data_dir), output_dir(spark))
    segments = replace_table(to_stored_columns(result.scored), "customer_segments")
    return describe_columns({"transactions": result.transactions, "customer_segments": segments})


def merged_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable name per product code."""
    from shopvalue.operators.products import merged_product_names as merged
    return merged(tables.invoice_lines(spark, data_dir))


# -- forecasts and timelines ----------------------------------------------------

def seasonal_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of the next twelve months per country."""
    from shopvalue.operators.seasonal import seasonal_revenue_forecast as forecast
    return forecast(clean_lines(spark, data_dir))


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segments of each customer and the dates between which they held."""
    from shopvalue.operators.customer_timeline import segment_history as history
    return history(clean_lines(spark, data_dir))


def time_to_next_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers back after so many days, per segment."""
    from shopvalue.operators.customer_timeline import time_to_next_purchase as waits
    return waits(clean_lines(spark, data_dir), scoring.segment_customers(modelled_customers(spark, data_dir)))


def repeat_purchase_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected purchases and spend of each customer in the next 90 days; the fitted
    parameters are logged and stored as table ``repeat_purchase_model``."""
    from dataclasses import asdict
    from shopvalue.operators.repeat_purchase import repeat_purchase_value as forecast
    from shopvalue.plans.storage import replace_table
    customers, model = forecast(clean_lines(spark, data_dir))
    parameters = [(name, value) for name, value in asdict(model).items()]
    replace_table(spark.createDataFrame(parameters, "parameter string, value double"), "repeat_purchase_model")
    return customers


def retention_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers to contact first, with the value at stake and a product to offer."""
    from shopvalue.operators.basket import basket_rules as rules
    from shopvalue.operators.forecasting import churn_prediction as predict
    from shopvalue.operators.history import product_recommendations as recommend, retention_campaign as campaign
    from shopvalue.plans.batch import score_customers
    tx = stored_sales(spark, data_dir)
    _, scored = score_customers(checkpoint(rfm_ops.modelled_customers(rfm_ops.rfm(tx))))
    return campaign(predict(tx), scored, recommend(tx, rules(tx), scored))
