"""Models that look past a cutoff: future spend, churn, and a search over
model variants for holdout accuracy.

Features come from the customer table of the lines before the cutoff; the
outcome is read from the lines at or after it.  Both sides are customer-level
aggregates joined on CustomerID (one row per customer each), so the join
never meets a hot key.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.functions.cleaning import ntz_literal
from shopvalue.operators.model import MinMaxScaler, add_test_flag, fit_least_squares, regression_metrics, to_currency
from shopvalue.operators.rfm import modelled_customers, rfm
from shopvalue.session import checkpoint
from shopvalue.schemas import MONETARY_TYPE

log = logging.getLogger("shopvalue")

DEFAULT_CUTOFF = dt.datetime(2024, 7, 1)


def split_at_cutoff(tx: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Clean lines dated before the cutoff, and those dated at or after it."""
    c = ntz_literal(cutoff)
    return tx.where(F.col("InvoiceDate") < c), tx.where(F.col("InvoiceDate") >= c)


def customers_with_outcome(tx: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """RFM before the cutoff (its own reference time) beside spend after it (0 if none)."""
    before, after = split_at_cutoff(tx, cutoff)
    features = modelled_customers(rfm(before))
    future = after.groupBy("CustomerID").agg(F.sum("TotalPrice").alias("_future"))
    return features.join(future, "CustomerID", "left").withColumn(
        "future_spend", F.coalesce(F.col("_future"), F.lit(0)).cast(MONETARY_TYPE)
    ).drop("_future")


@dataclass
class Forecast:
    customers: DataFrame
    metrics: DataFrame
    coefficients: dict


def future_clv_model(tx: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF, test_size: float = 0.2, seed: int = 42) -> Forecast:
    """Forecast ln(1 + spend after the cutoff) from scaled R, F and M before it."""
    base = customers_with_outcome(tx, cutoff).withColumn(
        "_y", F.log1p(F.col("future_spend").cast("double"))
    ).withColumn("_m", F.col("Monetary").cast("double"))
    base = checkpoint(base)  # several passes follow; stored, they need no cache to release
    scaler = MinMaxScaler.fit(base, ["Recency", "Frequency", "_m"])
    flagged = add_test_flag(scaler.transform(base), test_size, seed, n=scaler.n_rows)
    features = ["Recency_scaled", "Frequency_scaled", "_m_scaled"]
    model = fit_least_squares(flagged.where(~F.col("is_test")), features, "_y")
    scored = flagged.withColumn("CLV_predicted_log", model.predict()).withColumn(
        "CLV_predicted", to_currency(F.col("CLV_predicted_log"))
    )
    metrics = regression_metrics(scored.where(F.col("is_test")), "_y", "CLV_predicted_log")
    m = metrics.first()
    log.info("future value holdout MAE %s, MSE %s, R2 %s", m["mae"], m["mse"], m["r2"])
    out = scored.select("CustomerID", "Recency", "Frequency", "Monetary", "future_spend", "CLV_predicted_log", "CLV_predicted")
    coefs = {"intercept": model.intercept, **dict(zip(["recency", "frequency", "monetary"], model.coefficients))}
    return Forecast(out, metrics, coefs)


def churn_prediction(tx: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Probability that a customer stops buying, for all customers with a dated line.

    Logistic regression (MLlib, distributed) on scaled R, F and M before the
    cutoff, trained on the seeded split to tell who buys nothing after it;
    holdout area under ROC is logged.  Customers new since the cutoff are judged
    by what they have bought so far, and their ``churned`` is null.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler

    base = customers_with_outcome(tx, cutoff).withColumn(
        "churned", (F.col("future_spend") == 0).cast("int")
    ).withColumn("_m", F.col("Monetary").cast("double"))
    base = checkpoint(base)
    scaler = MinMaxScaler.fit(base, ["Recency", "Frequency", "_m"])
    flagged = add_test_flag(scaler.transform(base), test_size, seed, n=scaler.n_rows)
    assembled = VectorAssembler(
        inputCols=["Recency_scaled", "Frequency_scaled", "_m_scaled"], outputCol="_features"
    ).transform(flagged)
    lr = LogisticRegression(featuresCol="_features", labelCol="churned")
    fitted = lr.fit(assembled.where(~F.col("is_test")))
    # Score with the fitted coefficients as plain column arithmetic: it stays
    # in generated code and does not ship the model object to executors.
    margin = F.lit(float(fitted.intercept))
    for name, coef in zip(["Recency_scaled", "Frequency_scaled", "_m_scaled"], fitted.coefficients.toArray()):
        margin = margin + F.lit(float(coef)) * F.col(name)
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    recent = modelled_customers(rfm(split_at_cutoff(tx, cutoff)[1])).join(base, "CustomerID", "left_anti")
    recent = scaler.transform(recent.withColumn("_m", F.col("Monetary").cast("double"))).withColumn("is_test", F.lit(False))
    scored = flagged.unionByName(recent, allowMissingColumns=True).withColumn("churn_probability", probability)
    test = scored.where(F.col("is_test")).select(
        F.col("churned").cast("double").alias("label"), F.col("churn_probability").alias("rawPrediction")
    )
    if test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator().evaluate(test)
        log.info("churn holdout AUC %.4f", auc)
    return scored.select(
        "CustomerID", "Recency", "Frequency", "Monetary",
        F.col("churned").cast("boolean").alias("churned"),
        "churn_probability",
        (F.col("churn_probability") > 0.5).alias("predicted_churn"),
        "is_test",
    )


# Model variants tried in order by the retrain search: name, feature expressions.
RETRAIN_VARIANTS = [
    ("scaled recency and frequency", {"x_r": "Recency_scaled", "x_f": "Frequency_scaled"}),
    ("scaled recency, log frequency", {"x_r": "Recency_scaled", "x_lf": "ln(1 + Frequency)"}),
    ("log recency, log frequency", {"x_lr": "ln(1 + Recency)", "x_lf": "ln(1 + Frequency)"}),
    ("log recency, log frequency, interaction",
     {"x_lr": "ln(1 + Recency)", "x_lf": "ln(1 + Frequency)", "x_i": "ln(1 + Recency) * ln(1 + Frequency)"}),
    ("log recency, log frequency, squares",
     {"x_lr": "ln(1 + Recency)", "x_lf": "ln(1 + Frequency)", "x_lr2": "pow(ln(1 + Recency), 2)",
      "x_lf2": "pow(ln(1 + Frequency), 2)"}),
]


def model_retrain_search(customers: DataFrame, goal_r2: float = 0.8, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Refit the value model with richer features until holdout R² reaches the goal.

    Every variant uses the same seeded split and target ln(1 + spend); the
    search stops at the first variant that reaches ``goal_r2``.  One row per
    variant tried.
    """
    base = customers.withColumn("CLV_actual", F.log1p(F.col("Monetary").cast("double")))
    scaler = MinMaxScaler.fit(base, ["Recency", "Frequency"])
    flagged = add_test_flag(scaler.transform(base), test_size, seed, n=scaler.n_rows).persist()
    rows = []
    for step, (name, exprs) in enumerate(RETRAIN_VARIANTS, start=1):
        feats = flagged.withColumns({k: F.expr(v).cast("double") for k, v in exprs.items()})
        model = fit_least_squares(feats.where(~F.col("is_test")), list(exprs), "CLV_actual")
        pred = feats.where(F.col("is_test")).withColumn("CLV_predicted_log", model.predict())
        m = regression_metrics(pred).first()
        reached = m["r2"] is not None and m["r2"] >= goal_r2
        rows.append((step, name, len(exprs), m["mae"], m["mse"], m["r2"], reached))
        log.info("retrain step %d (%s): R2 %s", step, name, m["r2"])
        if reached:
            break
    flagged.unpersist()
    return customers.sparkSession.createDataFrame(
        rows, "step int, variant string, n_features int, mae double, mse double, r2 double, reached_goal boolean"
    )


def _future_sql() -> str:
    from shopvalue.operators.cleaning import CLEAN_LINES_SQL

    cutoff = f"TIMESTAMP '{DEFAULT_CUTOFF:%Y-%m-%d %H:%M:%S}'"
    return f"""
WITH clean AS ({CLEAN_LINES_SQL}),
before AS (SELECT * FROM clean WHERE InvoiceDate < {cutoff}),
g AS (SELECT max(InvoiceDate) AS g FROM before),
rfm AS (
  SELECT CustomerID,
         CAST(floor((epoch((SELECT g FROM g)) - epoch(max(InvoiceDate))) / 86400) + 1 AS BIGINT) AS Recency,
         CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Frequency,
         CAST(sum(TotalPrice) AS DECIMAL(38,4)) AS Monetary
  FROM before GROUP BY CustomerID
),
future AS (SELECT CustomerID, sum(TotalPrice) AS fs FROM clean WHERE InvoiceDate >= {cutoff} GROUP BY CustomerID),
base AS (
  SELECT r.*, CAST(coalesce(f.fs, 0) AS DECIMAL(38,4)) AS future_spend,
         ln(1 + CAST(coalesce(f.fs, 0) AS DOUBLE)) AS y, CAST(r.Monetary AS DOUBLE) AS m
  FROM rfm r LEFT JOIN future f USING (CustomerID) WHERE r.Recency IS NOT NULL
),
b AS (SELECT min(Recency) r0, max(Recency) r1, min(Frequency) f0, max(Frequency) f1, min(m) m0, max(m) m1,
             count(*) AS n FROM base),
feat AS (
  SELECT base.*,
         CASE WHEN r1 = r0 THEN 0.0 ELSE (Recency - r0) / CAST(r1 - r0 AS DOUBLE) END AS x1,
         CASE WHEN f1 = f0 THEN 0.0 ELSE (Frequency - f0) / CAST(f1 - f0 AS DOUBLE) END AS x2,
         CASE WHEN m1 = m0 THEN 0.0 ELSE (m - m0) / (m1 - m0) END AS x3,
         row_number() OVER (ORDER BY md5('42:' || CustomerID), CustomerID) <= ceil(0.2 * n) AS is_test
  FROM base CROSS JOIN b
),
mom AS (
  SELECT avg(x1) m1, avg(x2) m2, avg(x3) m3, avg(y) my,
         var_samp(x1) a, covar_samp(x1, x2) bb, covar_samp(x1, x3) c, var_samp(x2) d, covar_samp(x2, x3) e,
         var_samp(x3) f, covar_samp(x1, y) s1, covar_samp(x2, y) s2, covar_samp(x3, y) s3
  FROM feat WHERE NOT is_test
),
inv AS (
  SELECT *, a * (d * f - e * e) - bb * (bb * f - c * e) + c * (bb * e - c * d) AS det FROM mom
),
coef AS (
  SELECT ((d * f - e * e) * s1 + (c * e - bb * f) * s2 + (bb * e - c * d) * s3) / det AS k1,
         ((c * e - bb * f) * s1 + (a * f - c * c) * s2 + (bb * c - a * e) * s3) / det AS k2,
         ((bb * e - c * d) * s1 + (bb * c - a * e) * s2 + (a * d - bb * bb) * s3) / det AS k3,
         m1, m2, m3, my
  FROM inv
),
model AS (SELECT my - k1 * m1 - k2 * m2 - k3 * m3 AS k0, k1, k2, k3 FROM coef)
SELECT CustomerID, Recency, Frequency, Monetary, future_spend,
       k0 + k1 * x1 + k2 * x2 + k3 * x3 AS CLV_predicted_log,
       greatest(exp(k0 + k1 * x1 + k2 * x2 + k3 * x3) - 1, 0.0) AS CLV_predicted
FROM feat CROSS JOIN model
"""


FUTURE_CLV_MODEL_SQL = _future_sql()
