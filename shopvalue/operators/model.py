"""Least-squares model of customer value.

The target is ln(1 + spend); the features are min-max scaled recency and
frequency.  Everything heavy is one distributed aggregate: the scaling bounds,
the split threshold (hash-prefix counts) and the normal equations (means,
variances and covariances, which Spark accumulates with a numerically stable
online update).  Only those few numbers reach the driver, where a k x k
system is solved; predictions are then plain column arithmetic with literal
coefficients.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.operators.rfm import RFM_CTES_SQL
from shopvalue.operators.ranking import kth_smallest_key
from shopvalue.session import checkpoint


def log_target(customers: DataFrame) -> DataFrame:
    """Add CLV_actual = ln(1 + Monetary), in double precision."""
    return customers.withColumn("CLV_actual", F.log1p(F.col("Monetary").cast("double")))


@dataclass
class MinMaxScaler:
    """Bounds of each scaled column over all modelled customers."""

    bounds: dict[str, tuple]
    n_rows: int | None = None

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]) -> "MinMaxScaler":
        row = df.agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.min(c).alias(f"min_{c}") for c in columns],
            *[F.max(c).alias(f"max_{c}") for c in columns],
        ).first()
        return cls({c: (row[f"min_{c}"], row[f"max_{c}"]) for c in columns}, row["_n"])

    def scaled(self, c: str) -> Column:
        lo, hi = self.bounds[c]
        if lo is None or hi is None or hi == lo:
            return F.lit(0.0)
        return (F.col(c).cast("double") - float(lo)) / float(hi - lo)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({f"{c}_scaled": self.scaled(c) for c in self.bounds})


def split_key(customer_id: str = "CustomerID", seed: int = 42) -> Column:
    """Ordering key of the seeded split: hex MD5 of 'seed:' + id, then the id.

    The digest has a fixed width of 32, so comparing the concatenation
    compares (digest, id) in that order.
    """
    cid = F.col(customer_id)
    digest = F.md5(F.concat(F.lit(f"{seed}:"), cid).cast("binary"))
    return F.concat(digest, cid)


def add_test_flag(customers: DataFrame, test_size: float = 0.2, seed: int = 42, n: int | None = None) -> DataFrame:
    """Flag the first ceil(test_size x n) customers in split-key order as test rows.

    The threshold key is found from hash-prefix counts (:func:`kth_smallest_key`),
    so the split costs a few aggregates, not a global sort, and does not
    depend on input order or partitioning.  Pass ``n`` when the row count is
    already known.
    """
    if n is None:
        n = customers.count()
    k = math.ceil(round(test_size * n, 9))
    if k == 0:
        return customers.withColumn("is_test", F.lit(False))
    threshold = kth_smallest_key(customers, split_key(seed=seed), k)
    return customers.withColumn("is_test", split_key(seed=seed) <= F.lit(threshold))


@dataclass
class LinearModel:
    """Ordinary least squares with intercept: y = intercept + sum(coef_i x_i)."""

    features: list[str]
    intercept: float
    coefficients: list[float]
    n_train: int
    scaler: MinMaxScaler | None = None
    extra: dict = field(default_factory=dict)

    def predict(self) -> Column:
        expr = F.lit(float(self.intercept))
        for name, coef in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(coef)) * F.col(name)
        return expr

    def as_dict(self) -> dict:
        return asdict(self)


def fit_least_squares(train: DataFrame, features: list[str], target: str, tolerance: float = 1e-12) -> LinearModel:
    """Fit OLS with intercept and no penalty from one aggregate of moments.

    Raises ValueError when a feature is constant or the features are
    collinear over the training rows, since the fit is then not unique.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(target).alias("mean_y")]
    for i, a in enumerate(features):
        aggs.append(F.avg(a).alias(f"mean_{i}"))
        aggs.append(F.covar_samp(a, target).alias(f"cxy_{i}"))
        for j in range(i, len(features)):
            aggs.append(F.covar_samp(a, features[j]).alias(f"cxx_{i}_{j}"))
    row = train.agg(*aggs).first()
    n = row["n"]
    k = len(features)
    if n is None or n < k + 1:
        raise ValueError(f"least squares needs more than {k} training rows, got {n}")
    sxx = np.zeros((k, k))
    sxy = np.zeros(k)
    for i in range(k):
        sxy[i] = row[f"cxy_{i}"]
        for j in range(i, k):
            sxx[i, j] = sxx[j, i] = row[f"cxx_{i}_{j}"]
    diag = np.diag(sxx)
    if np.any(diag <= 0):
        const = [features[i] for i in range(k) if diag[i] <= 0]
        raise ValueError(f"least squares fit is not unique: constant feature(s) {const} over the training rows")
    scale = np.sqrt(np.outer(diag, diag))
    corr = sxx / scale
    if abs(np.linalg.det(corr)) <= tolerance:
        raise ValueError(f"least squares fit is not unique: features {features} are collinear over the training rows")
    beta = np.linalg.solve(sxx, sxy)
    means = np.array([row[f"mean_{i}"] for i in range(k)])
    intercept = float(row["mean_y"] - beta @ means)
    return LinearModel(features, intercept, [float(b) for b in beta], int(n))


def regression_metrics(holdout: DataFrame, actual: str = "CLV_actual", predicted: str = "CLV_predicted_log") -> DataFrame:
    """MAE, MSE and R² on the given columns, rounded half to even to 4 places.

    R² is null when every actual value is equal.
    """
    err = F.col(actual) - F.col(predicted)
    sums = holdout.agg(
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(actual) * F.count(actual)).alias("sst"),
    )
    r2 = F.lit(1.0) - F.try_divide(F.col("sse"), F.when(F.col("sst") > 0, F.col("sst")))
    return sums.select(
        F.bround("mae", 4).alias("mae"),
        F.bround("mse", 4).alias("mse"),
        F.bround(r2, 4).alias("r2"),
    )


def to_currency(log_value: Column) -> Column:
    """max(0, e^p - 1): a log prediction back in currency, never negative."""
    return F.greatest(F.expm1(log_value), F.lit(0.0))


@dataclass
class ClvTraining:
    """Everything the modelling stage produces."""

    model: LinearModel
    scaler: MinMaxScaler
    customers: DataFrame  # modelled customers + CLV_actual, scaled features, is_test, predictions
    holdout: DataFrame  # CustomerID, CLV_actual, CLV_predicted_log for test rows
    metrics: DataFrame  # one row: mae, mse, r2

    def model_frame(self, spark: SparkSession) -> DataFrame:
        rmin, rmax = self.scaler.bounds["Recency"]
        fmin, fmax = self.scaler.bounds["Frequency"]
        row = (
            float(self.model.intercept),
            float(self.model.coefficients[0]),
            float(self.model.coefficients[1]),
            int(self.model.n_train),
            rmin, rmax, fmin, fmax,
        )
        schema = ("intercept double, coef_recency double, coef_frequency double, n_train bigint, "
                  "recency_min bigint, recency_max bigint, frequency_min bigint, frequency_max bigint")
        return spark.createDataFrame([row], schema)


def train_clv_model(customers: DataFrame, test_size: float = 0.2, seed: int = 42) -> ClvTraining:
    """Log target, scaling, seeded split, least-squares fit, holdout metrics and
    predictions for every customer.

    ``customers`` are the modelled customers (non-null Recency), n >= 2.  The
    scaler is fitted on all of them before the split; training rows are
    scored too, with no bias correction on the way back from logs.
    """
    base = log_target(customers)
    scaler = MinMaxScaler.fit(base, ["Recency", "Frequency"])
    n = scaler.n_rows
    if n < 2:
        raise ValueError(f"the value model needs at least two customers, got {n}")
    flagged = checkpoint(add_test_flag(scaler.transform(base), test_size, seed, n=n))
    model = fit_least_squares(
        flagged.where(~F.col("is_test")), ["Recency_scaled", "Frequency_scaled"], "CLV_actual"
    )
    model.scaler = scaler
    scored = flagged.withColumn("CLV_predicted_log", model.predict()).withColumn(
        "CLV_predicted", to_currency(F.col("CLV_predicted_log"))
    )
    holdout = scored.where(F.col("is_test")).select("CustomerID", "CLV_actual", "CLV_predicted_log")
    return ClvTraining(model, scaler, scored, holdout, regression_metrics(holdout))


# Reference SQL (DuckDB) of the modelling stage over a CTE ``rfm``.
MODEL_CTE_SQL = """
modelled AS (SELECT *, ln(1 + CAST(Monetary AS DOUBLE)) AS CLV_actual FROM rfm WHERE Recency IS NOT NULL),
bounds AS (SELECT min(Recency) AS rmin, max(Recency) AS rmax, min(Frequency) AS fmin, max(Frequency) AS fmax,
                  count(*) AS n FROM modelled),
feat AS (
  SELECT m.*, b.rmin, b.rmax, b.fmin, b.fmax,
         CASE WHEN b.rmax = b.rmin THEN 0.0 ELSE (Recency - b.rmin) / CAST(b.rmax - b.rmin AS DOUBLE) END AS x1,
         CASE WHEN b.fmax = b.fmin THEN 0.0 ELSE (Frequency - b.fmin) / CAST(b.fmax - b.fmin AS DOUBLE) END AS x2,
         row_number() OVER (ORDER BY md5('42:' || CustomerID), CustomerID) <= ceil(0.2 * b.n) AS is_test
  FROM modelled m CROSS JOIN bounds b
),
mom AS (
  SELECT count(*) AS n_train, avg(x1) AS m1, avg(x2) AS m2, avg(CLV_actual) AS my,
         var_samp(x1) AS v1, var_samp(x2) AS v2, covar_samp(x1, x2) AS c12,
         covar_samp(x1, CLV_actual) AS c1, covar_samp(x2, CLV_actual) AS c2
  FROM feat WHERE NOT is_test
),
coef AS (
  SELECT n_train, (v2 * c1 - c12 * c2) / (v1 * v2 - c12 * c12) AS b1,
         (v1 * c2 - c12 * c1) / (v1 * v2 - c12 * c12) AS b2, m1, m2, my
  FROM mom
),
model AS (SELECT my - b1 * m1 - b2 * m2 AS intercept, b1 AS coef_recency, b2 AS coef_frequency, n_train FROM coef),
pred AS (
  SELECT f.*, model.intercept + model.coef_recency * f.x1 + model.coef_frequency * f.x2 AS CLV_predicted_log
  FROM feat f CROSS JOIN model
)"""


def _model_sql(select: str) -> str:
    return "WITH " + RFM_CTES_SQL + ",\n" + MODEL_CTE_SQL + "\n" + select


LOG_TARGET_SQL = (
    "WITH " + RFM_CTES_SQL
    + "\nSELECT CustomerID, CAST(Monetary AS DOUBLE) AS Monetary, ln(1 + CAST(Monetary AS DOUBLE)) AS CLV_actual FROM rfm"
)
MINMAX_SCALE_SQL = _model_sql(
    "SELECT CustomerID, x1 AS Recency_scaled, x2 AS Frequency_scaled, rmin AS recency_min, rmax AS recency_max, "
    "fmin AS frequency_min, fmax AS frequency_max FROM feat"
)
TRAIN_TEST_SPLIT_SQL = _model_sql("SELECT CustomerID, is_test FROM feat")
FIT_LINEAR_MODEL_SQL = _model_sql(
    "SELECT intercept, coef_recency, coef_frequency, n_train, b.rmin AS recency_min, b.rmax AS recency_max, "
    "b.fmin AS frequency_min, b.fmax AS frequency_max FROM model CROSS JOIN bounds b"
)
PREDICT_HOLDOUT_SQL = _model_sql("SELECT CustomerID, CLV_actual, CLV_predicted_log FROM pred WHERE is_test")
REGRESSION_METRICS_SQL = _model_sql(
    "SELECT round_even(avg(abs(CLV_actual - CLV_predicted_log)), 4) AS mae, "
    "round_even(avg((CLV_actual - CLV_predicted_log) ^ 2), 4) AS mse, "
    "round_even(1 - sum((CLV_actual - CLV_predicted_log) ^ 2) / nullif(var_pop(CLV_actual) * count(*), 0), 4) AS r2 "
    "FROM pred WHERE is_test"
)
PREDICT_CLV_SQL = _model_sql(
    "SELECT CustomerID, CLV_predicted_log, greatest(exp(CLV_predicted_log) - 1, 0.0) AS CLV_predicted FROM pred"
)
TRAIN_CLV_MODEL_SQL = _model_sql(
    "SELECT CustomerID, Recency, Frequency, Monetary, CLV_actual, CLV_predicted_log, "
    "greatest(exp(CLV_predicted_log) - 1, 0.0) AS CLV_predicted FROM pred"
)
ACTUAL_VS_PREDICTED_SQL = _model_sql(
    "SELECT row_number() OVER (ORDER BY CLV_actual, CustomerID) - 1 AS idx, CustomerID, CLV_actual AS actual, "
    "CLV_predicted_log AS predicted, CLV_actual - CLV_predicted_log AS residual FROM pred WHERE is_test"
)


def _scored_sql(select: str) -> str:
    from shopvalue.operators.scoring import SCORES_CTE_SQL
    return ("WITH " + RFM_CTES_SQL + ",\n" + MODEL_CTE_SQL + ",\n" + SCORES_CTE_SQL + ",\n"
            "scored_customers AS (SELECT p.CustomerID, p.Recency, p.Frequency, p.Monetary, p.CLV_actual, "
            "p.CLV_predicted_log, greatest(exp(p.CLV_predicted_log) - 1, 0.0) AS CLV_predicted, "
            "s.R_score, s.F_score, s.M_score, s.RFM_Score, s.Segment FROM pred p JOIN segmented s USING (CustomerID))\n"
            + select)


SCORED_CUSTOMERS_SQL = _scored_sql("SELECT * FROM scored_customers")
TOP_CUSTOMERS_SQL = _scored_sql(
    "SELECT CustomerID, CLV_predicted, Segment FROM scored_customers ORDER BY CLV_predicted DESC, CustomerID LIMIT 10"
)
CORRELATION_MATRIX_SQL = _scored_sql(""",
long AS (
  SELECT CustomerID, 'Recency' AS c, CAST(Recency AS DOUBLE) AS x FROM scored_customers
  UNION ALL SELECT CustomerID, 'Frequency', CAST(Frequency AS DOUBLE) FROM scored_customers
  UNION ALL SELECT CustomerID, 'Monetary', CAST(Monetary AS DOUBLE) FROM scored_customers
  UNION ALL SELECT CustomerID, 'CLV_predicted', CLV_predicted FROM scored_customers
  UNION ALL SELECT CustomerID, 'R_score', CAST(R_score AS DOUBLE) FROM scored_customers
  UNION ALL SELECT CustomerID, 'F_score', CAST(F_score AS DOUBLE) FROM scored_customers
  UNION ALL SELECT CustomerID, 'M_score', CAST(M_score AS DOUBLE) FROM scored_customers
)
SELECT a.c AS col_a, b.c AS col_b,
       CASE WHEN var_samp(a.x) > 0 AND var_samp(b.x) > 0
            THEN CASE WHEN a.c = b.c THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(a.x, b.x))) END END AS r
FROM long a JOIN long b USING (CustomerID)
GROUP BY a.c, b.c""")
