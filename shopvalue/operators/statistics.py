"""Distribution summaries and chart data over the customer table.

Exact quantiles of the integer metrics use Spark's ``percentile`` aggregate,
whose buffer holds one entry per distinct value: recency is bounded by the
days in the data's span, and the number of distinct frequencies by
sqrt(2 x invoices).  Spend has about as many distinct values as customers,
so its exact quantiles come from the distributed rank instead.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.operators.cleaning import CLEAN_LINES_SQL

from shopvalue.operators.ranking import exact_quantiles

SUMMARY_METRICS = ["Recency", "Frequency", "Monetary"]
QUARTILES = [0.25, 0.5, 0.75]
LOW_CARDINALITY = {"Recency", "Frequency"}


def metric_quantiles(customers: DataFrame, metric: str, probs: list[float]) -> list[float | None]:
    """Exact linearly interpolated quantiles of one customer metric."""
    if metric in LOW_CARDINALITY:
        row = customers.agg(F.percentile(F.col(metric), F.array(*[F.lit(p) for p in probs]))).first()
        return list(row[0]) if row[0] is not None else [None] * len(probs)
    found = exact_quantiles(customers, metric, probs, "CustomerID")
    return [found[p] for p in probs]


def _moment_aggs(extra=()) -> list:
    aggs = []
    for m in SUMMARY_METRICS:
        x = F.col(m).cast("double")
        aggs += [
            F.count(x).alias(f"{m}_count"),
            F.avg(x).alias(f"{m}_mean"),
            F.stddev_samp(x).alias(f"{m}_std"),
            F.min(x).alias(f"{m}_min"),
            F.max(x).alias(f"{m}_max"),
        ]
    return aggs + list(extra)


def _moments(customers: DataFrame) -> DataFrame:
    return customers.agg(*_moment_aggs())


def _summary_rows(spark, moments_row, quantiles: dict[str, list]) -> DataFrame:
    rows = []
    for m in SUMMARY_METRICS:
        # exact quantiles are rounded as decimals: half a cent has no double
        q = [float(round(v, 2)) if isinstance(v, Decimal) else v for v in quantiles[m]]
        rows.append((m, moments_row[f"{m}_count"], moments_row[f"{m}_mean"], moments_row[f"{m}_std"],
                     moments_row[f"{m}_min"], q[0], q[1], q[2], moments_row[f"{m}_max"]))
    schema = ("metric string, count bigint, mean double, std double, min double, "
              "q25 double, q50 double, q75 double, max double")
    df = spark.createDataFrame(rows, schema)
    return df.select("metric", "count", *[F.bround(c, 2).alias(c) for c in
                                           ["mean", "std", "min", "q25", "q50", "q75", "max"]])


def rfm_summary(customers: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of R, F and M.

    Every value but the count is rounded half to even to 2 places.  One
    aggregate computes the moments of all three metrics; the three small
    rows are assembled on the driver.
    """
    moments = _moments(customers).first()
    quantiles = {m: metric_quantiles(customers, m, QUARTILES) for m in SUMMARY_METRICS}
    return _summary_rows(customers.sparkSession, moments, quantiles)


def approx_rfm_summary(customers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As :func:`rfm_summary`, with quartiles from ``percentile_approx``.

    With accuracy A the rank error is at most n / A, so the default keeps
    each quartile within 0.01% of rank.  One pass computes everything.
    """
    probs = F.array(*[F.lit(p) for p in QUARTILES])
    quartiles = [F.percentile_approx(F.col(m).cast("double"), probs, accuracy).alias(f"{m}_q") for m in SUMMARY_METRICS]
    row = customers.agg(*_moment_aggs(quartiles)).first()
    quantiles = {m: list(row[f"{m}_q"]) if row[f"{m}_q"] is not None else [None] * 3 for m in SUMMARY_METRICS}
    return _summary_rows(customers.sparkSession, row, quantiles)


def quantile_caps(customers: DataFrame, columns=("Frequency", "Monetary"), q: float = 0.99) -> dict[str, float]:
    """The q-quantile of each column, interpolated linearly at q(n - 1)."""
    return {c: metric_quantiles(customers, c, [q])[0] for c in columns}


def cap_at_quantile(customers: DataFrame, q: float = 0.99, caps: dict | None = None) -> DataFrame:
    """Frequency and Monetary capped at their q-quantiles, as doubles; no row dropped."""
    caps = caps or quantile_caps(customers, q=q)

    def capped(c):
        x = F.col(c).cast("double")
        return x if caps[c] is None else F.least(x, F.lit(float(caps[c])))

    return customers.select(
        "CustomerID",
        capped("Frequency").alias("Frequency_capped"),
        capped("Monetary").alias("Monetary_capped"),
    )


def rfm_histograms(customers: DataFrame, bins: int = 40, q: float = 0.99) -> DataFrame:
    """Equal-width histograms of recency, capped frequency and capped spend.

    Bin b of ``bins`` spans lo..hi with lo = min + (b - 1) x step and
    hi = min + b x step (the last hi is the maximum); it holds lo <= x < hi,
    and the last bin also holds the maximum.  A constant metric uses
    value - 0.5 .. value + 0.5.  Empty bins are listed with n = 0.
    """
    caps = quantile_caps(customers, q=q)
    values = customers.select(
        F.col("Recency").cast("double").alias("Recency"),
        *[
            (F.col(c).cast("double") if caps[c] is None else F.least(F.col(c).cast("double"), F.lit(float(caps[c])))).alias(c)
            for c in ("Frequency", "Monetary")
        ],
    )
    long = values.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("x")) for m in SUMMARY_METRICS]))
    ).where(F.col("x").isNotNull())
    bounds = long.groupBy("metric").agg(F.min("x").alias("vmin"), F.max("x").alias("vmax"))
    first = F.when(F.col("vmin") == F.col("vmax"), F.col("vmin") - 0.5).otherwise(F.col("vmin"))
    last = F.when(F.col("vmin") == F.col("vmax"), F.col("vmax") + 0.5).otherwise(F.col("vmax"))
    bounds = bounds.select("metric", first.alias("first"), last.alias("last"))  # three rows

    step = (F.col("last") - F.col("first")) / bins

    def edge(i):
        return F.when(i >= bins, F.col("last")).otherwise(F.col("first") + i * step)

    # Bin by arithmetic, then correct by the exact edges so that a value on an
    # edge lands in the bin that starts there.
    guess = F.least(F.greatest(F.floor((F.col("x") - F.col("first")) / step).cast("int"), F.lit(0)), F.lit(bins - 1))
    assigned = long.join(F.broadcast(bounds), "metric").withColumn("_i", guess)
    assigned = assigned.withColumn(
        "_i", F.when(F.col("x") < edge(F.col("_i")), F.col("_i") - 1).otherwise(F.col("_i"))
    ).withColumn(
        "_i",
        F.when((F.col("_i") < bins - 1) & (F.col("x") >= edge(F.col("_i") + 1)), F.col("_i") + 1).otherwise(F.col("_i")),
    )
    counts = assigned.groupBy("metric", (F.col("_i") + 1).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select("metric", "first", "last", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        grid.join(counts, ["metric", "bin"], "left")
        .select(
            "metric",
            F.col("bin").cast("int").alias("bin"),
            edge(F.col("bin") - 1).alias("lo"),
            edge(F.col("bin")).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
        .orderBy(F.expr("array_position(array('Recency','Frequency','Monetary'), metric)"), "bin")
    )


CORRELATION_COLUMNS = ["Recency", "Frequency", "Monetary", "CLV_predicted", "R_score", "F_score", "M_score"]


def correlation_matrix(scored: DataFrame, columns=CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` (49 rows for 7).

    One aggregate computes all variances and covariances.  r is null when
    either column is constant; r(a, a) is exactly 1 otherwise, and every r is
    clamped to [-1, 1] against rounding.
    """
    cols = list(columns)
    x = {c: F.col(c).cast("double") for c in cols}
    aggs = [F.var_samp(x[c]).alias(f"v_{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            aggs.append(F.covar_samp(x[cols[i]], x[cols[j]]).alias(f"c_{i}_{j}"))
    moments = scored.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            vi, vj = F.col(f"v_{i}"), F.col(f"v_{j}")
            ok = (vi > 0) & (vj > 0)
            if i == j:
                r = F.when(ok, F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                raw = F.try_divide(F.col(f"c_{lo}_{hi}"), F.sqrt(vi) * F.sqrt(vj))
                r = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), raw)))
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.cast("double").alias("r")))
    return moments.select(F.inline(F.array(*entries)))


RFM_SUMMARY_SQL = """
WITH clean AS ({clean}),
g AS (SELECT max(InvoiceDate) AS g FROM clean),
rfm AS (
  SELECT CustomerID,
         CAST(floor((epoch((SELECT g FROM g)) - epoch(max(InvoiceDate))) / 86400) + 1 AS BIGINT) AS Recency,
         CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Frequency,
         CAST(sum(TotalPrice) AS DECIMAL(38,4)) AS Monetary
  FROM clean GROUP BY CustomerID
),
long AS (
  SELECT 'Recency' AS metric, CAST(Recency AS DECIMAL(38,4)) AS x FROM rfm
  UNION ALL SELECT 'Frequency', CAST(Frequency AS DECIMAL(38,4)) FROM rfm
  UNION ALL SELECT 'Monetary', Monetary FROM rfm
)
SELECT metric, count(x) AS count,
       round_even(avg(CAST(x AS DOUBLE)), 2) AS mean, round_even(stddev_samp(CAST(x AS DOUBLE)), 2) AS std,
       CAST(round_even(min(x), 2) AS DOUBLE) AS min,
       CAST(round_even(quantile_cont(x, 0.25), 2) AS DOUBLE) AS q25,
       CAST(round_even(quantile_cont(x, 0.5), 2) AS DOUBLE) AS q50,
       CAST(round_even(quantile_cont(x, 0.75), 2) AS DOUBLE) AS q75,
       CAST(round_even(max(x), 2) AS DOUBLE) AS max
FROM long GROUP BY metric
"""


# The reference queries above, with the cleaning rules filled in.
RFM_SUMMARY_SQL = RFM_SUMMARY_SQL.format(clean=CLEAN_LINES_SQL)


def _rfm_sql(select: str) -> str:
    from shopvalue.operators.rfm import RFM_CTES_SQL
    return "WITH " + RFM_CTES_SQL + select


CAP_AT_QUANTILE_SQL = _rfm_sql("""
, caps AS (SELECT quantile_cont(Frequency, 0.99) AS fc, quantile_cont(CAST(Monetary AS DOUBLE), 0.99) AS mc FROM rfm)
SELECT CustomerID, least(CAST(Frequency AS DOUBLE), fc) AS Frequency_capped,
       least(CAST(Monetary AS DOUBLE), mc) AS Monetary_capped
FROM rfm CROSS JOIN caps""")

RFM_HISTOGRAMS_SQL = _rfm_sql("""
, modelled AS (SELECT * FROM rfm WHERE Recency IS NOT NULL),
caps AS (SELECT quantile_cont(Frequency, 0.99) AS fc, quantile_cont(CAST(Monetary AS DOUBLE), 0.99) AS mc FROM modelled),
long AS (
  SELECT 'Recency' AS metric, CAST(Recency AS DOUBLE) AS x FROM modelled
  UNION ALL SELECT 'Frequency', least(CAST(Frequency AS DOUBLE), fc) FROM modelled, caps
  UNION ALL SELECT 'Monetary', least(CAST(Monetary AS DOUBLE), mc) FROM modelled, caps
),
bounds AS (
  SELECT metric,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo0,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi0
  FROM long GROUP BY metric
),
grid AS (
  SELECT metric, b AS bin,
         lo0 + (b - 1) * ((hi0 - lo0) / 40) AS lo,
         CASE WHEN b = 40 THEN hi0 ELSE lo0 + b * ((hi0 - lo0) / 40) END AS hi
  FROM bounds, range(1, 41) t(b)
)
SELECT g.metric, CAST(g.bin AS INTEGER) AS bin, g.lo, g.hi,
       count(l.x) AS n
FROM grid g LEFT JOIN long l
  ON l.metric = g.metric AND l.x >= g.lo AND (l.x < g.hi OR (g.bin = 40 AND l.x <= g.hi))
GROUP BY ALL""")
