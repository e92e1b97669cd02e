"""Value model, split, ranking and statistics on constructed inputs."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopvalue.operators import model, ranking, statistics

RFM_DDL = "CustomerID string, Recency bigint, Frequency bigint, Monetary decimal(38,4)"


def grid(spark):
    rows = []
    for i, r in enumerate(range(1, 6)):
        for j, f in enumerate(range(1, 6)):
            x1, x2 = i / 4, j / 4
            spend = math.expm1(2 - x1 + 3 * x2)
            rows.append((f"c{i}{j}", r, f, Decimal(f"{spend:.4f}")))
    return spark.createDataFrame(rows, RFM_DDL)


def test_grid_recovers_exact_plane(spark):
    training = model.train_clv_model(grid(spark))
    m = training.model
    assert m.intercept == pytest.approx(2, abs=1e-4)
    assert m.coefficients[0] == pytest.approx(-1, abs=1e-4)
    assert m.coefficients[1] == pytest.approx(3, abs=1e-4)
    metrics = training.metrics.first()
    assert metrics.r2 == pytest.approx(1.0, abs=1e-4)
    assert training.holdout.count() == 5  # ceil(0.2 x 25)


def test_closed_form_matches_mllib(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rows = [(str(i), (i * 7) % 50 + 1, (i * 3) % 11 + 1, Decimal(((i * 13) % 97) + 1)) for i in range(200)]
    customers = spark.createDataFrame(rows, RFM_DDL)
    training = model.train_clv_model(customers)
    train = training.customers.where(~F.col("is_test"))
    vec = VectorAssembler(inputCols=["Recency_scaled", "Frequency_scaled"], outputCol="features").transform(train)
    lr = LinearRegression(featuresCol="features", labelCol="CLV_actual", solver="normal", regParam=0.0).fit(vec)
    assert training.model.intercept == pytest.approx(lr.intercept, abs=1e-8)
    assert training.model.coefficients == pytest.approx(list(lr.coefficients), abs=1e-8)


def test_constant_feature_fails(spark):
    rows = [(str(i), 5, i, Decimal(i + 1)) for i in range(20)]
    with pytest.raises(ValueError, match="not unique"):
        model.train_clv_model(spark.createDataFrame(rows, RFM_DDL))


def test_negative_prediction_is_zero(spark):
    df = spark.createDataFrame([(-3.0,), (1.0,)], "p double")
    got = [r[0] for r in df.select(model.to_currency(F.col("p"))).collect()]
    assert got[0] == 0.0 and got[1] == pytest.approx(math.e - 1)


def test_split_is_order_free_and_sized(spark):
    rows = [(str(i), 1, 1, Decimal(1)) for i in range(103)]
    a = model.add_test_flag(spark.createDataFrame(rows, RFM_DDL))
    b = model.add_test_flag(spark.createDataFrame(rows[::-1], RFM_DDL).repartition(7))
    assert a.where("is_test").count() == 21
    assert sorted(a.collect()) == sorted(b.collect())


def test_split_matches_md5_order(spark):
    import hashlib

    ids = [str(i) for i in range(57)] + ["", " x", "Ä"]
    df = spark.createDataFrame([(c, 1, 1, Decimal(1)) for c in ids], RFM_DDL)
    got = {r.CustomerID for r in model.add_test_flag(df).where("is_test").collect()}
    order = sorted(ids, key=lambda c: (hashlib.md5(f"42:{c}".encode()).hexdigest(), c))
    assert got == set(order[: math.ceil(0.2 * len(ids))])


def test_global_rank_is_a_permutation(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 3).alias("v"))
    ranked, n = ranking.global_rank(df.repartition(5), [F.asc("v"), F.asc("k")], "r", num_buckets=7)
    rows = ranked.collect()
    assert n == 1000 and sorted(r.r for r in rows) == list(range(1, 1001))
    expected = sorted(((r.v, r.k) for r in rows))
    assert [(r.v, r.k) for r in sorted(rows, key=lambda r: r.r)] == expected


def test_exact_quantiles(spark):
    df = spark.createDataFrame([(float(x), str(x)) for x in [5, 1, 3, 2, 4]], "x double, id string")
    q = ranking.exact_quantiles(df, "x", [0.25, 0.5, 0.99], tiebreak="id")
    assert q[0.25] == 2.0 and q[0.5] == 3.0 and q[0.99] == pytest.approx(4.96)


def test_histogram_bins(spark):
    rows = [(str(i), i, 1, Decimal(1)) for i in range(41)]
    hist = statistics.rfm_histograms(spark.createDataFrame(rows, RFM_DDL)).where("metric = 'Recency'").collect()
    assert len(hist) == 40
    assert [r.n for r in hist] == [1] * 39 + [2]
    const = [r for r in statistics.rfm_histograms(spark.createDataFrame(rows, RFM_DDL)).collect()
             if r.metric == "Frequency"]
    assert sum(r.n for r in const) == 41 and const[0].lo == 0.5 and const[-1].hi == 1.5


def test_correlation_constant_column_is_null(spark):
    cols = statistics.CORRELATION_COLUMNS
    rows = [tuple([float(i), float(2 * i), float(i * i), 1.0, float(i % 3), float(-i), float(i)]) for i in range(10)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    r = {(x.col_a, x.col_b): x.r for x in statistics.correlation_matrix(df).collect()}
    assert len(r) == 49
    assert r[("Recency", "Recency")] == 1.0 and r[("Recency", "Frequency")] == pytest.approx(1.0)
    assert r[("CLV_predicted", "Recency")] is None and r[("CLV_predicted", "CLV_predicted")] is None
    assert r[("Recency", "F_score")] == pytest.approx(-1.0)
    assert all(v is None or -1 <= v <= 1 for v in r.values())


def test_top_customers_ties_by_id_text(spark):
    from shopvalue.operators import charts

    ids = [str(i) for i in range(1, 12)]  # '1', '10', '11', '2', ... in text order
    scored = spark.createDataFrame([(c, 500.0, "VIP") for c in ids], "CustomerID string, CLV_predicted double, Segment string")
    got = [r.CustomerID for r in charts.top_customers(scored).collect()]
    assert got == sorted(ids)[:10]


def test_constant_feature_scales_to_zero(spark):
    df = spark.createDataFrame([(str(i), 7, i, Decimal(1)) for i in range(5)], RFM_DDL)
    scaler = model.MinMaxScaler.fit(df, ["Recency", "Frequency"])
    rows = scaler.transform(df).orderBy("Frequency").collect()
    assert [r.Recency_scaled for r in rows] == [0.0] * 5
    assert [r.Frequency_scaled for r in rows] == [0.0, 0.25, 0.5, 0.75, 1.0]
