"""Product names, forecasts, segment history and waits against plain Python versions."""

import collections
import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest

from shopvalue.operators import customer_timeline, history, products, repeat_purchase, seasonal
from shopvalue.schemas import RAW_SCHEMA

TX = "CustomerID string, InvoiceNo string, InvoiceDate timestamp_ntz, TotalPrice decimal(28,4), Country string"


@pytest.fixture(scope="module")
def sales():
    """Made-up clean lines over 26 months: quiet months, repeats, null invoices and dates."""
    draw = random.Random(11)
    rows = []
    for customer in range(40):
        first = draw.randrange(700)
        for _ in range(draw.choice([1, 2, 5, 12])):
            at = dt.datetime(2023, 1, 2, 9) + dt.timedelta(days=min(first + draw.randrange(400), 790), minutes=draw.randrange(600))
            invoice = draw.choice([None, f"{customer}-{draw.randrange(8)}"])
            rows.append((str(customer), invoice, draw.choice([at, at, at, at, None]), Decimal(draw.randrange(1, 9000)) / 100, draw.choice(["A", "B", None])))
    rows += rows[:20]
    rows.append(("0", "0-9", dt.datetime(2023, 1, 2, 8), Decimal("3.5"), "A"))
    rows.append(("1", "1-9", dt.datetime(2025, 2, 27, 8), Decimal("3.5"), "A"))
    return rows


def month_starts(first, last):
    month = dt.date(first.year, first.month, 1)
    while month <= last.date():
        yield month
        month = (month + dt.timedelta(days=32)).replace(day=1)


def segment(r, f, m):
    if min(r, f, m) >= 4:
        return "VIP"
    if min(r, f, m) >= 3:
        return "Loyal"
    if r >= 3 and f <= 2:
        return "Potential"
    return "At-Risk" if r <= 2 and max(f, m) >= 3 else "Lost"


def segments_at(rows):
    """Segments from all given lines, by sorting and counting."""
    latest = max(r[2] for r in rows) + dt.timedelta(days=1)
    found = {}
    for c in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == c]
        found[c] = ((latest - max(r[2] for r in own)).days, len({r[1] for r in own} - {None}), sum(r[3] for r in own))
    n = len(found)
    if n < 2:
        return {}
    edges = np.quantile(sorted(v[0] for v in found.values()), [0.2, 0.4, 0.6, 0.8])

    def rank_score(place):
        order = sorted(found, key=lambda c: (found[c][place], c))
        return {c: max(1, -(-5 * k // (n - 1))) for k, c in enumerate(order)}

    f, m = rank_score(1), rank_score(2)
    return {c: segment(5 - sum(e < found[c][0] - 1e-9 for e in edges), f[c], m[c]) for c in found}


def test_segment_history(spark, sales):
    dated = [r for r in sales if r[2]]
    expected, held = [], {}
    for month in month_starts(min(r[2] for r in dated), max(r[2] for r in dated)):
        following = (month + dt.timedelta(days=32)).replace(day=1)
        for c, now in segments_at([r for r in dated if r[2].date() < following]).items():
            if held.get(c, (None,))[0] != now:
                if c in held:
                    expected.append((c, *held[c], following))
                held[c] = (now, following)
    expected += [(c, *h, None) for c, h in held.items()]
    found = customer_timeline.segment_history(spark.createDataFrame(sales, TX).repartition(3)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_time_to_next_purchase(spark, sales):
    segments = {str(c): "VIP" if c % 3 else "Lost" for c in range(40)}
    latest = max(r[2] for r in sales if r[2]).date()
    waits = collections.defaultdict(list)
    for c, s in segments.items():
        days = sorted({r[2].date() for r in sales if r[0] == c and r[2]})
        waits[s] += [((b - a).days, True) for a, b in zip(days, days[1:])] + [((latest - d).days, False) for d in days[-1:]]
    expected = []
    for s in sorted(waits):
        away = 1.0
        for days in sorted({d for d, back in waits[s] if back}):
            waiting, returned = sum(d >= days for d, _ in waits[s]), waits[s].count((days, True))
            away *= 1 - returned / waiting
            expected.append((s, days, waiting, returned, pytest.approx(1 - away)))
    found = customer_timeline.time_to_next_purchase(
        spark.createDataFrame(sales, TX), spark.createDataFrame(list(segments.items()), "CustomerID string, Segment string")
    )
    assert [tuple(r) for r in found.collect()] == expected


def test_seasonal_forecast(spark, sales):
    dated = [r for r in sales if r[2]]
    months = list(month_starts(min(r[2] for r in dated), max(r[2] for r in dated)))
    expected = {}
    for country in ("A", "B", None):
        y = [float(sum(r[3] for r in dated if r[4] == country and r[2].date().replace(day=1) == m)) for m in months]
        level, season = sum(y[:12]) / 12, [v - sum(y[:12]) / 12 for v in y[:12]]
        trend = (sum(y[12:24]) / 12 - level) / 12
        for v in y[12:]:
            before, offset = level, season[-12]
            level = 0.3 * (v - offset) + 0.7 * (level + trend)
            trend = 0.1 * (level - before) + 0.9 * trend
            season.append(0.3 * (v - level) + 0.7 * offset)
        for h in range(1, 13):
            place = months[-1].month - 1 + h
            expected[country, f"{months[-1].year + place // 12}-{place % 12 + 1:02}"] = max(0.0, level + h * trend + season[-12:][h - 1])
    df = spark.createDataFrame(sales, TX)
    found = {(r.Country, r.month): r.forecast for r in seasonal.seasonal_revenue_forecast(df).collect()}
    assert found == pytest.approx(expected)
    with pytest.raises(ValueError, match="24 months"):
        seasonal.seasonal_revenue_forecast(df.where("InvoiceDate < '2024-06-01'"))


def test_product_names(spark):
    texts = [("A", "Red  MUG"), ("A", "RED mug "), ("A", "red mug"), ("A", "RED mug "), ("A", "blue mug"), ("A", None), ("A", "?"),
             ("B", "??"), ("B", None), ("C", "b one"), ("C", "A two"), (None, "lost"), ("D", "Crème"), ("D", "CRÈME"), ("D", "Crème")]
    raw = spark.createDataFrame([("1", c, d, 1, "2023-01-02 10:00:00", 1.0, "7", "France") for c, d in texts], RAW_SCHEMA)
    found = sorted(map(tuple, products.merged_product_names(raw).collect()))
    assert found == [("A", "RED mug", 7, 5), ("B", None, 2, 1), ("C", "A two", 2, 2), ("D", "Crème", 3, 2)]


def test_likelihood_matches_its_formula():
    r, alpha, a, b = p = (0.8, 20.0, 0.9, 2.5)

    def plain(x, last, age):
        lead = math.gamma(r + x) / math.gamma(r) * alpha**r * math.gamma(a + b) * math.gamma(b + x) / (math.gamma(b) * math.gamma(a + b + x))
        return math.log(lead * ((alpha + age) ** -(r + x) + (x > 0) * a / (b + x - 1) * (alpha + last) ** -(r + x)))

    cells = np.array([(0, 0, 0), (0, 0, 90), (1, 10, 90), (6, 80, 90)], float).T
    found = repeat_purchase.log_likelihood(np.array(p), *cells)
    assert found[0] == pytest.approx([plain(*c) for c in cells.T], abs=1e-9)
    for i in range(4):
        up, down = (repeat_purchase.log_likelihood(np.exp(np.log(p) + s * np.eye(4)[i]), *cells)[0] for s in (1e-5, -1e-5))
        assert found[i + 1] == pytest.approx((up - down) / 2e-5, abs=1e-6)


def test_model_recovers_its_own_customers(spark):
    draw = np.random.default_rng(2)
    rows = []
    for i in range(4000):  # made-up customers that behave as the model says
        rate, leave, age = draw.gamma(1.2, 1 / 30), draw.beta(1.5, 4.0), int(draw.integers(200, 600))
        t, x, last = 0.0, 0, 0.0
        while rate > 0 and (t := t + draw.exponential(1 / rate)) < age:
            x, last = x + 1, t
            if draw.random() < leave:
                break
        rows.append((x, int(last), age))
    df = spark.createDataFrame(rows, "repeat_purchases long, last_day int, age_days int")
    model = repeat_purchase.fit_repeat_model(df)
    assert model.r == pytest.approx(1.2, rel=0.2) and model.alpha == pytest.approx(30, rel=0.25)
    assert model.a / (model.a + model.b) == pytest.approx(1.5 / 5.5, rel=0.2)
    x, last, age = (np.array(c, float) for c in zip(*rows))
    slope = repeat_purchase.log_likelihood(np.array([model.r, model.alpha, model.a, model.b]), x, last, age)[1:].sum(1)
    assert np.abs(slope).max() < 1e-3


def test_expected_purchases_equal_simulated_ones():
    model = repeat_purchase.RepeatModel(1.2, 30.0, 1.5, 4.0, 0.0)
    alive, purchases = repeat_purchase.outlook(model, np.array([0.0]), np.array([0.0]), np.array([0.0]), 200)
    draw = np.random.default_rng(5)
    counts = []
    for rate, leave in zip(draw.gamma(1.2, 1 / 30, 40_000), draw.beta(1.5, 4.0, 40_000)):
        counts.append(min(draw.poisson(rate * 200), draw.geometric(max(leave, 1e-12))))
    assert alive[0] == 1 and purchases[0] == pytest.approx(np.mean(counts), rel=0.03)
    often = repeat_purchase.outlook(model, np.array([400.0]), np.array([700.0]), np.array([701.0]), 90)
    assert 0 < often[0][0] <= 1 and 0 < often[1][0] < 90 * 401.2 / 731


def test_win_back_alerts(spark):
    def day(n):
        return dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=n)

    bought = {"a": [0, 60, 121, 121], "b": [100], "c": [141], "d": [0]}
    purchases = spark.createDataFrame([(c, day(n)) for c, days in bought.items() for n in days], "CustomerID string, InvoiceDate timestamp_ntz")
    vips = spark.createDataFrame([(c, Decimal("2.50")) for c in "abc"], "CustomerID string, CLV_predicted decimal(18,2)")
    latest = spark.createDataFrame([(day(160),)], "InvoiceDate timestamp_ntz")
    found = history.win_back_alerts(purchases, latest, vips).collect()
    assert sorted(tuple(r)[:4] for r in found) == [("a", day(60), day(120), day(121)), ("b", day(100), day(160), None)]


def test_retention_campaign(spark):
    churn = spark.createDataFrame([("1", 0.5), ("2", 0.5), ("3", 0.1)], "CustomerID string, churn_probability double")
    scored = spark.createDataFrame([("1", "VIP", 10.0), ("2", "Lost", 10.0), ("3", "VIP", 90.0)], "CustomerID string, Segment string, CLV_predicted double")
    offers = spark.createDataFrame([("1", "X", 0.5), ("1", "B", 0.9), ("1", "A", 0.9)], "CustomerID string, StockCode string, confidence double")
    assert [tuple(r) for r in history.retention_campaign(churn, scored, offers).collect()] == [
        ("3", "VIP", 0.1, 90.0, 9.0, None), ("1", "VIP", 0.5, 10.0, 5.0, "A"), ("2", "Lost", 0.5, 10.0, 5.0, None)
    ]
