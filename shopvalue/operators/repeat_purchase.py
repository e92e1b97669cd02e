"""What customers will buy next, allowing for those who have left unnoticed.

The BG/NBD model: each customer buys at a rate of their own, gamma distributed
over customers, and after every repeat purchase leaves for good with a chance of
their own, beta distributed.  Three numbers say all that the model needs of a
customer, so the likelihood is summed over their distinct combinations, however
many customers there are.  Spark evaluates it for several parameter sets at
once, and Newton steps climb to its maximum.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.session import checkpoint

log = logging.getLogger("shopvalue")

# The likelihood runs on executors; it is sent there by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_START = np.log([1.0, 50.0, 1.0, 2.0])
_STEP = 1e-4  # apart on the log scale, for second derivatives
_SHIFT = 10  # the asymptotic series below are exact to rounding beyond this


def _log_gamma(z: np.ndarray) -> np.ndarray:
    """ln Γ(z) for positive z."""
    far = z + _SHIFT
    series = 1 / (12 * far) - 1 / (360 * far**3) + 1 / (1260 * far**5) - 1 / (1680 * far**7)
    out = (far - 0.5) * np.log(far) - far + 0.5 * np.log(2 * np.pi) + series
    for k in range(_SHIFT):
        out = out - np.log(z + k)
    return out


def _digamma(z: np.ndarray) -> np.ndarray:
    """The derivative of ln Γ(z) for positive z."""
    far = z + _SHIFT
    out = np.log(far) - 1 / (2 * far) - 1 / (12 * far**2) + 1 / (120 * far**4) - 1 / (252 * far**6) + 1 / (240 * far**8)
    for k in range(_SHIFT):
        out = out - 1 / (z + k)
    return out


def log_likelihood(parameters: np.ndarray, x: np.ndarray, last: np.ndarray, age: np.ndarray) -> np.ndarray:
    """Each customer's log-likelihood and its derivatives by the logarithms of r, α, a and b, as five rows."""
    r, alpha, a, b = parameters
    repeats = x > 0
    after = np.maximum(b + x - 1, 1e-300)
    stayed = -(r + x) * np.log(alpha + age)
    left = np.where(repeats, np.log(a) - np.log(after) - (r + x) * np.log(alpha + last), -np.inf)
    either = np.logaddexp(stayed, left)
    gone = np.exp(left - either)
    here = 1 - gone
    value = (
        _log_gamma(r + x) - _log_gamma(r) + r * np.log(alpha)
        + _log_gamma(a + b) + _log_gamma(b + x) - _log_gamma(b) - _log_gamma(a + b + x) + either
    )
    both = _digamma(a + b) - _digamma(a + b + x)
    return np.stack([
        value,
        r * (_digamma(r + x) - _digamma(r) + np.log(alpha) - here * np.log(alpha + age) - gone * np.log(alpha + last)),
        r - alpha * (r + x) * (here / (alpha + age) + gone / (alpha + last)),
        a * both + gone,
        b * (both + _digamma(b + x) - _digamma(b) - np.where(repeats, gone / after, 0.0)),
    ])


@dataclass
class RepeatModel:
    """The fitted parameters: r and alpha of the buying rates, a and b of the chances of leaving."""

    r: float
    alpha: float
    a: float
    b: float
    log_likelihood: float


def _evaluate(cells: DataFrame, points: np.ndarray) -> np.ndarray:
    """Sums over all customers of the five figures of :func:`log_likelihood`, for each point."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(points), 5))
        for batch in batches:
            x, last, age, n = (column.to_numpy().astype(float) for column in batch.columns)
            total += [(log_likelihood(np.exp(p), x, last, age) * n).sum(1) for p in points]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], ["place", "part"]
        )

    rows = cells.mapInArrow(add_up, "place int, part double").groupBy("place").agg(F.sum("part").alias("total")).collect()
    out = np.zeros(len(points) * 5)
    for row in rows:
        out[row["place"]] = row["total"]
    return out.reshape(len(points), 5)


def fit_repeat_model(customers: DataFrame, most_steps: int = 60) -> RepeatModel:
    """Fit the model to ``repeat_purchases``, ``last_day`` and ``age_days`` by maximum likelihood."""
    numbers = ["repeat_purchases", "last_day", "age_days"]
    cells = checkpoint(customers.groupBy(*numbers).agg(F.count("*").alias("n")))
    total = max(1, cells.agg(F.sum("n")).first()[0] or 0)
    at, shifts = _START, _STEP * np.eye(4)
    for _ in range(most_steps):
        found = _evaluate(cells, np.concatenate([[at], at + shifts, at - shifts])) / total
        slope, value = found[0, 1:], found[0, 0]
        curvature = (found[1:5, 1:] - found[5:, 1:]) / (2 * _STEP)
        bends, directions = np.linalg.eigh((curvature + curvature.T) / 2)
        step = directions @ ((directions.T @ slope) / np.maximum(np.abs(bends), 1e-6))
        step *= min(1.0, 2 / max(np.abs(step).max(), 1e-300))
        if np.abs(step).max() < 1e-9:
            break
        lengths = 0.5 ** np.arange(8)
        tried = _evaluate(cells, at + lengths[:, None] * step)[:, 0] / total
        best = int(np.argmax(tried))
        if tried[best] <= value:
            break
        at = at + lengths[best] * step
    return RepeatModel(*map(float, np.exp(at)), float(value * total))


def outlook(model: RepeatModel, x: np.ndarray, last: np.ndarray, age: np.ndarray, days: float) -> tuple[np.ndarray, np.ndarray]:
    """The chance that each customer is still there, and their expected purchases in the next ``days``."""
    r, alpha, b = model.r, model.alpha, model.b
    a = model.a if abs(model.a - 1) > 1e-7 else 1 + 1e-7
    after = np.maximum(b + x - 1, 1e-300)
    odds = np.where(x > 0, np.exp(np.log(a) - np.log(after) + (r + x) * np.log((alpha + age) / (alpha + last))), 0.0)
    alive = 1 / (1 + odds)
    # Gauss's hypergeometric series in the form whose terms stay small for frequent buyers
    z, bottom = days / (alpha + age + days), a + b + x - 1
    term = series = np.ones_like(z)
    for k in range(100_000):
        term = term * (bottom - r - x + k) * (a - 1 + k) / ((bottom + k) * (k + 1)) * z
        series = series + term
        if np.abs(term).max(initial=0.0) < 1e-16:
            break
    return alive, alive * bottom / (a - 1) * (1 - (1 - z) ** (a - 1) * series)


def buying_days(tx: DataFrame) -> DataFrame:
    """Per customer: days with a purchase after the first one, days from the first
    purchase to the last and to the latest of any customer, and spend per buying day."""
    days = tx.where(F.col("InvoiceDate").isNotNull()).groupBy("CustomerID", F.to_date("InvoiceDate").alias("day")).agg(
        F.sum("TotalPrice").alias("spend")
    )
    customers = checkpoint(days.groupBy("CustomerID").agg(
        F.count("*").alias("n"), F.min("day").alias("first"), F.max("day").alias("last"), F.sum("spend").alias("spend")
    ))
    latest = customers.agg(F.max("last")).first()[0]
    return customers.select(
        "CustomerID",
        (F.col("n") - 1).alias("repeat_purchases"),
        F.datediff("last", "first").alias("last_day"),
        F.datediff(F.lit(latest).cast("date"), "first").alias("age_days"),
        (F.col("spend").cast("double") / F.col("n")).alias("value"),
    )


def repeat_purchase_value(tx: DataFrame, days: int = 90) -> tuple[DataFrame, RepeatModel]:
    """What each customer will spend in the next ``days``, and the fitted model.

    A purchase is a day on which the customer bought something.  Who has no
    repeat purchase counts as still there, as the model has it.
    """
    customers = buying_days(tx)
    model = fit_repeat_model(customers)
    log.info("repeat purchases: r %g, alpha %g, a %g, b %g, log-likelihood %.6f",
             model.r, model.alpha, model.a, model.b, model.log_likelihood)

    def foresee(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, last, age, value = (column.to_numpy().astype(float) for column in batch.columns[1:])
            alive, purchases = outlook(model, x, last, age, days)
            found = {"p_alive": alive, "expected_purchases": purchases, "expected_value": purchases * value}
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], *map(pa.array, found.values())], [*batch.schema.names[:4], *found]
            )

    schema = ("CustomerID string, repeat_purchases long, last_day int, age_days int, "
              "p_alive double, expected_purchases double, expected_value double")
    return customers.mapInArrow(foresee, schema), model
