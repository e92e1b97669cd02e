"""Whiten embedding vectors: project them on the main directions of their spread, each scaled to variance 1.

The directions are the eigenvectors of the vectors' covariance, but that matrix
is never handed to an eigenvalue solver.  It is factored by a Cholesky
decomposition that takes the largest remaining variance first, and the columns
of the triangular factor are then rotated in pairs until all are at right
angles.  Their squared lengths are the eigenvalues and their directions the
components.  Working on the factor keeps small eigenvalues exact that squaring
would lose.

Spark sums the vectors and, once the mean is known, their products; only these
sums, whose number depends on the vectors' length alone, reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.llm.shared import columns_ddl
from shopvalue.llm.vectors import finite_vectors, matrix
from shopvalue.session import checkpoint, ship_package
from shopvalue.tables import read_table

STEPS = 256  # vectors are rounded down to this many steps per unit
COMPONENTS = 4
_FARTHEST = 2**40  # entries further from zero than so many steps are held there
_DIGITS = 10**38  # a decimal column holds numbers below this


def factor(covariance: np.ndarray) -> np.ndarray:
    """L with L·Lᵀ = ``covariance``, one column per independent direction.

    Each step takes the dimension with the largest variance left; it ends when
    what is left is rounding error.
    """
    left = np.diag(covariance).astype(float).copy()
    size = len(left)
    smallest = size * np.finfo(float).eps * max(left.max(initial=0.0), 0.0)
    columns = np.zeros((size, size))
    for rank in range(size):
        pivot = int(np.argmax(left))
        if left[pivot] <= smallest:
            return columns[:, :rank]
        column = covariance[:, pivot] - columns[:, :rank] @ columns[pivot, :rank]
        column /= np.sqrt(left[pivot])
        columns[:, rank] = column
        left = left - column**2
        left[pivot] = 0.0
    return columns


def _pairings(size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rounds in which every column is paired once, so that all pairs occur."""
    players = np.arange(size + size % 2)
    half = len(players) // 2
    for _ in range(len(players) - 1):
        left, right = players[:half], players[half:][::-1]
        real = (left < size) & (right < size)
        yield left[real], right[real]
        players = np.concatenate([players[:1], players[-1:], players[1:-1]])


def rotate_apart(columns: np.ndarray, most_sweeps: int = 40) -> np.ndarray:
    """Rotate pairs of columns until all are at right angles (one-sided Jacobi)."""
    columns = columns.copy()
    for _ in range(most_sweeps):
        largest = 0.0
        for i, j in _pairings(columns.shape[1]):
            a, b = columns[:, i], columns[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            scale = np.sqrt(aa * bb)
            cosine = np.abs(np.divide(ab, scale, out=np.zeros_like(ab), where=scale > 0))
            turn = cosine > 1e-15
            largest = max(largest, cosine.max(initial=0.0))
            ratio = np.divide(bb - aa, 2 * ab, out=np.zeros_like(ab), where=turn)
            tangent = np.where(turn, np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio)), 0.0)
            cos = 1 / np.hypot(1.0, tangent)
            sin = cos * tangent
            columns[:, i], columns[:, j] = cos * a - sin * b, sin * a + cos * b
        if largest < 1e-14:
            break
    return columns


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a covariance in falling order, and its unit eigenvectors as columns.

    Directions without variance are left out.
    """
    rotated = rotate_apart(factor(covariance))
    lengths = np.sqrt((rotated**2).sum(0))
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    return lengths[order] ** 2, rotated[:, order] / lengths[order]


@dataclass
class Whitening:
    """What :func:`fit` found; small enough to travel with each task."""

    n: int  # distinct vectors
    sums: list[int]  # per dimension, exact
    components: np.ndarray  # one column per component
    values: np.ndarray  # the variance along each component
    explained: np.ndarray  # its share of all variance
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.n for s in self.sums])
        return (x - mean) @ self.components / np.sqrt(self.values)


def _summed_products(vectors: DataFrame, length: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of v·vᵀ, where v is what ``centred`` makes of the vector."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                v = centred(matrix(batch.column(0), length))
                total = v.T @ v if total is None else total + v.T @ v
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())], ["i", "j", "product"]
            )

    cells = vectors.mapInArrow(products, "i int, j int, product double").groupBy("i", "j").agg(F.sum("product").alias("product"))
    found = cells.toPandas()
    size = int(found["i"].max()) + 1
    out = np.zeros((size, size))
    out[found["i"], found["j"]] = found["product"]
    return out


def on_grid(column: str, steps: int = STEPS) -> Column:
    """The vector's entries in whole steps, rounded down."""
    far = float(_FARTHEST)
    return F.transform(column, lambda c: F.floor(F.greatest(F.lit(-far), F.least(F.lit(far), c.cast("double") * steps))).cast("long"))


def fit(grid: DataFrame, length: int, most: int = COMPONENTS) -> Whitening | None:
    """Find the components of the distinct vectors of ``grid``, its only column.

    Every distinct vector counts once, however often it occurs.  None is
    returned for an empty table; a table without spread has no components.
    """
    ship_package(grid.sparkSession)
    distinct = checkpoint(grid.toDF("x").distinct())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sums = matrix(batch.column(0), length).sum(0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(length), pa.int32()), pa.array(sums), pa.array(np.full(length, batch.num_rows))], ["i", "part", "n"]
                )

    parts = distinct.mapInArrow(add_up, "i int, part long, n long")
    rows = parts.groupBy("i").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).orderBy("i").collect()
    if not rows:
        return None
    n, sums = rows[0]["n"], [int(r["total"]) for r in rows]
    mean = np.array([s / n for s in sums])
    covariance = _summed_products(distinct, length, lambda x: x - mean) / n
    values, components = principal_components(covariance)
    found = Whitening(n, sums, components[:, :most], values[:most], values[:most] / max(np.trace(covariance), 1e-300))
    if len(found.values):
        spread = _summed_products(distinct, length, found.project) / n
        found.identity_error = float(np.abs(spread - np.eye(len(spread))).max())
    return found


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Squared distances from the mean, times n²: whole numbers without rounding."""
    farthest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    if farthest**2 * len(sums) < 2**63:
        return pa.array(((n * x - np.array(sums, np.int64)) ** 2).sum(1)).cast(pa.decimal128(38, 0))
    exact = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(1)
    return pa.array([Decimal(v) if v < _DIGITS else None for v in exact], pa.decimal128(38, 0))


def whiten(rows: DataFrame, column: str = "embedding", most: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """Add the whitened vector and the figures of the fit to each row.

    Entries are first rounded down to whole steps, ``steps`` to a unit.  New
    columns (earlier ones of these names are replaced): ``whitened``, one number
    per component, largest variance first; ``explained``, each component's share
    of all variance; ``n``, the distinct vectors that were fitted;
    ``deviation``, the squared distance of n times the vector from the sum of
    all, a whole number (null beyond 38 digits); ``identity_error``, how far the
    whitened vectors' covariance is from the identity.

    Rows are left out as :func:`~shopvalue.llm.vectors.finite_vectors` says.
    There are fewer components than asked for if the vectors have fewer
    directions, and none if all are equal.  Other columns are kept.
    """
    new = "whitened array<double>, explained array<double>, n long, deviation decimal(38,0), identity_error double"
    kept = rows.drop("whitened", "explained", "n", "deviation", "identity_error")
    whole, length = finite_vectors(kept, column)
    model = fit(whole.select(on_grid(column, steps)), length, most) if length else None
    if model is None:
        return kept.where("false").selectExpr("*", *(f"cast(null as {c.split(' ', 1)[1]}) as {c.split()[0]}" for c in new.split(", ")))
    grid = next(name for name in (f"_grid{i}" for i in range(len(kept.columns) + 1)) if name not in kept.columns)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(batch.num_columns - 1), length)
            z = model.project(x)
            offsets = np.arange(len(x) + 1, dtype=np.int32) * z.shape[1]
            added = [
                pa.ListArray.from_arrays(offsets, pa.array(z.ravel())),
                pa.ListArray.from_arrays(offsets, pa.array(np.tile(model.explained, len(x)))),
                pa.array(np.full(len(x), model.n)),
                _deviations(x, model.n, model.sums),
                pa.array(np.full(len(x), model.identity_error)),
            ]
            names = [*batch.schema.names[:-1], "whitened", "explained", "n", "deviation", "identity_error"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], names)

    return whole.withColumn(grid, on_grid(column, steps)).mapInArrow(project, f"{columns_ddl(kept)}, {new}")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first components of every stored embedding, one row each.

    ``deviation`` is null where it exceeds a long.
    """
    rows = whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    parts = rows.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("_at", "_part"))
    return parts.selectExpr(
        "vec_id", "_at + 1 as component", "n", "try_cast(deviation as long) as deviation",
        "_part.whitened as whitened", "_part.explained as explained", "identity_error",
    )
