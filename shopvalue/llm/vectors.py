"""What the operators on embedding vectors share: which rows take part, and reading them in tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _finite(column: str) -> Column:
    """True for a vector without null, infinite or undefined entries; never null."""
    entries = F.forall(column, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.coalesce(entries, F.lit(False)) & (F.size(column) > 0)


def finite_vectors(rows: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The rows whose vector is whole, and its length (0 for an empty table).

    Left out are null and empty vectors, those with null, infinite or undefined
    entries, and those whose length is not the commonest one (of two equally
    common lengths, the longer counts).
    """
    whole = rows.where(_finite(column))
    lengths = whole.groupBy(F.size(column).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if most is None:
        return whole, 0
    return whole.where(F.size(column) == most["length"]), most["length"]


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """An Arrow column of equally long vectors without nulls, as a matrix."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, length)
