"""Distributed ordinal ranks and exact order statistics.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  Here a global order is computed the way a distributed sort does it:
rows are range-partitioned on the full sort key (ties broken by the key's
last columns, so a value shared by a third of all rows still spreads over
many ranges), sorted within each range, numbered locally, and shifted by the
sizes of the ranges before them.  The sampled ranges are not repeatable, so
the numbered rows are materialised once (Parquet in the checkpoint folder)
before they are read twice.  Only one count per range reaches the driver.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopvalue.session import checkpoint

_POS = "_rank_pos"
_BUCKET = "_rank_bucket"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(
    df: DataFrame,
    order_by: list[Column],
    rank_col: str = "rank",
    num_buckets: int | None = None,
) -> tuple[DataFrame, int]:
    """Number the rows of ``df`` 1..n in the order ``order_by``.

    ``order_by`` must be a total order for the ranks to be repeatable (end it
    with a unique key).  Returns the ranked frame, with every input column and
    ``rank_col``, and n.
    """
    # without a number, adaptive execution sizes the ranges to the data
    ranged = df.repartitionByRange(num_buckets, *order_by) if num_buckets else df.repartitionByRange(*order_by)
    tagged = checkpoint(ranged.sortWithinPartitions(*order_by).withColumn(_POS, F.monotonically_increasing_id()))
    bucket = F.shiftright(F.col(_POS), _LOCAL_BITS)
    local = F.col(_POS).bitwiseAND((1 << _LOCAL_BITS) - 1)

    sizes = sorted(
        (r[0], r[1]) for r in tagged.groupBy(bucket.alias(_BUCKET)).count().collect()
    )
    offsets, running = [], 0
    for b, size in sizes:
        offsets.append((b, running))
        running += size
    offset_schema = T.StructType(
        [T.StructField(_BUCKET, T.LongType(), False), T.StructField("_rank_offset", T.LongType(), False)]
    )
    offset_df = df.sparkSession.createDataFrame(offsets, offset_schema)

    ranked = (
        tagged.withColumn(_BUCKET, bucket)
        .join(F.broadcast(offset_df), _BUCKET)  # one row per range
        .withColumn(rank_col, F.col("_rank_offset") + local + 1)
        .drop(_POS, _BUCKET, "_rank_offset")
    )
    return ranked, running


def values_at_ranks(df: DataFrame, value: str, tiebreak: str, positions) -> tuple[dict[int, tuple], int]:
    """The (value, tiebreak) pairs at the ranks that ``positions(n)`` names, and n.

    Only these two columns are sorted, and only the named rows reach the driver.
    """
    pairs = df.where(F.col(value).isNotNull()).select(value, tiebreak)
    ranked, n = global_rank(pairs, [F.asc(value), F.asc(tiebreak)], "_rank")
    wanted = sorted(set(positions(n))) if n else []
    rows = ranked.where(F.col("_rank").isin(wanted)).select("_rank", value, tiebreak).collect() if wanted else []
    return {r[0]: (r[1], r[2]) for r in rows}, n


def exact_quantiles(df: DataFrame, value: str, probs: list[float], tiebreak: str) -> dict[float, Decimal | float | None]:
    """Exact quantiles of a numeric column, interpolated linearly at position p(n - 1).

    The interpolation is done in decimals, so a quantile halfway between two
    values is exactly that; quantiles of a decimal column are returned as such.
    """
    def neighbours(n: int) -> list[int]:
        return [int(Decimal(str(p)) * (n - 1)) + 1 + i for p in probs for i in (0, 1) if int(Decimal(str(p)) * (n - 1)) + i < n]

    found, n = values_at_ranks(df, value, tiebreak, neighbours)
    out: dict[float, Decimal | float | None] = {}
    for p in probs:
        if not n:
            out[p] = None
            continue
        place = Decimal(str(p)) * (n - 1)
        kind = type(found[int(place) + 1][0])
        low = Decimal(str(found[int(place) + 1][0]))
        high = Decimal(str(found[min(int(place) + 2, n)][0]))
        exact = low + (high - low) * (place - int(place))
        out[p] = exact if kind is Decimal else float(exact)
    return out


def kth_smallest_key(df: DataFrame, key: Column, k: int, step: int = 4) -> str:
    """The k-th smallest (1-based) value of a string key that starts with a hash.

    Keys whose leading characters are spread evenly (hex digests) are counted
    by prefix, and the prefix that holds the k-th key is refined until all its
    keys are equal.  Each round brings at most 16^step prefix counts to the
    driver; no full sort of the data is needed.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    keyed = df.select(key.alias("_key"))
    length, remaining = 0, k
    while True:
        length += step
        by_prefix = keyed.groupBy(F.substring("_key", 1, length).alias("_p"))
        for prefix, count, low, high in sorted(by_prefix.agg(F.count("*"), F.min("_key"), F.max("_key")).collect()):
            if count >= remaining:
                break
            remaining -= count
        else:
            raise ValueError(f"fewer than {k} keys")
        if low == high:
            return low
        keyed = keyed.where(F.substring("_key", 1, length) == F.lit(prefix))
