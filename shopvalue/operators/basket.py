"""Basket analysis: frequent product sets and association rules.

Baskets are the distinct stock codes of each invoice, collected per invoice
(a group bounded by the product catalogue, not by the data).  Frequent sets
grow by one code a round: each task marks in bits which of its baskets hold a
code, and counts a candidate set by the bits that its codes share.  Rules are
derived from the frequent sets with DataFrame joins, so confidence, support and
lift are computed from exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.session import checkpoint, ship_package

SETS_AT_ONCE = 4096  # candidate sets counted in one go


def baskets(tx: DataFrame) -> DataFrame:
    """One row per distinct non-null invoice: the set of its distinct stock codes."""
    return (
        tx.where(F.col("InvoiceNo").isNotNull())
        .groupBy("InvoiceNo")
        .agg(F.array_sort(F.collect_set("StockCode")).alias("items"))
    )


def holders(items: pa.ListArray, names: list[str]) -> np.ndarray:
    """For each code in ``names`` a row of bits: which of the lists hold it."""
    code = pc.fill_null(pc.index_in(items.flatten(), value_set=pa.array(names, items.type.value_type)), -1).to_numpy()
    place = np.repeat(np.arange(len(items)), items.value_lengths().to_numpy(zero_copy_only=False))
    held = np.zeros((len(names), len(items)), bool)
    held[code[code >= 0], place[code >= 0]] = True
    return np.packbits(held, axis=1)


def _count(bought: DataFrame, sets: list[tuple[int, ...]], names: list[str]) -> dict[tuple[int, ...], int]:
    """How many baskets hold each of the equally long sets of codes, given by their places in ``names``."""
    candidates = bought.sparkSession.sparkContext.broadcast(np.array(sets))

    def count_baskets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = candidates.value
        found = np.zeros(len(members), np.int64)
        for batch in batches:
            held = holders(batch.column("items"), names)
            for start in range(0, len(members), SETS_AT_ONCE):
                first, *others = members[start : start + SETS_AT_ONCE].T
                common = held[first]
                for other in others:
                    common &= held[other]
                found[start : start + SETS_AT_ONCE] += np.bitwise_count(common).sum(axis=1, dtype=np.int64)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], names=["set", "freq"])

    counted = bought.mapInArrow(count_baskets, "set long, freq long").groupBy("set").agg(F.sum("freq").alias("freq"))
    return {sets[r["set"]]: r["freq"] for r in counted.collect()}


def frequent_sets(baskets: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Every set of codes found in at least ``min_support`` x N of the (stored) baskets.

    Only codes and sets that reach the support are held by Spark's driver; how
    many there are depends on that share, not on the number of baskets.
    """
    spark = baskets.sparkSession
    ship_package(spark)
    n = baskets.count()
    codes = baskets.select(F.explode("items").alias("code")).groupBy("code").agg(F.count("*").alias("freq"))
    single = codes.where(F.col("freq") >= F.lit(min_support) * F.lit(n)).orderBy("code").collect()
    names = [r["code"] for r in single]
    common = F.array_intersect("items", F.array(*map(F.lit, names)).cast("array<string>"))
    bought = checkpoint(baskets.select(common.alias("items")).where(F.size("items") > 1))

    newest = frequent = {(i,): r["freq"] for i, r in enumerate(single)}
    while newest:
        following: dict[tuple[int, ...], list[int]] = {}
        for s in sorted(newest):
            following.setdefault(s[:-1], []).append(s[-1])
        longer = [(*s, code) for s in newest for code in following[s[:-1]] if code > s[-1]]
        candidates = [s for s in longer if all(s[:i] + s[i + 1 :] in newest for i in range(len(s)))]
        counted = _count(bought, candidates, names) if candidates else {}
        newest = {s: freq for s, freq in counted.items() if freq >= min_support * n}
        frequent = frequent | newest
    rows = [([names[i] for i in s], freq, freq / n) for s, freq in frequent.items()]
    return spark.createDataFrame(rows, "items array<string>, freq long, support double")


def frequent_itemsets(tx: DataFrame, min_support: float = 0.02) -> DataFrame:
    """The frequent sets among the invoices of clean lines."""
    return frequent_sets(checkpoint(baskets(tx)), min_support)


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float = 0.3) -> DataFrame:
    """Rules A -> c for every frequent set S of two or more codes and c in S, A = S - c.

    freq(A) is found by joining the frequent sets on their item arrays (every
    subset of a frequent set is frequent); lift divides confidence by the
    support of {c}.
    """
    sets = itemsets.select("items", "freq")
    pairs = sets.where(F.size("items") >= 2).select(
        F.col("items").alias("_s"), F.col("freq").alias("_freq_s"), F.explode("items").alias("consequent")
    ).withColumn("antecedent", F.array_remove("_s", F.col("consequent")))
    ante = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_freq_a"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("_freq_c"))
    rules = pairs.join(ante, "antecedent").join(single, "consequent")
    conf = F.col("_freq_s") / F.col("_freq_a")
    return rules.select(
        "antecedent",
        "consequent",
        conf.alias("confidence"),
        (F.col("_freq_s") / F.lit(float(n_baskets))).alias("support"),
        (conf / (F.col("_freq_c") / F.lit(float(n_baskets)))).alias("lift"),
    ).where(F.col("confidence") >= F.lit(min_confidence))


def basket_rules(tx: DataFrame, min_support: float = 0.02, min_confidence: float = 0.3) -> DataFrame:
    """Association rules among the invoices of clean lines, which are collected once."""
    stored = checkpoint(baskets(tx))
    return association_rules(frequent_sets(stored, min_support), stored.count(), min_confidence)
