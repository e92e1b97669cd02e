"""What customers buy next: products bought one after another on later orders.

Sequences grow by one product a round.  A round's candidates are frequent
sequences that overlap in all but their ends, laid out as a tree of prefixes.
Each task then reads its customers' orders in time order and keeps, for every
node of the tree, only the last time at which the sequence was completed: if
that is too long ago for the next product, so are all earlier times.  Memory
thus follows the candidates, however many orders a customer has, and a task
returns one count per candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.session import checkpoint, ship_package

MAX_GAP = timedelta(days=30)
LONG_AGO = -(2**62)
MANY_ORDERS = 256  # after so many, and each time they have doubled, a customer's search is narrowed


class SequenceCounter:
    """Counts the customers that hold each sequence of a prefix tree.

    ``parent[i]`` is the node of sequence ``i`` without its last code (-1 if it
    has one code), ``code[i]`` its last code, one of ``n_codes`` numbers.
    """

    def __init__(self, parent: np.ndarray, code: np.ndarray, n_codes: int, gap: int) -> None:
        order = np.argsort(code, kind="stable")
        self.all_ending_in = self.ending_in = np.split(order, np.searchsorted(code[order], np.arange(1, n_codes)))
        self.parent, self.gap = parent, gap
        self.single = np.full(n_codes, -1)
        self.single[code[parent < 0]] = np.flatnonzero(parent < 0)
        self.last = np.full(len(parent), LONG_AGO)
        self.holder = np.full(len(parent), -1)
        self.customers = np.zeros(len(parent), np.int64)
        self.customer, self.number = None, -1

    def add(self, customer: str, time: int, codes: np.ndarray) -> None:
        """Take the next order time of a customer; customers come one after another."""
        if customer != self.customer:
            self.customer, self.number, self.orders, self.latest = customer, self.number + 1, 0, LONG_AGO
            self.ending_in = self.all_ending_in
        if self.latest < time - self.gap:  # nothing can be continued
            nodes = self.single[codes]
            nodes = nodes[nodes >= 0]
        else:
            nodes = np.concatenate([self.ending_in[c] for c in codes])
            before = self.parent[nodes]
            follows = (self.holder[before] == self.number) & (self.last[before] >= time - self.gap)
            nodes = nodes[(before < 0) | follows]
        self.customers[nodes[self.holder[nodes] != self.number]] += 1
        self.holder[nodes], self.last[nodes] = self.number, time
        self.latest, self.orders = time, self.orders + 1
        if self.orders >= MANY_ORDERS and self.orders.bit_count() == 1:
            self._narrow()

    def _narrow(self) -> None:
        """Look only for what this customer lacks, and for what that begins with."""
        wanted = self.holder != self.number
        nodes = np.flatnonzero(wanted)
        while len(nodes):
            nodes = np.unique(self.parent[nodes])
            nodes = nodes[nodes >= 0]
            wanted[nodes] = True
        self.ending_in = [nodes[wanted[nodes]] for nodes in self.all_ending_in]


def _count(orders: DataFrame, sequences: list[tuple[int, ...]], n_codes: int, gap: timedelta) -> dict[tuple[int, ...], int]:
    """How many customers hold each of the sequences."""
    nodes = sorted({s[:n] for s in sequences for n in range(1, len(s) + 1)})
    number = {s: i for i, s in enumerate(nodes)}
    parent = np.array([number.get(s[:-1], -1) for s in nodes], np.int64)
    tree = orders.sparkSession.sparkContext.broadcast((parent, np.array([s[-1] for s in nodes], np.int64)))
    gap_micros = gap // timedelta(microseconds=1)

    def count_customers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = SequenceCounter(*tree.value, n_codes, gap_micros)
        for batch in batches:
            times = batch.column("InvoiceDate").cast(pa.int64()).to_numpy()
            codes = np.split(batch.column("codes").flatten().to_numpy(), np.cumsum(batch.column("codes").value_lengths())[:-1])
            for order in zip(batch.column("CustomerID").to_pylist(), times, codes):
                counter.add(*order)
        found = np.flatnonzero(counter.customers)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counter.customers[found])], names=["node", "customers"])

    in_order = orders.repartition("CustomerID").sortWithinPartitions("CustomerID", "InvoiceDate")
    counted = in_order.mapInArrow(count_customers, "node long, customers long").groupBy("node").agg(F.sum("customers").alias("customers"))
    found = {nodes[r["node"]]: r["customers"] for r in counted.collect()}
    return {s: found.get(s, 0) for s in sequences}


def purchase_sequences(tx: DataFrame, min_support: float = 0.02, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Every sequence of two or more codes that at least ``min_support`` of the customers have.

    A customer has a sequence if they bought its codes in this order, each later
    than the one before by at most ``max_gap``, whatever they bought in between.
    Lines without a date or code are left out.  ``confidence`` is the share of
    the customers with all codes but the last who went on to buy that one too.

    Only codes and sequences that reach the support are held by Spark's driver;
    how many there are depends on that share, not on the number of lines.
    """
    spark = tx.sparkSession
    ship_package(spark)
    bought = checkpoint(tx.where("InvoiceDate is not null and StockCode is not null").select("CustomerID", "InvoiceDate", "StockCode").distinct())
    n = bought.select("CustomerID").distinct().count()
    holders = bought.select("StockCode", "CustomerID").distinct().groupBy("StockCode").agg(F.count(F.lit(1)).alias("customers"))
    single = holders.where(F.col("customers") >= F.lit(min_support) * F.lit(n)).orderBy("StockCode").collect()
    names = [r["StockCode"] for r in single]
    codes = spark.createDataFrame(list(enumerate(names)), "code long, StockCode string")
    orders = checkpoint(bought.join(codes, "StockCode").groupBy("CustomerID", "InvoiceDate").agg(F.collect_list("code").alias("codes")))

    frequent = {(i,): r["customers"] for i, r in enumerate(single)}
    newest, rows = list(frequent), []
    while newest:
        following: dict[tuple[int, ...], list[int]] = {}
        for s in newest:
            following.setdefault(s[:-1], []).append(s[-1])
        candidates = [(*s, code) for s in newest for code in following.get(s[1:], [])]
        counted = _count(orders, candidates, len(names), max_gap) if candidates else {}
        newest = [s for s, customers in counted.items() if customers and customers >= min_support * n]
        frequent |= {s: counted[s] for s in newest}
        rows += [([names[i] for i in s], counted[s], counted[s] / n, counted[s] / frequent[s[:-1]]) for s in newest]
    return spark.createDataFrame(rows, "items array<string>, customers long, support double, confidence double")
