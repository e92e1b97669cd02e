"""Keeping a stored RFM table current by merging new clean lines into it.

The stored state has two grains: one row per customer (latest purchase,
distinct invoices, spend) and one row per (customer, invoice) seen, so that
an invoice whose lines arrive in two batches is counted once.  A merge
aggregates only the new lines, joins them to the invoice index on
(customer, invoice) -- keys that spread even a hot customer over its
invoices -- and folds the result into the customer rows with a full outer
join.  Recency is derived from the customer rows against the new overall
latest purchase, so customers without new lines age correctly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.operators.rfm import recency_days
from shopvalue.schemas import MONETARY_TYPE
from shopvalue.session import checkpoint


@dataclass
class RfmState:
    customers: DataFrame  # CustomerID, LastPurchase, Frequency, Monetary
    invoices: DataFrame  # CustomerID, InvoiceNo (non-null invoices seen)


def _per_invoice(tx: DataFrame) -> DataFrame:
    return tx.groupBy("CustomerID", "InvoiceNo").agg(
        F.max("InvoiceDate").alias("_last"), F.sum("TotalPrice").alias("_spend")
    )


def build_state(tx: DataFrame) -> RfmState:
    """The stored state for a first batch of clean lines."""
    inv = checkpoint(_per_invoice(tx))  # both tables are made of it
    customers = inv.groupBy("CustomerID").agg(
        F.max("_last").alias("LastPurchase"),
        F.count("InvoiceNo").alias("Frequency"),
        F.sum("_spend").cast(MONETARY_TYPE).alias("Monetary"),
    )
    invoices = inv.where(F.col("InvoiceNo").isNotNull()).select("CustomerID", "InvoiceNo")
    return RfmState(customers, invoices)


def merge_lines(state: RfmState, new_tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The customer rows after a batch of new clean lines, and the invoices first seen in it.

    The new lines are read once, and the invoice index too.
    """
    known = state.invoices.withColumn("_seen", F.lit(True))
    seen = checkpoint(_per_invoice(new_tx).join(known, ["CustomerID", "InvoiceNo"], "left"))
    delta = seen.groupBy("CustomerID").agg(
        F.max("_last").alias("_d_last"),
        F.count(F.when(F.col("_seen").isNull(), F.col("InvoiceNo"))).alias("_d_freq"),
        F.sum("_spend").alias("_d_spend"),
    )
    merged = state.customers.join(delta, "CustomerID", "full_outer").select(
        "CustomerID",
        F.greatest("LastPurchase", "_d_last").alias("LastPurchase"),
        (F.coalesce("Frequency", F.lit(0)) + F.coalesce("_d_freq", F.lit(0))).alias("Frequency"),
        (F.coalesce("Monetary", F.lit(0)) + F.coalesce("_d_spend", F.lit(0))).cast(MONETARY_TYPE).alias("Monetary"),
    )
    return merged, seen.where("_seen is null and InvoiceNo is not null").select("CustomerID", "InvoiceNo")


def merge_state(state: RfmState, new_tx: DataFrame) -> RfmState:
    """Fold a batch of new clean lines into the stored state."""
    customers, unseen = merge_lines(state, new_tx)
    return RfmState(customers, state.invoices.unionByName(unseen))


def rfm_from_state(state: RfmState, mode: str = "elapsed") -> DataFrame:
    """The RFM table of the stored state, against its overall latest purchase."""
    latest = state.customers.agg(F.max("LastPurchase").alias("_latest"))
    return state.customers.crossJoin(F.broadcast(latest)).select(  # one-row side
        "CustomerID",
        recency_days("LastPurchase", "_latest", mode).cast("long").alias("Recency"),
        F.col("Frequency").cast("long").alias("Frequency"),
        "Monetary",
    )
