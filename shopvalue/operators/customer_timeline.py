"""How customers' segments change, and how long they stay away."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopvalue.functions.scoring import segment_rule
from shopvalue.operators.ranking import global_rank
from shopvalue.operators.rfm import recency_days
from shopvalue.operators.scoring import QUINTILE_EDGES
from shopvalue.session import checkpoint


def customers_by_month(tx: DataFrame) -> DataFrame:
    """Every customer's latest purchase, invoices and spend at each month's end since their first.

    Columns ``month`` (its first day), ``CustomerID``, ``last``, ``Frequency``
    and ``Monetary``.  Lines are summed per invoice and month first; what then
    meets at a customer is a row per month at most.
    """
    dated = tx.where(F.col("InvoiceDate").isNotNull())
    month = F.trunc("InvoiceDate", "month").alias("month")
    invoices = dated.groupBy("CustomerID", "InvoiceNo", month).agg(
        F.max("InvoiceDate").alias("last"), F.sum("TotalPrice").alias("spend")
    )
    # an invoice counts in the month in which it first occurs
    first = Window.partitionBy("CustomerID", "InvoiceNo").orderBy("month")
    new = (F.col("InvoiceNo").isNotNull() & F.lag("month").over(first).isNull()).cast("long")
    activity = invoices.withColumn("new", new).groupBy("CustomerID", "month").agg(
        F.max("last").alias("last"), F.sum("new").alias("new"), F.sum("spend").alias("spend")
    )
    activity = checkpoint(activity)
    until = activity.agg(F.max("month")).first()[0]
    following = F.lead("month").over(Window.partitionBy("CustomerID").orderBy("month"))
    so_far = Window.partitionBy("CustomerID").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    sums = activity.select(
        "CustomerID",
        F.col("month").alias("begin"),
        F.coalesce(F.add_months(following, -1), F.lit(until)).alias("end"),
        F.max("last").over(so_far).alias("last"),
        F.sum("new").over(so_far).alias("Frequency"),
        F.sum("spend").over(so_far).alias("Monetary"),
    )
    months = F.explode(F.sequence("begin", "end", F.expr("interval 1 month"))).alias("month")
    return sums.select(months, "CustomerID", "last", "Frequency", "Monetary")


def _rank_score(customers: DataFrame, value: str, counts: DataFrame, score: str) -> DataFrame:
    """Add the quintile of the customer's rank by ``value`` within each month."""
    ranked, _ = global_rank(customers, [F.col("month"), F.col(value), F.col("CustomerID")], "_rank")
    quintile = F.expr("(5 * (_rank - _before - 1) + _n - 2) div (_n - 1)")  # rounded up
    return ranked.join(F.broadcast(counts.select("month", "_before", "_n")), "month").withColumn(  # a row per month
        score, F.greatest(F.lit(1), quintile).cast("int")
    ).drop("_rank", "_before", "_n")


def segments_by_month(tx: DataFrame) -> DataFrame:
    """The segment of each customer at each month's end: ``month``, ``CustomerID``, ``Segment``.

    Scores compare the customers known by then, from lines dated up to then.
    All months are ranked in one distributed sort rather than one after another.
    Months with fewer than two customers are left out.
    """
    customers = checkpoint(customers_by_month(tx))
    months = customers.groupBy("month").agg(F.count("*").alias("_n"), F.max("last").alias("_latest")).orderBy("month").collect()
    before, rows = 0, []
    for month in months:
        if month["_n"] > 1:
            rows.append((month["month"], before, month["_n"], month["_latest"]))
            before += month["_n"]
    counts = tx.sparkSession.createDataFrame(rows, "month date, _before long, _n long, _latest timestamp_ntz")
    known = customers.join(F.broadcast(counts.select("month", "_latest")), "month").withColumn(  # a row per month
        "Recency", recency_days("last", "_latest").cast("long")
    )
    edges = known.groupBy("month").agg(F.percentile("Recency", F.array(*map(F.lit, QUINTILE_EDGES))).alias("_edges"))
    # edges are multiples of 0.2, so five times an edge is a whole number
    below = F.size(F.filter("_edges", lambda e: F.round(e * 5) < F.col("Recency") * 5))
    scored = known.join(F.broadcast(edges), "month").withColumn("R_score", (5 - below).cast("int"))  # a row per month
    scored = scored.select("month", "CustomerID", "Frequency", "Monetary", "R_score")
    scored = _rank_score(_rank_score(scored, "Frequency", counts, "F_score"), "Monetary", counts, "M_score")
    return scored.select("month", "CustomerID", segment_rule().alias("Segment"))


def segment_history(tx: DataFrame) -> DataFrame:
    """The dates between which each customer held each segment.

    A month's segments hold from the first day of the next month until another
    segment does; ``valid_to`` is null for the segment held now.
    """
    in_time = Window.partitionBy("CustomerID").orderBy("month")
    changes = segments_by_month(tx).withColumn("_before", F.lag("Segment").over(in_time)).where(~F.col("Segment").eqNullSafe(F.col("_before")))
    begins = F.add_months("month", 1)
    return changes.select("CustomerID", "Segment", begins.alias("valid_from"), F.lead(begins).over(in_time).alias("valid_to"))


def time_to_next_purchase(tx: DataFrame, segments: DataFrame) -> DataFrame:
    """The share of customers back after so many days, per segment (Kaplan-Meier estimate).

    Each buying day of a customer starts a wait that ends on their next one; the
    last wait is still open and counts as long as it has lasted.  ``segments``
    holds ``CustomerID`` and ``Segment``.
    """
    days = tx.where(F.col("InvoiceDate").isNotNull()).select("CustomerID", F.to_date("InvoiceDate").alias("_day")).distinct()
    days = checkpoint(days)
    latest = days.agg(F.max("_day")).first()[0]
    following = F.lead("_day").over(Window.partitionBy("CustomerID").orderBy("_day"))
    waits = days.select("CustomerID", "_day", following.alias("_next")).select(
        "CustomerID", F.datediff(F.coalesce("_next", F.lit(latest)), "_day").alias("days"), F.col("_next").isNotNull().alias("_back")
    )
    lengths = waits.join(segments.select("CustomerID", "Segment"), "CustomerID").groupBy("Segment", "days").agg(
        F.count("*").alias("_n"), F.count_if("_back").alias("returned")
    )
    # from here on there is a row per segment and day of the calendar at most
    longer = Window.partitionBy("Segment").orderBy(F.desc("days"))
    up_to_now = Window.partitionBy("Segment").orderBy("days")
    away = F.product(1 - F.col("returned") / F.col("waiting")).over(up_to_now)
    return (
        lengths.withColumn("waiting", F.sum("_n").over(longer))
        .where("returned > 0")
        .select("Segment", "days", "waiting", "returned", (1 - away).alias("share_back"))
        .orderBy("Segment", "days")
    )
