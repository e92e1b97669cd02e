"""Divide documents into shards of bounded size by extendible hashing.

A document's hash is read bit by bit.  All documents start in one bucket, and
only a bucket over the byte limit is split, on the next bit of the hash.  The
directory that results maps hash prefixes of different lengths to shards, so a
shard's name is its prefix.  When documents are added later, only the shards
that outgrow the limit split again; the others stay as they are.

The splits follow from byte sums per hash prefix, a few times as many as there
will be shards, rather than from one pass over the data per bit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.llm.shared import keeps_columns
from shopvalue.operators.ranking import global_rank
from shopvalue.session import checkpoint
from shopvalue.tables import read_table

SHARD_BYTES = 64 << 20
_FINER = 2  # extra bits summed at first, and further ones for a prefix that is still too heavy


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("_hash", 64 - bits) if bits else F.lit(0).cast("long")


def _directory(cells: DataFrame, bits: int, above: int, limit: int) -> DataFrame:
    """For each cell (a prefix of ``bits`` bits), the shortest prefix longer than
    ``above`` whose bytes fit the limit; cells too heavy themselves are left out."""
    levels = cells.withColumn("_depth", F.explode(F.sequence(F.lit(above + 1), F.lit(bits)))).withColumn(
        "_shard", F.expr(f"if(_depth = 0, 0L, shiftrightunsigned(_cell, {bits} - _depth))")
    )
    fitting = levels.groupBy("_depth", "_shard").agg(F.sum("_total").alias("_total")).where(F.col("_total") <= limit)
    found = levels.drop("_total").join(fitting, ["_depth", "_shard"]).groupBy("_cell").agg(F.min("_depth").alias("_depth"))
    name = F.expr(f"if(_depth = 0, '', lpad(bin(shiftrightunsigned(_cell, {bits} - _depth)), _depth, '0'))")
    return found.select("_cell", name.alias("shard"))


@keeps_columns
def with_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``n_bytes`` (of the text in UTF-8) and ``shard`` to every document.

    ``shard`` is the hash prefix as binary digits, empty if one shard holds
    everything; columns of these names are replaced.  Null texts have no bytes.
    Rows equal in id and text have one hash: where they exceed the limit
    together they are dealt out evenly, with a number after the prefix.  A
    document larger than the limit is a shard of its own from the start, named
    ``larger-`` and its hash, so it splits no bucket.
    """
    rows = docs.drop("n_bytes", "shard").withColumns(
        {"n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), "_hash": F.xxhash64("doc_id", "text")}
    )
    larger = F.col("n_bytes") > max_bytes
    total, n_larger = rows.agg(F.sum(F.when(~larger, F.col("n_bytes"))), F.count_if(larger)).first()
    above, bits = -1, min(64, max(0, math.ceil(math.log2(max(1, (total or 0) / max_bytes)))) + _FINER)
    done = [_deal_copies(rows.where(larger), max_bytes, "larger-")] if n_larger else []
    rows = rows.where(~larger)
    while True:
        rows = rows.withColumn("_cell", _prefix(bits))
        cells = checkpoint(rows.groupBy("_cell").agg(F.sum("n_bytes").alias("_total")))
        done.append(rows.join(_directory(cells, bits, above, max_bytes), "_cell").drop("_cell", "_hash"))
        heavy = cells.where(F.col("_total") > max_bytes).select("_cell")
        if heavy.isEmpty():
            break
        rows = rows.join(heavy, "_cell")
        if bits == 64:
            done.append(_deal_copies(rows, max_bytes))
            break
        rows, above, bits = rows.drop("_cell"), bits, min(64, bits + 4 * _FINER)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def _deal_copies(rows: DataFrame, max_bytes: int, before: str = "") -> DataFrame:
    """Number the rows of each hash across the cluster and cut them by count."""
    ranked, _ = global_rank(rows, [F.col("_hash")], "_rank")
    first = ranked.groupBy("_hash").agg(F.min("_rank").alias("_first"))
    per_shard = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.col("n_bytes")))
    number = F.floor((F.col("_rank") - F.col("_first")) / per_shard).cast("string")
    name = F.concat(F.lit(before), F.lpad(F.bin("_hash"), 64, "0"), F.lit("-"), number)
    return ranked.join(first, "_hash").withColumn("shard", name).drop("_hash", "_cell", "_rank", "_first")


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> None:
    """Write each shard to a folder of its own below ``path``."""
    with_shards(docs, max_bytes).repartition("shard").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every stored document."""
    return with_shards(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "n_bytes", "shard")
