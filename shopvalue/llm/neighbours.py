"""Find the vectors nearest to a set of query vectors with small-world graphs.

The vectors are dealt by their hash into shards that fit a task's memory, and a
graph is built over each (:mod:`~shopvalue.llm.small_world`).  The index is a
table with one row per distinct vector and its links as a flat array, so it can
be stored and searched again.  Every shard is searched for every query, because
near vectors may lie anywhere, and the shards' results are merged by distance.

Searches are approximate: ``width`` nodes are kept in view, and more of them
find more of the true neighbours.  Distances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopvalue.llm.small_world import SmallWorld, levels
from shopvalue.llm.vectors import finite_vectors, matrix
from shopvalue.session import checkpoint, ship_package
from shopvalue.tables import read_table

NEIGHBOURS = 10
SHARD_VECTORS = 16_384
BUILD_WIDTH = 64  # nodes in view while links are chosen
SEARCH_WIDTH = 256  # and while a query is answered


def _searchable(rows: DataFrame, column: str, id_column: str) -> tuple[DataFrame, int]:
    """``id`` and ``vector`` of the rows that take part, equal rows once, and the vectors' length."""
    whole, length = finite_vectors(rows, column)
    whole = whole.select(F.col(id_column).cast("long").alias("id"), F.col(column).alias("vector"))
    return whole.where("id is not null and exists(vector, c -> c != 0)").distinct(), length


def _rows_of(parts: list[pa.RecordBatch]) -> pa.Table:
    return pa.Table.from_batches(parts).combine_chunks()


def build_index(
    rows: DataFrame, column: str = "embedding", id_column: str = "vec_id", most: int = NEIGHBOURS, shard_vectors: int = SHARD_VECTORS
) -> DataFrame:
    """The index of all vectors, for searches of up to ``most`` neighbours; stored under the checkpoint folder.

    Equal vectors are one node with the smallest ``most + 1`` of their ids,
    which are all that a search can return.  Rows without an id take no part,
    nor do zero vectors and those that
    :func:`~shopvalue.llm.vectors.finite_vectors` leaves out.
    """
    spark = rows.sparkSession
    ship_package(spark)
    whole, length = _searchable(rows, column, id_column)
    copies = Window.partitionBy("vector").orderBy("id")
    first = whole.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= most + 1)
    nodes = checkpoint(first.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    shards = max(1, -(-nodes.count() // shard_vectors))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = _rows_of(parts)
        shard, count = table["shard"][0].as_py(), table.num_rows
        graph = SmallWorld(matrix(table["vector"].combine_chunks(), length), levels(count, shard))
        graph.build(BUILD_WIDTH)
        links = pa.ListArray.from_arrays(pa.array(graph.starts, pa.int32()), pa.array(graph.flat))
        added = {"node": pa.array(np.arange(count, dtype=np.int32)), "level": pa.array(graph.level), "links": links}
        for name, values in added.items():
            table = table.append_column(name, values)
        yield from table.to_batches(max_chunksize=4096)

    dealt = nodes.withColumn("shard", F.expr(f"cast(pmod(xxhash64(vector), {shards}) as int)"))
    schema = f"vector {dict(nodes.dtypes)['vector']}, ids array<long>, shard int, node int, level byte, links array<int>"
    return checkpoint(dealt.repartitionById(shards, "shard").sortWithinPartitions("ids").mapInArrow(link, schema))


def _nearest(found: np.ndarray, exact: np.ndarray, ids: list[list[int]], own: int, most: int) -> list[tuple[float, int]]:
    """Distances and ids of the nearest rows other than the query's own."""
    rows = [(d, i) for node, d in zip(found.tolist(), exact.tolist()) if node >= 0 for i in ids[node] if i != own]
    return sorted(rows)[:most]


def search(
    index: DataFrame,
    queries: DataFrame,
    column: str = "embedding",
    id_column: str = "vec_id",
    most: int = NEIGHBOURS,
    width: int = SEARCH_WIDTH,
) -> DataFrame:
    """The nearest rows to each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``score`` is the Euclidean distance; of equally near rows the smaller id
    comes first.  A query does not find the row of its own id.  Queries are left
    out as rows are from the index, and so are those of another length.  Equal
    queries count once.
    """
    spark = queries.sparkSession
    ship_package(spark)
    whole, length = _searchable(queries, column, id_column)
    size = index.agg(F.max("shard"), F.max(F.size("vector"))).first()
    shards = (size[0] or 0) + 1
    whole = whole.where(F.size("vector") == F.lit(size[1]))
    asked = whole.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.col("id").alias("query"), "vector",
        F.xxhash64("vector").alias("which"),
        *(F.lit(None).cast(kind).alias(name) for name, kind in index.dtypes if name not in ("shard", "vector")),
    )
    both = index.withColumns({name: F.lit(None).cast("long") for name in ("query", "which")}).unionByName(asked)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, graph = [], None
        for batch in batches:
            is_node = pc.is_valid(batch["node"])
            if (part := batch.filter(is_node)).num_rows:
                nodes.append(part)
            part = batch.filter(pc.invert(is_node))
            if not part.num_rows or not nodes:
                continue
            if graph is None:
                table = _rows_of(nodes)
                points = matrix(table["vector"].combine_chunks(), length)
                graph = SmallWorld(points, table["level"].to_numpy(), pc.list_flatten(table["links"].combine_chunks()).to_numpy())
                ids = table["ids"].to_pylist()
            asked, own, which = matrix(part["vector"], length), part["query"].to_pylist(), part["which"].to_pylist()
            found = graph.search(asked, max(width, 4 * most))[:, : 4 * most]
            rows = []
            for i, near in enumerate(found):
                apart = points[near].astype(float) - asked[i].astype(float)
                exact = np.sqrt((apart**2).sum(1))
                rows += [(own[i], which[i], v, d) for d, v in _nearest(near, exact, ids, own[i], most)]
            if rows:
                kinds = {"query_id": pa.int64(), "which": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], list(kinds))

    dealt = both.repartitionById(shards, "shard").sortWithinPartitions(F.col("node").asc_nulls_last())
    found = dealt.mapInArrow(answer, "query_id long, which long, vec_id long, score double")
    order = Window.partitionBy("query_id", "which").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest stored embeddings to each whose id is divisible by 100."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return search(build_index(rows), rows.where("vec_id % 100 = 0"))
