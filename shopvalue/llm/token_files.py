"""Token ids in compact files: Simple-8b words of 64 bits.

The top four bits of a word say how many ids the other 60 hold, all in equally
many bits.  Ids too large for that go to a list of escapes, and their word
holds the place in it.  Ids are coded in blocks of fixed count; the stored word
offset of each block lets a reader start anywhere, and both directions work on
all blocks at once.

A file is Parquet, one row per run of documents, so that writing is committed
by Spark and files may lie in any store that Spark reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.llm.encoding import encoder, tokenizer_path
from shopvalue.llm.packing import END_ID, binary_column, with_end
from shopvalue.llm.shared import text_slices
from shopvalue.session import run_folder, ship_package
from shopvalue.tables import read_table

BLOCK = 512  # ids
COUNTS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)  # ids in a word, for selectors 1 to 14
ESCAPE = 0
_COUNT_OF = np.array([1, *COUNTS], np.int64)


@dataclass
class Coded:
    words: np.ndarray
    block_words: np.ndarray  # where each block's words begin
    escapes: np.ndarray


def pack_ids(ids: np.ndarray) -> Coded:
    """Code unsigned ids, each word taking as many as fit."""
    n = len(ids)
    place = np.arange(n) % BLOCK
    selector = np.full(n, ESCAPE, np.uint8)  # of a word that would begin here
    largest, reach = ids, 1
    for number, count in enumerate(COUNTS, 1):
        if n < count:
            break
        while reach < count:  # largest id of the next `reach`
            step = min(reach, count - reach)
            largest = np.maximum(largest[:-step], largest[step:])
            reach += step
        fits = (largest >> np.array(60 // count, ids.dtype) == 0) if 60 // count < 8 * ids.itemsize else np.ones(len(largest), bool)
        fits &= place[: len(fits)] + count <= BLOCK
        if not fits.any():
            break
        selector[: len(fits)][fits] = number
    begins = np.zeros(n, bool)
    at = np.arange(0, n, BLOCK)
    while len(at):  # one word of every block at a time
        begins[at] = True
        at = at + _COUNT_OF[selector[at]]
        at = at[(at < n) & (at % BLOCK != 0)]
    start = np.flatnonzero(begins)
    chosen = selector[start]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for number, count in enumerate(COUNTS, 1):
        these = np.flatnonzero(chosen == number)
        for i in range(count if len(these) else 0):
            words[these] |= ids[start[these] + i].astype(np.uint64) << np.uint64(i * (60 // count))
    large = np.flatnonzero(chosen == ESCAPE)
    words[large] = np.arange(len(large), dtype=np.uint64)
    return Coded(words, np.searchsorted(start, np.arange(0, n, BLOCK)), ids[start[large]].astype(np.uint64))


def unpack_ids(coded: Coded, first_block: int = 0) -> np.ndarray:
    """The ids from the given block on."""
    words = coded.words[coded.block_words[first_block] :] if len(coded.block_words) else coded.words
    selector = (words >> np.uint64(60)).astype(np.int64)
    end = np.cumsum(_COUNT_OF[selector])
    start = end - _COUNT_OF[selector]
    ids = np.zeros(end[-1] if len(end) else 0, np.uint64)
    for number, count in enumerate(COUNTS, 1):
        these = np.flatnonzero(selector == number)
        bits = 60 // count
        for i in range(count if len(these) else 0):
            ids[start[these] + i] = (words[these] >> np.uint64(i * bits)) & np.uint64(2**bits - 1)
    large = selector == ESCAPE
    ids[start[large]] = coded.escapes[words[large].astype(np.int64)]
    return ids


_FILE = (
    "part int, before long, doc_ids array<long>, doc_tokens array<long>, "
    "words binary, block_words array<long>, escapes array<decimal(20,0)>"
)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode all texts in ascending ``doc_id`` order (null first) into files.

    Each document is followed by ``end_id``; a null or empty text is only that.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total, coder = TaskContext.get().partitionId(), 0, encoder(tokenizer)
        for batch in batches:
            for texts in text_slices(batch):
                ids, ends = with_end(*coder.encode(texts.column("text")), end_id)
                coded = pack_ids(ids)
                row = {
                    "part": pa.array([part], pa.int32()),
                    "before": pa.array([total]),
                    "doc_ids": pa.array([texts.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "doc_tokens": pa.array([np.diff(ends, prepend=0)]),
                    "words": pa.array([coded.words.astype("<u8").tobytes()]),
                    "block_words": pa.array([coded.block_words]),
                    "escapes": pa.array([coded.escapes.tolist()], pa.list_(pa.decimal128(20, 0))),
                }
                total += len(ids)
                yield pa.RecordBatch.from_pydict(row)

    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(code, _FILE).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files: ``doc_id``, ``start`` (ids of all documents before),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) per document."""
    ship_package(spark)
    files = spark.read.schema(_FILE).parquet(path)
    size = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    firsts, total = [], 0
    for part, tokens in sorted(files.groupBy("part").agg(F.sum(size)).collect()):  # one row per file
        firsts.append((part, total))
        total += tokens

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cell = {name: batch.column(name)[row] for name in batch.schema.names}
                escapes = np.array([int(e) for e in cell["escapes"].as_py()], np.uint64)
                blocks = cell["block_words"].values.to_numpy()
                ids = unpack_ids(Coded(np.frombuffer(cell["words"].as_py(), "<u8"), blocks, escapes)).astype("<u4")
                sizes = cell["doc_tokens"].values.to_numpy()
                ends = np.cumsum(sizes)
                columns = [cell["doc_ids"].values, pa.array(cell["begin"].as_py() + ends - sizes), pa.array(sizes)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, binary_column(ids, ends).cast(pa.binary())], names=["doc_id", "start", "n_tokens", "ids"]
                )

    places = spark.createDataFrame(firsts, "part int, first long")
    placed = files.join(F.broadcast(places), "part").withColumn("begin", F.col("first") + F.col("before"))
    return placed.drop("part", "first", "before").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored documents as token files and summarise what they hold."""
    path = run_folder(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
