"""Pack documents into training sequences of fixed length.

All documents, each followed by an end id, form one long stream that is cut
every ``length`` ids, so only the last sequence needs padding.  No task sees
the stream: the first pass encodes each partition and sums its ids, the sums of
the partitions before give every document its place, and the second pass cuts.
A piece records which document it is from and where it lies in its sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.llm.encoding import encoder, tokenizer_path
from shopvalue.llm.shared import text_slices
from shopvalue.session import checkpoint, ship_package
from shopvalue.tables import read_table

SEQUENCE_LENGTH = 2048
END_ID = 1


def binary_column(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary array whose cells are consecutive stretches of ``values``."""
    offsets = np.concatenate([[0], ends]).astype(np.int64) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def with_end(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append the end id to each document's ids; returns them and their ends."""
    out = np.insert(ids, starts[1:], end_id)
    return out, starts[1:] + np.arange(1, len(starts))


def encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's ids and its place among those of its partition."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total, coder = TaskContext.get().partitionId(), 0, encoder(tokenizer)
        narrow = np.uint16 if max(coder.tokenizer.get_vocab_size(), end_id) < 2**16 else np.uint32
        for batch in batches:
            for texts in text_slices(batch):
                ids, ends = with_end(*coder.encode(texts.column("text")), end_id)
                size = np.diff(ends, prepend=0)
                columns = {
                    "part": pa.array(np.full(len(size), part, np.int32)),
                    "before": pa.array(total + ends - size),
                    "doc_id": texts.column("doc_id"),
                    "doc_tokens": pa.array(size),
                    "ids": binary_column(ids.astype(narrow), ends).cast(pa.binary()),
                }
                total += int(ends[-1])
                yield pa.RecordBatch.from_pydict(columns)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(encode, "part int, before long, doc_id long, doc_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Cut the documents into pieces of sequences of ``length`` ids.

    Returns per piece ``doc_id``, ``start`` (its document's ids before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the
    sequence) and ``ids`` (little-endian unsigned 32-bit).  A null or empty
    text is its end id alone; repeated rows are packed each by itself.
    """
    ship_package(docs.sparkSession)
    stored = checkpoint(encoded(docs, tokenizer, end_id))
    # one sum per partition reaches the driver
    sums = sorted(stored.groupBy("part").agg(F.sum("doc_tokens")).collect())
    firsts, total = [], 0
    for part, tokens in sums:
        firsts.append((part, total))
        total += tokens
    places = docs.sparkSession.createDataFrame(firsts, "part int, first long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            begin, size = (batch.column(c).to_numpy() for c in ("begin", "doc_tokens"))
            raw = b"".join(batch.column("ids").to_pylist())
            ids = np.frombuffer(raw, f"<u{len(raw) // int(size.sum())}").astype("<u4")
            count = (begin + size - 1) // length - begin // length + 1
            doc = np.repeat(np.arange(len(size)), count)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            sequence = begin[doc] // length + nth
            first = np.maximum(begin[doc], sequence * length)
            pieces = np.minimum(begin[doc] + size[doc], (sequence + 1) * length) - first
            columns = [first - begin[doc], pieces, size[doc], sequence, first - sequence * length]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), *map(pa.array, columns), binary_column(ids, np.cumsum(pieces)).cast(pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    placed = stored.join(F.broadcast(places), "part").select("doc_id", "doc_tokens", "ids", (F.col("first") + F.col("before")).alias("begin"))
    return placed.mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """Put the pieces of each sequence together.

    Returns ``sequence_id``, ``ids`` and ``boundaries``: the ``offset``,
    ``doc_id`` and ``start`` of every piece, in order.  A sequence has at most
    as many pieces as ids.
    """
    fields = ["offset", "doc_id", "start", "ids"]
    grouped = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("p"))
    joined = F.aggregate("p.ids", F.lit(b""), lambda whole, ids: F.concat(whole, ids))
    return grouped.select("sequence_id", joined.alias("ids"), F.transform("p", lambda p: p.dropFields("ids")).alias("boundaries"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of the packed stored documents, with a checksum of its ids."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack with the byte-level tokenizer; a checksum stands beside the ids."""
    pieces = pack(docs, tokenizer_path("byte_bpe_50k.json"))
    columns = ["doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "ids"]
    return pieces.select(*columns)
