"""Remove lines that a document with a smaller id holds already.

Lines are compared by a key: the line without surrounding white space, ASCII
letters in lower case.  Only hashes travel.  They are range-partitioned on
(hash, document, position), so that a line shared by a third of all documents
spreads over many tasks, and each sorted range is streamed once: the first
document of a run keeps the line.  A run that began in an earlier range is
settled from one boundary record per range.  The outcome is a compressed
bitmap per document, which :func:`apply_bitmaps` lays over its text.

Rows that share a ``doc_id`` count as one document, and rows without one as a
document that comes after all others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shopvalue.llm.shared import columns_ddl, keeps_columns, starts_of_runs, text_slices, with_identity
from shopvalue.session import checkpoint, ship_package
from shopvalue.tables import read_table

MIN_KEY_CHARS = 10


def _line_keys(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """Hash of every line long enough to be compared."""
    for part in chain.from_iterable(map(text_slices, batches)):
        out: list[tuple] = []
        for doc, row, text in zip(*(part.column(c).to_pylist() for c in ("_doc", "_row", "text")), strict=True):
            for position, line in enumerate(text.encode().split(b"\n")):
                key = line.strip(b" \t\n\r\x0b\x0c").lower()
                if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                    digest = xxhash.xxh3_128_intdigest(key)
                    out.append(((digest >> 64) - 2**63, (digest & (2**64 - 1)) - 2**63, doc, row, position))
        columns = list(zip(*out, strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.int32()], strict=True)],
            names=["h1", "h2", "_doc", "_row", "position"],
        )


def _stream_first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Read one sorted range; report lines whose document isn't the run's first.

    ``first`` is the document that began the run, as far as this range shows.
    Lines of the range's opening run are all reported, as an earlier range may
    hold its beginning.  A last record carries the range's first and last run.
    """
    part = TaskContext.get().partitionId()
    opening = last = None  # (h1, h2, first document)
    for rows in batches:
        if rows.empty:
            continue
        h1, h2, doc = (rows[c].to_numpy() for c in ("h1", "h2", "_doc"))
        begin = starts_of_runs(h1, h2)
        first = np.repeat(doc[begin], np.diff(np.append(begin, len(doc))))
        head = begin[1] if len(begin) > 1 else len(doc)
        if last and last[:2] == (h1[0], h2[0]):
            first[:head] = last[2]
        opening = opening or (h1[0], h2[0], doc[0])
        last = (h1[-1], h2[-1], first[-1])
        pending = (h1 == opening[0]) & (h2 == opening[1])
        out = rows[["_doc", "_row", "position"]].assign(first=first, pending=pending)
        out = out[pending | (first != doc)]
        yield out.assign(part=part, border=None)
    if opening:
        border = np.array([*opening, *last], np.int64).tobytes()
        yield pd.DataFrame({"_doc": [0], "_row": [0], "position": [0], "first": [0], "pending": [False], "part": [part], "border": [border]})


def _true_openings(borders: list[tuple[int, bytes]]) -> list[tuple[int, int]]:
    """For each range, the document that really began its opening run."""
    found, before = [], None
    for part, record in sorted(borders):
        o1, o2, opened, l1, l2, last = np.frombuffer(record, np.int64).tolist()
        first = before[2] if before and before[:2] == (o1, o2) else opened
        found.append((part, first))
        before = (l1, l2, first if (l1, l2) == (o1, o2) else last)
    return found


def _bitmap(dropped: np.ndarray) -> bytes:
    bits = np.ones((dropped.max() // 8 + 1) * 8, np.uint8)
    bits[dropped] = 0
    return zlib.compress(np.packbits(bits).tobytes())


@F.pandas_udf(BinaryType())
def _bitmaps(dropped: pd.Series) -> pd.Series:
    return dropped.map(_bitmap)


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """One compressed bitmap per document that loses a line.

    Returns ``_doc``, ``_row`` (the document's identity as
    :func:`apply_bitmaps` computes it) and ``keep``: packed bits, first line
    first, 0 for a line to drop; lines past its end are kept.
    """
    ship_package(docs.sparkSession)
    lines = with_identity(docs).select("_doc", "_row", "text").mapInArrow(
        lambda batches: _line_keys(batches, min_chars), "h1 long, h2 long, _doc long, _row long, position int"
    )
    order = ["h1", "h2", "_doc", "_row", "position"]
    streamed = checkpoint(
        lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
            _stream_first,
            "_doc long, _row long, position int, first long, pending boolean, part int, border binary",
        )
    )
    # one short record per range of the shuffle reaches the driver
    borders = [tuple(r) for r in streamed.where("border is not null").select("part", "border").collect()]
    openings = docs.sparkSession.createDataFrame(_true_openings(borders), "part int, opened long")
    dropped = (
        streamed.where("border is null")
        .join(F.broadcast(openings), "part")
        .where(F.col("_doc") != F.when(F.col("pending"), F.col("opened")).otherwise(F.col("first")))
    )
    return dropped.groupBy("_doc", "_row").agg(F.collect_set("position").alias("dropped")).select(
        "_doc", "_row", _bitmaps("dropped").alias("keep")
    )


def _kept_text(text: str | None, keep: bytes | None) -> tuple[str, int, int]:
    """The text without its dropped lines, its line count and how many went."""
    lines = (text or "").split("\n")
    if keep is None:
        return text or "", len(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)]
    kept = [line for line, bit in zip(lines, bits, strict=False) if bit] + lines[len(bits) :]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Lay the bitmaps over the documents: all columns, ``text`` without its
    dropped lines, then ``n_lines`` (before) and ``n_dropped``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = (batch.append_column("_text", batch.column("text")) for batch in batches)  # slices have no null texts
        for part in chain.from_iterable(text_slices(batch, "_text") for batch in whole):
            texts, keeps = part.column("text").to_pylist(), part.column("_keep").to_pylist()
            done = [_kept_text(t, k) for t, k in zip(texts, keeps, strict=True)]
            columns = {n: part.column(n) for n in part.schema.names if n not in ("_keep", "_text")}
            columns["text"] = pa.array(
                [None if t is None else d[0] for t, d in zip(texts, done, strict=True)], part.schema.field("text").type
            )
            columns["_n_lines"] = pa.array([d[1] for d in done], pa.int64())
            columns["_n_dropped"] = pa.array([d[2] for d in done], pa.int64())
            yield pa.RecordBatch.from_pydict(columns)

    ship_package(docs.sparkSession)
    clash = {"n_lines", "n_dropped"} & set(docs.columns)
    base = with_identity(docs.drop(*clash))
    joined = base.join(bitmaps.withColumnRenamed("keep", "_keep"), ["_doc", "_row"], "left").drop("_doc", "_row")
    out = joined.mapInArrow(cut, f"{columns_ddl(joined, '_keep')}, _n_lines long, _n_dropped long")
    return out.withColumnsRenamed({"_n_lines": "n_lines", "_n_dropped": "n_dropped"})


@keeps_columns
def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Documents without the lines that an earlier document holds.

    Adds ``n_lines`` and ``n_dropped``, replacing columns of those names.  A
    document never loses lines to itself.  An empty table gives an empty one.
    """
    return apply_bitmaps(docs, keep_bitmaps(docs, min_chars))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of what each stored document keeps."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
