"""Small helpers of the corpus operators: batches, schemas and stored steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20  # text handled at once inside a task; a longer text is a slice of its own

IDENTITY = ["_doc", "_row"]


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator on documents use working columns that begin with an underscore.

    The documents' own columns of such names are renamed meanwhile, so they
    come out with their values.
    """

    @wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        stem = next(s for s in (f"kept{i}" for i in count()) if not any(c.lower().startswith(s) for c in docs.columns))
        own = {name: f"{stem}_{i}" for i, name in enumerate(docs.columns) if name.startswith("_")}
        return operator(docs.withColumnsRenamed(own), *args, **options).withColumnsRenamed({b: a for a, b in own.items()})

    return run


def with_identity(docs: DataFrame) -> DataFrame:
    """Add ``_doc`` (the id; the largest number if null) and ``_row`` (a hash of
    the text), which tell apart rows that share an id but not rows that are equal."""
    largest = F.lit(2**63 - 1)
    return docs.withColumn("_doc", F.coalesce(F.col("doc_id").cast("long"), largest)).withColumn("_row", F.xxhash64("text"))


def columns_ddl(df: DataFrame, *leave_out: str) -> str:
    """The columns of ``df`` as a schema string, without those left out."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name not in leave_out)


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut an Arrow batch so that each part holds about ``limit`` bytes of text.

    Null texts become empty.  Rows are never cut, so memory follows the
    longest text rather than the batch size that Spark chose.
    """
    index = batch.schema.get_field_index(column)
    text = pc.fill_null(batch.column(index).cast(pa.large_string()), "")
    batch = batch.set_column(index, column, text)
    total = np.cumsum(np.asarray(pc.binary_length(text), dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large-string array, end to end, and its len + 1 offsets."""
    if isinstance(text, pa.ChunkedArray):
        text = text.combine_chunks()
    offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset : text.offset + len(text) + 1]
    if text.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(text) + 1, np.int64)
    data = np.frombuffer(text.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def starts_of_runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted, equally long arrays."""
    n = len(keys[0])
    new = np.zeros(n, bool)
    if n:
        new[0] = True
        for key in keys:
            new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)
