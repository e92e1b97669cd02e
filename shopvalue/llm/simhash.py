"""Near-duplicate groups by SimHash, found with covering bit masks.

Each document gets a 64-bit fingerprint: the majority, bit by bit, of the
hashes of its word shingles.  To find all pairs within ``max_bits`` bits, every
bit position is given a vector of ``max_bits + 1`` binary digits, and each
non-zero vector makes a mask of the positions it has an odd product with.  Any
``max_bits`` positions leave some vector orthogonal to them all, so a pair that
differs only there agrees under that vector's mask: no pair is missed.

Equal fingerprints are one node from the start.  Fingerprints that agree under
a mask are compared in one task, which reports a spanning set of links rather
than all pairs.  A bucket too large for that is split by masks over the bits
still free, so that its parts hold few distinct fingerprints by construction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.llm.components import connected_components
from shopvalue.llm.shared import IDENTITY, keeps_columns, text_slices, with_identity
from shopvalue.session import checkpoint, ship_package
from shopvalue.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SLICE_BYTES = 1 << 17  # text hashed at once; its shingles take about 100 times as much memory
BUCKET = 2048  # fingerprints compared with each other in one go
_SEED = 42


def covering_masks(max_bits: int, free: int = 2**64 - 1) -> list[int]:
    """Masks over the free bits such that any ``max_bits`` of them miss one mask."""
    top = 2 ** (max_bits + 1)
    bits = [b for b in range(64) if free >> b & 1]
    vector = {b: i % (top - 1) + 1 for i, b in enumerate(bits)}
    return [sum(1 << b for b in bits if (vector[b] & v).bit_count() % 2) for v in range(1, top)]


def fingerprints(text: pa.Array, shingle_words: int) -> np.ndarray:
    """The SimHash of each text; 0 for one without words."""
    hashes: list[int] = []
    sizes = []
    for value in text.to_pylist():
        words = value.encode().lower().split()
        joined = b" ".join(words)
        end = np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1
        last = end[shingle_words - 1 :].tolist() or end[-1:].tolist()
        first = [0, *(end[: len(last) - 1] + 1).tolist()]
        hashes += [xxhash.xxh64_intdigest(joined[i:j], _SEED) for i, j in zip(first, last, strict=False)]
        sizes.append(len(last))
    sizes = np.array(sizes)
    out = np.zeros(len(sizes), np.uint64)
    if hashes:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        filled = np.flatnonzero(sizes)
        start = np.cumsum(sizes)[filled] - sizes[filled]
        ones = np.add.reduceat(bits, start, axis=0, dtype=np.int64)
        majority = np.packbits(2 * ones > sizes[filled, None], axis=1, bitorder="little")
        out[filled] = majority.view("<u8").ravel()
    return out


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Identity, ``doc_id`` and ``fingerprint`` (a signed long) of each document."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, limit=SLICE_BYTES):
                found = fingerprints(part.column("text"), shingle_words).view(np.int64)
                columns = [part.column(c) for c in (*IDENTITY, "doc_id")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found)], names=[*IDENTITY, "doc_id", "fingerprint"])

    ship_package(docs.sparkSession)
    ids = with_identity(docs.select(F.col("doc_id").cast("long"), "text"))
    return ids.mapInArrow(add, "_doc long, _row long, doc_id long, fingerprint long")


def _spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect exactly what all pairs within ``max_bits`` connect."""
    links, rest = [], values
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = np.bitwise_count(rest ^ one) <= max_bits
            if near.any():
                links += [(one, other) for other in rest[near]]
                queue += list(rest[near])
                rest = rest[~near]
    return links


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >> 63 else mask


def _under(masks: dict[int, int], value: str = "fingerprint") -> Column:
    """One (table, key) per mask."""
    fields = [F.struct(F.lit(t).alias("table"), F.col(value).bitwiseAND(F.lit(_signed(m))).alias("key")) for t, m in masks.items()]
    return F.explode(F.array(*fields))


def near_links(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) between distinct ``fingerprint`` values that connect
    all values within ``max_bits`` bits of each other."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for members in batch.column("members"):
                links += _spanning_links(members.values.to_numpy().view(np.uint64), max_bits)  # counting bits needs unsigned
            a, b = np.array(links, np.uint64).view(np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    ship_package(values.sparkSession)
    masks = dict(enumerate(covering_masks(max_bits)))
    spread = values.select("fingerprint", _under(masks).alias("t")).select("fingerprint", "t.*")
    found = []
    while True:
        sizes = checkpoint(spread.groupBy("table", "key").agg(F.count("*").alias("size")).where("size > 1"))
        bounded = all(64 - m.bit_count() <= 14 for m in masks.values())  # at most 2**14 different values agree
        small = sizes if bounded else sizes.where(F.col("size") <= BUCKET)
        groups = spread.join(small, ["table", "key"]).groupBy("table", "key").agg(F.collect_list("fingerprint").alias("members"))
        found.append(groups.select("members").mapInArrow(compare, "a long, b long"))
        large = sizes.where(F.col("size") > BUCKET)
        if bounded or large.isEmpty():
            break
        finer, splits = {}, {}
        for table, mask in masks.items():
            subs = covering_masks(max_bits, ~mask & (2**64 - 1))
            splits[table] = {len(finer) + i: mask | sub for i, sub in enumerate(subs)}
            finer |= splits[table]
        crowded = spread.join(large.select("table", "key"), ["table", "key"]).select("fingerprint", "table")
        parts = [crowded.where(F.col("table") == t).select("fingerprint", _under(s).alias("t")) for t, s in splits.items()]
        spread = parts[0]
        for part in parts[1:]:
            spread = spread.union(part)
        spread, masks = checkpoint(spread.select("fingerprint", "t.*")), finer
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links.distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``_doc``, ``_row`` (see :func:`shared.with_identity`), ``doc_id``,
    ``fingerprint``, ``group`` (the group's smallest fingerprint) and
    ``component_id`` (its smallest ``doc_id``; null if none of its documents
    has one).  Null and empty texts have fingerprint 0 and form a group with
    whatever lies near it.
    """
    marked = checkpoint(with_fingerprints(docs, shingle_words))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    component = connected_components(checkpoint(near_links(distinct, max_bits)))
    grouped = distinct.join(component, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")
    )
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    return marked.join(grouped.drop("first").join(smallest, "group"), "fingerprint")


@keeps_columns
def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with only the one of smallest id left from each group."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    keep = groups.groupBy("group").agg(F.min(F.struct(*IDENTITY)).alias("keep")).select("keep.*")
    return with_identity(docs).join(keep, IDENTITY).dropDuplicates(IDENTITY).drop(*IDENTITY)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every stored document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
