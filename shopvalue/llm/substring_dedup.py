"""Remove byte strings that a document with a smaller id holds already.

Every string of ``length`` bytes (a window) that also starts in an earlier
document is to go, wherever it lies.  Comparing all windows would multiply the
data, so texts are first cut by content: consecutive windows whose smallest
inner hash is the same form a *stretch*, and equal windows always lie in
stretches with the same hash.

1. Texts are stored in blocks of two megabytes, bucketed by block number, so
   that later joins on it don't move them.
2. The hashes of each block's stretches are dealt out by value to find those
   that several documents hold.
3. Only stretches with such a hash travel.  Each task builds a suffix array of
   the different ones it gets; neighbours with ``length`` bytes in common are
   equal windows, and each group's smallest document id is its first holder.
4. Blocks get the first holders back and drop what an earlier document holds.

Where text repeats itself every few bytes, as rules and borders do, one hash can
hold for a very long run of windows.  Such a run is cut into equal lengths, so
that most of its pieces are the same and count once.

Equal stretches of a block are sent once, so the inside of a passage in a third
of all documents costs one stretch per block.  At its edges stretches reach into
what surrounds it, so they differ in every document yet have the same hash.
Where a hash has too many different stretches, their windows are dealt out one by
one, by a hash of all their bytes: equal windows still meet, and no task gets all
the surroundings.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.llm.shared import starts_of_runs, text_bytes, text_slices
from shopvalue.llm.suffixes import shares_prefix, suffix_array
from shopvalue.llm.words import Bytes, mix
from shopvalue.session import remove_on_exit, ship_package, warehouse_dir
from shopvalue.tables import read_table

LENGTH = 50
BLOCK_BYTES = 2 << 20
CROWD = 1 << 15  # different stretches with one hash (some two megabytes) that a task may get
MOST_WINDOWS = 64  # in one stretch
_INNER = 16  # bytes hashed to cut texts; a window holds length - 15 of these hashes
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_NO_ID = np.iinfo(np.int64).max


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents laid end to end, a few megabytes per row."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in text_slices(batch, limit=BLOCK_BYTES):
            data, offsets = text_bytes(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number]),
                    pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    pa.array([offsets]),
                    pa.array([data.tobytes()], pa.binary()),
                ],
                names=["block", "doc_ids", "offsets", "text"],
            )
            number += 1


@dataclass
class Stretches:
    """Runs of windows: where their bytes start and end, whose they are, their hash."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    key: np.ndarray


def _spread_steps(first: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """The beginnings of each run's pieces."""
    return np.repeat(first, pieces) + MOST_WINDOWS * _spread(np.zeros(len(first), np.int64), pieces)


def cut_stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> Stretches:
    """Cut all texts; texts shorter than a window have no stretch."""
    count = len(data) - length + 1
    if count <= 0:
        return Stretches(*(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, np.uint64))
    eight = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), 0, (1,))
    least = mix(eight[: -(_INNER - 8)] * _FACTOR + eight[_INNER - 8 :])
    reach, goal = 1, length - _INNER + 1
    while reach < goal:
        step = min(reach, goal - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    inside = np.ones(count + 1, bool)  # one more, so that the last run ends
    inside[count] = False
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        inside[max(start, end - length + 1) : end] = False
    begins = inside[:-1].copy()  # texts are set apart by positions where no window fits
    begins[1:] &= ~inside[:-2] | (least[1:] != least[:-1])
    first = np.flatnonzero(begins)
    ends = inside[:-1].copy()
    ends[:-1] &= ~inside[1:-1] | begins[1:]
    last = np.flatnonzero(ends)
    pieces = (last - first) // MOST_WINDOWS + 1
    whole, first = last, _spread_steps(first, pieces)
    last = np.minimum(np.repeat(whole, pieces), first + MOST_WINDOWS - 1)
    doc = np.searchsorted(offsets, first, side="right") - 1
    key = mix(least[first] ^ np.uint64(2**63))  # smallest values crowd together; spread them again
    return Stretches(first, last + length, doc, key)


def _columns(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's bytes, offsets and document ids (the largest number for null)."""
    ids = np.array([_NO_ID if d is None else d for d in row["doc_ids"]], np.int64)
    return np.frombuffer(row["text"], np.uint8), np.array(row["offsets"], np.int64), ids


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _by_part(key: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` a hash is dealt to (by its upper half)."""
    return ((key >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _split(part: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(part, from, to) for each run of a sorted array."""
    begin = starts_of_runs(part)
    return zip(part[begin].tolist(), begin.tolist(), np.append(begin, len(part))[1:].tolist(), strict=True)


def _shared_hashes(blocks: DataFrame, parts: int, length: int) -> DataFrame:
    """For each block, the hashes of its stretches that several documents hold.

    A hash with more than ``CROWD`` different stretches is listed twice."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            data, offsets, ids = _columns(row)
            found = cut_stretches(data, offsets, length)
            order = np.lexsort((ids[found.doc], found.key))
            order = order[starts_of_runs(found.key[order], ids[found.doc][order])]  # once per document
            key, content = found.key[order], _content(data, found.start[order], found.end[order])
            send = np.zeros(len(key), bool)  # each different stretch, and a second document's even if equal
            order = np.lexsort((content, key))
            send[order[starts_of_runs(key[order], content[order])]] = True
            send[:2] = True
            send[2:] |= key[2:] != key[:-2]
            key = key[send]
            cells = [(p, row["block"], key[i:j].astype("<u4").tobytes()) for p, i, j in _split(_by_part(key, parts))]
            columns = list(zip(*cells, strict=True)) or [[]] * 3
            types = [pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["part", "block", "keys"])

    def repeated(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, "<u4") for k in table["keys"].to_pylist()]
        every = np.sort(np.concatenate(keys))
        shared = np.unique(every[1:][every[1:] == every[:-1]])
        crowded = np.unique(every[CROWD:][every[CROWD:] == every[:-CROWD]])
        answers = []
        for own in keys:
            own = np.unique(own)
            at = np.minimum(np.searchsorted(shared, own), max(0, len(shared) - 1))
            own = own[shared[at] == own] if len(shared) else own[:0]
            answers.append((np.append(own, own[np.isin(own, crowded)]) if len(crowded) else own).tobytes())
        out = pa.table({"part": table["part"], "block": table["block"], "keys": pa.array(answers, pa.binary())})
        return out.filter(pa.array([bool(a) for a in answers], pa.bool_()))

    schema = "part long, block long, keys binary"
    return blocks.mapInArrow(send, schema).groupBy("part").applyInArrow(repeated, schema)


def _first_holders(blocks: DataFrame, shared: DataFrame, parts: int, length: int) -> DataFrame:
    """For each block, the first holder of the windows in its shared stretches.

    ``found`` packs (hash of the stretch's bytes, first window, number of
    windows, document id), only where a later document of the block holds it.
    ``windows`` packs (hash of the window's bytes, document id) for windows that
    were dealt out one by one; one of the two columns is null."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            data, offsets, ids = _columns(row)
            found = cut_stretches(data, offsets, length)
            part = _by_part(found.key, parts)
            known = np.sort(np.concatenate([np.frombuffer(s["keys"], "<u4").astype(np.uint64) | np.uint64(s["part"] << 32) for s in row["shared"]]))
            asked = (found.key & np.uint64(2**32 - 1)) | (part.astype(np.uint64) << np.uint64(32))
            listed = np.searchsorted(known, asked, side="right") - np.searchsorted(known, asked)
            wanted, crowded = listed == 1, listed > 1
            single = _single_windows(data, found.start[crowded], found.end[crowded], ids[found.doc[crowded]], length)
            start, end, doc, part = (a[wanted] for a in (found.start, found.end, ids[found.doc], part))
            content = _content(data, start, end)
            order = np.lexsort((doc, content, part))
            run = starts_of_runs(part[order], content[order])
            last = doc[order[np.append(run, len(order))[1:] - 1]]
            one = order[run]  # the earliest document's
            size = end[one] - start[one]
            text = data[_spread(start[one], size)]
            ends = np.concatenate([[0], np.cumsum(size)])
            cells = [
                (p, row["block"], np.stack([content[one[i:j]].view(np.int64), size[i:j], doc[one[i:j]], last[i:j]]).tobytes(), text[ends[i] : ends[j]].tobytes())
                for p, i, j in _split(part[one])
            ]
            cells += [(p, row["block"], single[:, i:j].tobytes(), None) for p, i, j in _split(_by_part(single[0].view(np.uint64), parts))]
            columns = list(zip(*cells, strict=True)) or [[]] * 4
            types = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["part", "block", "about", "text"])

    def settle(table: pa.Table) -> pa.Table:
        single = pc.is_null(table["text"])
        tables = [(settle_stretches, table.filter(pc.invert(single))), (settle_windows, table.filter(single))]
        return pa.concat_tables([answer(part) for answer, part in tables if part.num_rows])

    def settle_windows(table: pa.Table) -> pa.Table:
        about = [np.frombuffer(a, np.int64).reshape(3, -1) for a in table["about"].to_pylist()]
        content, doc, _ = np.concatenate(about, axis=1)
        order = np.lexsort((doc, content))
        run = starts_of_runs(content[order])
        content, doc = content[order[run]], doc[order[run]]
        answers = []
        for own, _, last in about:
            holder = doc[np.searchsorted(content, own)]
            answers.append(np.stack([own, holder])[:, holder < last].tobytes())
        return answered(table, windows=answers)

    def answered(table: pa.Table, found: list | None = None, windows: list | None = None) -> pa.Table:
        none = [None] * table.num_rows
        out = pa.table({"block": table["block"], "found": pa.array(found or none, pa.binary()), "windows": pa.array(windows or none, pa.binary())})
        return out.filter(pa.array([bool(a) for a in found or windows], pa.bool_()))

    def settle_stretches(table: pa.Table) -> pa.Table:
        about = [np.frombuffer(a, np.int64).reshape(4, -1) for a in table["about"].to_pylist()]
        content, size, doc, last = np.concatenate(about, axis=1)
        text = np.frombuffer(b"".join(table["text"].to_pylist()), np.uint8)
        start = np.cumsum(size) - size
        order = np.lexsort((doc, content))
        run = starts_of_runs(content[order])
        one = order[run]  # each different stretch, with its earliest document
        which = np.empty(len(content), np.int64)
        which[order] = np.repeat(np.arange(len(run)), np.diff(np.append(run, len(order))))
        holders, ends = _earliest(text[_spread(start[one], size[one])], size[one], doc[one], length)
        windows = size[one] - length + 1
        # windows of a stretch with the same first holder, as runs
        owner = np.repeat(np.arange(len(one)), windows)
        begin = starts_of_runs(owner, holders)
        count = np.diff(np.append(begin, len(owner)))
        runs_of = np.searchsorted(owner[begin], np.arange(len(one) + 1))
        first_window = begin - (np.cumsum(windows) - windows)[owner[begin]]
        answers, at = [], 0
        for a in about:
            mine = which[at : at + a.shape[1]]
            at += a.shape[1]
            n = runs_of[mine + 1] - runs_of[mine]
            chosen, asked = _spread(runs_of[mine], n), np.repeat(np.arange(len(mine)), n)
            late = holders[begin[chosen]] < a[3][asked]
            chosen, asked = chosen[late], asked[late]
            answers.append(np.stack([a[0][asked], first_window[chosen], count[chosen], holders[begin[chosen]]]).tobytes())
        return answered(table, found=answers)

    asked = shared.groupBy("block").agg(F.collect_list(F.struct("part", "keys")).alias("shared"))
    sent = blocks.join(asked, "block").mapInArrow(send, "part long, block long, about binary, text binary")
    return sent.groupBy("part").applyInArrow(settle, "block long, found binary, windows binary")


def _spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _content(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    texts = Bytes.of(pa.array([data.tobytes()], pa.large_binary()))
    return texts.hash(start, end)


def _single_windows(data: np.ndarray, start: np.ndarray, end: np.ndarray, doc: np.ndarray, length: int) -> np.ndarray:
    """Each different window of the given stretches: hash, first and last document, in order of the hash."""
    if not len(start):
        return np.zeros((3, 0), np.int64)
    count = end - start - length + 1
    at, doc = _spread(start, count), np.repeat(doc, count)
    content = _content(data, at, at + length)
    order = np.lexsort((doc, content))
    run = starts_of_runs(content[order])
    last = order[np.append(run[1:], len(order)) - 1]
    return np.stack([content[order[run]].view(np.int64), doc[order[run]], doc[last]])


def _earliest(text: np.ndarray, size: np.ndarray, doc: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest document id that holds each window of the given stretches."""
    array = suffix_array(text)
    owner = np.repeat(np.arange(len(size)), size)
    ends = np.cumsum(size)
    is_window = np.arange(len(text)) + length <= ends[owner]
    group = np.cumsum(~shares_prefix(text, array, length)[array])  # by rank: equal first bytes, equal group
    holder = np.where(is_window, doc[owner], _NO_ID)[array]
    least = np.minimum.reduceat(holder, starts_of_runs(group))
    by_position = np.empty(len(text), np.int64)
    by_position[array] = least[group - group[0]]
    return by_position[is_window], ends


def _removed(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, found: np.ndarray, length: int) -> np.ndarray:
    """Which bytes of a block lie in a window that an earlier document holds."""
    content, first, count, holder = found[:, np.argsort(found[0], kind="stable")]
    texts = cut_stretches(data, offsets, length)
    own = _content(data, texts.start, texts.end).view(np.int64)
    low, high = np.searchsorted(content, own), np.searchsorted(content, own, side="right")
    answer, stretch = _spread(low, high - low), np.repeat(np.arange(len(own)), high - low)
    late = holder[answer] < ids[texts.doc[stretch]]
    start = texts.start[stretch[late]] + first[answer[late]]
    depth = np.zeros(len(data) + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, start + count[answer[late]] - 1 + length, -1)
    return np.cumsum(depth[:-1]) > 0


def _removed_windows(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """Which bytes of a block lie in one of the given windows that an earlier document holds."""
    content, holder = windows[:, np.argsort(windows[0].view(np.uint64))]
    content = content.view(np.uint64)
    every = np.arange(len(data) - length + 1)
    own = _content(data, every, every + length)
    likely = np.zeros(1 << 20, bool)  # by the first bits of the hash, as few windows are searched for
    likely[content >> np.uint64(44)] = True
    at = np.flatnonzero(likely[own >> np.uint64(44)])
    place = np.minimum(np.searchsorted(content, own[at]), len(content) - 1)
    doc = np.searchsorted(offsets, at, side="right") - 1
    late = (content[place] == own[at]) & (at + length <= offsets[doc + 1]) & (holder[place] < ids[doc])
    depth = np.zeros(len(data) + 1, np.int64)
    depth[at[late]] += 1
    depth[at[late] + length] -= 1
    return np.cumsum(depth[:-1]) > 0


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in
    a document of smaller id.

    Returns ``doc_id``, ``kept`` (the remaining UTF-8 bytes, which may break
    characters apart), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs
    removed).  Strings never cross documents.  Rows that share an id count as
    one document, so they lose nothing to each other; rows without one come
    after all others.  Null texts are empty.
    """
    if length < _INNER + 8:
        raise ValueError(f"length must be at least {_INNER + 8}")
    spark = docs.sparkSession
    ship_package(spark)
    name, buckets = f"text_blocks_{uuid.uuid4().hex}", max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    stored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _blocks, "block long, doc_ids array<long>, offsets array<long>, text binary"
    )
    stored.write.bucketBy(buckets, "block").saveAsTable(name)
    remove_on_exit(spark, f"{warehouse_dir(spark)}/{name}")
    blocks = spark.table(name)
    parts = max(1, blocks.count())
    holders = _first_holders(blocks, _shared_hashes(blocks, parts, length), parts, length)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            data, offsets, ids = _columns(row)
            found = [np.frombuffer(f, np.int64).reshape(4, -1) for f in row["found"] or []]
            gone = _removed(data, offsets, ids, np.concatenate(found, axis=1), length) if found else np.zeros(len(data), bool)
            windows = [np.frombuffer(w, np.int64).reshape(2, -1) for w in row["windows"] or []]
            if windows:
                gone |= _removed_windows(data, offsets, ids, np.concatenate(windows, axis=1), length)
            kept, n_removed, n_spans = [], [], []
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                mask = gone[start:end]
                kept.append(data[start:end][~mask].tobytes())
                n_removed.append(int(mask.sum()))
                n_spans.append(int((mask[1:] & ~mask[:-1]).sum() + mask[:1].sum()))
            columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(kept, pa.binary()), pa.array(np.diff(offsets)), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    answers = holders.groupBy("block").agg(*(F.collect_list(c).alias(c) for c in ("found", "windows")))
    return blocks.join(answers, "block", "left").mapInArrow(
        apply, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each stored document loses, and a digest of what it keeps."""
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
