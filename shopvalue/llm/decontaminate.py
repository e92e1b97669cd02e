"""Find copies of benchmark items in training documents, edited ones included.

Short runs of words of the items are seeds.  A first pass counts the seeds in
the documents, and the rare ones are kept: of each item at most a fifth is left
out, and only runs that are far more common than the item's others.  So a copy
with up to a fifth of its words changed always holds a seed, if it is long enough
to hold a whole run at all, while everyday phrases cost nothing.  A second pass
finds the rare seeds, which are joined to their items.  A third cuts out the
passages around them, and a Smith-Waterman alignment over words scores each
passage against its item.

Words are compared in lower case and without punctuation.  The documents are
read three times, however large the benchmark is.  Tasks look seeds up in a
bitmap of bounded size; a seed too many that it lets through finds no partner in
the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.llm.shared import IDENTITY, keeps_columns, text_slices, with_identity
from shopvalue.llm.words import NOT_ALPHANUMERIC, Bytes, Words, mix, split_words
from shopvalue.session import checkpoint, ship_package
from shopvalue.tables import read_table

BITMAP_PART = 1 << 15  # bits that one row of Spark's bitmap aggregate holds
LARGEST_BITMAP = 1 << 27  # bits, 16 MB


@dataclass(frozen=True)
class Search:
    """``seed_words`` make a seed, and a copy scores at least ``min_score``:
    aligned words less ``penalty`` (above 0) for each changed, missing or added
    one, as a share of the item's words.  A seed is left out if it is ``common``
    times as frequent as the item's median seed and among its top fifth."""

    seed_words: int = 3
    min_score: float = 0.5
    penalty: float = 0.5
    common: int = 8

    @property
    def reach(self) -> float:
        """The most words that an alignment covers, in item lengths."""
        return 1 + (1 - self.min_score) / self.penalty

    @property
    def min_shared(self) -> float:
        """The least share of an item's words that a copy holds unchanged."""
        return (self.min_score + self.penalty) / (1 + self.penalty)


def _words(text: pa.Array) -> Words:
    return split_words(Bytes.of(text, lower=True), NOT_ALPHANUMERIC)


def _lists(values: np.ndarray, size: np.ndarray) -> pa.Array:
    """Lists of the given sizes, cut from values that lie end to end."""
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, end to end."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def _item_words(benchmark: DataFrame, search: Search) -> DataFrame:
    """Hashes of each different item's words, and of its runs of words."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct().withColumn("_item", F.xxhash64("item_id", "text"))

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = _words(part.column("text"))
                at, seeds = words.grams(search.seed_words)
                size = np.bincount(words.text, minlength=len(part))
                runs = np.bincount(words.text[at], minlength=len(part))
                columns = [part.column("_item"), part.column("item_id"), pa.array(size), _lists(words.hash, size), _lists(seeds, runs)]
                yield pa.RecordBatch.from_arrays(columns, names=["_item", "item_id", "size", "words", "seeds"])

    return items.mapInArrow(hash_words, "_item long, item_id long, size long, words array<long>, seeds array<long>")


def _bitmap(seeds: DataFrame) -> Broadcast[np.ndarray]:
    """A bitmap with 16 bits or more a seed, up to its largest size."""
    bits = min(LARGEST_BITMAP, max(BITMAP_PART, 1 << (16 * seeds.count()).bit_length()))
    bit = F.col("seed").bitwiseAND(F.lit(bits - 1))
    parts = seeds.groupBy(F.shiftright(bit, 15).alias("part")).agg(F.bitmap_construct_agg(bit % BITMAP_PART).alias("bits"))
    bitmap = np.zeros((bits // BITMAP_PART, BITMAP_PART // 8), np.uint8)
    for row in parts.collect():
        bitmap[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return seeds.sparkSession.sparkContext.broadcast(bitmap.ravel())


def _seeds_in(words: Words, bitmap: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Word index and hash of each run of words that the bitmap holds."""
    at, seed = words.grams(n)
    bit = seed & np.uint64(8 * len(bitmap) - 1)
    held = bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1
    found = np.flatnonzero(held)
    return at[found], seed[found]


def rare_seeds(texts: DataFrame, items: DataFrame, search: Search) -> DataFrame:
    """``seed``, ``_item`` and ``size`` of the runs to look for, by how often the texts hold them."""
    seeds = items.select("_item", "size", F.explode("seeds").alias("seed")).distinct()
    bitmap = _bitmap(seeds.select("seed").distinct())

    def count_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                seed, count = np.unique(_seeds_in(_words(part.column("text")), bitmap.value, search.seed_words)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(seed.view(np.int64)), pa.array(count)], names=["seed", "n"])

    found = texts.select("text").mapInArrow(count_seeds, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    counted = checkpoint(seeds.join(found, "seed", "left").fillna(0, ["n"]))
    usual = counted.groupBy("_item").agg(F.percentile_approx("n", [0.5, 0.8]).alias("usual"))
    often = (F.col("n") > F.col("usual")[1]) & (F.col("n") > search.common * F.greatest(F.col("usual")[0], F.lit(1)))
    return counted.join(usual, "_item").where(~often).select("seed", "_item", "size")


def _passages(texts: DataFrame, seeds: DataFrame, search: Search) -> DataFrame:
    """The words around each seed found, far enough for any alignment through it."""
    bitmap = _bitmap(seeds.select("seed").distinct())

    def find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = _words(part.column("text"))
                at, seed = _seeds_in(words, bitmap.value, search.seed_words)
                ids = [part.column(c).take(pa.array(words.text[at])) for c in IDENTITY]
                at = at - np.searchsorted(words.text, words.text[at])
                yield pa.RecordBatch.from_arrays([*ids, pa.array(seed.view(np.int64)), pa.array(at)], names=[*IDENTITY, "seed", "at"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, near = _words(part.column("text")), part.column("near")
                text = np.repeat(np.arange(len(part)), pc.list_value_length(near).to_numpy(zero_copy_only=False))
                item, start, end = near.flatten().flatten()
                borders = np.searchsorted(words.text, np.stack([text, text + 1]))
                start = np.maximum(borders[0], borders[0] + start.to_numpy())
                size = np.minimum(borders[1], borders[0] + end.to_numpy()) - start
                portion = np.cumsum(size) // 1_000_000  # words sent at once
                for some in np.split(np.arange(len(text)), np.flatnonzero(np.diff(portion)) + 1):
                    ids = [part.column(c).take(pa.array(text[some])) for c in (*IDENTITY, "doc_id")]
                    passage = _lists(words.hash[_ranges(start[some], size[some])], size[some])
                    yield pa.RecordBatch.from_arrays([*ids, item.take(pa.array(some)), passage], names=[*IDENTITY, "doc_id", "_item", "passage"])

    hits = texts.select(*IDENTITY, "text").mapInArrow(find_seeds, "_doc long, _row long, seed long, at long")
    windows = hits.join(seeds, "seed").select(*IDENTITY, "_item", "size", F.expr("at div size").alias("window")).distinct()
    reach = F.ceil(F.col("size") * search.reach)
    start, end = F.col("window") * F.col("size") - reach, (F.col("window") + 1) * F.col("size") + reach
    near = windows.groupBy(*IDENTITY).agg(F.collect_list(F.struct("_item", start.alias("start"), end.alias("end"))).alias("near"))
    return texts.join(near, IDENTITY).mapInArrow(cut, "_doc long, _row long, doc_id long, _item long, passage array<long>")


@dataclass
class Sequences:
    """Word hashes of many sequences, end to end."""

    words: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array) -> Sequences:
        return cls(lists.flatten().to_numpy().view(np.uint64), pc.list_value_length(lists).to_numpy().astype(np.int64))

    def table(self, which: np.ndarray) -> np.ndarray:
        """One row for each chosen sequence, filled up with zeros."""
        size = self.size[which]
        table = np.zeros((len(which), int(size.max(initial=0))), np.uint64)
        start = np.cumsum(self.size) - self.size
        table[np.arange(table.shape[1]) < size[:, None]] = self.words[_ranges(start[which], size)]
        return table

    def marked(self) -> np.ndarray:
        """A hash of each word with its sequence's number."""
        return mix(self.words ^ mix(np.repeat(np.arange(1, len(self.size) + 1, dtype=np.uint64), self.size)))


def align(items: np.ndarray, size: np.ndarray, passages: np.ndarray, penalty: float) -> np.ndarray:
    """Best Smith-Waterman score of each row of ``items`` in the same row of ``passages``."""
    column = np.arange(passages.shape[1])
    best, row = np.zeros(len(items)), np.zeros((len(items), len(column) + 1))
    for i in range(items.shape[1]):
        same = (passages == items[:, i, None]) & (passages != 0)
        new = np.maximum(row[:, :-1] + np.where(same, 1.0, -penalty), row[:, 1:] - penalty)
        new = np.maximum.accumulate(np.maximum(new, 0) + penalty * column, axis=1) - penalty * column  # words added
        row[:, 1:] = np.where((i < size)[:, None], new, 0)
        best = np.maximum(best, row.max(axis=1, initial=0))
    return best


def _portions(width: np.ndarray, cells: int = 1_000_000) -> Iterator[np.ndarray]:
    """Indexes of passages, similar widths together, in portions of bounded memory."""
    order, done = np.argsort(width, kind="stable"), 0
    while done < len(order):
        take = min(len(order) - done, max(1, cells // int(width[order[done]])))
        take = min(take, max(1, cells // int(width[order[done + take - 1]])))
        yield order[done : done + take]
        done += take


def _score(search: Search) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, passages = Sequences.of(batch.column("words")), Sequences.of(batch.column("passage"))
            row = np.repeat(np.arange(len(batch)), items.size)
            shared = np.bincount(row[np.isin(items.marked(), passages.marked())], minlength=len(batch))
            score = np.zeros(len(batch))
            enough = np.flatnonzero(shared >= search.min_shared * items.size - 1e-9)  # others can't reach the score
            for part in _portions(passages.size[enough]):
                part = enough[part]
                score[part] = align(items.table(part), items.size[part], passages.table(part), search.penalty) / items.size[part]
            found = pa.array(np.flatnonzero(score >= search.min_score))
            columns = [*(batch.column(c).take(found) for c in (*IDENTITY, "doc_id", "item_id")), pa.array(score).take(found)]
            yield pa.RecordBatch.from_arrays(columns, names=[*IDENTITY, "doc_id", "item_id", "score"])

    return score_passages


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, search: Search = Search()) -> DataFrame:
    """Every benchmark item that a document holds a copy of.

    Returns ``_doc``, ``_row`` (the document's identity), ``doc_id``,
    ``item_id`` and ``score`` (1 for a whole, unchanged copy), once for equal
    documents.  Items of fewer words than a seed are not looked for, as nearly
    any text holds them; null and empty texts match nothing.
    """
    ship_package(docs.sparkSession)
    texts = with_identity(docs.select(F.col("doc_id").cast("long"), "text"))
    items = checkpoint(_item_words(benchmark, search))
    seeds = checkpoint(rare_seeds(texts, items, search))
    pairs = _passages(texts, seeds, search).join(items.select("_item", "item_id", "words"), "_item")
    scored = pairs.mapInArrow(_score(search), "_doc long, _row long, doc_id long, item_id long, score double")
    return scored.groupBy(*IDENTITY, "doc_id", "item_id").agg(F.max("score").alias("score"))


@keeps_columns
def drop_contaminated(docs: DataFrame, benchmark: DataFrame, search: Search = Search()) -> DataFrame:
    """The documents that hold no copy of a benchmark item."""
    hit = benchmark_matches(docs, benchmark, search).select(*IDENTITY).distinct()
    return with_identity(docs).join(hit, IDENTITY, "left_anti").drop(*IDENTITY)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the stored documents, one row per pair."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return benchmark_matches(docs, items).select("doc_id", "item_id", F.round("score", 4).alias("score"))
