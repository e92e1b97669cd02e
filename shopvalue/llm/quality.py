"""Quality rules for documents, with repetition found by suffix arrays.

The suffix array is built over words by prefix doubling, for a few megabytes of
documents at once.  Neighbours in the array give the longest common prefixes;
the deepest interval that holds a suffix is the longest repeated passage that
starts there, so the union of those spans covers exactly the maximal repeats.  A document fails when repeats of at least ``min_repeat``
words cover too much of it, or when one of them is too long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.llm.shared import columns_ddl, keeps_columns, starts_of_runs, text_slices
from shopvalue.llm.words import Bytes, mix, split_words
from shopvalue.session import ship_package
from shopvalue.tables import read_table

SYMBOLS = b"#*$%&|<>"
WINDOW = 3  # words in the windows of the basic repetition rule


@dataclass(frozen=True)
class Rules:
    """Limits a document must keep.

    ``min_words`` and ``max_repeat_share`` (words in repeated three-word
    windows) are the basic rules.  Repeats of ``min_repeat`` words or more may
    cover ``max_covered`` of the words, and none may be longer than
    ``max_longest`` words.
    """

    min_words: int = 50
    max_repeat_share: float = 0.5
    min_repeat: int = 8
    max_covered: float = 0.3
    max_longest: int = 50


def suffix_array(letters: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort all suffixes of a sequence by doubling the compared prefix.

    Returns the suffix array and the ranks after each round: in round k, two
    suffixes have equal ranks if their first 2**k letters are equal.  Suffixes
    told apart leave the sort, so unrepeated text costs one or two rounds.
    """
    n = len(letters)
    active = np.argsort(letters)
    begin = starts_of_runs(letters[active])
    size = np.diff(np.append(begin, n))
    rank = np.empty(n, np.int64)
    rank[active] = np.repeat(begin, size)
    levels, width = [rank], 1
    active = active[np.repeat(size > 1, size)]
    while len(active):
        follow = active + width
        after = np.where(follow < n, rank[np.minimum(follow, n - 1)] + 1, 0)
        key = rank[active] * (n + 1) + after
        order = np.argsort(key)
        active, key = active[order], key[order]
        old = rank[active]
        group = starts_of_runs(old)
        begin = starts_of_runs(key)
        size = np.diff(np.append(begin, len(key)))
        within = begin - group[np.searchsorted(group, begin, side="right") - 1]
        rank = rank.copy()
        rank[active] = old + np.repeat(within, size)
        levels.append(rank)
        active = active[np.repeat(size > 1, size)]
        width *= 2
    array = np.empty(n, np.int64)
    array[rank] = np.arange(n)
    return array, levels


def longest_repeats(letters: np.ndarray) -> np.ndarray:
    """For each position, how long a passage starting there occurs elsewhere.

    This is the depth of the deepest LCP interval that holds the suffix, the
    larger of its common prefixes with its neighbours in the suffix array.
    Passages of a single letter count as 0.
    """
    array, levels = suffix_array(letters)
    n, found = len(letters), np.zeros(len(letters), np.int64)
    if len(levels) < 2:
        return found
    near = np.flatnonzero(levels[1][array[:-1]] == levels[1][array[1:]])
    a, b = array[near], array[near + 1]
    common = np.zeros(len(near), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        i, j = a + common, b + common
        inside = np.maximum(i, j) < n
        i, j = np.minimum(i, n - 1), np.minimum(j, n - 1)
        common[inside & (levels[level][i] == levels[level][j])] += 1 << level
    np.maximum.at(found, a, common)
    np.maximum.at(found, b, common)
    return found


def _covered(starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Which positions lie in a span that begins at a flagged position."""
    at = np.flatnonzero(starts)
    end = np.zeros(len(starts), np.int64)
    end[at] = at + (length if isinstance(length, int) else length[at])
    return np.maximum.accumulate(end) > np.arange(len(starts))


def measure(text: pa.Array, min_repeat: int) -> dict[str, np.ndarray]:
    """The measured columns of a slice of texts."""
    texts = Bytes.of(text)
    words, n = split_words(texts), len(text)
    is_symbol, separator = np.zeros(256, bool), np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True
    separator[[0x20, *range(0x09, 0x0E)]] = True
    n_words = np.bincount(words.text, minlength=n)

    # lines that hold a word and equal an earlier line of their text
    breaks = np.flatnonzero(texts.data == 10)
    start = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]))
    owner = np.sort(np.concatenate([np.arange(n), np.searchsorted(texts.offsets, breaks, side="right") - 1]))
    end = np.append(start[1:], len(texts.data))
    end[:-1] -= owner[1:] == owner[:-1]
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    line = mix(texts.hash(start[filled], end[filled]) ^ mix(owner[filled].astype(np.uint64) + np.uint64(1)))
    first = np.unique(line, return_index=True)[1]
    n_dup = np.bincount(owner[filled], minlength=n) - np.bincount(owner[filled][first], minlength=n)

    # a word of one text never equals a word of another, so repeats stay inside a text
    repeat = longest_repeats(mix(words.hash ^ mix(words.text.astype(np.uint64) + np.uint64(1))))
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, words.text, repeat)
    return {
        "n_words": n_words,
        "word_chars": texts.count(~separator[texts.data] & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": texts.count(is_symbol[texts.data]),
        "n_dup_lines": n_dup,
        "n_repeat_words": np.bincount(words.text[_covered(repeat >= WINDOW, WINDOW)], minlength=n),
        "n_covered_words": np.bincount(words.text[_covered(repeat >= min_repeat, repeat)], minlength=n),
        "longest_repeat": longest,
    }


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat")


@keeps_columns
def score_quality(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add the measured columns, ``base_failed`` and ``kept`` to each document.

    Columns of these names are replaced.  A null or empty text has no words
    and fails.  Repeated rows are judged alike, each by itself.
    """
    ship_package(docs.sparkSession)
    base = docs.drop(*MEASURES, "base_failed", "kept")
    names = base.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.append_column("_text", batch.column("text")), "_text"):
                found = measure(part.column("_text"), rules.min_repeat)
                columns = [part.column(name) for name in names] + [pa.array(found[m], pa.int64()) for m in MEASURES]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, *MEASURES])

    measured = base.mapInArrow(add, columns_ddl(base) + "".join(f", {m} long" for m in MEASURES))
    failed = (F.col("n_words") < rules.min_words) | (F.col("n_repeat_words") > rules.max_repeat_share * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept",
        ~F.col("base_failed")
        & (F.col("n_covered_words") <= rules.max_covered * F.col("n_words"))
        & (F.col("longest_repeat") <= rules.max_longest),
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every stored document."""
    return score_quality(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
