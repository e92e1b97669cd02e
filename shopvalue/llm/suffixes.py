"""Suffix arrays of byte strings by induced sorting, in numpy.

A suffix is *smaller* than the one after it or *larger*.  The leftmost smaller
suffixes of each run are sorted first; all others follow from them in two
sweeps over the 256 first-byte buckets, each suffix placing the one before it.
A bucket is handled as a whole, so a sweep costs a few array operations per
bucket and linear work overall.
"""

from __future__ import annotations

import numpy as np

from shopvalue.llm.quality import suffix_array as rank_suffixes
from shopvalue.llm.shared import starts_of_runs


def _is_smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the end is smallest of all."""
    begin = starts_of_runs(text)
    size = np.diff(np.append(begin, len(text)))
    ahead = np.append(text[begin[1:]], 0)
    smaller = text[begin] < ahead
    smaller[-1] = False
    return np.repeat(smaller, size)


def _place(before: np.ndarray, text: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append suffixes to the buckets of their first bytes, in the given order."""
    if not len(before):
        return
    first = text[before]
    order = np.argsort(first, kind="stable")
    before, first = before[order], first[order]
    begin = [0, *(np.flatnonzero(first[1:] != first[:-1]) + 1).tolist(), len(first)]
    for start, end in zip(begin[:-1], begin[1:], strict=True):
        buckets[first[start]].append(before[start:end])


def _sweep(text: np.ndarray, wanted: np.ndarray, seeds: list[list[np.ndarray]], buckets: list[list[np.ndarray]], order: range) -> None:
    """Let every suffix place the one before it, if that is of the wanted kind."""
    for value in order:
        done = 0
        while done < len(buckets[value]):  # a bucket may add to itself
            members = np.concatenate(buckets[value][done:])
            done = len(buckets[value])
            before = members[members > 0] - 1
            _place(before[wanted[before]], text, buckets)
        if seeds[value]:
            members = np.concatenate(seeds[value])
            before = members[members > 0] - 1
            _place(before[wanted[before]], text, buckets)


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    seeds: list[list[np.ndarray]] = [[] for _ in range(256)]
    _place(leftmost, text, seeds)
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger[text[-1]].append(np.array([len(text) - 1]))  # placed by the empty suffix
    _sweep(text, ~smaller, seeds, larger, range(256))
    down = [[part[::-1] for part in reversed(parts)] for parts in larger]
    small: list[list[np.ndarray]] = [[] for _ in range(256)]
    _sweep(text, smaller, down, small, range(255, -1, -1))
    out = []
    for value in range(256):
        out += larger[value] + [part[::-1] for part in reversed(small[value])]
    return np.concatenate(out)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte array, in sorted order."""
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _is_smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(leftmost):
        return _induce(text, smaller, leftmost)
    # the first round sorts only the stretches between leftmost smaller suffixes
    rough = _induce(text, smaller, leftmost)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    stretches = rough[is_leftmost[rough]]
    number = np.empty(len(text), np.int64)
    number[leftmost] = np.arange(len(leftmost))
    names = np.empty(len(leftmost), np.uint64)
    names[number[stretches]] = np.cumsum(_differs(text, leftmost, number[stretches]))
    # named by rank, the stretches are a shorter text whose suffixes give the true order; its
    # alphabet is nearly as large as itself, so it is ranked by doubling instead of by buckets
    array, _ = rank_suffixes(names)
    return _induce(text, smaller, leftmost[array])


def _differs(text: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each stretch, in sorted order, differs from the one before it.

    A stretch runs to the next leftmost smaller suffix and includes its first byte."""
    size = np.append(np.diff(leftmost) + 1, 0)  # nothing equals the last one, which runs to the end
    a, b = order[:-1], order[1:]
    differs = np.ones(len(order), bool)
    same = np.flatnonzero((size[a] == size[b]) & (size[a] > 0))
    eight = _words_at(np.append(text, np.zeros(8, np.uint8)))
    at = 0
    while len(same):  # eight bytes at a time, less those past the end
        one, other = a[same], b[same]
        left = size[one] - at
        beyond = (8 * np.maximum(8 - left, 0)).astype(np.uint64)
        equal = (eight[leftmost[one] + at] ^ eight[leftmost[other] + at]) << beyond == 0
        differs[same[equal & (left <= 8)] + 1] = False
        same = same[equal & (left > 8)]
        at += 8
    return differs


def _words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.ndarray((max(0, len(text) - 7),), "<u8", np.ascontiguousarray(text), 0, (1,))


def shares_prefix(text: np.ndarray, array: np.ndarray, length: int) -> np.ndarray:
    """By text position: whether the suffix has ``length`` bytes in common with
    the one before it in the array (the permuted common prefixes, as a test)."""
    eight, found = _words_at(text), np.zeros(len(text), bool)
    a, b = array[:-1], array[1:]
    fits = np.maximum(a, b) + length <= len(text)
    a, b = a[fits], b[fits]
    for at in [length - 8, *range(0, length - 8, 8)]:  # neighbours differ late rather than early
        same = eight[a + at] == eight[b + at]
        a, b = a[same], b[same]
    found[b] = True
    return found
