"""Words of many texts at once, as numpy arrays of positions and hashes.

A text's words are its longest runs of bytes that are not separators.  All
separators are ASCII, so runs never split a UTF-8 character.  A word's hash is
a polynomial over its bytes, read off prefix sums, so that a slice of texts
costs a few passes over its bytes and no Python work per word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from shopvalue.llm.shared import text_bytes

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


@dataclass
class Bytes:
    """Texts laid end to end, with prefix sums for hashing any stretch of them."""

    data: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray
    inverse: np.ndarray

    @classmethod
    def of(cls, text: pa.Array, lower: bool = False) -> Bytes:
        data, offsets = text_bytes(text)
        if lower:
            data = data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)
        size = 1 << max(16, len(data).bit_length())
        powers, inverse = _powers(size)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers[: len(data)], out=sums[1:])
        return cls(data, offsets, sums, inverse)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each stretch ``data[start:end]``."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


@dataclass
class Words:
    """Every word of a slice of texts: its text's index, byte positions and hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start index and hash of each run of ``n`` words within one text."""
        count = len(self.hash) - n + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.zeros(count, np.uint64)
        for i in range(n):
            total = mix(total + self.hash[i : i + count])
        inside = np.flatnonzero(self.text[:count] == self.text[n - 1 :])
        return inside, total[inside]


def split_words(texts: Bytes, separators: bytes = WHITESPACE) -> Words:
    """All words of the texts, in order."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = table[texts.data]
    border = np.zeros(len(texts.data) + 1, bool)  # a word ends where its text does
    border[texts.offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    text = np.searchsorted(texts.offsets, start, side="right") - 1
    return Words(text, start, end, texts.hash(start, end))
