"""Token ids of whole texts by a public tokenizer, with repeated words cached.

The tokenizers used here split a text into words, numbers and runs of symbols
before anything else, so it can be cut between them: before a space followed by
visible text, between a letter and a symbol, and between a lone line break and
a letter.  Each distinct piece is encoded once, and the ids are put together.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from shopvalue.llm.shared import starts_of_runs
from shopvalue.llm.words import Bytes

CACHED_PIECES = 2_000_000


def _bytes(*values: int) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_LETTER = _bytes(*(b for b in range(128) if chr(b).isalpha()))
_SYMBOL = _bytes(*b".,;:!?%*#$&|()")
_ASCII_VISIBLE = _bytes(*range(0x21, 0x7F))
# bytes that never begin a white-space character or a combining mark
_VISIBLE = _LETTER | _bytes(*b"0123456789", *range(0xC3, 0xCC), *range(0xCE, 0xE0), *range(0xE4, 0xEE))


def _cuts(data: np.ndarray) -> np.ndarray:
    """Positions where the text can be cut without changing its ids."""
    if len(data) < 3:
        return np.zeros(0, np.int64)
    two, one, here = data[:-2], data[1:-1], data[2:]
    letter = _LETTER[one] | ((two == 0xC3) & (one != 0x97) & (one != 0xB7))
    word = letter & _SYMBOL[here]
    line = _ASCII_VISIBLE[two] & (one == 0x0A) & _LETTER[here]
    space = (one == 0x20) & _VISIBLE[here]
    return np.concatenate([np.flatnonzero(word | line) + 2, np.flatnonzero(space) + 1])


class Encoder:
    """Encodes slices of texts; keeps the ids of the pieces it has met."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # "<|endoftext|>" in a text is ordinary text
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # hashes of the known pieces, sorted
        self.entry = np.zeros(0, np.int64)  # and where their ids are
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        at = np.searchsorted(self.keys, keys)
        self.entry = np.insert(self.entry, at, np.arange(len(keys)) + len(self.keys))
        self.keys = np.insert(self.keys, at, keys)
        self.ids = np.concatenate([self.ids, np.array(list(chain.from_iterable(coded)), np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in coded], dtype=np.int64)])

    def encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and where each text's ids begin."""
        if len(self.keys) > CACHED_PIECES:
            self._forget()
        texts = Bytes.of(text)
        n = len(texts.data)
        is_start = np.zeros(n + 1, bool)
        is_start[texts.offsets] = is_start[_cuts(texts.data)] = True
        start = np.flatnonzero(is_start[:n])
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(text) + 1, np.int64)
        end = np.append(start[1:], n)
        hashes = texts.hash(start, end)
        order = np.argsort(hashes)
        run = starts_of_runs(hashes[order])
        keys, first = hashes[order[run]], order[run]
        known = np.searchsorted(self.keys, keys)
        missing = known == len(self.keys)
        missing[~missing] = self.keys[known[~missing]] != keys[~missing]
        if missing.any():
            raw, at = texts.data.tobytes(), first[missing]
            pieces = [raw[i:j].decode() for i, j in zip(start[at].tolist(), end[at].tolist(), strict=True)]
            self._learn(keys[missing], pieces)
        entry = np.empty(len(start), np.int64)
        entry[order] = np.repeat(self.entry[np.searchsorted(self.keys, keys)], np.diff(np.append(run, len(start))))
        begin, size = self.ends[entry], self.ends[entry + 1] - self.ends[entry]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(begin - total[:-1], size) + np.arange(total[-1])]
        return ids, total[np.searchsorted(start, texts.offsets)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once per worker."""
    return Encoder(path)


def tokenizer_path(name: str) -> str:
    """A file of the tokenizer folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
