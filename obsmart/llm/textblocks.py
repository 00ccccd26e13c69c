"""Whole texts as numpy arrays: words, lines and their hashes for a block of texts.

A word is a run of characters other than space and the ASCII controls 9 to 13.
Every array refers to the UTF-8 bytes of the block, so counting and hashing a
word costs a few nanoseconds and never makes a Python string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
PIECE_BYTES = 1 << 17
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
BASE = 0x5851F42D4C957F2D
LETTERS = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: As LETTERS, with A to Z hashed as a to z.
FOLDED = LETTERS.copy()
FOLDED[65:91] = LETTERS[97:123]
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[32, 9, 10, 11, 12, 13]] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, PIECE_BYTES * 2)
        for k, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes; a bijection."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray = LETTERS) -> np.ndarray:
    """64-bit hash of the bytes of each span; spans are ordered and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = int(starts[at])
        stop = max(at + 1, int(np.searchsorted(ends, base + PIECE_BYTES, side="right")))
        piece = data[base : int(ends[stop - 1])]
        up, down = _power_tables(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(letters[piece] * up[: len(piece)], out=sums[1:])
        first = starts[at:stop] - base
        out[at:stop] = (sums[ends[at:stop] - base] - sums[first]) * down[first]
        at = stop
    return mix(out)


class TextBlock:
    """A few texts side by side: ``data`` holds their bytes, ``bounds`` where each begins and ends."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.size = len(texts)
        if self.size == 0 or texts.buffers()[2] is None:
            self.bounds, self.data = np.zeros(self.size + 1, np.int64), np.zeros(0, np.uint8)
            return
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + self.size + 1].astype(np.int64)
        self.data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    def take(self, rows: np.ndarray) -> TextBlock:
        return TextBlock(self.texts.take(pa.array(rows)))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per text of one number for each byte."""
        return self._between(values, self.bounds)

    def word_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per text of one number for each word."""
        return self._between(values, self.first)

    @staticmethod
    def _between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        kind = np.float64 if values.dtype.kind == "f" else np.int64
        upto = np.concatenate([np.zeros(1, kind), np.cumsum(values, dtype=kind)])
        return upto[bounds[1:]] - upto[bounds[:-1]]

    @cached_property
    def inside(self) -> np.ndarray:
        """Whether each byte belongs to a word."""
        return ~SEPARATOR[self.data]

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte of each word, and the byte after its last."""
        if not len(self.data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        before, after = np.zeros(len(self.data), bool), np.zeros(len(self.data), bool)
        before[1:], after[:-1] = self.inside[:-1], self.inside[1:]
        before[self.bounds[:-1][self.bounds[:-1] < len(self.data)]] = False
        after[self.bounds[1:][self.bounds[1:] > 0] - 1] = False
        return np.flatnonzero(self.inside & ~before), np.flatnonzero(self.inside & ~after) + 1

    @cached_property
    def first(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.spans[0], self.bounds)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def owner(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(self.size), self.n_words)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, *self.spans)

    @cached_property
    def folded_hashes(self) -> np.ndarray:
        """Hashes that do not tell A to Z from a to z."""
        return hash_spans(self.data, *self.spans, FOLDED)

    def shingles(self, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``size`` words, and the index of each text's first run.

        A shorter text has one run of all its words; a text without words has
        one run that equals that of every other such text.
        """
        runs = np.maximum(self.n_words - size + 1, 1)
        first = np.concatenate([[0], np.cumsum(runs)])
        start = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], runs)
        last = np.repeat(self.first[1:], runs)
        padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
        out = np.zeros(first[-1], np.uint64)
        for k in range(size):
            word = np.where(start + k < last, padded[np.minimum(start + k, len(padded) - 1)], np.uint64(k))
            out = (out ^ word) * GOLDEN
            out ^= out >> np.uint64(29)
        return out, first


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut an array of texts into blocks of about ``most`` bytes; no text is divided, nulls are empty."""
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(lengths) - lengths) // most
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(texts)]])
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        yield TextBlock(texts.slice(a, b - a))
