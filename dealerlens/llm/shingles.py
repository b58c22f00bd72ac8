"""Word shingles of whole texts as 64-bit hashes, computed over Arrow string buffers.

Words are maximal runs of bytes other than space and the control characters 9 to 13, with
A-Z lower-cased. Every word gets a polynomial hash from running sums over the buffer, so a
batch of texts is hashed without a Python loop over its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
#: Texts are hashed in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 17


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class WordHasher:
    """Hashes the words of text slices, keeping the powers of the base between slices."""

    def __init__(self) -> None:
        self._up = self._down = np.empty(0, dtype=np.uint64)

    def words(self, data: np.ndarray, bounds: np.ndarray, beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
        """Word hashes of the texts data[bounds[i]:bounds[i + 1]], and where each text's words begin.

        For each length in `beginnings` follow the hashes of the words' first bytes, where a word
        is longer; shorter words keep their own.
        """
        n = len(data)
        if n == 0:
            return np.empty(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64), *[np.empty(0, dtype=np.uint64)] * len(beginnings)
        if len(self._up) < n + 1:
            self._up, self._down = _powers(_BASE, n + 1), _powers(_INVERSE, n + 1)
        space = _SPACE[data]
        edge = np.zeros(n + 1, dtype=bool)
        edge[bounds] = True
        first = ~space
        first[1:] &= space[:-1] | edge[1:n]
        last = ~space
        last[:-1] &= space[1:] | edge[1:n]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * self._up[:n], out=sums[1:])
        own = [mix((sums[to] - sums[starts]) * self._down[starts]) for to in (ends, *[np.minimum(ends, starts + k) for k in beginnings])]
        return own[0], np.searchsorted(starts, bounds), *own[1:]


def _slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of the texts and their bounds, a slice at a time."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data, at = np.frombuffer(body, dtype=np.uint8) if body else np.empty(0, dtype=np.uint8), 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        yield data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def word_features(texts: pa.Array, beginnings: tuple[int, ...]) -> Iterator[np.ndarray]:
    """Each text's words, a column each: the word's hash and those of its beginnings."""
    hasher = WordHasher()
    for data, bounds in _slices(texts):
        words, begins, *parts = hasher.words(data, bounds, beginnings)
        found = np.stack([words, *[part + np.uint64(k + 1) for k, part in enumerate(parts)]])
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
            yield found[:, a:b]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of `width` words, sorted; a shorter text is one shingle.

    Null texts and texts without words give an empty array.
    """
    hasher = WordHasher()
    for data, bounds in _slices(texts):
        words, begins = hasher.words(data, bounds)
        shingles = words.copy()
        for k in range(1, min(width, len(words))):
            shingles[:-k] = mix(shingles[:-k] * np.uint64(0x100000001B3) + words[k:])
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(shingles[a : b - width + 1])
            elif b > a:
                whole = np.array([b - a], dtype=np.uint64)
                for k in range(a, b):
                    whole = mix(whole * np.uint64(0x100000001B3) + words[k])
                yield whole
            else:
                yield np.empty(0, dtype=np.uint64)
