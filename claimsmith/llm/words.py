"""Vectorised word and shingle hashing over Arrow string columns.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D).  A
word's hash is a polynomial in its bytes modulo 2**64, taken from running sums
over the whole buffer, so no Python code runs per word.  Texts are worked on
in chunks of about a quarter of a megabyte, which bounds memory by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: White space and ASCII punctuation: what separates words when their punctuation does not matter.
PUNCTUATION = SPACE.copy()
PUNCTUATION[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers, so that near inputs get unrelated outputs."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED_CODES = _CODES[_LOWER]


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Chunk:
    """Consecutive texts: their bytes, text bounds in the bytes, and words."""

    first: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_bounds: np.ndarray
    fold_case: bool

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def hashes(self) -> np.ndarray:
        """One hash for each word."""
        return span_hashes(self.data, self.starts, self.ends, self.fold_case)

    def owners(self) -> np.ndarray:
        """For each word, the index of its text within the chunk."""
        return np.repeat(np.arange(self.texts), np.diff(self.word_bounds))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and text bounds of a string column; a null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def chunks(column: pa.Array, fold_case: bool = True, separators: np.ndarray = SPACE, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The column's texts with their words, about ``size`` bytes at a time and never splitting a text."""
    data, bounds = buffers(column)
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        part = data[bounds[first] : bounds[last]]
        yield _split(first, part, bounds[first : last + 1] - bounds[first], fold_case, separators)
        first = last


def _split(first: int, data: np.ndarray, bounds: np.ndarray, fold_case: bool, separators: np.ndarray) -> Chunk:
    n = len(data)
    inside = ~separators[data]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Chunk(first, data, bounds, starts, ends, np.searchsorted(starts, bounds), fold_case)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hashes of the byte spans ``data[start:end]``; equal spans hash alike wherever they stand."""
    n = len(data)
    size = max(CHUNK_BYTES, 1 << max(n, 1).bit_length())
    running = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED_CODES if fold_case else _CODES)[data] * _powers(_BASE, size)[:n], out=running[1:])
    return mix((running[ends] - running[starts]) * _powers(_INVERSE, size)[starts])


def windows(chunk: Chunk, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n``-word windows in text order, and each text's bounds among them."""
    counts = np.maximum(np.diff(chunk.word_bounds) - n + 1, 0)
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    length = max(len(chunk.hashes) - n + 1, 0)
    joined = np.zeros(length, np.uint64)
    for k in range(n):
        joined *= np.uint64(_BASE)
        joined += chunk.hashes[k : k + length]
    at = np.arange(out_bounds[-1]) + np.repeat(chunk.word_bounds[:-1] - out_bounds[:-1], counts)
    return mix(joined[at]), out_bounds


def shingles(chunk: Chunk, n: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``windows``, but a text of 1 to ``n - 1`` words has its whole word sequence as its one shingle."""
    hashes, bounds = windows(chunk, n)
    counts = np.diff(chunk.word_bounds)
    short = np.flatnonzero((counts > 0) & (counts < n))
    if not len(short):
        return hashes, bounds
    whole = np.zeros(len(short), np.uint64)
    for k in range(n - 1):
        has = counts[short] > k
        word = chunk.hashes[np.where(has, chunk.word_bounds[short] + k, 0)]
        whole = np.where(has, whole * np.uint64(_BASE) + word, whole)
    hashes = np.insert(hashes, bounds[short], mix(whole + counts[short].astype(np.uint64)))
    return hashes, bounds + np.concatenate([[0], np.cumsum((counts > 0) & (counts < n))])


def distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashes sorted and without repeats, and the new bounds."""
    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[fresh], np.searchsorted(owners[fresh], np.arange(len(bounds)))
