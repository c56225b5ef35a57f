"""Numpy helpers that find and hash words in whole columns of text at once.

A *span* is a half-open range of positions in one flat array that holds the
texts of many rows end to end.  Spans are hashed from one running sum over that
array, so the cost per character does not depend on how many spans there are.
Hashes have 64 bits: two different words share one with a chance of about 2^-60.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 5
BLOCK = 1 << 16
#: Bytes of text that one numpy pass works on; a longer text is a pass of its own.
PASS_BYTES = 1 << 20
#: Gives freed memory back to the system, where the C library can.
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", lambda keep: None)


_KEPT: dict[Callable[[], None], None] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection), so that near values become unrelated ones."""
    z = values.astype(np.uint64)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_INVERSE = pow(BASE, -1, 1 << 64)
_LOW, _HIGH = _powers(BASE, BLOCK), _powers(pow(BASE, BLOCK, 1 << 64), BLOCK)
_LOW_INVERSE, _HIGH_INVERSE = _powers(_INVERSE, BLOCK), _powers(pow(_INVERSE, BLOCK, 1 << 64), BLOCK)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
#: Bytes that words consist of: all but ASCII white space.
WORD = np.ones(256, bool)
WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per span of `values` (a uint64 per position, overwritten); equal spans get equal hashes, never 0."""
    for i, at in enumerate(range(0, len(values), BLOCK)):
        part = values[at : at + BLOCK]
        part *= _LOW[: len(part)]
        part *= _HIGH[i]
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values, out=sums[1:])
    out = sums[ends] - sums[starts]
    out *= _LOW_INVERSE[starts & (BLOCK - 1)]
    out *= _HIGH_INVERSE[starts >> 16]
    out += (ends - starts).astype(np.uint64)
    return np.maximum(mix(out), np.uint64(1))


def flat_text(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each row begins (one more entry than rows); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return flat[at[0] : at[-1]], at - at[0]


def keep_until_other_work(forget: Callable[[], None]) -> None:
    """Remember how to free what this worker keeps between tasks of one kind; the next task of another kind does so."""
    _KEPT[forget] = None


def free_memory(keep: bool = False) -> None:
    """Give back what earlier batches took and, unless told to `keep` it, what other work left in this worker."""
    while _KEPT and not keep:
        _KEPT.popitem()[0]()
    pa.default_memory_pool().release_unused()
    _TRIM(0)


def passes(column: pa.Array | pa.ChunkedArray, size: int = PASS_BYTES, keep: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole rows of about `size` bytes: (first row, bytes, row offsets).

    Unless told to `keep` it, what other work left in this worker is freed first.
    """
    free_memory(keep)
    flat, at = flat_text(column)
    row, rows = 0, len(at) - 1
    while row < rows:
        last = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield row, flat[at[row] : at[last]], at[row : last + 1] - at[row]
        row = last


def find_spans(data: np.ndarray, at: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that `inside` marks, in the rows that begin at `at`."""
    marked = np.zeros(len(data) + 2, bool)
    marked[1:-1] = inside[data]
    starts, ends = marked[1:-1] & ~marked[:-2], marked[1:-1] & ~marked[2:]
    cuts = at[(at > 0) & (at < len(data))]
    starts[cuts] = marked[1:-1][cuts]
    ends[cuts - 1] = marked[1:-1][cuts - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, at: np.ndarray, inside: np.ndarray = WORD, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first byte of each word, A-Z lower-cased if asked; words are runs without ASCII white space by default."""
    starts, ends = find_spans(data, at, inside)
    return hash_bytes(data, starts, ends, lower), starts


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """The hash of each span of text."""
    return hash_spans(_BYTE_VALUES[_LOWER[data] if lower else data], starts, ends)


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words within a row: (hash, first word, where each row's windows begin)."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    first = np.arange(offsets[-1]) + np.repeat(bounds[:-1] - offsets[:-1], counts)
    out = np.zeros(len(first), np.uint64)
    for k in range(size):
        out *= np.uint64(BASE)
        out += hashes[first + k]
    return np.maximum(mix(out), np.uint64(1)), first, offsets


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of `values` over each row's range."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


class HashTable:
    """A compact open-addressing map from non-zero 64-bit hashes to numbers, looked up and filled a whole array at a time."""

    def __init__(self, capacity: int, dtype: type = np.int32):
        bits = max(4, int(2 * capacity - 1).bit_length())
        self.keys, self.values = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, dtype)
        self.mask, self.size, self.capacity = (1 << bits) - 1, 0, capacity

    def get(self, keys: np.ndarray, default: float = -1) -> np.ndarray:
        slots = (keys & np.uint64(self.mask)).astype(np.int64)
        there = self.keys[slots]
        out = self.values[slots]
        left = np.flatnonzero(there != keys)
        out[left] = default
        left = left[there[left] != 0]
        while len(left):
            slots[left] = (slots[left] + 1) & self.mask
            there = self.keys[slots[left]]
            hit = there == keys[left]
            out[left[hit]] = self.values[slots[left[hit]]]
            left = left[~hit & (there != 0)]
        return out

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add keys that are distinct and not in the table yet."""
        slots = (keys & np.uint64(self.mask)).astype(np.int64)
        left = np.arange(len(keys))
        while len(left):
            free = left[self.keys[slots[left]] == 0]
            self.keys[slots[free]] = keys[free]
            won = free[self.keys[slots[free]] == keys[free]]
            self.values[slots[won]] = values[won]
            placed = self.keys[slots[left]] == keys[left]
            left = left[~placed]
            slots[left] = (slots[left] + 1) & self.mask
        self.size += len(keys)

    def clear(self) -> None:
        self.keys[:] = 0
        self.size = 0
