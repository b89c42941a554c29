"""Vectorised word and byte-window hashes over Arrow batches of texts.

A batch of texts is one byte buffer with offsets. Prefix sums of a polynomial
over that buffer (modulo 2**64) give the hash of any span in constant time, so
words, word sequences and fixed-length windows of whole texts are hashed with
a handful of numpy passes and no Python loop over words. Equal spans have
equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
BLOCK_ROWS = 1024

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
NOT_SPACE = ~SPACE
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(factor: int) -> np.ndarray:
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unmix(x: np.ndarray) -> np.ndarray:
    """The value that ``mix`` turned into ``x``."""
    x = x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    x = x * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x = x * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


class Spans:
    """Constant-time hashes of any byte span of one buffer."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(12, int(len(data)).bit_length())
        power, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=self._sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, first: int, last: int, length: int) -> np.ndarray:
        """Hashes of the windows of ``length`` bytes that start in [first, last)."""
        ends = self._sums[first + length : last + length]
        return mix((ends - self._sums[first:last]) * self._inverse[first:last])


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets) of runs of whole texts of
    about ``size`` bytes and ``BLOCK_ROWS`` rows at most; a longer text is a run
    of its own."""
    data, offsets = buffers(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(rows, max(first + 1, last), first + BLOCK_ROWS)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, bounds) of the maximal runs of bytes of one kind inside
    each text; bytes of kind 0 part words. The words of text ``i`` are
    ``bounds[i]:bounds[i + 1]``."""
    kind = kinds[data]
    turn = np.ones(len(data) + 1, bool)
    turn[1:-1] = kind[1:] != kind[:-1]
    turn[offsets] = True
    edges = np.flatnonzero(turn)
    inside = kind[edges[:-1]] != 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    return starts, ends, np.searchsorted(starts, offsets)


def sequences(hashes: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` consecutive words inside a text, with
    their bounds per text."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    total = max(len(hashes) - length + 1, 0)
    out = np.zeros(total, np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + hashes[k : k + total]
    own = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(own, bounds[:-1][counts > 0], 1)
    np.add.at(own, (bounds[:-1] + counts)[counts > 0], -1)
    keep = np.cumsum(own)[:total] > 0
    return mix(out[keep]), np.concatenate([[0], np.cumsum(counts)])
