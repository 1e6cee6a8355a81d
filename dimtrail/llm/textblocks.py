"""Vectorised access to the UTF-8 bytes and words of Arrow text columns.

Arrow hands a task its texts as one byte buffer with offsets. Everything here works
on that buffer with NumPy, a bounded slice of texts at a time, so the memory of a
task follows the slice and not the partition. Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_U64 = np.uint64


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most `limit` bytes of text, or one row."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1][1:]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and the offsets of its rows in them (NULL: empty)."""
    if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type):
        kind = np.int64
    else:
        kind = np.int32
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    """A random 64-bit value for each byte; with `lower`, A-Z count as a-z."""
    values = mix(np.arange(1, 257, dtype=_U64) * _U64(_BASE))
    if lower:
        values[65:91] = values[97:123]
    return values


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, _U64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=_U64)
    return have[:n]


class RangeHashes:
    """Hashes of any ranges of a sequence, from one prefix sum of its values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, _U64)
        np.cumsum(values * powers(_BASE, len(values)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = powers(pow(_BASE, -1, 1 << 64), len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * back[starts] + (ends - starts).astype(_U64))


def byte_hashes(data: np.ndarray, lower: bool = False) -> RangeHashes:
    return RangeHashes(_byte_values(lower)[data])


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class Words:
    """The words of some texts: maximal runs of bytes other than blank and \\t \\n \\v \\f \\r.

    `starts` and `ends` are byte positions in `data`, `first[i]:first[i + 1]` are the
    words of row i.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = text_bytes(texts)
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~_SPACE[self.data]
        cuts = self.offsets[1:-1]
        here, before = inside[1:], inside[:-1]
        starts, ends = here & ~before, ~here & before
        joined = cuts[here[cuts] & before[cuts]]  # a word of one text touches the next text's first word
        starts[joined] = ends[joined] = True
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends)
        self.first = np.searchsorted(self.starts, self.offsets)

    def hashes(self, lower: bool = False) -> np.ndarray:
        return byte_hashes(self.data, lower)(self.starts, self.ends)
