"""Vectorised access to the words of many texts at once.

Python tasks receive Arrow batches. A ``TextBlock`` views half a megabyte of
their text as one byte array and finds words, word hashes and hashes of word
windows with NumPy, so no Python code runs per word. Words are maximal runs of
characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base and of its inverse, modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, 1 << 16)
        tables = []
        for b in (base, pow(base, -1, 2**64)):
            t = np.full(size, b, dtype=np.uint64)
            t[0] = 1
            tables.append(np.cumprod(t))
        have = (tables[0], tables[1])
        if size <= BLOCK_BYTES + (1 << 16):  # tables for a single huge text are not kept
            _POWERS[base] = have
    return have[0][:n], have[1][:n]


def _range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of ``codes[start:end]`` for every range, from one running polynomial sum."""
    up, down = _powers(base, len(codes) + 1)
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def split_batch(batch: pa.RecordBatch, column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``max_bytes`` of text, and one row at least."""
    if batch.num_rows == 0:
        return
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + max_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


class TextBlock:
    """The bytes of a column of texts; a missing text counts as empty."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, dtype=np.uint8)
        data = data[offsets[0]:offsets[-1]]
        self.data = LOWER[data] if lower else data
        self.offsets = offsets - offsets[0]
        self._spans: tuple[np.ndarray, np.ndarray] | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte starts and ends of all words, in order."""
        if self._spans is None:
            filled = ~SPACE[self.data]
            edge = np.zeros(len(self.data) + 1, dtype=bool)
            edge[0] = edge[-1] = True
            edge[1:-1] = ~filled[:-1]
            edge[self.offsets] = True
            starts = np.flatnonzero(filled & edge[:-1])
            edge[1:-1] = ~filled[1:]
            edge[self.offsets] = True
            self._spans = starts, np.flatnonzero(filled & edge[1:]) + 1
        return self._spans

    @property
    def word_offsets(self) -> np.ndarray:
        """For each text the index of its first word, and the number of all words at the end."""
        return np.searchsorted(self.spans[0], self.offsets)

    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return _range_hashes(_BYTE_CODES[self.data], *self.spans, _BYTE_BASE)


def window_hashes(words: np.ndarray, size: int, base: int = _WORD_BASE) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words, whatever text they lie in."""
    starts = np.arange(max(0, len(words) - size + 1))
    return _range_hashes(words, starts, starts + size, base)


def range_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of ``words[start:end]``, equal to ``window_hashes`` of the same words."""
    return _range_hashes(words, starts, ends, _WORD_BASE)


def span_of(words: np.ndarray, base: int = _WORD_BASE) -> np.uint64:
    """The hash of a whole word sequence, equal to ``window_hashes`` of that size."""
    return _range_hashes(words, np.array([0]), np.array([len(words)]), base)[0]


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as Spark longs."""
    return x.view(np.int64)
