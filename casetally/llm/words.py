"""Words of whole text columns as numpy arrays.

A word is a longest run of bytes other than space and \\t \\n \\v \\f \\r. Every function
works on the UTF-8 bytes of an Arrow column at once, so no Python loop runs over
words. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_CODES = np.random.default_rng(1).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BLOCK = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), _BLOCK + 1)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys."""
    keys = keys ^ (keys >> np.uint64(32))
    keys = keys * np.uint64(0xD6E8FEB86659FD93)
    keys = keys ^ (keys >> np.uint64(32))
    keys = keys * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


@dataclass
class Words:
    """Word i lies at bytes start[i]:end[i]; document j holds the words first[j]:first[j + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def document(self) -> np.ndarray:
        """The document number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out = np.zeros(len(self.start), np.uint64)
        low = 0
        while low < len(out):
            at = int(self.start[low])
            high = max(low + 1, int(np.searchsorted(self.end, at + _BLOCK, "right")))
            if self.end[high - 1] - at > _BLOCK:  # one word longer than a block
                out[low] = _long_hash(self.data[at : self.end[low]])
            else:
                codes = _CODES[self.data[at : self.end[high - 1]]] * _UP[: self.end[high - 1] - at]
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
                start = self.start[low:high] - at
                out[low:high] = (sums[self.end[low:high] - at] - sums[start]) * _DOWN[start]
            low = high
        return mix(out)


def _long_hash(data: np.ndarray) -> np.uint64:
    total = 0
    for at in range(0, len(data), _BLOCK):
        part = data[at : at + _BLOCK]
        here = int((_CODES[part] * _UP[: len(part)]).sum(dtype=np.uint64))
        total = (total + here * pow(_BASE, at, 2**64)) % 2**64
    return np.uint64(total)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (with the end as last entry)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held and held.size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Find the words of every text; with lower, A-Z count as a-z."""
    data, offsets = text_bytes(texts)
    inside = ~_SEPARATORS[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cut = offsets[1:-1]  # a word never runs on into the next document
    cut = cut[(cut > 0) & (cut < len(data))]
    begins[cut] |= inside[cut]
    ends[cut - 1] |= inside[cut - 1]
    start = np.flatnonzero(begins)
    return Words(_LOWER[data] if lower else data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def windows(keys: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` consecutive keys; entry i covers keys i to i + size - 1."""
    count = len(keys) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(count, np.uint64)
    for low in range(0, count, _BLOCK - size):
        high = min(count, low + _BLOCK - size)
        part = keys[low : high + size - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * _UP[: len(part)], dtype=np.uint64)])
        out[low:high] = (sums[size : size + high - low] - sums[: high - low]) * _DOWN[: high - low]
    return mix(out)


def slices(batch: pa.RecordBatch | pa.Table, column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch of rows so that each part holds about `size` text bytes, or one longer text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(lengths, dtype=np.int64)
    low = 0
    while low < len(total):
        before = total[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(total, before + size, "right")))
        yield batch.slice(low, high - low)
        low = high
