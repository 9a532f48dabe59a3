"""Hashing the words and lines of many texts at once with numpy.

Texts arrive as Arrow batches. ``text_blocks`` views them as one run of UTF-8 bytes in
blocks of bounded size (one very long text makes a block of its own), and the functions
below find and hash the words of a whole block without a Python loop over texts. A word
is a run of bytes other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SUMMED_BYTES = 1 << 23  # blocks up to this size are hashed by running sums, which take more memory
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
LOWER_VALUE = BYTE_VALUE.copy()
LOWER_VALUE[65:91] = BYTE_VALUE[97:123]
_UNSTEP = pow(_STEP, -1, 1 << 64)
_powers = {_STEP: np.ones(1, np.uint64), _UNSTEP: np.ones(1, np.uint64)}


def powers(count: int, of: int = _STEP) -> np.ndarray:
    """The first ``count`` powers of the odd hash multiplier, or of its inverse, modulo 2**64."""
    if len(_powers[of]) < count:
        grown = np.full(max(count, min(2 * len(_powers[of]), SUMMED_BYTES), 4096), of, np.uint64)
        grown[0] = 1
        _powers[of] = np.cumprod(grown)
    return _powers[of][:count]


@dataclass
class Block:
    """Some consecutive texts of a batch: rows ``first`` to ``first + len(offsets) - 1``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut an Arrow string array into blocks of about ``block_bytes``; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


def run_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
               values: np.ndarray = BYTE_VALUE) -> np.ndarray:
    """Hash each run of bytes; runs are ascending, not empty, and don't overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    before = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(before, lengths)
    body = data[within + np.repeat(starts, lengths)]
    weighted = values[body] * powers(int(lengths.max()))[within]
    return mix(np.add.reduceat(weighted, before) + lengths.astype(np.uint64))


def summed_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The same hashes as those of ``run_hashes``, as differences of running sums over all bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(values[data], powers(len(data)), out=sums[1:])
    np.cumsum(sums, out=sums)
    return mix((sums[starts + lengths] - sums[starts]) * powers(len(data), _UNSTEP)[starts] + lengths.astype(np.uint64))


@dataclass
class Words:
    """Words of a block: byte ranges, hashes, and where each row's words begin."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    row_starts: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.row_starts) - 1), np.diff(self.row_starts))


def hash_words(block: Block, lower: bool = False) -> Words:
    """All words of a block; ``lower`` hashes A-Z as a-z."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = ~WHITE[block.data]
    edges = block.offsets[(block.offsets > 0) & (block.offsets < len(block.data))]
    begins = inside[1:] & ~inside[:-1]
    begins[edges] = inside[edges + 1]
    starts = np.flatnonzero(begins[:-1])
    ends = ~inside[1:] & inside[:-1]
    ends[edges] = inside[edges]
    lengths = np.flatnonzero(ends) - starts
    hashed = summed_hashes if len(block.data) <= SUMMED_BYTES else run_hashes
    hashes = hashed(block.data, starts, lengths, LOWER_VALUE if lower else BYTE_VALUE)
    return Words(starts, lengths, hashes, np.searchsorted(starts, block.offsets))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, and which of them lie in one row."""
    count = max(0, len(words.hashes) - size + 1)
    out = words.hashes[:count].copy()
    for k in range(1, size):
        out = out * np.uint64(_STEP) + words.hashes[k:k + count]
    row = words.rows
    return mix(out), row[:count] == row[size - 1:size - 1 + count]


def within_rows(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal values of the same row."""
    return mix(values + mix(rows.astype(np.uint64) + np.uint64(1)))
