"""Arrow text columns as byte arrays: word bounds, word hashes and shingles without a Python loop over words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Null texts count as empty. Texts are worked through in slices of about ``SLICE_BYTES`` bytes
(one longer text makes a slice of its own), which bounds the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_random = np.random.default_rng(20240229)
_BYTE_CODE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODE = _BYTE_CODE.copy()
_LOWER_CODE[65:91] = _BYTE_CODE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over all output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd constant, modulo 2**64."""
    out = np.full(n, _STEP, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Texts:
    """Some texts as one byte array with the offset at which each begins."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def bytes_of(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def take(self, rows: np.ndarray) -> Texts:
        """The texts at the given row numbers."""
        parts = [self.data[self.offsets[i] : self.offsets[i + 1]] for i in rows]
        sizes = np.diff(self.offsets)[rows]
        data = np.concatenate(parts) if parts else np.zeros(0, np.uint8)
        return Texts(data, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Set flags (one per byte) in each text."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(sums[self.offsets])

    @cached_property
    def spaces(self) -> np.ndarray:
        return _SPACE[self.data]

    @cached_property
    def word_starts(self) -> np.ndarray:
        """Byte positions at which words begin."""
        first = ~self.spaces
        if len(first):
            first[1:] &= self.spaces[:-1]
            at = self.offsets[:-1][self.offsets[:-1] < len(first)]
            first[at] = ~self.spaces[at]
        return np.flatnonzero(first)

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Number of the first word of each text; one more entry ends the last text."""
        return np.searchsorted(self.word_starts, self.offsets)

    def word_hashes(self, lower: bool) -> np.ndarray:
        """One 64-bit hash a word; ``lower`` reads A-Z as a-z."""
        starts = self.word_starts
        if not len(starts):
            return np.zeros(0, np.uint64)
        begun = np.zeros(len(self.data), np.int64)
        begun[starts] = starts
        place = np.arange(len(self.data)) - np.maximum.accumulate(begun)
        place[self.spaces] = 0
        codes = (_LOWER_CODE if lower else _BYTE_CODE)[self.data]
        codes *= powers(int(place.max()) + 1)[place]
        codes[self.spaces] = 0
        return mix(np.add.reduceat(codes, starts))

    def shingles(self, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words within one text, and the number of the first word of each."""
        if len(words) < width:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        factors = mix(powers(width + 1)[1:]) | np.uint64(1)
        n = len(words) - width + 1
        total = np.zeros(n, np.uint64)
        for k in range(width):
            total += words[k : k + n] * factors[k]
        ends = np.repeat(self.word_offsets[1:], np.diff(self.word_offsets))[:n]
        inside = np.flatnonzero(np.arange(n) + width <= ends)
        return mix(total[inside]), inside


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Row ranges of a text column with their texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1)
        own = offsets[begin : end + 1]
        yield begin, end, Texts(data[own[0] : own[-1]], own - own[0])
        begin = end
