"""Texts of an Arrow batch as plain bytes, cut into blocks that NumPy handles at once.

White space, line ends and A-Z are single bytes in UTF-8, so words and lines are found
on the bytes themselves. Nothing here looks across the end of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: A-Z to a-z, other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


@dataclass(frozen=True)
class Block:
    """Some texts in a row: their bytes, where each starts (and the last ends), and the first one's number."""

    first: int
    data: np.ndarray
    starts: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.starts) - 1

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value for each byte, by text."""
        total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return total[self.starts[1:]] - total[self.starts[:-1]]

    def row_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, "right") - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of every unbroken run of marked bytes."""
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.starts] = True
        first = inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | edge[1:-1]
        begin = np.flatnonzero(first)
        return begin, np.flatnonzero(last) + 1, self.row_of(begin)


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut texts without nulls into blocks of about ``size`` bytes; a longer text is a block of its own."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly (an invertible map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base and of its inverse, at least ``n`` of each."""
    if base not in _POWERS or len(_POWERS[base][0]) < n:
        size = max(BLOCK_BYTES * 2, 1 << n.bit_length())
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _POWERS[base] = (both[0], both[1])
    return _POWERS[base]


class SpanHash:
    """64-bit hashes of any byte spans of a block, from one running sum."""

    def __init__(self, data: np.ndarray, base: int = _BASE):
        power, self._inverse = _powers(len(data) + 1, base)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * power[: len(data)], out=self._sums[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each span; spans with the same bytes agree wherever they stand."""
        raw = (self._sums[end] - self._sums[begin]) * self._inverse[begin]
        return mix(raw + (end - begin).astype(np.uint64))

    def raw_at(self, begin: np.ndarray, width: int) -> np.ndarray:
        """Hash of the spans of one width from these bytes; only its high bits are even."""
        return (self._sums[begin + width] - self._sums[begin]) * self._inverse[begin]

    def raw_windows(self, width: int) -> np.ndarray:
        """Hash of the span of one width from every byte that has room for it; only its high bits are even."""
        n = max(0, len(self._sums) - width)
        return (self._sums[width:] - self._sums[:n]) * self._inverse[:n] if n else np.zeros(0, np.uint64)

    def windows(self, width: int) -> np.ndarray:
        """The same with all bits even."""
        return mix(self.raw_windows(width))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it equals any other, and whether it equals an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    other, earlier = np.empty(len(keys), bool), np.empty(len(keys), bool)
    earlier[order] = same[:-1]
    other[order] = same[:-1] | same[1:]
    return other, earlier
