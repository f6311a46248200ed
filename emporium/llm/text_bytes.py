"""Whole Arrow string columns as NumPy arrays of bytes and words, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer document is a piece of its own.
PIECE_BYTES = 1 << 22
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Texts:
    """Consecutive texts: all their bytes, and where each text begins and ends."""

    first: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Texts]:
    """The texts of a column, NULL as empty, ``limit`` bytes or one text at a time."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        bounds = offsets[first : last + 1] - offsets[first]
        yield Texts(first, data[offsets[first] : offsets[last]], bounds[:-1], bounds[1:])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * _MULTIPLIER
    x = (x ^ (x >> np.uint64(29))) * _MULTIPLIER
    return x ^ (x >> np.uint64(32))


def words(texts: Texts, separator: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each run of bytes that are no separators; texts never share one."""
    inside = ~separator[texts.data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    begins = texts.start[(texts.start > 0) & (texts.start < len(inside))]
    opens[begins] = inside[begins]
    closes[begins - 1] = inside[begins - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return start, end, np.searchsorted(texts.end, start, "right")


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; ``values`` gives each byte's value, so equal values are equal letters."""
    if not len(start):
        return np.zeros(0, np.uint64)
    powers = np.full(int((end - start).max()) + 1, _MULTIPLIER)
    powers[0] = 1
    powers = np.cumprod(powers)
    length = end - start
    at = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    letters = values[data[np.repeat(start, length) + at]] * powers[at]
    return mix(np.add.reduceat(letters, np.cumsum(length) - length) + length.astype(np.uint64))
