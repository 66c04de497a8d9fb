"""Numpy views of Arrow text columns and vectorised hashes of words and windows.

A word is a longest run of bytes other than space and ``\\t \\n \\v \\f \\r``.
All hashes are polynomials modulo 2**64 over random byte values, so the hash of
any word or window is a difference of two prefix sums.  Such polynomials have
known collisions from about a thousand values on, so a longer span is hashed as
a tree: in blocks, then over the hashes of its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes worked on at once; a worker keeps tables of a few times this size for each hasher.
SLICE_BYTES = 1 << 20
#: Values that one polynomial covers.
BLOCK = 64
WHITE = np.zeros(256, bool)
WHITE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32


class Hasher:
    """Prefix-sum polynomial hash with its own base and byte values."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.values = rng.integers(0, 2**64, 256, np.uint64) | np.uint64(1)
        self.lower_values = self.values[_LOWER]
        self.base = int(rng.integers(0, 2**61)) * 8 + 5  # the longest period modulo 2**64
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            size = 1 << (n - 1).bit_length()
            self.powers, self.inverse = (np.full(size, x, np.uint64) for x in (self.base, pow(self.base, -1, 2**64)))
            for powers in (self.powers, self.inverse):
                powers[0] = 1
                np.cumprod(powers, out=powers)

    def spans(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each ``values[start:end]``."""
        self._grow(len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=sums[1:])
        lengths = ends - starts
        hashes = mix((sums[ends] - sums[starts]) * self.inverse[starts] + lengths.astype(np.uint64))
        long = np.flatnonzero(lengths > BLOCK)
        if len(long):
            blocks = -(-lengths[long] // BLOCK)
            first = np.concatenate([[0], np.cumsum(blocks)])
            at = np.repeat(starts[long] - first[:-1] * BLOCK, blocks) + np.arange(first[-1]) * BLOCK
            inner = self.spans(values, at, np.minimum(at + BLOCK, np.repeat(ends[long], blocks)))
            hashes[long] = mix(self.spans(inner, first[:-1], first[1:]) + lengths[long].astype(np.uint64))
        return hashes

    def rolling(self, values: np.ndarray, length: int) -> np.ndarray:
        """The hash of each run of ``length`` values, ``BLOCK`` at most, as ``spans`` gives it."""
        self._grow(len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=sums[1:])
        return mix((sums[length:] - sums[:-length]) * self.inverse[: max(len(values) - length + 1, 0)] + np.uint64(length))


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class Words(NamedTuple):
    """Words of several texts: hashes, byte spans, and each text's first word (with one more at the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each text; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A string column that shares the given bytes."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))
    ).cast(pa.string())


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` text bytes; a longer text has a range of its own."""
    _, offsets = text_bytes(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, end
        start = end


def split_words(data: np.ndarray, offsets: np.ndarray, hasher: Hasher, lower: bool = False) -> Words:
    """Words of all texts, none across two texts; ``lower`` hashes A-Z as a-z."""
    solid = ~WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid & (edge[:-1] | np.concatenate([[True], ~solid[:-1]])))
    ends = np.flatnonzero(solid & (edge[1:] | np.concatenate([~solid[1:], [True]]))) + 1
    hashes = hasher.spans((hasher.lower_values if lower else hasher.values)[data], starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, first: np.ndarray, length: int, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of every run of ``length`` values that lies in one text."""
    room = np.repeat(first[1:], np.diff(first)) - np.arange(first[0], first[-1])
    starts = np.flatnonzero(room >= length)
    return starts, hasher.spans(hashes, starts, starts + length)


def owners(first: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The text that each position belongs to."""
    return np.searchsorted(first, positions, "right") - 1


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions ``start, start + 1, ...`` of the given ranges, one after another."""
    total = int(lengths.sum())
    return np.arange(total) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
