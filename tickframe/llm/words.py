"""Words and word windows of Arrow text columns as 64-bit hashes, computed on whole buffers.

A word is a run of bytes that are no separator; the default separators are space and the
control characters 9 to 13, which never occur inside a multi-byte UTF-8 character. Hashes are
polynomials modulo 2**64 taken as differences of running sums, then mixed, so the cost is a few
passes over the bytes whatever the number of windows. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SAME = np.arange(256, dtype=np.uint64)
LOWER = np.where((SAME >= 65) & (SAME <= 90), SAME + 32, SAME).astype(np.uint64)
SLICE_BYTES = 1 << 19

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """base**0 .. base**(length - 1) modulo 2**64, kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table, dtype=np.uint64)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each range, independent of where the range lies."""
    n = len(values)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(base, n)[:n], out=sums[1:])
    inverse = _power_table(pow(base, -1, 1 << 64), n + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Words:
    """Words of consecutive texts: ``first[i]:first[i + 1]`` are those of text i."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray          # byte positions in the slice's buffer
    ends: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(hash, word index of the first word) of every window of ``width`` words of one text."""
        last = np.repeat(self.first[1:], np.diff(self.first)) - width
        at = np.flatnonzero(np.arange(len(self.hashes)) <= last)
        return _range_hashes(self.hashes, at, at + width, _WORD_BASE), at

    def whole(self) -> np.ndarray:
        """One hash for each text's whole word sequence."""
        return _range_hashes(self.hashes, self.first[:-1], self.first[1:], _WORD_BASE)


def split(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES,
          letters: np.ndarray = SAME) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``; ``letters`` maps bytes before hashing."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    full = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    begins[heads] |= inside[1:-1][heads]
    stops[tails] |= inside[1:-1][tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = _range_hashes(letters[data] + np.uint64(1), starts, ends, _BYTE_BASE)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def text_slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of texts of about ``most`` bytes together; a
    longer text comes alone. Null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; sorting whole arrays is much faster here than np.unique."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def binary_rows(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    matrix = np.ascontiguousarray(matrix)
    width = matrix.shape[1] * matrix.itemsize
    ends = np.arange(len(matrix) + 1, dtype=np.int64) * width
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), [None, pa.py_buffer(ends), pa.py_buffer(matrix)]).cast(pa.binary())
