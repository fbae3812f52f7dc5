"""Word hashes of many texts at once, computed on the UTF-8 bytes of a column.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count as
a-z.  All words of a slice of texts are hashed together with a polynomial whose
prefix sums give any word's value in two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """The values spread evenly over 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) of a string column, cut between rows into small slices."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield slice(row, end), data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every word, in order.  data and offsets as from text_slices."""
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    word = _WORD[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True  # words end where a text ends
    starts = np.flatnonzero(word & (np.r_[True, ~word[:-1]] | first[:-1]))
    ends = np.flatnonzero(word & (np.r_[~word[1:], True] | first[1:])) + 1
    up, down = _powers(1 << int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(offsets, starts, "right") - 1


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every run of `size` words within one row."""
    count = len(words) - size + 1
    if count <= 0:
        return words[:0], rows[:0]
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i:i + count]
    inside = rows[:count] == rows[size - 1:]
    return mixed(total[inside]), rows[:count][inside]
