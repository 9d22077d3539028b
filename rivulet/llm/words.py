"""Texts and their words inside a task, as NumPy arrays over the UTF-8 bytes of an Arrow column.

Words are runs of word bytes. They are known by 64-bit hashes, computed for a whole slice of texts at once: with a
random number for each byte value, the running sum of number * power of an odd base gives every word's polynomial hash
by one subtraction, and the inverse powers move it to the word's own start.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 2_000_000
SLICE_TEXTS = 1 << 16


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """A text column in slices of about ``max_bytes`` (one text at least, ``SLICE_TEXTS`` at most), each with the number
    of its first row. NULL becomes the empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    size, at = np.cumsum(pc.binary_length(column).to_numpy()), 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + max_bytes, "right")))
        end = min(end, at + SLICE_TEXTS)
        yield at, column.slice(at, end - at)
        at = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large_string column without NULLs, and where each text begins, with the end of the last."""
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def byte_table(separators: bytes) -> np.ndarray:
    """What each byte is read as: A-Z as a-z, separators as 0."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


# Letters, digits and everything beyond ASCII.
LETTERS_AND_DIGITS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
# Everything between white space.
NOT_SPACE = byte_table(b" \t\n\v\f\r")


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finisher of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """The first n powers of the base, and of its inverse modulo 2^64, kept for the next call up to a few slices."""
    if len(_powers[0]) >= n:
        return _powers
    size = max(n, SLICE_BYTES + SLICE_BYTES // 4)
    made = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        made.append(np.cumprod(p, dtype=np.uint64))
    if size <= 4 * SLICE_BYTES:
        _powers[:] = made
    return made


class Words(NamedTuple):
    hash: np.ndarray  # uint64
    text: np.ndarray  # number of the text within the slice
    start: np.ndarray  # in bytes from the slice's beginning
    end: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """All words of a slice, in order."""
    read = table[data]
    inside = np.zeros(len(read) + 2, bool)
    inside[1:-1] = read != 0
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]  # a text's end also ends its last word
    begins[first] = inside[1:-1][first]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[last] = inside[1:-1][last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = powers(len(read) + 1)
    total = np.zeros(len(read) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[read] * power[:len(read)], out=total[1:])
    value = mixed((total[end] - total[start]) * inverse[start])
    return Words(value, np.searchsorted(offsets, start, "right") - 1, start, end)


def word_hash(word: str, table: np.ndarray = LETTERS_AND_DIGITS) -> int:
    """The hash of one word."""
    found = words(*utf8(pa.array([word], pa.large_string())), table)
    return int(found.hash[0])
