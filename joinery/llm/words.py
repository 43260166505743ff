"""Words of whole Arrow text columns as 64-bit hashes, without a Python object per word.

A word is a maximal run of bytes other than ASCII white space (0x09 to 0x0D and
0x20).  Equal words have equal hashes in every task, so hashes can be shuffled
and compared across documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[*range(9, 14), 32]] = True

_BYTE_VALUES = np.random.default_rng(20240).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
SLICE_BYTES = 2 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, out=out)


def range_hashes(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of ``values[first:last]`` for each pair of bounds, wherever it stands.

    There is a value for each byte of a text, so what is as long as ``values`` is reused, not copied."""
    sums = np.zeros(len(values) + 1, np.uint64)
    sums[1:] = _powers(_BASE, len(values))
    sums[1:] *= values
    np.cumsum(sums, out=sums)
    return mix((sums[last] - sums[first]) * _powers(_INVERSE, len(values) + 1)[first] + (last - first).astype(np.uint64))


@dataclass
class Texts:
    """Some rows of a text column: their bytes and where each row begins."""

    rows: slice
    data: np.ndarray      # bytes of all rows
    bounds: np.ndarray    # row i is data[bounds[i]:bounds[i + 1]]


def texts(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column in slices of about ``most`` bytes; NULL is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        last = min(last, len(column))
        yield Texts(slice(first, last), data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


@dataclass
class Words:
    hashes: np.ndarray    # one for each word, all rows in a line
    begin: np.ndarray     # byte where each word begins
    end: np.ndarray
    bounds: np.ndarray    # row i has words bounds[i]:bounds[i + 1]

    def row_of_each(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split(part: Texts, between: np.ndarray = SPACES) -> Words:
    """Find and hash the words of a slice: the runs without a byte marked in ``between``."""
    inside = ~between[part.data]
    starts = np.empty(len(inside), bool)
    starts[:1] = True
    starts[1:] = ~inside[:-1]
    row_starts = part.bounds[:-1][np.diff(part.bounds) > 0]
    starts[row_starts] = True
    begin = np.flatnonzero(starts & inside)
    ends = np.empty(len(inside), bool)
    ends[-1:] = True
    ends[:-1] = ~inside[1:]
    ends[row_starts[row_starts > 0] - 1] = True
    end = np.flatnonzero(ends & inside) + 1
    hashes = range_hashes(_BYTE_VALUES[part.data], begin, end)
    return Words(hashes, begin, end, np.searchsorted(begin, part.bounds))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each ``n`` consecutive values (rows aren't told apart here)."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * _BASE + hashes[i:i + count]
    return mix(out)


def gram_starts(bounds: np.ndarray, n: int) -> np.ndarray:
    """Positions from which ``n`` words of one row follow."""
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    skipped = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(bounds[:-1] - skipped, counts)


def copies_in_row(values: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each value stood before in its row, and how often it stands there in all."""
    order = np.lexsort((values, row))
    v, r = values[order], row[order]
    new = np.ones(len(v), bool)
    new[1:] = (v[1:] != v[:-1]) | (r[1:] != r[:-1])
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(v)))
    before, total = np.empty(len(v), np.int64), np.empty(len(v), np.int64)
    before[order] = np.arange(len(v)) - np.repeat(first, sizes)
    total[order] = np.repeat(sizes, sizes)
    return before, total


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded.data, strides=(1,)).copy()


def prefix_hashes(data: np.ndarray, words: Words, lengths: Iterable[int]) -> list[np.ndarray]:
    """The hashes of the words' first bytes, for each length; shorter words keep their own."""
    values = _BYTE_VALUES[data]
    return [range_hashes(values, words.begin, np.minimum(words.begin + n, words.end)) for n in lengths]
