"""Edit distances by bit-parallel alignment (Myers 1999; Hyyrö 2003 for the banded form).

One column of the alignment matrix is held in two whole numbers: where it rises and
where it falls from row to row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


def _places(pattern: Sequence) -> dict:
    places = defaultdict(int)
    for i, x in enumerate(pattern):
        places[x] |= 1 << i
    return places


def banded_distance(a: Sequence, b: Sequence, most: int) -> int | None:
    """The edit distance of two sequences if it is at most ``most``, else None.

    Only cells within ``most`` of the main diagonal are computed."""
    first, last = 0, 0
    shorter = min(len(a), len(b))
    while first < shorter and a[first] == b[first]:
        first += 1
    while last < shorter - first and a[-1 - last] == b[-1 - last]:
        last += 1
    a, b = a[first:len(a) - last], b[first:len(b) - last]
    rows, columns = len(a), len(b)
    if abs(rows - columns) > most:
        return None
    if not rows or not columns:
        return rows + columns
    most = min(most, max(rows, columns))
    band = min(most, rows - 1) if rows - 1 >= abs(rows - columns) else rows
    if band < most or band >= rows:  # the band covers the whole matrix
        distance = _full_distance(a, b)
        return distance if distance <= most else None
    places, full = _places(a), (1 << 2 * band + 1) - 1
    lowest = 1 << 2 * band
    rise, fall, distance = full ^ ((1 << band) - 1), 0, band
    give_up = most + columns - (rows - band)
    for column, x in enumerate(b):
        shift = column - band
        equal = places.get(x, 0)
        equal = (equal >> shift if shift > 0 else equal << -shift) & full
        level = ((((equal & rise) + rise) ^ rise) | equal | fall) & full
        right_up, right_down = fall | (full & ~(level | rise)), level & rise
        if column < rows - band:
            distance += not level & lowest
            if distance > give_up:
                return None
        else:
            row = 1 << (rows - 1 - shift)
            distance += bool(right_up & row) - bool(right_down & row)
        rise = right_down | (full & ~((level >> 1) | right_up))
        fall = (level >> 1) & right_up
    return distance if distance <= most else None


def _full_distance(a: Sequence, b: Sequence) -> int:
    places, full = _places(a), (1 << len(a)) - 1
    rise, fall, distance, last = full, 0, len(a), 1 << len(a) - 1
    for x in b:
        equal = places.get(x, 0)
        level = ((((equal & rise) + rise) ^ rise) | equal | fall) & full
        right_up, right_down = fall | (full & ~(level | rise)), level & rise
        distance += bool(right_up & last) - bool(right_down & last)
        right_up = right_up << 1 | 1
        rise = (right_down << 1 | (full & ~(level | right_up))) & full
        fall = level & right_up & full
    return distance


def least_edits(pattern: Sequence, text: Sequence, most: int) -> int | None:
    """The least edit distance of ``pattern`` to any stretch of ``text`` if it is at most ``most``, else None.

    For each diagonal on which such a stretch can lie, and each number of edits, only the last cell
    reached is kept (Landau and Vishkin 1989)."""
    rows, columns = len(pattern), len(text)
    diagonals = range(-most, columns - rows + most + 1)
    reached = dict.fromkeys(range(max(columns - rows + most, 0) + 1), 0)
    for edits in range(most + 1):
        new = {}
        for d in diagonals:
            i = reached.get(d, -1) if not edits else max(reached.get(d, -2) + 1, reached.get(d - 1, -1), reached.get(d + 1, -2) + 1)
            if i < 0 or i + d < 0:
                continue
            i = min(i, rows, columns - d)
            while i < rows and i + d < columns and pattern[i] == text[i + d]:
                i += 1
            if i == rows:
                return edits
            new[d] = i
        reached = new
    return None
