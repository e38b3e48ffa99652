"""Repeated strings of a text from its Burrows-Wheeler transform.

Intervals of suffixes are extended backwards, breadth first, so that the common prefixes of
neighbouring suffixes come out by increasing length; at the wanted length the search stops, and
suffixes that are still together share that many bytes.
"""

from __future__ import annotations

import numpy as np


def rotation_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all rotations of ``text``, sorted by their first ``depth`` bytes or more."""
    n = len(text)
    key = text.astype(np.uint64)
    for k in (1, 2, 4):
        key = (key << np.uint64(8 * k)) | np.roll(key, -k)
    order = np.argsort(key)
    rank = np.empty(n, np.int64)

    def renumber(places: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Give equal keys the place of their first; returns places still shared."""
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(keys)))
        rank[order[places]] = np.repeat(places[first], sizes)
        return places[np.repeat(sizes, sizes) > 1]

    shared, known = renumber(np.arange(n), key[order]), 8
    while known < depth and len(shared):
        starts = order[shared]
        key = (rank[starts] << 32) | rank[(starts + known) % n]
        by_key = np.argsort(key)
        order[shared] = starts[by_key]
        shared, known = renumber(shared, key[by_key]), 2 * known
    return order


def repeated(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted rotation starts, and a group number each: equal where ``length`` bytes agree."""
    order, n = rotation_order(text, length + 1), len(text)
    number = np.int32 if n < 2 ** 31 else np.int64
    transform = text[order - 1]
    by_byte = np.argsort(transform, kind="stable").astype(number)
    back = np.empty(n, number)  # from a suffix to the one that starts a byte earlier
    back[by_byte] = np.arange(n, dtype=number)
    same = transform[by_byte[1:]] == transform[by_byte[:-1]]
    # places with the same preceding byte
    later, earlier = np.full(n, n, number), np.full(n, -1, number)
    later[by_byte[:-1][same]] = by_byte[1:][same]
    earlier[by_byte[1:][same]] = by_byte[:-1][same]
    bound = np.zeros(n + 1, bool)
    bound[[0, n]] = True
    low, high = np.array([0], number), np.array([n - 1], number)
    for _ in range(length):
        if not len(low):
            break
        sizes = high - low + 1
        ends = np.cumsum(sizes, dtype=number)
        places = np.repeat(low - ends + sizes, sizes) + np.arange(ends[-1], dtype=number)
        firsts = places[earlier[places] < np.repeat(low, sizes)]
        lasts = places[later[places] > np.repeat(high, sizes)]
        # The extended intervals do not overlap, so sorted ends belong together.
        low, high = np.sort(back[firsts]), np.sort(back[lasts])
        new = ~bound[high + 1]
        low, high = low[new], high[new]
        bound[high + 1] = True
    return order, np.cumsum(bound[:n])
