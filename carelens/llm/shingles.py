"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: A random 64-bit number for each byte value.
_BYTE = np.random.default_rng(20).integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + \
    np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX[1]
    return (x ^ (x >> np.uint64(29))) * MIX[2]


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, and the offsets at which each text's begin.

    A-Z are lower-cased; words are runs of bytes other than ASCII white space. A text with fewer
    than ``words`` words has one shingle, its whole sequence; one without words has none.
    """
    texts = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    none = np.zeros(len(texts) + 1, np.int64)
    if not len(texts) or ends[-1] == ends[0]:
        return np.empty(0, np.uint64), none
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = ends[1:-1][ends[1:-1] < len(data)]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), none
    # A word's hash sums its bytes' numbers times powers of an odd base, by place in the word.
    word = np.cumsum(begins) - 1
    place = np.arange(len(data)) - starts[np.maximum(word, 0)]
    powers = np.cumprod(np.full(int(place[inside].max()) + 1, MIX[0], np.uint64), dtype=np.uint64)
    value = np.where(inside, _BYTE[data] * powers[np.where(inside, place, 0)], np.uint64(0))
    hashes = mix(np.add.reduceat(value, starts))
    first = np.searchsorted(starts, ends)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), counts)
    left = first[owner + 1] - np.arange(len(hashes))
    shingle, size = hashes.copy(), np.minimum(counts[owner], words)
    for k in range(1, words):
        more = np.flatnonzero((size > k) & (left > k))
        shingle[more] = mix(shingle[more]) + hashes[more + k]
    shingle = mix(shingle + size.astype(np.uint64))
    whole = (left >= size)
    shingle, owner = shingle[whole], owner[whole]
    order = np.lexsort((shingle, owner))
    shingle, owner = shingle[order], owner[order]
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
    shingle, owner = shingle[new], owner[new]
    return shingle, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))])
