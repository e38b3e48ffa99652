"""Plain single-machine versions of the operators, to compare results with."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def roots(nodes, links) -> dict:
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def shingles(text: str | None, words: int) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    return frozenset(tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))
                     ) if found else frozenset()


def near_documents(rows: list[tuple[int, str]], words: int) -> dict[int, tuple[int, int]]:
    """Set size and component of each document, from every pair that shares a shingle."""
    sets = {i: shingles(t, words) for i, t in rows}
    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    shared = defaultdict(int)
    for some in holders.values():
        for k, a in enumerate(some):
            for b in some[k + 1:]:
                shared[a, b] += 1
    links = [(a, b) for (a, b), n in shared.items()
             if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n)]
    root = roots(sets, links)
    return {i: (len(s), root[i]) for i, s in sets.items()}


def repeated_bytes(rows: list[tuple[int, str]], length: int) -> dict[int, tuple[int, int, bytes]]:
    """Removed bytes, runs of them and what remains, from a table of all strings."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for at in range(len(raw) - length + 1):
            piece = raw[at:at + length]
            if piece in seen:
                gone[at:at + length] = True
            seen.add(piece)
        left = np.frombuffer(raw, np.uint8)[~gone[:-1]].tobytes()
        result[doc_id] = (int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0]), left)
    return result


def near_vectors(rows, cosine: float) -> dict[int, tuple[int, int]]:
    """Links and component of each vector."""
    good = {}
    for i, label, x in rows:
        if label is not None and x and all(v is not None and np.isfinite(v) for v in x) and any(x):
            good[i] = (label, np.array(x, float) / np.linalg.norm(np.array(x, float)))
    ids, links = sorted(good), []
    for label in {v[0] for v in good.values()}:
        some = [i for i in ids if good[i][0] == label]
        table = np.stack([good[i][1] for i in some])
        left, right = np.nonzero(np.triu(table @ table.T >= cosine, 1))
        links += [(some[a], some[b]) for a, b in zip(left, right, strict=True)]
    count = defaultdict(int)
    for pair in links:
        for i in pair:
            count[i] += 1
    root = roots([i for i, _, _ in rows], links)
    return {i: (count[i], root[i]) for i in root}
