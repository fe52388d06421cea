"""The fewest deletions and insertions between two lists."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

import numpy as np


def _common_lengths(a: Sequence[Hashable], b: Sequence[Hashable]) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` with each prefix of ``b``.

    One whole number holds a row of the usual table, a bit for each item of
    ``b``: the bit is 0 where the length grows.
    """
    places: dict[Hashable, int] = {}
    for i, item in enumerate(b):
        places[item] = places.get(item, 0) | 1 << i
    every = row = (1 << len(b)) - 1
    for item in a:
        met = row & places.get(item, 0)
        row = (row + met | row - met) & every
    bits = np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8)
    return np.append(0, np.cumsum(1 - np.unpackbits(bits, count=len(b), bitorder="little").astype(np.int64)))


def common_items(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[tuple[int, int]]:
    """Places (in ``a``, in ``b``) of a longest common subsequence.

    Halves ``a`` and finds where that cuts ``b``, so memory grows with the lists
    and not with their product.  Items that only one list has are left out first.
    """
    shared = set(a) & set(b)
    in_a, in_b = ([i for i, x in enumerate(items) if x in shared] for items in (a, b))
    return [(in_a[i], in_b[k]) for i, k in _common([a[i] for i in in_a], [b[k] for k in in_b])]


def _common(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[tuple[int, int]]:
    found, open_parts = [], [(0, len(a), 0, len(b))]
    while open_parts:
        i, j, k, m = open_parts.pop()
        while i < j and k < m and a[i] == b[k]:
            found.append((i, k))
            i, k = i + 1, k + 1
        while i < j and k < m and a[j - 1] == b[m - 1]:
            j, m = j - 1, m - 1
            found.append((j, m))
        if i == j or k == m:
            continue
        if j - i == 1:
            found += [(i, x) for x in range(k, m) if b[x] == a[i]][:1]
            continue
        half = (i + j) // 2
        lengths = _common_lengths(a[i:half], b[k:m]) + _common_lengths(a[half:j][::-1], b[k:m][::-1])[::-1]
        cut = k + int(lengths.argmax())
        open_parts += [(i, half, k, cut), (half, j, cut, m)]
    return found


def removed_and_added(old: Sequence[Hashable], new: Sequence[Hashable]) -> tuple[list, list]:
    """Items to delete from ``old`` and to insert to get ``new``, in order and as few as possible."""
    kept = common_items(old, new)
    stay, came = {i for i, _ in kept}, {k for _, k in kept}
    return [x for i, x in enumerate(old) if i not in stay], [x for k, x in enumerate(new) if k not in came]
