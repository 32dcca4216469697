"""Suffix arrays by grouping suffixes on their Lyndon prefixes.

The Lyndon prefix of a suffix is its longest prefix that is a Lyndon word; it
ends where the next smaller suffix begins. Suffixes with the same Lyndon prefix
form a group, and groups sort like their prefixes.

First the groups are found. They start as one group a symbol and are processed
from the largest to the smallest. A processed group's prefix is final: it
extends the prefix of the nearest suffix to the left that lies in a smaller
group, found along pointers that skip what was absorbed already. Suffixes
extended in the same way leave their group together and form one just above it.

Then the order inside the groups follows without comparing or renaming: a
suffix is its Lyndon prefix followed by a smaller suffix, so walking the
finished order from the smallest suffix up and placing, for each, those whose
prefix ends there, fills every group in order.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a sequence of whole numbers, in ascending order."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    order = np.argsort(text, kind="stable")
    fresh = np.append(True, np.diff(text[order]) != 0)
    starts = np.flatnonzero(fresh)
    places = np.empty(n, np.int64)
    places[order] = np.arange(n)
    # A group is known by where it starts in the final order; ``members`` has the groups side by side.
    group = starts[np.cumsum(fresh) - 1][places].tolist()
    sizes = np.zeros(n, np.int64)
    sizes[starts] = np.diff(np.append(starts, n))
    size, members, place = sizes.tolist(), order.tolist(), places.tolist()
    left = list(range(-1, n - 1))
    ends = list(range(1, n + 1))
    done = bytearray(n)

    def split(old: int, parts: list[int]) -> None:
        """Make ``parts`` of a group one of their own, just above what stays."""
        first = old + size[old] - len(parts)
        if first == old:
            return
        for to, p in enumerate(parts, first):
            at, other = place[p], members[to]
            members[at], place[other] = other, at
            members[to], place[p] = p, to
            group[p] = first
        size[old] -= len(parts)
        size[first] = len(parts)

    top = n
    while top > 0:
        start = group[members[top - 1]]
        run = members[start:top]
        top = start
        if len(run) > 1:
            run.sort()
        for i in run:
            done[i] = 1
        times: dict[int, int] = {}
        for i in run:
            q = left[i]
            while q >= 0 and done[q]:
                q = left[q]
            left[i] = q
            if q >= 0:
                times[q] = times.get(q, 0) + 1
                ends[q] = ends[i]
        if len(times) == 1:
            q, = times
            split(group[q], [q])
            continue
        moving: dict[tuple[int, int], list[int]] = {}
        for p, count in times.items():
            moving.setdefault((-count, group[p]), []).append(p)
        for _, old in sorted(moving):
            split(old, moving[_, old])

    by_end = np.argsort(ends, kind="stable")
    bounds = np.searchsorted(np.array(ends)[by_end], np.arange(n + 2)).tolist()
    waiting, result, free = by_end.tolist(), [n] * (n + 1), list(range(1, n + 1))
    # The empty suffix stands before all others.
    for at in range(n + 1):
        end = result[at]
        for i in waiting[bounds[end]:bounds[end + 1]]:
            g = group[i]
            result[free[g]] = i
            free[g] += 1
    return np.array(result[1:], np.int64)
