"""Suffix arrays by grouping suffixes on their Lyndon prefixes."""

from __future__ import annotations

import numpy as np


def _lengthened(left: list[int], group: list[int]) -> dict[tuple[int, int], list[int]]:
    """Open suffixes to the left of a closing group, by their own group and the number of closing words they gain."""
    times: dict[int, int] = {}
    for p in left:
        if p >= 0:
            times[p] = times.get(p, 0) + 1
    moved: dict[tuple[int, int], list[int]] = {}
    for p, n in times.items():
        moved.setdefault((group[p], n), []).append(p)
    return moved


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of an integer sequence, in lexicographic order; linear in its length.

    Every suffix starts with a longest Lyndon word, which ends where the next
    smaller suffix begins.  Suffixes are first grouped by that word: groups
    start out with one per symbol and are closed from the greatest down.  Each
    suffix of the closing group lengthens the word of the nearest open suffix to
    its left, which moves up to a new group right above its old one.  Then the
    order inside the groups follows in one pass from the smallest suffix up: a
    suffix takes the next free place of its group when the one behind its word
    has found its own.
    """
    n = len(symbols)
    if not n:
        return np.zeros(0, dtype=np.int64)
    by_symbol = np.argsort(symbols, kind="stable")
    firsts = np.flatnonzero(np.r_[True, np.diff(symbols[by_symbol]) != 0])
    members = [part.tolist() for part in np.split(by_symbol, firsts[1:])]
    number = np.empty(n, dtype=np.int64)
    number[by_symbol] = np.repeat(np.arange(len(firsts)), np.diff(np.r_[firsts, n]))
    group = number.tolist()
    up, down = list(range(1, len(firsts) + 1)), list(range(-1, len(firsts) - 1))
    size = [len(part) for part in members]
    smaller, closed = [-1] * n, [False] * n
    closing, groups = len(firsts) - 1, []
    while closing >= 0:
        own = members[closing]
        if len(own) > size[closing]:
            own = [s for s in own if group[s] == closing]
        for s in own:
            p = s - 1
            while p >= 0 and closed[p]:
                p = smaller[p]
            smaller[s] = p
            closed[s] = True
        groups.append(own)
        if len(own) == 1:
            p = smaller[own[0]]
            moved = {(group[p], 1): [p]} if p >= 0 and size[group[p]] > 1 else {}
        else:
            moved = _lengthened([smaller[s] for s in own], group)
        # More repeats of the closing word make a greater one.
        for old, times in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            rising = moved[old, times]
            if len(rising) == size[old]:
                # All rise together and stay where they are.
                continue
            new, above = len(members), up[old]
            members.append(rising)
            size.append(len(rising))
            size[old] -= len(rising)
            up.append(above)
            down.append(old)
            up[old] = new
            if above < new:
                down[above] = new
            for p in rising:
                group[p] = new
        closing = down[closing]

    place, free = 0, [0] * len(members)
    for own in reversed(groups):
        free[group[own[0]]] = place
        place += len(own)
    order = [0] * n

    def settle(p: int, until: int) -> None:
        while p != until:
            own = group[p]
            order[free[own]] = p
            free[own] += 1
            p = smaller[p]

    settle(n - 1, -1)
    for at in range(n):
        s = order[at]
        if s:
            settle(s - 1, smaller[s])
    return np.array(order)
