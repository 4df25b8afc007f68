"""Suffix arrays in linear time by grouping suffixes by their longest Lyndon prefix.

First the groups are put in order: they are processed from the highest to the lowest,
and in each the parent of a suffix, the nearest position before it that is in a lower
group, rises above the members of its own group that have fewer children there. Then
the suffixes are put in order within the groups: of two suffixes with the same Lyndon
prefix, the one followed by the smaller suffix comes first, and what follows is
always smaller than the whole, so one pass from the left places them all. No names are
given to substrings and nothing is sorted twice.
"""

from __future__ import annotations

import numpy as np


def lyndon_groups(text: np.ndarray) -> tuple[list[int], list[int], np.ndarray]:
    """The group of each position, its parent (-1: none) and the rank of each group."""
    by_symbol = np.argsort(text, kind="stable")
    symbols, first = np.unique(text[by_symbol], return_index=True)
    members = [set(x.tolist()) for x in np.split(by_symbol, first[1:])]
    group = np.searchsorted(symbols, text).tolist()
    lower, higher = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    left, right = list(range(-1, len(text) - 1)), list(range(1, len(text) + 1))  # positions not processed yet
    parent, descending = [-1] * len(text), []
    n = len(text)

    def rise(moved: set[int], old: int) -> None:
        """Give members of `old` a group of their own just above it, unless they are all of it."""
        rest = members[old]
        if len(moved) == len(rest):
            return
        rest -= moved
        new, above = len(members), higher[old]
        members.append(moved)
        for i in moved:
            group[i] = new
        lower.append(old)
        higher.append(above)
        lower[above] = higher[old] = new

    current = len(members) - 1
    while current >= 0:
        descending.append(current)
        own = members[current]
        if len(own) == 1:  # most groups
            (i,) = own
            parent[i] = up = left[i]
            after = right[i]
            if after < n:
                left[after] = up
            if up >= 0:
                right[up] = after
                rise({up}, group[up])
            current = lower[current]
            continue
        children: dict[int, int] = {}
        for i in sorted(own):
            parent[i] = up = left[i]
            after = right[i]
            if after < n:
                left[after] = up
            if up >= 0:
                right[up] = after
                children[up] = children.get(up, 0) + 1
        rising: dict[tuple[int, int], set[int]] = {}
        for i, count in children.items():
            rising.setdefault((-count, group[i]), set()).add(i)
        for count, old in sorted(rising):
            rise(rising[count, old], old)
        current = lower[current]
    rank = np.empty(len(members), np.int64)
    rank[descending] = np.arange(len(members))[::-1]
    return group, parent, rank


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of `text` in ascending order; a suffix comes before its extensions."""
    if not len(text):
        return np.zeros(0, np.int64)
    group, parent, rank = lyndon_groups(text)
    ranks = rank[group]
    free = np.searchsorted(np.sort(ranks), np.arange(len(rank))).tolist()  # next place in each group
    ranks = ranks.tolist()
    order = [0] * len(text)
    parent.append(-1)
    # every suffix whose Lyndon prefix ends where `end` begins now has its place
    for k in range(-1, len(text)):
        end = order[k] if k >= 0 else len(text)
        i, top = end - 1, parent[end]
        while i != top:
            place = ranks[i]
            order[free[place]] = i
            free[place] += 1
            i = parent[i]
    return np.array(order)
