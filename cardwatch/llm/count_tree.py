"""K-d trees over letter-count vectors.

One inserted or deleted letter changes a word's counts by 1 in all, a replaced letter
by 2. So a word's neighbours lie in boxes of the tree within that distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

# Letters a to z have a dimension each, all others share the rest.
DIMENSIONS = 32
MOST = 127
_DIMENSION = np.array([b - 97 if 97 <= b < 123 else 26 + b % 6 for b in range(256)])


def letter_counts(words: np.ndarray) -> np.ndarray:
    """Counts of each row's letters (one byte each). Counts above `MOST` are cut, which only brings vectors closer."""
    cells = np.arange(len(words))[:, None] * DIMENSIONS + _DIMENSION[words]
    counts = np.bincount(cells.ravel(), minlength=len(words) * DIMENSIONS)
    return np.minimum(counts, MOST).astype(np.int16).reshape(-1, DIMENSIONS)


@dataclass
class Node:
    """A box of the tree. Counts up to `cut` in dimension `axis` belong to its first child; a leaf has rows instead."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray | None = None
    axis: int = 0
    cut: int = 0
    children: list[Node] = field(default_factory=list)
    number: int = 0

    def leaves(self) -> Iterator[Node]:
        if not self.children:
            yield self
        for child in self.children:
            yield from child.leaves()

    def home(self, points: np.ndarray, rows: np.ndarray) -> Iterator[tuple[Node, np.ndarray]]:
        """Each leaf with those of `rows` that belong to it."""
        if not self.children:
            yield self, rows
            return
        first = points[rows, self.axis] <= self.cut
        for child, part in zip(self.children, (rows[first], rows[~first]), strict=True):
            if len(part):
                yield from child.home(points, part)

    def within(self, points: np.ndarray, rows: np.ndarray, radius: int) -> Iterator[tuple[Node, np.ndarray]]:
        """Each leaf with those of `rows` whose distance from its box is at most `radius`."""
        here = points[rows]
        away = np.maximum(self.low - here, 0) + np.maximum(here - self.high, 0)
        rows = rows[away.sum(axis=1) <= radius]
        if not len(rows):
            return
        if not self.children:
            yield self, rows
        for child in self.children:
            yield from child.within(points, rows, radius)


def build(points: np.ndarray, leaf_size: float, rows: np.ndarray | None = None, box: tuple[np.ndarray, np.ndarray] | None = None) -> Node:
    """A tree over `points`, whose leaves hold at most `leaf_size` of them unless these are equal.

    Without a `box`, boxes fit the points closely. With one, they fill it, so that the
    tree also has a place for points that it wasn't built from.
    """
    rows = np.arange(len(points)) if rows is None else rows
    here = points[rows]
    node = Node(*(box or (here.min(axis=0), here.max(axis=0))))
    spread = here.var(axis=0) if len(rows) > leaf_size else np.zeros(1)
    if not spread.max():
        node.rows = rows
        return node
    node.axis = int(spread.argmax())
    node.cut = int(here[:, node.axis].mean())
    first = here[:, node.axis] <= node.cut
    below = above = None
    if box:
        below, above = (node.low, node.high.copy()), (node.low.copy(), node.high)
        below[1][node.axis], above[0][node.axis] = node.cut, node.cut + 1
    node.children = [build(points, leaf_size, rows[first], below), build(points, leaf_size, rows[~first], above)]
    return node
