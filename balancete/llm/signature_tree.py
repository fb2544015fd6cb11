"""A tree of token bitmaps over sets, for joins by Jaccard similarity.

A set's bitmap has one bit per hash value of its tokens.  A node of the tree
holds the OR of its members' bitmaps, the range of their sizes and the most
tokens by which a member's size exceeds its bits.  Two members of two nodes
can share at most the common bits plus that excess, so a pair of nodes whose
greatest possible overlap is too small is left without looking inside.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
BITS = 2048


def bitmap(tokens: np.ndarray) -> np.ndarray:
    """The bits of a set of 64-bit token hashes, as 64-bit words."""
    bits = np.zeros(BITS, np.uint8)
    bits[(tokens >> np.uint64(17)) % np.uint64(BITS)] = 1
    return np.packbits(bits).view(np.uint64)


class Tree:
    """Levels of nodes over sets in the given order; level 0 holds the sets themselves."""

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray, labels: np.ndarray):
        excess = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, excess, labels, labels)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, more, first, last = self.levels[-1]
            at = np.arange(0, len(bits), FANOUT)
            self.levels.append((
                np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at),
                np.maximum.reduceat(more, at), np.minimum.reduceat(first, at), np.maximum.reduceat(last, at),
            ))


def _possible(one, i, two, j, percent: int) -> np.ndarray:
    """Which node pairs (i, j) may hold a similar pair of sets that are not yet in one class."""
    bits, low, high, more, first, last = (x[i] for x in one)
    bits2, low2, high2, more2, first2, last2 = (x[j] for x in two)
    fits = (high * 100 >= low2 * percent) & (high2 * 100 >= low * percent)
    fits &= ~((first == last) & (first2 == last2) & (first == first2))
    at = np.flatnonzero(fits)
    shared = np.bitwise_count(bits[at] & bits2[at]).sum(axis=1, dtype=np.int64) + np.minimum(more[at], more2[at])
    # J >= p means overlap >= p / (1 + p) * (size + size2), at least for the smallest sizes.
    return at[shared * (100 + percent) >= percent * (low[at] + low2[at])]


def _children(nodes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    child = nodes[:, None] * FANOUT + np.arange(FANOUT)
    return np.nonzero(child < count)[0], child[child < count]


def similar_candidates(one: Tree, two: Tree | None = None, percent: int = 80, chunk: int = 1 << 14):
    """Yield arrays (i, j) of members that the descent through both trees can't rule out.

    With one tree, pairs are its own, each once.  Pairs are followed depth
    first in chunks, so memory stays bounded whatever their number.
    """
    own = two is None
    two = one if own else two
    top = max(len(one.levels), len(two.levels)) - 1
    stack = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, i, j = stack.pop()
        if len(i) > chunk:
            stack += [(level, i[k : k + chunk], j[k : k + chunk]) for k in range(0, len(i), chunk)]
            continue
        a, b = one.levels[min(level, len(one.levels) - 1)], two.levels[min(level, len(two.levels) - 1)]
        at = _possible(a, i, b, j, percent)
        i, j = i[at], j[at]
        if not len(i):
            continue
        if level == 0:
            if own:
                i, j = i[i < j], j[i < j]
            yield i, j
            continue
        if level < len(one.levels):
            back, i = _children(i, len(one.levels[level - 1][0]))
            j = j[back]
        if level < len(two.levels):
            back, j = _children(j, len(two.levels[level - 1][0]))
            i = i[back]
        if own:
            i, j = i[i <= j], j[i <= j]
        stack.append((level - 1, i, j))
