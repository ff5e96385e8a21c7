"""Signature trees: finding similar sets among some thousands of them.

A leaf holds one set as a bitmap of hashed tokens. Each node above combines the
bitmaps of up to eight children with OR and keeps the range of their sizes. Two nodes
are descended together only while some pair of sets below them could still be similar:
their sizes must fit, and the bits they share, plus the tokens that may hide behind a
shared bit, bound the overlap from above.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from .text import mix

FANOUT = 8
_PAIRS_AT_ONCE = 4096


class Level(NamedTuple):
    """The nodes of one level, side by side."""

    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    hidden: np.ndarray
    part: np.ndarray


class Groups:
    """Disjoint groups of numbered items, merged by links."""

    def __init__(self, size: int):
        self.above = list(range(size))

    def find(self, item: int) -> int:
        while self.above[item] != item:
            self.above[item] = self.above[self.above[item]]
            item = self.above[item]
        return item

    def merge(self, one: int, other: int) -> bool:
        one, other = self.find(one), self.find(other)
        self.above[max(one, other)] = min(one, other)
        return one != other


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach a Jaccard similarity of ``percent`` hundredths."""
    if len(one) > len(other):
        one, other = other, one
    if 100 * len(one) < percent * len(other):
        return False
    places = np.minimum(np.searchsorted(other, one), len(other) - 1)
    shared = int((other[places] == one).sum())
    return 100 * shared >= percent * (len(one) + len(other) - shared)


def build(sets: list[np.ndarray], parts: np.ndarray) -> list[Level]:
    """The levels of a tree over ``sets``, from the leaves to at most eight nodes."""
    sizes = np.array([len(s) for s in sets])
    width = 1 << int(np.clip(4 * sizes.max(), 512, 1 << 16) - 1).bit_length()
    bits = np.zeros((len(sets), width // 64), np.uint64)
    for i, tokens in enumerate(sets):
        row = np.zeros(width, bool)
        row[(tokens & np.uint64(width - 1)).astype(np.int64)] = True
        bits[i] = np.packbits(row).view(np.uint64)
    levels = [Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64), parts)]
    while len(levels[-1].least) > FANOUT:
        below = levels[-1]
        firsts = np.arange(0, len(below.least), FANOUT)
        lowest, highest = np.minimum.reduceat(below.part, firsts), np.maximum.reduceat(below.part, firsts)
        levels.append(Level(np.bitwise_or.reduceat(below.bits, firsts, axis=0), np.minimum.reduceat(below.least, firsts),
                            np.maximum.reduceat(below.most, firsts), np.maximum.reduceat(below.hidden, firsts),
                            np.where((lowest == highest) & (lowest >= 0), lowest, -1)))
    return levels


def _possible(level: Level, x: np.ndarray, y: np.ndarray, percent: int, across: bool) -> np.ndarray:
    keep = (100 * level.most[x] >= percent * level.least[y]) & (100 * level.most[y] >= percent * level.least[x])
    if across:
        keep &= (level.part[x] != level.part[y]) | (level.part[x] < 0)
    for i in range(0, len(x), _PAIRS_AT_ONCE):
        part = np.flatnonzero(keep[i:i + _PAIRS_AT_ONCE]) + i
        shared = np.bitwise_count(level.bits[x[part]] & level.bits[y[part]]).sum(axis=1, dtype=np.int64)
        most = shared + np.minimum(level.hidden[x[part]], level.hidden[y[part]])
        keep[part] = (100 + percent) * most >= percent * (level.least[x[part]] + level.least[y[part]])
    return keep


def candidates(levels: list[Level], percent: int, across: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets that the tree can't rule out, in portions.

    With ``across``, only pairs from different parts count.
    """
    top = len(levels) - 1
    x, y = np.triu_indices(len(levels[top].least))
    open_pairs = [(top, x, y)]
    while open_pairs:
        depth, x, y = open_pairs.pop()
        if len(x) > _PAIRS_AT_ONCE:
            open_pairs += [(depth, x[i:i + _PAIRS_AT_ONCE], y[i:i + _PAIRS_AT_ONCE]) for i in range(0, len(x), _PAIRS_AT_ONCE)]
            continue
        keep = _possible(levels[depth], x, y, percent, across)
        x, y = x[keep], y[keep]
        if depth == 0:
            yield x[x != y], y[x != y]
        elif len(x):
            step = np.arange(FANOUT)
            left = (x[:, None, None] * FANOUT + step[:, None] + 0 * step).ravel()
            right = (y[:, None, None] * FANOUT + 0 * step[:, None] + step).ravel()
            count = len(levels[depth - 1].least)
            inside = (left < count) & (right < count) & (left <= right)
            open_pairs.append((depth - 1, left[inside], right[inside]))


def similar_sets(sets: list[np.ndarray], parts: np.ndarray, percent: int, across: bool) -> list[tuple[int, int]]:
    """Links that connect all similar sets: no more than the number of sets, none of them redundant.

    Sets with the same smallest hashes lie side by side in the tree, and neighbours
    are linked first; pairs that are connected by then need no comparison.
    """
    if not sets:
        return []
    order = np.lexsort(([int(mix(s).min()) for s in sets], parts))
    ordered, groups = [sets[i] for i in order], Groups(len(sets))
    links = [(i - 1, i) for i in range(1, len(sets)) if similar(ordered[i - 1], ordered[i], percent) and groups.merge(i - 1, i)]
    for x, y in candidates(build(ordered, parts[order]), percent, across):
        for a, b in zip(x.tolist(), y.tolist(), strict=True):
            if groups.find(a) != groups.find(b) and similar(ordered[a], ordered[b], percent):
                groups.merge(a, b)
                links.append((a, b))
    return [(int(order[a]), int(order[b])) for a, b in links]
