"""Whole texts as numpy arrays: words, characters and their rolling hashes.

Tasks receive texts in Arrow batches.  The helpers here work on the UTF-8 bytes
of those batches, without making a Python string for every word: a prefix sum of
``table[byte] * base ** position`` gives the 64-bit hash of any span of bytes in
constant time.  All tables come from fixed formulas, so every executor computes
the same hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Small enough for a block's arrays to stay in the processor's cache.
BLOCK_BYTES = 1 << 17
U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
        return x ^ (x >> U64(31))


_BYTES = mix(np.arange(1, 257, dtype=U64) * U64(_BASE & 0xFFFFFFFF))
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: list[np.ndarray] = [np.ones(1, U64), np.ones(1, U64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and its inverse modulo 2**64, for i below n."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for k, factor in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, factor, U64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


class Block(NamedTuple):
    """Consecutive texts: rows ``first`` onwards, text i in ``data[edges[i]:edges[i + 1]]``."""

    first: int
    data: np.ndarray
    edges: np.ndarray


def blocks(column: pa.Array | pa.ChunkedArray, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; nulls count as empty.

    A block holds at most ``max_bytes`` bytes, or one text when that is longer.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(edges, edges[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, data[edges[first]:edges[last]], edges[first:last + 1] - edges[first])
        first = last


class Spans:
    """Hashes of byte spans of a block, in constant time for each span."""

    def __init__(self, data: np.ndarray, fold_case: bool = True):
        powers, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, U64)
        np.cumsum((_FOLDED if fold_case else _BYTES)[data] * powers[:len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse[starts]


class Words(NamedTuple):
    """Words of a block, in order: their byte spans, hashes and the text each belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def words(block: Block) -> Words:
    """Words between white space (space and the controls 9 to 13), with A-Z folded to a-z."""
    solid = np.zeros(len(block.data) + 2, bool)
    np.logical_not(_SPACE[block.data], out=solid[1:-1])
    first, last = solid[1:] & ~solid[:-1], solid[:-1] & ~solid[1:]
    cuts = block.edges[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(block.data))]
    both = cuts[solid[cuts] & solid[cuts + 1]]
    first[both] = last[both] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    rows = np.searchsorted(block.edges, starts, "right") - 1
    return Words(starts, ends, mix(Spans(block.data).hashes(starts, ends)), rows)
