"""An FM-index over symbol sequences, with vectorised search of many patterns at once."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by prefix doubling.

    Symbol 0 separates sequences: separators sort by place, so no comparison runs past one.  The last symbol must be 0.
    """
    gaps = symbols == 0
    rank = np.where(gaps, np.cumsum(gaps) - 1, int(gaps.sum()) + symbols.astype(np.int64))
    size, width = len(symbols), 1
    while True:
        after = np.zeros(size, dtype=np.int64)
        after[:max(0, size - width)] = rank[width:] + 1
        after[rank < gaps.sum()] = 0
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        fresh = np.empty(size, dtype=np.int64)
        fresh[0] = 0
        np.cumsum(key[order[1:]] != key[order[:-1]], out=fresh[1:])
        rank = np.empty(size, dtype=np.int64)
        rank[order] = fresh
        if fresh[-1] == size - 1:
            return order
        width *= 2


class FMIndex:
    """Counts and places of patterns in sequences of symbols 1 and up that are separated by 0.

    The last column of the sorted rotations is held as a wavelet matrix: one bit level per symbol bit, each with the
    number of zeros before every row.
    """

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        order = suffix_order(symbols)
        self.size = len(symbols)
        self.last = symbols[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(symbols))))
        self.bits = max(1, int(symbols.max()).bit_length())
        self.levels = []
        column = self.last
        for bit in range(self.bits - 1, -1, -1):
            ones = (column >> bit) & 1
            self.levels.append(np.concatenate(([0], np.cumsum(1 - ones))))
            column = np.concatenate((column[ones == 0], column[ones == 1]))
        # every sample-th place is kept, and each sequence's first, so that a walk back never crosses a separator
        self.place = np.where((order % sample == 0) | (self.last == 0), order, -1)

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that put ``symbol`` before those above ``row``."""
        start = np.zeros_like(row)
        for zeros, bit in zip(self.levels, range(self.bits - 1, -1, -1)):
            one = ((symbol >> bit) & 1).astype(bool)
            row = np.where(one, zeros[-1] + row - zeros[row], zeros[row])
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
        return self.before[symbol] + row - start

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row range ``[low, high)`` of each pattern; ``patterns`` has one pattern of equal length per row."""
        low, high = np.zeros(len(patterns), dtype=np.int64), np.full(len(patterns), self.size, dtype=np.int64)
        alive = np.arange(len(patterns))
        for symbol in patterns.T[::-1]:
            known = symbol[alive] < len(self.before) - 1
            low[alive[~known]] = high[alive[~known]] = 0
            alive = alive[known]
            low[alive], high[alive] = self.step(symbol[alive], low[alive]), self.step(symbol[alive], high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places in the indexed symbols where the suffixes of ``rows`` start."""
        places, walked = np.full(len(rows), -1, dtype=np.int64), 0
        open_, rows = np.arange(len(rows)), rows.copy()
        while len(open_):
            found = self.place[rows] >= 0
            places[open_[found]] = self.place[rows[found]] + walked
            open_, rows = open_[~found], rows[~found]
            rows = self.step(self.last[rows], rows)
            walked += 1
        return places
