"""An FM-index over runs of word numbers, held in numpy arrays.

The indexed sequence holds positive symbols; 0 ends each run, and no pattern
contains it.  Ranks come from a wavelet matrix: one bit vector with prefix counts
for each bit of the symbols.  Text positions are kept only for every
``SAMPLE``-th suffix and the first of each run, and others are found by walking
back to the nearest of those.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix start positions in sorted order, by doubling the compared length.

    Every 0 counts as a symbol of its own, so comparisons end with their run.
    """
    ends = text == 0
    rank = text.astype(np.int64) + int(ends.sum())
    rank[ends] = np.arange(ends.sum())
    step = 1
    while True:
        key = rank * (rank.max() + 2)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        if fresh[-1] == len(text) - 1:
            return order
        rank = np.empty_like(fresh)
        rank[order] = fresh
        step *= 2


class FMIndex:
    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        last = np.roll(text, 1)[order]
        self.size = len(text)
        self.bits = max(1, int(text.max()).bit_length())
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=1 << self.bits))))
        self.ones = []
        for level in reversed(range(self.bits)):
            bit = (last >> level) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bit))).astype(np.int32))
            last = np.concatenate((last[bit == 0], last[bit == 1]))
        symbols = np.arange(1 << self.bits)
        self.origin = self._descend(symbols, np.zeros_like(symbols))
        starts = np.concatenate(([True], text[:-1] == 0))
        sampled = starts[order] | (order % SAMPLE == 0)
        self.sampled_rows = np.flatnonzero(sampled)
        self.sampled_positions = order[sampled]

    def _descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Follow the symbol's bits through the levels."""
        for depth, ones in enumerate(self.ones):
            up = ones[row]
            bit = (symbol >> (self.bits - 1 - depth)) & 1
            row = np.where(bit == 1, self.size - ones[-1] + up, row - up)
        return row

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs in the last column before ``row``."""
        return self._descend(symbol, row) - self.origin[symbol]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the suffixes that start with each pattern (one per line)."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.size, np.int64)
        for symbol in patterns.T[::-1]:
            symbol = np.minimum(symbol, len(self.origin) - 1)
            low = self.first[symbol] + self.rank(symbol, low)
            high = self.first[symbol] + self.rank(symbol, high)
        # A symbol above all indexed ones was searched as the largest number.
        known = (patterns < len(self.origin)).all(axis=1)
        return low, np.where(known, np.maximum(low, high), low)

    def previous(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that starts one symbol earlier."""
        symbol = np.zeros_like(row)
        for ones in self.ones:
            up = ones[row]
            bit = ones[row + 1] - up
            symbol = symbol * 2 + bit
            row = np.where(bit == 1, self.size - ones[-1] + up, row - up)
        return self.first[symbol] + row - self.origin[symbol]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in ``rows``."""
        found = np.empty(len(rows), np.int64)
        open_, row, steps = np.arange(len(rows)), rows, 0
        while len(open_):
            at = np.minimum(np.searchsorted(self.sampled_rows, row), len(self.sampled_rows) - 1)
            hit = self.sampled_rows[at] == row
            found[open_[hit]] = self.sampled_positions[at[hit]] + steps
            open_, row, steps = open_[~hit], self.previous(row[~hit]), steps + 1
        return found
