"""An FM-index over a sequence of numbers: finds phrases without scanning the sequence.

The sequence is kept as its Burrows-Wheeler transform in a wavelet tree, whose ranks
step from the suffixes that start with a phrase to those that start one symbol earlier.
Only every ``SAMPLE``-th suffix keeps its position; the others are reached by stepping
back to one that does.  All steps run on many phrases at once.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order; ``s`` ends with its only 0."""
    n, bits = len(s), int(s.max()).bit_length()
    have = max(1, 62 // max(1, bits))
    key = np.zeros(n, dtype=np.int64)
    padded = np.concatenate([s.astype(np.int64), np.zeros(have, dtype=np.int64)])
    for k in range(have):
        key = (key << bits) | padded[k : k + n]
    order, rank = np.argsort(key), np.empty(n, dtype=np.int64)
    slots, at, key = np.arange(n), order, key[order]
    while True:
        # suffixes with equal keys share the first slot of their run as their rank
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(np.append(first, len(key)))
        rank[at] = np.repeat(slots[first], size)
        tied = np.repeat(size > 1, size)
        slots, at = slots[tied], at[tied]
        if not len(at):
            return order
        key = rank[at] * n + rank[at + have]
        by = np.argsort(key)
        at, key = at[by], key[by]
        order[slots] = at
        have *= 2


class FMIndex:
    """Index of ``symbols``, numbers from 1 on."""

    def __init__(self, symbols: np.ndarray):
        s = np.append(symbols, 0)
        order = suffix_array(s)
        self.size = len(s)
        self.sampled = np.flatnonzero(order % SAMPLE == 0)
        self.position = order[self.sampled]
        last = s[order - 1]
        self.levels = []
        for shift in reversed(range(int(s.max()).bit_length())):
            one = (last >> shift & 1).astype(bool)
            words = np.packbits(np.append(one, np.zeros(64 - len(one) % 64, dtype=bool)), bitorder="little").view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))
            self.levels.append((shift, words, before, len(one) - int(before[-1])))
            last = np.concatenate([last[~one], last[one]])
        # the tree ends with equal symbols side by side, in an order of its own
        starts = np.flatnonzero(np.append(True, last[1:] != last[:-1]))
        counts = np.bincount(s)
        self.shift = np.cumsum(counts) - counts
        self.shift[last[starts]] -= starts
        self.known = counts > 0

    def down(self, level: tuple, at: np.ndarray, one: np.ndarray) -> np.ndarray:
        """Places in the next level of what lies before ``at`` with the bit ``one``."""
        _, words, before, zeros = level
        word = at >> 6
        inside = words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        ones = before[word] + np.bitwise_count(inside)
        return np.where(one, zeros + ones, at - ones)

    def extend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Border of the suffixes that start with ``symbol`` and go on as those before ``row``."""
        for level in self.levels:
            row = self.down(level, row, (symbol >> level[0] & 1).astype(bool))
        return row + self.shift[symbol]

    def back(self, row: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that start one symbol earlier."""
        symbol = np.zeros(len(row), dtype=np.int64)
        for level in self.levels:
            one = (level[1][row >> 6] >> (row & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
            symbol = symbol << 1 | one
            row = self.down(level, row, one)
        return row + self.shift[symbol]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of the rows of ``phrases``: row number and place in the sequence."""
        which = np.flatnonzero((phrases < len(self.known)).all(axis=1))
        which = which[self.known[phrases[which]].all(axis=1)]
        low, high = np.zeros(len(which), dtype=np.int64), np.full(len(which), self.size)
        for k in reversed(range(phrases.shape[1])):
            symbol = phrases[which, k]
            low, high = self.extend(symbol, low), self.extend(symbol, high)
            some = low < high
            which, low, high = which[some], low[some], high[some]
        count = high - low
        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(which, count), self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Places of suffixes in the sequence, given their rows."""
        place, open_, row = np.empty(len(row), dtype=np.int64), np.arange(len(row)), row
        for steps in range(SAMPLE):
            near = np.minimum(np.searchsorted(self.sampled, row), len(self.sampled) - 1)
            found = self.sampled[near] == row
            place[open_[found]] = self.position[near[found]] + steps
            open_, row = open_[~found], row[~found]
            if not len(row):
                break
            row = self.back(row)
        return place
