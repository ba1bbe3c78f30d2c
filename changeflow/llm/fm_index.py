"""A full-text index over a sequence of small integers: Burrows-Wheeler transform, wavelet tree, sampled positions.

The index answers which places of a text hold a phrase without scanning the text.  All
phrases are searched at once, one numpy step for each symbol of the longest.
"""

from __future__ import annotations

import numpy as np

#: Every so many-th text position keeps its place in the suffix order.
SAMPLED = 8


class Ranks:
    """A bit vector that counts its ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)).astype(np.int64) & 1


class WaveletTree:
    """Counts any symbol before any position, with one bit vector for each bit of a symbol, highest first."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels: list[tuple[int, Ranks, int]] = []
        for shift in range(bits - 1, -1, -1):
            bit = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, Ranks(bit), int(len(bit) - bit.sum())))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its position."""
        first = np.zeros_like(at)
        for shift, ranks, zeros in self.levels:
            one = symbol >> shift & 1 == 1
            a, b = ranks.ones(first), ranks.ones(at)
            first, at = np.where(one, zeros + a, first - a), np.where(one, zeros + b, at - b)
        return at - first

    def access(self, at: np.ndarray) -> np.ndarray:
        """The symbols at the positions."""
        symbol = np.zeros_like(at)
        for shift, ranks, zeros in self.levels:
            one = ranks.get(at)
            symbol |= one << shift
            before = ranks.ones(at)
            at = np.where(one == 1, zeros + before, at - before)
        return symbol


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexical order, by prefix doubling."""
    n = len(text)
    rank, width = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.full(n, -1, np.int64)
        after[: max(0, n - width)] = rank[width:]
        key = rank * (n + 1) + after + 1
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if n == 0 or new[order[-1]] == n - 1:
            return order
        rank, width = new, 2 * width


class FMIndex:
    """Index of a text of symbols from 1 to ``most``; 0 may separate its parts."""

    def __init__(self, text: np.ndarray, most: int):
        text = np.concatenate([text.astype(np.int64) + 1, [0]])  # 0 now ends the text
        self.size = len(text)
        order = suffix_order(text)
        self.last = WaveletTree(text[order - 1], int(most + 1).bit_length())
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=most + 2))])
        sampled = order % SAMPLED == 0
        self.sampled = Ranks(sampled)
        self.positions = order[sampled]

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence; ``phrases`` has one padded phrase of symbols in each row."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for step in range(1, int(lengths.max(initial=0)) + 1):
            live = np.flatnonzero((lengths >= step) & (low < high))
            symbol = phrases[live, lengths[live] - step].astype(np.int64) + 1
            low[live] = self.smaller[symbol] + self.last.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.last.rank(symbol, high[live])
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), count)
        row = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        return phrase, self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of rows of the suffix order: steps back through the text to the next sampled position."""
        position, todo, steps = np.empty(len(row), np.int64), np.arange(len(row)), 0
        while len(todo):
            known = self.sampled.get(row) == 1
            position[todo[known]] = self.positions[self.sampled.ones(row[known])] + steps
            todo, row, steps = todo[~known], row[~known], steps + 1
            symbol = self.last.access(row)
            row = self.smaller[symbol] + self.last.rank(symbol, row)
        return position
