"""A compressed full-text index over word sequences.

The index holds the Burrows-Wheeler transform of the indexed pieces in a wavelet
matrix of packed bits, one level per bit of the word number. A backward search step
prepends one word to a pattern and costs one rank query a level. Steps run for many
patterns at once, so the interpreter's cost is paid per step, not per pattern.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    Every piece must end in a symbol of its own, so no two suffixes are equal.
    """
    n = len(symbols)
    # The first sort takes as many symbols at once as fit into 63 bits.
    bits = int(symbols.max() + 1).bit_length()
    step = 63 // bits
    key = np.zeros(n, np.int64)
    for k in range(step):
        key <<= bits
        key[:n - k] |= symbols[k:] + 1
    rank = np.empty(n, np.int64)
    while True:
        order = np.argsort(key)
        rank[order] = np.cumsum(np.r_[0, np.diff(key[order]) != 0])
        if rank[order[-1]] == n - 1:
            return order
        key = rank * (n + 1)
        key[:n - step] += rank[step:] + 1
        step *= 2


class PackedBits:
    """Bits with a running count per 64, for constant-time rank."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]].astype(np.int32)
        self.zeros = len(bits) - int(bits.sum())

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        block = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & mask)


class FmIndex:
    """Counts occurrences of word sequences inside the indexed pieces.

    ``symbols`` are the pieces one after another, each followed by one 0;
    words are numbered from 1 to ``n_words``.
    """

    def __init__(self, symbols: np.ndarray, n_words: int):
        ends = np.flatnonzero(symbols == 0)
        unique = symbols + len(ends)
        unique[ends] = np.arange(len(ends))
        column = symbols[suffix_order(unique) - 1]
        self.size = len(symbols)
        self.levels = []
        for bit in range(int(n_words).bit_length() - 1, -1, -1):
            bits = (column >> bit & 1).astype(np.uint8)
            self.levels.append((bit, PackedBits(bits)))
            column = np.concatenate([column[bits == 0], column[bits == 1]])
        counts = np.bincount(symbols, minlength=n_words + 1)
        numbers = np.arange(n_words + 1)
        self.shift = np.cumsum(counts) - counts - self._down(numbers, np.zeros(n_words + 1, np.int64))

    def _down(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed in self.levels:
            ones = packed.rank(at)
            at = np.where(words >> bit & 1, packed.zeros + ones, at - ones)
        return at

    def prepend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the patterns after putting one word before each."""
        both = self._down(np.concatenate([words, words]), np.concatenate([low, high]))
        shift = self.shift[words]
        return both[:len(words)] + shift, both[len(words):] + shift

    def repeated_spans(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                       least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longest spans of each pattern that occur twice or more in the index.

        ``starts`` and ``ends`` cut the patterns out of ``symbols``. From the
        right end of a pattern the search steps back while two occurrences are
        left, which gives the matching statistic of that end; ends whose spans
        would lie inside a span already found are passed over. Returns pattern
        numbers, first and past-last positions of the spans of ``least`` words or more.
        """
        pattern = np.flatnonzero(ends - starts >= least)
        end = ends[pattern].astype(np.int64)
        left, first = end.copy(), starts[pattern].astype(np.int64)
        low, high = np.zeros(len(end), np.int64), np.full(len(end), self.size, np.int64)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(pattern):
            inside = left > first
            new_low, new_high = self.prepend(symbols[left - 1], low, high)
            grows = inside & (new_high - new_low >= 2)
            low, high = np.where(grows, new_low, 0), np.where(grows, new_high, self.size)
            stopped = ~grows
            hit = stopped & (end - left >= least)
            if hit.any():
                found.append((pattern[hit], left[hit], end[hit]))
            next_end = np.minimum(end - 1, left + least - 1)
            done = stopped & (~inside | (next_end - first < least))
            end = np.where(stopped, next_end, end)
            left = np.where(stopped, next_end, left - 1)
            if done.any():
                keep = ~done
                pattern, end, left, first, low, high = (x[keep] for x in (pattern, end, left, first, low, high))
        if not found:
            none = np.empty(0, np.int64)
            return none, none, none
        return tuple(np.concatenate(x) for x in zip(*found))
