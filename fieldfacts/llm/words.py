"""Words and word hashes shared by the text operators.

A word is a longest run of bytes other than the ASCII blanks space, tab, line feed,
vertical tab, form feed and carriage return. ``bytes.split()`` cuts exactly there,
so texts travel to Python as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Multiplier of the rolling hash: any odd number works; this is the golden ratio times 2**64.
_STEP = 0x9E3779B97F4A7C15


def utf8(text: str | Column) -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce((F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b""))


def hashes_of(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word; Spark starts all Python workers with one hash seed."""
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


class Rolling:
    """64-bit hashes of all runs of ``size`` consecutive word hashes."""

    def __init__(self, size: int):
        self.size = size
        self._grow(1 << 12)

    def _grow(self, n: int) -> None:
        with np.errstate(over="ignore"):
            inverse = np.uint64(pow(_STEP, -1, 1 << 64))
            self.powers = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, _STEP, np.uint64)])
            self.inverses = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, inverse, np.uint64)])

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        n = len(hashes)
        if n < self.size:
            return np.empty(0, np.uint64)
        if n > len(self.powers):
            self._grow(2 * n)
        sums = np.cumsum(hashes * self.powers[:n], dtype=np.uint64)
        runs = sums[self.size - 1:].copy()
        runs[1:] -= sums[:-self.size]
        runs *= self.inverses[:len(runs)]
        runs ^= runs >> np.uint64(32)
        runs *= np.uint64(0xD6E8FEB86659FD93)
        runs ^= runs >> np.uint64(32)
        return runs


def rows(batches: Iterator, *names: str) -> Iterator[tuple]:
    """Plain Python values of the named columns, one Arrow batch at a time."""
    for batch in batches:
        yield from zip(*(batch.column(name) for name in names))
