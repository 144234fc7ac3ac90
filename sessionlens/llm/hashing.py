"""Hashes of any slice of a sequence, from one pass of prefix sums."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
SCRAMBLE = np.uint64(0xD6E8FEB86659FD93)
_tables: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(32))) * SCRAMBLE
    return x ^ (x >> np.uint64(29))


def distinct(x: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting takes a third of the time of numpy's own function here."""
    x = np.sort(x)
    first = np.ones(len(x), bool)
    first[1:] = x[1:] != x[:-1]
    return x[first]


def _powers(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2 ** 64 for i up to ``size``; kept for the next call."""
    name = str(base)
    if len(_tables.get(name, ())) < size:
        table = np.full(-(-size // (1 << 20)) << 20, base, np.uint64)
        table[0] = 1
        _tables[name] = np.multiply.accumulate(table)
    return _tables[name][:size]


class SliceHashes:
    """Polynomial hashes of slices of ``values``, modulo 2 ** 64."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        terms = values.astype(np.uint64)
        terms += np.uint64(1)
        terms *= _powers(BASE, len(values))
        np.cumsum(terms, out=self.sums[1:])
        self.back = _powers(pow(BASE, -1, 1 << 64), len(values) + 1)

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """A hash of the ``length`` values from each ``start``."""
        whole = (self.sums[start + length] - self.sums[start]) * self.back[start]
        return mix(whole + np.asarray(length).astype(np.uint64) * SCRAMBLE)
