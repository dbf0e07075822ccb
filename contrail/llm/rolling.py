"""Karp-Rabin hashes of any stretch of a sequence, from one pass over it.

A stretch a..b hashes to sum(x[i] * M**(i - a)) modulo 2**64. M is odd and so
has an inverse, which makes that a difference of two running sums.
"""

from __future__ import annotations

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1) modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 18), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a hash over all 64, so that hashes can be summed or cut."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Stretches:
    """Hashes of stretches of one sequence of numbers."""

    def __init__(self, values: np.ndarray) -> None:
        sums = np.zeros(len(values) + 1, np.uint64)
        terms = sums[1:]
        terms[:] = values
        terms += np.uint64(1)
        terms *= powers(MULTIPLIER, len(values))
        np.cumsum(terms, out=terms)
        self.sums, self.back = sums, powers(INVERSE, len(values) + 1)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])
