"""Polynomial hashes of byte strings, computed for whole batches with NumPy.

The hash of ``data[i:j]`` is the sum of a random value per byte times a power of its
distance from i, modulo 2**64. Prefix sums give the hash of any substring in one step.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``BASE`` and of its inverse; kept for the worker's life."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            steps = np.full(max(n, 1 << 20), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads them evenly."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class PrefixHash:
    """Substring hashes of one byte array; ``table`` may map bytes that count as equal."""

    def __init__(self, data: np.ndarray, table: np.ndarray = BYTES):
        power, self.inverse = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * power[:len(data)], out=self.sums[1:])

    def windows(self, size: int) -> np.ndarray:
        """Mixed hash of the ``size`` bytes from every position that has as many."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.inverse[:len(self.sums) - size])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def sliding(values: np.ndarray, size: int, of: np.ufunc) -> np.ndarray:
    """``of`` (minimum or maximum) over every ``size`` neighbours, by doubling."""
    out, width = values, 1
    while 2 * width <= size:
        out = of(out[:-width], out[width:])
        width *= 2
    rest = size - width
    return of(out[:-rest], out[rest:]) if rest else out
