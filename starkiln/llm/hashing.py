"""Vectorised rolling hashes over windows of a sequence. All arithmetic wraps around at 64 bits."""

import numpy as np

# Any odd number with well-distributed bits works; this is 2 ** 64 divided by the golden ratio.
BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 1 << 64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit values using the SplitMix64 constants."""
    mixed = values.astype(np.uint64) + np.uint64(BASE)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


class RollingHash:
    """A polynomial hash backed by prefix sums. After one pass, a window of any length is hashed in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(BASE, len(values)), out=self._sums[1:])
        self._shifts_back = _powers(INVERSE_BASE, len(values) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each window `values[start:end]`, independent of its position in the sequence."""
        return (self._sums[ends] - self._sums[starts]) * self._shifts_back[starts]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
