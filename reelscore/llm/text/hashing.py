"""Vectorized 64-bit hashing, deterministic across processes and machines."""

from functools import lru_cache

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

MIN_POWERS = 2**19


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that every output bit depends on every input bit."""
    hashes = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    hashes ^= hashes >> 30
    hashes *= MIX_MULTIPLIERS[0]
    hashes ^= hashes >> 27
    hashes *= MIX_MULTIPLIERS[1]
    hashes ^= hashes >> 31
    return hashes


def combine(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine the inputs element-wise into one hash per tuple of integers."""
    hashes = mix(first)
    for values in others:
        hashes = mix(hashes + np.asarray(values).astype(np.uint64, copy=False))
    return hashes


class SpanHasher:
    """Computes a position-independent polynomial hash of any span of an unsigned integer array in constant time."""

    def __init__(self, values: np.ndarray):
        powers, self._inverse_powers = _powers(
            max(MIN_POWERS, 1 << len(values).bit_length())
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, powers[: len(values)], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        polynomial = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[
            starts
        ]
        return mix(polynomial * GOLDEN_RATIO_64 + (ends - starts).astype(np.uint64))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(int(GOLDEN_RATIO_64), -1, 2**64)
    return np.cumprod(np.full(n, GOLDEN_RATIO_64)), np.cumprod(
        np.full(n, inverse, np.uint64)
    )
