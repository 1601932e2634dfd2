"""BagMinHash (Ertl, 2018): signatures for the weighted Jaccard index, with shingles weighted by their counts.

Weights are integers, so discretising them into levels 1, 2, 3, ... is lossless. Every (shingle, level) pair has a
Poisson process of rate 1, whose points are each assigned to a random signature slot. A text uses the levels up to each
shingle's count and keeps the earliest point in each slot.

Levels are never enumerated. They are grouped into the ranges (0, 1], (1, 2], (2, 4], (4, 8], ..., each with one process
whose rate is its width. A process is split only while its first point is early enough to affect the signature, so the
cost per shingle is roughly logarithmic in its count, and most shingles need a single random draw.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reelscore.llm.duplicates.shingles import Shingles, Sketch
from reelscore.llm.text import ragged
from reelscore.llm.text.hashing import GOLDEN_RATIO_64, combine, mix

EMPTY_SLOT = np.iinfo(np.uint64).max
LOW_HALF = 2**32 - 1
# A signature still has empty slots at the initial time cutoff with probability at most exp(-SLACK).
SLACK = 2.5


class BagMinHash(Sketch):
    """A weighted sketch that, unlike MinHash, distinguishes texts by how often they repeat the same passages."""

    def signatures(self, shingles: Shingles) -> np.ndarray:
        parent_indices = ragged.parent_indices(np.diff(shingles.bounds))
        total_weights = np.add.reduceat(shingles.counts, shingles.bounds[:-1])
        cutoffs = self.n_hashes * (math.log(self.n_hashes) + SLACK) / total_weights
        # Pack each point's time into the high 32 bits and its hash into the low 32, so the minimum is the earliest.
        earliest = np.full((len(cutoffs), self.n_hashes), EMPTY_SLOT)
        while (pending := (earliest == EMPTY_SLOT).any(axis=1)[parent_indices]).any():
            seeds = shingles.hashes[pending] ^ np.uint64(self.seed)
            processes = _Processes.for_weights(
                parent_indices[pending], seeds, shingles.counts[pending]
            )
            for text_idx, times, draws in processes.single_levels(cutoffs).points(
                cutoffs
            ):
                hashes = draws & LOW_HALF
                slots = text_idx * self.n_hashes + (hashes * self.n_hashes >> 32).view(
                    np.int64
                )
                points = (
                    times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
                    | hashes
                )
                np.minimum.at(earliest.ravel(), slots, points)
            cutoffs = cutoffs * 1.5
        return earliest.astype(np.uint32)

    def elements(self, shingles: Shingles) -> list[np.ndarray]:
        """Return each text's element set, treating every occurrence of a shingle as a distinct element."""
        occurrences = ragged.concat_ranges(0, shingles.counts).astype(np.uint64)
        occurrence_hashes = (
            np.repeat(shingles.hashes, shingles.counts) + occurrences * GOLDEN_RATIO_64
        )
        return np.split(
            occurrence_hashes, ragged.bounds_of(shingles.counts)[shingles.bounds[1:-1]]
        )


class _Processes(NamedTuple):
    """A batch of Poisson processes, each covering the levels (floor, floor + width] of a weighted shingle in a text.

    `time` is the first arrival time. `draw` holds the random bits that generated it and seeds all subsequent draws.
    """

    text: np.ndarray
    weight: np.ndarray
    floor: np.ndarray
    width: np.ndarray
    time: np.ndarray
    draw: np.ndarray

    @classmethod
    def for_weights(
        cls, text_idx: np.ndarray, seeds: np.ndarray, weights: np.ndarray
    ) -> "_Processes":
        """Create one process for each level range that starts below a shingle's weight."""
        n_ranges = 1 + np.frexp(weights - 1)[1]
        shingle_idx = ragged.parent_indices(n_ranges)
        range_idx = ragged.concat_ranges(0, n_ranges)
        floor = 1 << range_idx >> 1
        width = np.maximum(floor, 1)
        draw = mix(seeds[shingle_idx] + range_idx.view(np.uint64))
        return cls(
            text_idx[shingle_idx],
            weights[shingle_idx],
            floor,
            width,
            _exponential_draws(draw) / width,
            draw,
        )

    def single_levels(self, cutoffs: np.ndarray) -> "_Processes":
        """Split the processes down to single levels, pruning those above the weight or past the time cutoff."""
        leaves, pending = [], self
        while len(pending.text):
            is_active = (pending.time < cutoffs[pending.text]) & (
                pending.floor < pending.weight
            )
            leaves.append(pending._where(is_active & (pending.width == 1)))
            pending = pending._where(is_active & (pending.width > 1))._halves()
        return _Processes._joined(leaves)

    def points(
        self, cutoffs: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (text index, time, random bits) for the points of single-level processes before the time cutoff.

        Points are generated in batches, with an exponentially growing number of draws per process.
        """
        text_idx = self.text
        time = self.time
        seed = self.draw
        n_drawn = 1
        yield text_idx, time, seed
        while len(text_idx):
            draws = mix(
                seed
                + GOLDEN_RATIO_64
                * np.arange(n_drawn, 2 * n_drawn, dtype=np.uint64)[:, None]
            )
            times = time + np.cumsum(_exponential_draws(draws), axis=0)
            before_cutoff = times < cutoffs[text_idx]
            selected = np.flatnonzero(before_cutoff)
            active = np.flatnonzero(before_cutoff[-1])
            yield np.tile(text_idx, n_drawn)[selected], times.ravel()[
                selected
            ], draws.ravel()[selected]
            text_idx = text_idx[active]
            time = times[-1, active]
            seed = seed[active]
            n_drawn = 2 * n_drawn

    def _halves(self) -> "_Processes":
        """Split each process in two, assigning its first point to a random half.

        The other half restarts from that point, which is valid because Poisson processes are memoryless.
        """
        half = self.width // 2
        random_bits, draws = combine(self.draw, self.width, [[0], [1]])
        shift = (random_bits & 1).view(np.int64) * half
        children = self._replace(floor=self.floor + shift, width=half)
        times = self.time + _exponential_draws(draws) / half
        return _Processes._joined(
            [
                children,
                children._replace(
                    floor=self.floor + half - shift, time=times, draw=draws
                ),
            ]
        )

    def _where(self, condition: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(condition)
        return _Processes(*(column[indices] for column in self))

    @staticmethod
    def _joined(batches: list["_Processes"]) -> "_Processes":
        return _Processes(*map(np.concatenate, zip(*batches, strict=True)))


def _exponential_draws(draws: np.ndarray) -> np.ndarray:
    """Convert the high 32 bits of each draw to an exponential variate with mean 1."""
    return -np.log(((draws >> 32).view(np.int64) + 0.5) * 2.0**-32)
