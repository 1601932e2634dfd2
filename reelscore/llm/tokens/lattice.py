"""Lattice-based segmentation of text into vocabulary pieces.

A suffix array finds every piece occurrence, and each one becomes an edge from its start to its end position. Relaxing
the edges in order stores a backpointer at each position to the last piece of the best segmentation of that prefix.
Backtracking from the end of the text gives the result.
"""

import math
import sys
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelscore.llm.text import ragged

# A unigram model scores an out-of-vocabulary character this far below its rarest piece.
UNKNOWN_PENALTY = 10.0
MAX_CACHED_PAIRS = 2**18
EDGES_PER_BATCH = 2**14


class Lattice:
    """Segmentation lattice for a vocabulary. Subclasses define how the best path is selected."""

    def __init__(self, scores: Mapping[str, float]):
        self.scores = scores
        pieces = sorted(piece for piece in scores if len(piece) > 1)
        self._depth = max(map(len, pieces), default=1)
        self._lengths = np.array([len(piece) for piece in pieces], np.int64)
        # Suffixes that start with a piece sort between the piece and the piece padded with the maximum code point.
        self._lowest = np.array(pieces, f"U{self._depth}")
        self._highest = np.array(
            [piece.ljust(self._depth, chr(sys.maxunicode)) for piece in pieces],
            f"U{self._depth}",
        )

    def segment(self, text: str) -> list[str]:
        """Return the best segmentation as vocabulary pieces and single out-of-vocabulary characters."""
        backpointers = self.relax(text)
        pieces = []
        end = len(text)
        while end:
            pieces.append(text[backpointers[end] : end])
            end = backpointers[end]
        return pieces[::-1]

    def edges(self, text: str) -> Iterator[tuple[int, int]]:
        """Return (start, end) for every character and piece occurrence, sorted by end and then by start."""
        codes = np.frombuffer(
            (text + "\0" * self._depth).encode("utf-32-le"), np.uint32
        )
        # Suffixes only need to be sorted up to the length of the longest piece.
        suffixes = (
            sliding_window_view(codes, self._depth)[: len(text)]
            .copy()
            .view(f"U{self._depth}")
            .ravel()
        )
        suffix_array = np.argsort(suffixes)
        first_matches = np.searchsorted(suffixes, self._lowest, "left", suffix_array)
        counts = (
            np.searchsorted(suffixes, self._highest, "right", suffix_array)
            - first_matches
        )
        starts = np.concatenate(
            [
                np.arange(len(text)),
                suffix_array[ragged.concat_ranges(first_matches, counts)],
            ]
        )
        ends = starts + np.concatenate(
            [np.ones(len(text), np.int64), np.repeat(self._lengths, counts)]
        )
        ends, starts = np.divmod(np.sort(ends * len(codes) + starts), len(codes))
        batches = (
            slice(offset, offset + EDGES_PER_BATCH)
            for offset in range(0, len(starts), EDGES_PER_BATCH)
        )
        return chain.from_iterable(
            zip(starts[batch].tolist(), ends[batch].tolist(), strict=True)
            for batch in batches
        )

    def relax(self, text: str) -> list[int]:
        """Return a backpointer for each position: the start of the last edge on the best path to it."""
        raise NotImplementedError


class UnigramLattice(Lattice):
    """Selects the path with the highest total score (Viterbi decoding)."""

    def relax(self, text: str) -> list[int]:
        unknown_score = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        best_scores = [0.0] + [-math.inf] * len(text)
        backpointers = [0] * (len(text) + 1)
        for start, end in self.edges(text):
            path_score = best_scores[start] + self.scores.get(
                text[start:end], unknown_score
            )
            if path_score > best_scores[end]:
                best_scores[end], backpointers[end] = path_score, start
        return backpointers


class MergeLattice(Lattice):
    """Selects the path that byte-pair encoding (BPE) would produce.

    BPE scores only define merge priority, so summing them is meaningless. Instead, a path is the BPE result if and
    only if every pair of adjacent pieces, encoded in isolation, yields those same two pieces. An edge is therefore
    accepted if it does not merge with the preceding piece, which holds for exactly one edge into each position.
    """

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._last_piece_size = lru_cache(MAX_CACHED_PAIRS)(self._merge)

    def relax(self, text: str) -> list[int]:
        backpointers = [0] * (len(text) + 1)
        last_end = 0
        last_piece_size = self._last_piece_size
        for start, end in self.edges(text):
            if (
                end > last_end
                and last_piece_size(text[backpointers[start] : end]) == end - start
            ):
                backpointers[end], last_end = start, end
        return backpointers

    def _merge(self, text: str) -> int:
        """Run BPE on the text of two adjacent pieces and return the length of the last resulting piece.

        The highest-scoring merge is applied first, and ties go to the leftmost pair.
        """
        parts = list(text)
        while scores := [
            self.scores.get(left + right, -math.inf) for left, right in pairwise(parts)
        ]:
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return len(parts[-1])
