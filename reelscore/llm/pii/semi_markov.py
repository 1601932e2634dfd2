"""Inference in a semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A segmentation partitions the tokens into labelled segments. Label 0 marks single tokens outside any entity and scores
zero. An entity is a candidate segment with a score for each nonzero label, and adjacent entities add a transition
score. Tokens not covered by any candidate split the lattice into connected components, which are solved in one batch.
"""

import numpy as np

from reelscore.llm.text import ragged

OUTSIDE = 0


class Segmentations:
    """Lattice of all labelled, non-overlapping selections of candidates. `scores` has one row per candidate."""

    def __init__(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        scores: np.ndarray,
        transitions: np.ndarray,
    ):
        covered = np.unique(ragged.concat_ranges(starts, ends - starts))
        self._n_candidates = len(starts)
        self._transitions = np.pad(transitions, [(1, 0), (1, 0)])
        self._scores = np.full(
            (len(starts) + len(covered), len(self._transitions)), -np.inf
        )
        self._scores[: len(starts), 1:], self._scores[len(starts) :, OUTSIDE] = (
            scores,
            0,
        )
        # Nodes are the boundaries of covered tokens. There is one edge per candidate and one per covered token.
        boundaries = np.union1d(covered, covered + 1)
        self._tails = np.searchsorted(boundaries, np.concatenate([starts, covered]))
        self._heads = np.searchsorted(boundaries, np.concatenate([ends, covered + 1]))
        self._island_starts = np.flatnonzero(~np.isin(boundaries - 1, covered))
        component_sizes = np.diff(self._island_starts, append=len(boundaries))
        self._depths = ragged.concat_ranges(0, component_sizes)
        self._heights = np.repeat(component_sizes - 1, component_sizes) - self._depths

    def expected_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's marginal probability per entity label, and the expected count of each transition."""
        forward = self._sweep(
            self._tails, self._heads, self._depths, self._transitions, np.logaddexp
        )
        backward = self._sweep(
            self._heads, self._tails, self._heights, self._transitions.T, np.logaddexp
        )
        (alpha_in, alpha_out), (beta_in, beta_out) = forward, backward
        log_z = alpha_out[np.arange(len(alpha_out)) + self._heights, OUTSIDE, None]
        marginals = np.exp(
            (alpha_out - log_z)[self._tails] + self._scores + beta_out[self._heads]
        )
        transition_counts = np.exp(
            (alpha_in - log_z)[:, :, None] + self._transitions + beta_in[:, None, :]
        ).sum(axis=0)
        return marginals[: self._n_candidates, 1:], transition_counts[1:, 1:]

    def best(self) -> list[tuple[int, int]]:
        """Return the highest-scoring (Viterbi) segmentation as ordered (candidate index, `scores` column) pairs."""
        _, beta_out = self._sweep(
            self._heads, self._tails, self._heights, self._transitions.T, np.maximum
        )
        path_scores = self._scores + beta_out[self._heads]
        edges_by_tail = np.argsort(self._tails, kind="stable")
        bounds = ragged.bounds_of(np.bincount(self._tails))
        entities = []
        for node in self._island_starts:
            label = OUTSIDE
            while self._heights[node]:
                edges = edges_by_tail[bounds[node] : bounds[node + 1]]
                idx, label = divmod(
                    int(np.argmax(path_scores[edges] + self._transitions[label])),
                    path_scores.shape[1],
                )
                node = self._heads[edges[idx]]
                if label != OUTSIDE:
                    entities.append((int(edges[idx]), label - 1))
        return entities

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: np.ndarray,
        transitions: np.ndarray,
        reducer: np.ufunc,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate the scores of all paths to each node with `reducer`, by incoming label and by outgoing label."""
        incoming = np.full((len(steps), len(transitions)), -np.inf)
        outgoing = np.zeros((len(steps), len(transitions)))
        order = np.lexsort((targets, steps[targets]))
        for edges in np.split(
            order, np.flatnonzero(np.diff(steps[targets[order]], prepend=-1))
        )[1:]:
            group_starts = np.flatnonzero(np.diff(targets[edges], prepend=-1))
            nodes = targets[edges[group_starts]]
            incoming[nodes] = reducer.reduceat(
                outgoing[sources[edges]] + self._scores[edges], group_starts
            )
            outgoing[nodes] = reducer.reduce(
                incoming[nodes, :, None] + transitions, axis=1
            )
        return incoming, outgoing
