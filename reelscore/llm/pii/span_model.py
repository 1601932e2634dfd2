"""The semi-Markov CRF span model: training on annotated lines and entity prediction."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from reelscore.llm.pii.examples import Example
from reelscore.llm.pii.rules import KINDS, Span
from reelscore.llm.pii.segments import Tokens
from reelscore.llm.pii.semi_markov import Segmentations
from reelscore.llm.text.blocks import TextBlock, iter_blocks

CANDIDATES_PER_BATCH = 2**15
BATCH_CHARS = 2**15
# Bias added to every candidate's score, so that one with only unseen features is not predicted as an entity.
PRIOR_SCORE = -5.0


@dataclass(frozen=True)
class SpanModel:
    """Semi-Markov CRF with a row of per-kind weights for each known feature and a final zero row for unseen ones."""

    features: pd.Index
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[Example], n_epochs: int, learning_rate: float
    ) -> "SpanModel":
        """Maximise the likelihood of the annotations with AdaGrad. Spans that match no candidate are ignored."""
        annotations = iter([spans for _, spans in examples])
        blocks = iter_blocks([text for text, _ in examples], BATCH_CHARS)
        batches = [
            _Batch(block, [next(annotations) for _ in block.texts]) for block in blocks
        ]
        features = pd.Index(
            np.unique(
                np.concatenate(
                    [np.empty(0, np.uint64), *(batch.names for batch in batches)]
                )
            )
        )
        model = cls(
            features,
            np.zeros((len(features) + 1, len(KINDS)), np.float32),
            np.zeros((len(KINDS),) * 2),
        )
        weight_accum = np.ones(model.weights.shape)
        transition_accum = np.ones(model.transitions.shape)
        for batch in batches * n_epochs:
            rows = features.get_indexer(batch.names)
            weight_grad, transition_grad = batch.gradients(
                model.weights[rows], model.transitions
            )
            weight_accum[rows] += weight_grad**2
            transition_accum += transition_grad**2
            model.weights[rows] -= (
                learning_rate * weight_grad / np.sqrt(weight_accum[rows])
            )
            model.transitions[:] -= (
                learning_rate * transition_grad / np.sqrt(transition_accum)
            )
        return model

    def find(self, block: TextBlock) -> Iterator[tuple[int, Span]]:
        """Yield (text index, span) for each entity in the highest-scoring segmentation."""
        tokens = Tokens(block)
        starts, ends = tokens.candidates()
        # Prune candidates whose negative score outweighs any gain from their two transitions; they cannot be optimal.
        prune_threshold = -2 * max(self.transitions.max(), 0)
        retained_idx = [np.empty(0, int)]
        scores = [np.empty((0, len(KINDS)))]
        for offset in range(0, len(starts), CANDIDATES_PER_BATCH):
            batch = slice(offset, offset + CANDIDATES_PER_BATCH)
            ids = tokens.features(starts[batch], ends[batch])
            batch_scores = PRIOR_SCORE + sum(
                self.weights.take(self.features.get_indexer(row), axis=0) for row in ids
            )
            viable_idx = np.flatnonzero(batch_scores.max(axis=1) > prune_threshold)
            retained_idx.append(offset + viable_idx)
            scores.append(batch_scores[viable_idx])
        starts = starts[np.concatenate(retained_idx)]
        ends = ends[np.concatenate(retained_idx)]
        for candidate, kind in Segmentations(
            starts, ends, np.concatenate(scores), self.transitions
        ).best():
            start = tokens.starts[starts[candidate]]
            end = tokens.ends[ends[candidate] - 1]
            text_idx = int(np.searchsorted(block.bounds, start, "right")) - 1
            yield text_idx, Span(
                int(start - block.bounds[text_idx]),
                int(end - block.bounds[text_idx]),
                KINDS[kind],
            )


class _Batch:
    """A training batch of candidate segments, their unique feature IDs (`names`) and their ground-truth labels."""

    def __init__(self, block: TextBlock, spans: list[list[Span]]):
        tokens = Tokens(block)
        self._firsts, self._ends = tokens.candidates()
        feature_ids = tokens.features(self._firsts, self._ends)
        self.names, positions = np.unique(feature_ids, return_inverse=True)
        self._features = positions.reshape(feature_ids.shape).astype(np.int32)
        label_by_span = {
            (offset + span.start, offset + span.end): KINDS.index(span.kind)
            for offset, text_spans in zip(
                block.bounds[:-1].tolist(), spans, strict=True
            )
            for span in text_spans
        }
        positions = zip(
            tokens.starts[self._firsts].tolist(),
            tokens.ends[self._ends - 1].tolist(),
            strict=True,
        )
        self._truth = np.array([label_by_span.get(pos, -1) for pos in positions])[
            :, None
        ] == np.arange(len(KINDS))
        is_entity = self._truth.any(axis=1)
        adjacency = (self._ends[is_entity, None] == self._firsts[is_entity]).astype(
            float
        )
        self._true_transitions = (
            self._truth[is_entity].T @ adjacency @ self._truth[is_entity]
        )

    def gradients(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the negative log-likelihood, computed as expected minus observed counts."""
        scores = PRIOR_SCORE + sum(weights.take(row, axis=0) for row in self._features)
        marginals, transition_counts = Segmentations(
            self._firsts, self._ends, scores, transitions
        ).expected_counts()
        features = self._features.ravel().astype(np.intp)
        n_templates = len(self._features)
        grads = [
            np.bincount(features, np.tile(err, n_templates), len(weights))
            for err in (marginals - self._truth).T
        ]
        return np.stack(grads, axis=1), transition_counts - self._true_transitions
