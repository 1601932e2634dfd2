"""A convolutional text classifier (Kim, 2014): hashed word embeddings, filters of several widths, and max pooling.

A word's embedding is the sum of three rows of a shared embedding table. Two are indexed by different hashes of the
word to guard against hash collisions, and one by its stem so that inflected forms share parameters.

Max pooling propagates gradients only to the words with the highest activation. With random initialisation these are
rarely the informative words, and the network would overfit. The first dimension of each embedding is therefore
initialised to its log-count ratio between the classes, and every filter starts with a positive weight on it.
"""

from dataclasses import dataclass

import numpy as np

from reelscore.llm.classifiers.descent import Adam, Parameters, sigmoid
from reelscore.llm.classifiers.samples import Sample
from reelscore.llm.text import blocks, ragged
from reelscore.llm.text.blocks import TextBlock, iter_blocks
from reelscore.llm.text.hashing import mix

ROWS_PER_WORD = 3
# The padding embedding stays zero. Each text is padded on both sides so that no filter spans two texts.
PADDING_ROW = 0
# Pseudocount for additive smoothing of each embedding row's counts, applied equally to both classes.
PRIOR_COUNT = 3.0
INITIAL_BIAS_RANGE = 1.0


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters. The embedding table is 2**`hash_bits` x `n_dimensions`; each width has `n_filters` filters."""

    hash_bits: int = 19
    n_dimensions: int = 8
    stem_letters: int = 5
    widths: tuple[int, ...] = (1, 2, 3)
    n_filters: int = 8
    n_steps: int = 500
    batch_size: int = 32
    learning_rate: float = 0.03
    embedding_rate: float = 0.3
    seed: int = 42


@dataclass(frozen=True)
class HashedTexts:
    """Embedding row indices, with one column per word or padding position, and the padded length of each text."""

    rows: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, block: TextBlock, settings: NetworkSettings) -> "HashedTexts":
        """Hash the words of a block to embedding indices. Words are lowercased runs of letters and digits."""
        words = block.words(blocks.DIGIT)
        padding = max(settings.widths)
        word_hashes = block.hash_spans(words.starts, words.ends)
        stem_hashes = mix(
            block.hash_spans(
                words.starts,
                np.minimum(words.ends, words.starts + settings.stem_letters),
            )
        )
        sizes = words.per_text + 2 * padding
        rows = np.full((ROWS_PER_WORD, sizes.sum()), PADDING_ROW, np.int32)
        positions = ragged.concat_ranges(
            ragged.bounds_of(sizes)[:-1] + padding, words.per_text
        )
        for slot_indices, hashes in zip(
            rows, (word_hashes, word_hashes << 32, stem_hashes), strict=True
        ):
            slot_indices[positions] = np.maximum(
                hashes >> (64 - settings.hash_bits), PADDING_ROW + 1
            )
        return cls(rows, sizes)

    @classmethod
    def joined(cls, texts: list[np.ndarray]) -> "HashedTexts":
        """Concatenate per-text index arrays into one batch. This is the inverse of `split`."""
        return cls(np.hstack(texts), np.array([rows.shape[1] for rows in texts]))

    def split(self) -> list[np.ndarray]:
        """Return one array of embedding indices per text."""
        return np.hsplit(self.rows, ragged.bounds_of(self.sizes)[1:-1])


@dataclass(frozen=True)
class Network:
    """A text CNN consisting of an embedding table, a convolutional layer and an output layer."""

    settings: NetworkSettings
    embeddings: np.ndarray
    layers: Parameters

    @classmethod
    def fit(cls, sample: Sample, settings: NetworkSettings) -> "Network":
        """Minimise log loss on class-balanced mini-batches. If the sample is empty, every logit is negative."""
        rng = np.random.default_rng(settings.seed)
        texts = [
            rows
            for block in iter_blocks(sample.texts)
            for rows in HashedTexts.of(block, settings).split()
        ]
        embeddings = np.zeros(
            (2**settings.hash_bits, settings.n_dimensions), np.float32
        )
        embeddings[:, 0] = _evidence(texts, sample.labels, len(embeddings))
        network = cls(settings, embeddings, _init_layers(settings, rng))
        if texts:
            weights = 1 / np.bincount(sample.labels)[sample.labels]
            optimizer = Adam(
                network.layers, settings.learning_rate, 0.0, settings.n_steps
            )
            for batch in rng.choice(
                len(texts),
                (settings.n_steps, settings.batch_size),
                p=weights / weights.sum(),
            ):
                forward = Convolution(
                    network, HashedTexts.joined([texts[index] for index in batch])
                )
                layer_grads, rows, row_grads = forward.gradients(sample.labels[batch])
                optimizer.step(layer_grads)
                np.subtract.at(
                    embeddings,
                    rows,
                    settings.embedding_rate * row_grads.astype(np.float32),
                )
        return network

    def logits(self, block: TextBlock) -> np.ndarray:
        """Return the log-odds of label 1 for each text, without truncation."""
        return Convolution(self, HashedTexts.of(block, self.settings)).logits


class Convolution:
    """A forward pass over a batch of texts, with the output stored in `logits`."""

    def __init__(self, network: Network, texts: HashedTexts):
        self._network = network
        self._texts = texts
        self._bounds = ragged.bounds_of(texts.sizes)
        layers = network.layers
        n_positions = texts.rows.shape[1]
        width = max(network.settings.widths)
        vectors = np.pad(
            sum(network.embeddings.take(rows, axis=0) for rows in texts.rows),
            [(0, width), (0, 0)],
        )
        # Use float64: with float32, rounding would make a score depend on the text's position in its block.
        self._windows = np.hstack(
            [vectors[offset : offset + n_positions] for offset in range(width)],
            dtype=np.float64,
        )
        self._responses = layers["filters"] @ self._windows.T
        max_responses = np.maximum.reduceat(
            self._responses, self._bounds[:-1], axis=1
        ).T
        self._pooled = np.maximum(max_responses + layers["filter_bias"], 0)
        self.logits = self._pooled @ layers["output"] + layers["output_bias"]

    def gradients(
        self, labels: np.ndarray
    ) -> tuple[Parameters, np.ndarray, np.ndarray]:
        """Return layer gradients, embedding row indices (may repeat) and their gradients for the mean log loss."""
        layers = self._network.layers
        settings = self._network.settings
        max_indices = np.stack(
            [
                segment.argmax(axis=1)
                for segment in np.hsplit(self._responses, self._bounds[1:-1])
            ]
        )
        max_indices += self._bounds[:-1, None]
        logit_grads = (sigmoid(self.logits) - labels) / len(labels)
        response_grads = np.outer(logit_grads, layers["output"]) * (self._pooled > 0)
        layer_grads = {
            "filters": np.einsum(
                "tf,tfw->fw", response_grads, self._windows[max_indices]
            )
            * _filter_mask(settings),
            "filter_bias": response_grads.sum(axis=0),
            "output": logit_grads @ self._pooled,
            "output_bias": logit_grads.sum(keepdims=True),
        }
        positions = (max_indices[:, :, None] + np.arange(max(settings.widths))).ravel()
        rows = self._texts.rows.take(positions, axis=1, mode="clip").ravel()
        vector_grads = (response_grads[:, :, None] * layers["filters"]).reshape(
            -1, settings.n_dimensions
        )
        return (
            layer_grads,
            rows[rows != PADDING_ROW],
            np.tile(vector_grads, (ROWS_PER_WORD, 1))[rows != PADDING_ROW],
        )


def _filter_mask(settings: NetworkSettings) -> np.ndarray:
    """Return a mask of each filter's active weights. Filters are zero-padded to the maximum width."""
    offsets = np.repeat(np.arange(max(settings.widths)), settings.n_dimensions)
    return offsets < np.repeat(settings.widths, settings.n_filters)[:, None]


def _init_layers(settings: NetworkSettings, rng: np.random.Generator) -> Parameters:
    mask = _filter_mask(settings)
    widths = np.repeat(settings.widths, settings.n_filters)
    filters = rng.normal(0, 0.2, mask.shape)
    filters[:, :: settings.n_dimensions] = widths[:, None] ** -0.5
    return {
        "filters": filters * mask,
        "filter_bias": -rng.uniform(0, INITIAL_BIAS_RANGE, len(widths)),
        "output": np.full(len(widths), 2 / len(widths)),
        "output_bias": np.array([-2.0]),
    }


def _evidence(texts: list[np.ndarray], labels: np.ndarray, n_rows: int) -> np.ndarray:
    """Compute each embedding row's smoothed log ratio of its label 1 count to the count expected from label 0.

    A row is counted once per distinct preceding word, so that duplicate texts do not inflate the counts.
    """
    counts = np.zeros((2, n_rows))
    for label in set(labels):
        class_texts = [
            rows
            for rows, text_label in zip(texts, labels, strict=True)
            if text_label == label
        ]
        for slot in range(ROWS_PER_WORD):
            pairs = np.concatenate(
                [
                    rows[0, :-1] * np.int64(n_rows) + rows[slot, 1:]
                    for rows in class_texts
                ]
            )
            pairs.sort()
            counts[label] += np.bincount(
                pairs[np.append(True, pairs[1:] != pairs[:-1])] % n_rows,
                minlength=n_rows,
            )
    counts[:, PADDING_ROW] = 0
    expected = counts[0] * counts[1].sum() / max(counts[0].sum(), 1)
    return np.log((counts[1] + PRIOR_COUNT) / (expected + PRIOR_COUNT))
