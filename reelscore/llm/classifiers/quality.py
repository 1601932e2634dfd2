"""Document quality by multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Only documents have labels. The network encodes every passage, learns how much attention each deserves, and scores the
weighted mean of the encodings. So a few telling passages can decide on a long document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from reelscore.arrays import to_list_array
from reelscore.llm.classifiers.descent import Adam, Parameters, sigmoid
from reelscore.llm.classifiers.passages import (
    N_FEATURES,
    Bags,
    extract_passage_features,
)
from reelscore.llm.classifiers.samples import Sample, SampleLimits, labelled_sample
from reelscore.llm.runtime import per_text
from reelscore.llm.text import ragged
from reelscore.llm.text.blocks import TextBlock, iter_blocks

MIN_SCORE = 0.7


@dataclass(frozen=True)
class QualitySettings:
    """The network is fitted on a sample of at most `sample` for each of the two labels."""

    sample: SampleLimits = SampleLimits()
    passage_words: int = 64
    n_hidden: int = 32
    n_attention: int = 16
    n_steps: int = 800
    batch_size: int = 64
    learning_rate: float = 0.02
    weight_decay: float = 0.02
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """A fitted network. `is_informed` tells whether it has seen both labels."""

    settings: QualitySettings
    parameters: Parameters
    is_informed: bool

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> "QualityModel":
        """Learn from the documents whose doc_id has a `label`, 1 for good. Repeated texts count once."""
        return cls.fit_sample(labelled_sample(docs, labels, settings.sample), settings)

    @classmethod
    def fit_sample(
        cls, sample: Sample, settings: QualitySettings = QualitySettings()
    ) -> "QualityModel":
        """Minimise the log loss. Batches hold the classes in their true proportions, so scores are probabilities."""
        random = np.random.default_rng(settings.seed)
        parameters = init_parameters(settings, random)
        if sample.texts:
            bags = Bags.joined(
                [
                    extract_passage_features(block, settings.passage_words)
                    for block in iter_blocks(sample.texts)
                ]
            )
            chances = (
                sample.class_sizes[sample.labels]
                / np.bincount(sample.labels)[sample.labels]
            )
            batches = random.choice(
                len(chances),
                (settings.n_steps, settings.batch_size),
                p=chances / chances.sum(),
            )
            optimizer = Adam(
                parameters,
                settings.learning_rate,
                settings.weight_decay,
                settings.n_steps,
            )
            for batch in batches:
                optimizer.step(
                    Attention(parameters, bags.take(batch)).gradients(
                        sample.labels[batch]
                    )
                )
        return cls(settings, parameters, len(set(sample.labels)) == 2)

    def score(self, text: Column | str) -> Column:
        """The probability that a whole text is good.

        A null or empty text is scored as one passage without words. A model fitted without labels always gives 0.5.
        """
        return per_text(
            lambda block: pa.array(self.attend(block).scores), "double", text
        )

    def attention(self, text: Column | str) -> Column:
        """The weight of each passage of a text in its score. The weights add up to 1."""

        def weights(block: TextBlock) -> pa.Array:
            attended = self.attend(block)
            return to_list_array(attended.weights, attended.bags.sizes)

        return per_text(weights, "array<double>", text)

    def attend(self, block: TextBlock) -> "Attention":
        """Run the network on the texts of one block."""
        return Attention(
            self.parameters,
            extract_passage_features(block, self.settings.passage_words),
        )


def init_parameters(
    settings: QualitySettings, random: np.random.Generator
) -> Parameters:
    """Random layers, with even attention and a score of 0.5."""

    def layer(n_inputs: int, n_outputs: int) -> np.ndarray:
        return random.normal(0, n_inputs**-0.5, (n_inputs, n_outputs))

    return {
        "encoder": layer(N_FEATURES, settings.n_hidden),
        "encoder_bias": np.zeros(settings.n_hidden),
        "relevance": layer(settings.n_hidden, settings.n_attention),
        "gate": layer(settings.n_hidden, settings.n_attention),
        "attention": np.zeros(settings.n_attention),
        "output": np.zeros(settings.n_hidden),
        "output_bias": np.zeros(1),
    }


class Attention:
    """One forward pass over some documents: the `weights` of their passages and their `scores`."""

    def __init__(self, parameters: Parameters, bags: Bags):
        self._parameters, self.bags = parameters, bags
        self._document = ragged.parent_indices(bags.sizes)
        firsts = ragged.bounds_of(bags.sizes)[:-1]
        self._encoded = np.tanh(
            bags.features @ parameters["encoder"] + parameters["encoder_bias"]
        )
        self._relevance = np.tanh(self._encoded @ parameters["relevance"])
        self._gate = sigmoid(self._encoded @ parameters["gate"])
        salience = (self._relevance * self._gate) @ parameters["attention"]
        unscaled = np.exp(
            salience - np.maximum.reduceat(salience, firsts)[self._document]
        )
        self.weights = unscaled / np.add.reduceat(unscaled, firsts)[self._document]
        self._pooled = np.add.reduceat(self.weights[:, None] * self._encoded, firsts)
        self.scores = sigmoid(
            self._pooled @ parameters["output"] + parameters["output_bias"]
        )

    def gradients(self, labels: np.ndarray) -> Parameters:
        """The gradients of the mean log loss."""
        parameters = self._parameters
        document = self._document
        at_logit = (self.scores - labels) / len(labels)
        at_pooled = np.outer(at_logit, parameters["output"])[document]
        at_salience = self.weights * (
            at_pooled * (self._encoded - self._pooled[document])
        ).sum(axis=1)
        at_gated = np.outer(at_salience, parameters["attention"])
        at_relevance = at_gated * self._gate * (1 - self._relevance**2)
        at_gate = at_gated * self._relevance * self._gate * (1 - self._gate)
        through_attention = (
            at_relevance @ parameters["relevance"].T + at_gate @ parameters["gate"].T
        )
        at_encoder = (self.weights[:, None] * at_pooled + through_attention) * (
            1 - self._encoded**2
        )
        return {
            "encoder": self.bags.features.T @ at_encoder,
            "encoder_bias": at_encoder.sum(axis=0),
            "relevance": self._encoded.T @ at_relevance,
            "gate": self._encoded.T @ at_gate,
            "attention": at_salience @ (self._relevance * self._gate),
            "output": at_logit @ self._pooled,
            "output_bias": at_logit.sum(keepdims=True),
        }
