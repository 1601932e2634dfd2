"""Toxicity scores from a convolutional classifier, with a decision threshold for each language.

The training data is imbalanced across languages, so their logits are not comparable. Each language gets the threshold
that minimises classification errors on all its labelled documents, and scores are shifted so that the threshold maps
to 0.5. The language is detected from the text, so a score depends only on the text.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, greatest, least, lit

from reelscore.llm.classifiers.convolution import Network, NetworkSettings
from reelscore.llm.classifiers.descent import sigmoid
from reelscore.llm.classifiers.language import LanguageModel, LanguageSettings
from reelscore.llm.classifiers.samples import (
    SampleLimits,
    labelled_sample,
    deduplicate_labels,
)
from reelscore.llm.runtime import broadcast_if_small, checkpoint, per_text
from reelscore.llm.text.blocks import TextBlock
from reelscore.sources.scratch import scratch_scope

MIN_SCORE = 0.5

# Grid of candidate decision thresholds, in logit space.
THRESHOLD_STEP = 0.125
THRESHOLDS = THRESHOLD_STEP * np.arange(-48, 49)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. `sample` limits the network's sample size per class; calibration uses all labelled rows.

    `caution` is a regularisation strength: a language's threshold deviates from the common one only if that avoids
    more than `caution` errors per unit of logit.
    """

    sample: SampleLimits = SampleLimits()
    network: NetworkSettings = NetworkSettings()
    language: LanguageSettings = LanguageSettings(max_order=3, n_iterations=3)
    caution: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted network, a language identification model, and per-language logit thresholds for toxicity."""

    network: Network
    languages: LanguageModel
    common_threshold: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Fit on the `text` and `lang` of the documents whose doc_id has a `label` (1 for toxic)."""
        with scratch_scope():
            labels = checkpoint(deduplicate_labels(labels), "labels")
            labelled = docs.select("doc_id", "text", "lang").join(
                broadcast_if_small(labels), "doc_id"
            )
            labelled = checkpoint(labelled, "labelled-documents")
            network = Network.fit(
                labelled_sample(labelled, labels, settings.sample), settings.network
            )
            uncalibrated = cls(
                network, LanguageModel.fit(labelled, settings.language), 0.0, {}
            )
            return uncalibrated.calibrated(labelled, settings.caution)

    def calibrated(self, labelled: DataFrame, caution: float) -> "ToxicityModel":
        """Return a copy with thresholds calibrated on a logit histogram of all the given (`text`, `label`) rows."""
        scored = labelled.select(
            "label",
            per_text(self._judge, "lang string, logit double", "text").alias("judged"),
        )
        logit_bin = (
            floor((col("judged.logit") - float(THRESHOLDS[0])) / THRESHOLD_STEP) + 1
        )
        logit_bin = greatest(lit(0), least(logit_bin, lit(len(THRESHOLDS))))
        empty = np.zeros((2, len(THRESHOLDS) + 1))
        histograms = {}
        for language, label, bin_index, count in (
            scored.groupBy("judged.lang", "label", logit_bin).count().collect()
        ):
            histograms.setdefault(language, empty.copy())[label, bin_index] = count
        common = best_threshold(sum(histograms.values(), empty), 0.0, caution)
        per_language = {
            language: best_threshold(histogram, common, caution)
            for language, histogram in histograms.items()
        }
        return replace(self, common_threshold=common, thresholds=per_language)

    def score(self, text: Column | str) -> Column:
        """Return a toxicity score from 0 to 1 for the full text. A score of at least 0.5 means toxic.

        Null, empty and other texts without words all get the same low score. A model fitted without labels gives that
        score to every text.
        """
        return per_text(self._scores, "double", text)

    def _judge(self, block: TextBlock) -> pa.StructArray:
        languages = self.languages.identify_block(block).field("lang")
        return pa.StructArray.from_arrays(
            [languages, self.network.logits(block)], ["lang", "logit"]
        )

    def _scores(self, block: TextBlock) -> pa.Array:
        languages, logits = self._judge(block).flatten()
        thresholds = [
            self.thresholds.get(language, self.common_threshold)
            for language in languages.to_pylist()
        ]
        return pa.array(sigmoid(logits.to_numpy() - thresholds))


def best_threshold(histogram: np.ndarray, default: float, caution: float) -> float:
    """Return the threshold that minimises classification errors plus `caution` times its distance from `default`.

    `histogram[label, k]` is the number of rows with that label whose logit meets exactly k of THRESHOLDS.
    """
    true_negatives, false_negatives = histogram.cumsum(axis=1)[:, :-1]
    errors = false_negatives + histogram[0].sum() - true_negatives
    return float(THRESHOLDS[np.argmin(errors + caution * np.abs(THRESHOLDS - default))])
