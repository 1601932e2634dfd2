"""Language identification using a mixture model, with support for multilingual documents.

Each language is modelled as a character n-gram distribution, estimated from all training texts, which assigns a
likelihood to every word. Expectation-maximisation (EM) estimates the proportion of a document's words in each language.
Languages are then added in descending order of proportion, and the set with the highest penalised likelihood is chosen.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelscore.arrays import to_list_array
from reelscore.llm.runtime import checkpoint, per_text, prepare_session, to_strings
from reelscore.llm.text import blocks, ragged
from reelscore.llm.text.blocks import TextBlock
from reelscore.sources.scratch import scratch_scope

UNDETERMINED = "und"
RESULT_TYPE = (
    "lang string, score double, mixture array<struct<lang: string, share: double>>"
)

NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)
# Interpolation weight of the mean distribution over all languages, so that unseen n-grams have non-zero probability.
BACKOFF = 0.05
# Floor on a word's likelihood relative to its most likely language, since any text may contain a name or a quotation.
MIN_LIKELIHOOD = 1e-4


@dataclass(frozen=True)
class LanguageSettings:
    """Language identification settings. The model has at most `max_languages` x 2**`hash_bits` parameters.

    Each additional language in a document must improve its log-likelihood by `penalty` x log(1 + word count).
    """

    max_order: int = 4
    hash_bits: int = 16
    n_iterations: int = 8
    penalty: float = 1.5
    max_languages: int = 256


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier that stores the log-probability of each n-gram hash bucket, with one row per language."""

    settings: LanguageSettings
    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> "LanguageModel":
        """Fit the model on n-gram counts from every `text` with a `lang` label. Rows are not deduplicated."""
        prepare_session(docs.sparkSession)
        labelled_df = docs.select("lang", "text").filter(col("lang") != UNDETERMINED)
        partial_counts_df = labelled_df.mapInArrow(
            partial(_count_ngrams, settings), "lang string, bucket long, n long"
        )
        with scratch_scope():
            totals_df = checkpoint(
                partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n")),
                "ngrams",
            )
            languages = sorted(
                row.lang
                for row in totals_df.select("lang")
                .distinct()
                .take(settings.max_languages + 1)
            )
            if len(languages) > settings.max_languages:
                raise ValueError(
                    f"The documents name more than max_languages = {settings.max_languages} languages"
                )
            table = totals_df.toArrow()
        counts = np.zeros((len(languages), 2**settings.hash_bits))
        lang_indices = np.searchsorted(
            np.array(languages, object), table["lang"].to_numpy()
        )
        counts[lang_indices, table["bucket"].to_numpy()] = table["n"].to_numpy()
        probs = counts / counts.sum(axis=1, keepdims=True)
        background_probs = (probs.sum(axis=0) + 2.0**-settings.hash_bits) / (
            len(languages) + 1
        )
        return cls(
            settings,
            languages,
            np.log((1 - BACKOFF) * probs + BACKOFF * background_probs).astype(
                np.float32
            ),
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the full text's dominant language `lang`, a `score` from 0 to 1, and its `mixture`.

        The score is the dominant language's share times the probability that the text is not in a language outside the
        mixture. Ties are broken alphabetically. A text that is null or has no letters yields "und", a score of 0 and an
        empty mixture, as does every text if the model has no languages.
        """
        return per_text(self.identify_block, RESULT_TYPE, text)

    def identify_block(self, block: TextBlock) -> pa.StructArray:
        """Identify the languages of each text in a block. See `identify` for the result format."""
        # The last row represents the undetermined language.
        shares = np.zeros((len(self.languages) + 1, len(block)))
        scores = np.zeros(len(block))
        is_scorable = (
            np.maximum.reduceat(block.classes, block.bounds[:-1]) >= blocks.LOWER
        ) & bool(self.languages)
        if is_scorable.any():
            shares[:-1, is_scorable], scores[is_scorable] = self._select_languages(
                self._evidence(block).of(is_scorable)
            )
        names = pa.array([*self.languages, UNDETERMINED])
        dominant_langs = names.take(
            np.where(is_scorable, shares.argmax(axis=0), len(self.languages))
        )
        text_idx, lang_idx = np.nonzero(shares.T)
        components = pa.StructArray.from_arrays(
            [names.take(lang_idx), shares[lang_idx, text_idx]], ["lang", "share"]
        )
        mixtures = to_list_array(components, np.count_nonzero(shares, axis=0))
        return pa.StructArray.from_arrays(
            [dominant_langs, scores, mixtures], ["lang", "score", "mixture"]
        )

    def _evidence(self, block: TextBlock) -> "_Evidence":
        words = block.words(blocks.MARK)
        buckets = _ngram_buckets(block, self.settings)
        offsets = ragged.bounds_of(words.ends - words.starts + 1)[:-1]
        sums = np.stack(
            [
                np.add.reduceat(sum(map(table.take, buckets)), offsets)
                for table in self.log_probabilities
            ]
        )
        # All n-gram orders cover the same characters, so their log-likelihoods are averaged rather than summed.
        likelihoods = np.exp((sums - sums.max(axis=0)) / self.settings.max_order)
        return _Evidence(np.maximum(likelihoods, MIN_LIKELIHOOD), words.per_text)

    def _select_languages(self, evidence: "_Evidence") -> tuple[np.ndarray, np.ndarray]:
        n_languages = len(self.languages)
        n_iterations = self.settings.n_iterations
        monolingual_loglik = evidence.per_text(np.log(evidence.likelihoods)).astype(
            np.float64
        )
        shares = np.eye(n_languages)[:, monolingual_loglik.argmax(axis=0)]
        best_score = monolingual_loglik.max(axis=0)
        best_loglik = best_score.copy()
        unconstrained_shares, upper_bound = evidence.mixture(
            np.ones(monolingual_loglik.shape, bool), n_iterations
        )
        ranks = np.argsort(
            np.argsort(-unconstrained_shares, axis=0, kind="stable"), axis=0
        )
        penalties = self.settings.penalty * np.log1p(evidence.n_words)
        for n_extra in range(1, n_languages):
            # The mixture of all languages is an upper bound on the likelihood, which prunes most documents.
            can_improve = upper_bound - n_extra * penalties > best_score
            if not can_improve.any():
                break
            new_shares, loglik = evidence.of(can_improve).mixture(
                ranks[:, can_improve] <= n_extra, n_iterations
            )
            penalised = loglik - n_extra * penalties[can_improve]
            better = penalised > best_score[can_improve]
            idx = np.flatnonzero(can_improve)[better]
            shares[:, idx], best_score[idx], best_loglik[idx] = (
                new_shares[:, better],
                penalised[better],
                loglik[better],
            )
        alternative_odds = (
            np.exp(monolingual_loglik - best_loglik) * (shares == 0)
        ).sum(axis=0)
        return shares, np.minimum(shares.max(axis=0), 1) / (1 + alternative_odds)


@dataclass(frozen=True)
class _Evidence:
    """Per-word likelihoods, with one row per language, and the word count of each text."""

    likelihoods: np.ndarray
    n_words: np.ndarray

    def of(self, text_mask: np.ndarray) -> "_Evidence":
        return _Evidence(
            self.likelihoods.compress(np.repeat(text_mask, self.n_words), axis=1),
            self.n_words[text_mask],
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, ragged.bounds_of(self.n_words)[:-1], axis=-1)

    def mixture(
        self, language_mask: np.ndarray, n_iterations: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the languages in `language_mask` and return each text's mixture weights and log-likelihood."""
        shares = language_mask / language_mask.sum(axis=0)
        for _ in range(n_iterations):
            joint = self._joint(shares)
            shares = self.per_text(joint / joint.sum(axis=0)) / self.n_words
        return shares, self.per_text(np.log(self._joint(shares).sum(axis=0)))

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(
            shares.astype(np.float32), self.n_words, axis=1
        )


def _ngram_buckets(block: TextBlock, settings: LanguageSettings) -> list[np.ndarray]:
    """For each order, hash the n-grams ending at each letter and word terminator. N-grams never span two words."""
    in_word = block.classes >= blocks.MARK
    letters = (block.lowered * in_word).compress(in_word | np.roll(in_word, 1))
    # The multiplier is zero at the end of a word, which resets the rolling hash.
    multipliers = (letters != 0) * NGRAM_MULTIPLIER
    ngrams, buckets = np.zeros_like(letters), []
    for order in range(settings.max_order):
        ngrams = np.roll(ngrams * multipliers, 1) + letters
        buckets.append(
            (
                (ngrams + (order << 24)) * NGRAM_MULTIPLIER >> (32 - settings.hash_bits)
            ).astype(np.intp)
        )
    return buckets


def _count_ngrams(
    settings: LanguageSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(2**settings.hash_bits, np.int64))
    for batch in batches:
        texts_by_language = defaultdict(list)
        for language, text in zip(
            to_strings(batch["lang"]), to_strings(batch["text"]), strict=True
        ):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            for block in blocks.iter_blocks(texts):
                for buckets in _ngram_buckets(block, settings):
                    counts[language] += np.bincount(
                        buckets, minlength=2**settings.hash_bits
                    )
    for language, bucket_counts in counts.items():
        seen = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(seen)),
                "bucket": seen,
                "n": bucket_counts[seen],
            }
        )
