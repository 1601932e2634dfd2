"""Represent documents as bags of passages, each with character, word and repetition features."""

import string
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

from reelscore.llm.text import blocks, ragged
from reelscore.llm.text.blocks import TextBlock
from reelscore.llm.text.hashing import SpanHasher, combine

N_CHARACTER_KINDS = blocks.N_CLASSES + len(string.punctuation)
N_WORD_LENGTHS = 16
N_WORD_BUCKETS = 32
PHRASE_WORDS = 3
N_FEATURES = N_CHARACTER_KINDS + N_WORD_LENGTHS + N_WORD_BUCKETS + 4


@dataclass(frozen=True)
class Bags:
    """A feature matrix with one row per passage, and the passage count of each document."""

    features: np.ndarray
    sizes: np.ndarray

    @classmethod
    def joined(cls, batches: list["Bags"]) -> "Bags":
        """Concatenate several batches of documents."""
        return cls(
            np.concatenate([b.features for b in batches]),
            np.concatenate([b.sizes for b in batches]),
        )

    def take(self, doc_idx: np.ndarray) -> "Bags":
        """Select the documents at the given indices."""
        sizes = self.sizes[doc_idx]
        return Bags(
            self.features[
                ragged.concat_ranges(ragged.bounds_of(self.sizes)[doc_idx], sizes)
            ],
            sizes,
        )


def extract_passage_features(block: TextBlock, max_words: int) -> Bags:
    """Split texts evenly into passages of up to `max_words` words and featurise them. A text with no words gets one."""
    words = block.words()
    n_passages = np.maximum(1, -(-words.per_text // max_words))
    text_idx = ragged.parent_indices(n_passages)
    passage_num = ragged.concat_ranges(0, n_passages)
    word_offsets = (
        words.bounds[text_idx]
        + passage_num * words.per_text[text_idx] // n_passages[text_idx]
    )
    n_words = np.diff(word_offsets, append=words.bounds[-1])
    char_offsets = block.bounds[text_idx]
    char_offsets[passage_num > 0] = words.starts[word_offsets[passage_num > 0]]
    n_chars = np.diff(char_offsets, append=block.bounds[-1])

    hashes = block.hash_spans(words.starts, words.ends)
    passage_idx = ragged.parent_indices(n_words)
    passage_word_keys = combine(passage_idx, hashes)
    starts = np.arange(len(hashes))
    ngrams = SpanHasher(hashes)(
        starts,
        np.minimum(starts + PHRASE_WORDS, np.repeat(words.bounds[1:], words.per_text)),
    )
    repeat_masks = [
        np.diff(passage_word_keys, prepend=np.uint64(0)) == 0,
        pd.Index(passage_word_keys).duplicated(),
        pd.Index(combine(text_idx[passage_idx], ngrams)).duplicated(keep=False),
    ]
    frequencies = [
        _relative_frequencies(
            _character_kinds().take(block.codes), N_CHARACTER_KINDS, n_chars
        ),
        _relative_frequencies(
            np.minimum(words.ends - words.starts, N_WORD_LENGTHS) - 1,
            N_WORD_LENGTHS,
            n_words,
        ),
        _relative_frequencies(
            (hashes % N_WORD_BUCKETS).view(np.int64), N_WORD_BUCKETS, n_words
        ),
        *(
            _relative_frequencies(is_repeat, 2, n_words)[:, 1:]
            for is_repeat in repeat_masks
        ),
        (n_words / max_words)[:, None],
    ]
    # The square root stabilises the variance across rare and common categories.
    return Bags(np.sqrt(np.hstack(frequencies), dtype=np.float32), n_passages)


def _relative_frequencies(
    categories: np.ndarray, n_categories: int, passage_lengths: np.ndarray
) -> np.ndarray:
    flat_idx = (
        np.repeat(np.arange(len(passage_lengths)) * n_categories, passage_lengths)
        + categories
    )
    counts = np.bincount(
        flat_idx, minlength=len(passage_lengths) * n_categories
    ).reshape(-1, n_categories)
    return counts / np.maximum(passage_lengths, 1)[:, None]


@cache
def _character_kinds() -> np.ndarray:
    """Return the character class lookup table, with a separate category for each ASCII punctuation mark."""
    categories = blocks.character_classes().copy()
    categories[blocks.code_points(string.punctuation)] = np.arange(
        blocks.N_CLASSES, N_CHARACTER_KINDS
    )
    return categories
