"""Word shingling and the base class for the MinHash and BagMinHash sketches."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np

from reelscore.llm.text import ragged
from reelscore.llm.text.blocks import TextBlock
from reelscore.llm.text.hashing import SpanHasher


@dataclass(frozen=True)
class Shingles:
    """The hashes and counts of each text's distinct shingles. Entries for text i start at offset `bounds[i]`."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Sketch(ABC):
    """A similarity measure over shingles of `n_words` words, estimated by signatures of `n_hashes` values."""

    n_words: int = 5
    n_hashes: int = 128
    seed: int = 42

    def shingles(self, block: TextBlock) -> Shingles:
        """Hash and count the shingles of each text, using lowercased, whitespace-delimited words.

        A text with fewer than `n_words` words, including an empty text, produces a single shingle.
        """
        words = block.words()
        n_shingles = np.maximum(words.per_text - self.n_words + 1, 1)
        starts = ragged.concat_ranges(words.bounds[:-1], n_shingles)
        ends = np.minimum(
            starts + self.n_words, np.repeat(words.bounds[1:], n_shingles)
        )
        hashes = SpanHasher(block.hash_spans(words.starts, words.ends))(starts, ends)
        bounds = ragged.bounds_of(n_shingles)
        for text_hashes in np.split(hashes, bounds[1:-1]):
            text_hashes.sort()
        is_first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        is_first[bounds[:-1]] = True
        indices = np.flatnonzero(is_first)
        return Shingles(
            hashes[indices],
            np.diff(indices, append=len(hashes)),
            np.searchsorted(indices, bounds),
        )

    @abstractmethod
    def signatures(self, shingles: Shingles) -> np.ndarray:
        """Return one row of 32-bit values per text. Each slot's collision probability equals the texts' similarity."""

    @abstractmethod
    def elements(self, shingles: Shingles) -> list[np.ndarray]:
        """Return a set of 64-bit values per text, such that the Jaccard index of two sets is the exact similarity."""
