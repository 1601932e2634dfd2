"""Batches of texts stored as a single code point array, with character classes and word boundaries."""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

from reelscore.llm.text import ragged
from reelscore.llm.text.hashing import SpanHasher

# Small enough for a block's arrays to fit in the CPU cache. A longer text gets its own block.
BLOCK_CHARS = 2**18
# Fixed overhead added to each text's length, which also caps the number of texts per block.
TEXT_OVERHEAD = 256

# Ordered so that whitespace, alphanumerics and letters can each be detected with a single comparison.
SPACE, NEWLINE, SYMBOL, PUNCTUATION, DIGIT, MARK, LOWER, UPPER = range(8)
N_CLASSES = UPPER + 1
# Unicode has no letters, digits or punctuation beyond its first four planes.
SCRIPTS_END = 0x40000


def code_points(text: str) -> np.ndarray:
    """Return the code points of a text as an index array."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class. Caseless letters are treated as lowercase."""
    class_by_category = {"L": LOWER, "M": MARK, "N": DIGIT, "P": PUNCTUATION}
    classes = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    categories = map(unicodedata.category, map(chr, range(SCRIPTS_END)))
    classes[:SCRIPTS_END] = [
        class_by_category.get(category[0], SYMBOL) for category in categories
    ]
    characters = np.arange(len(classes), dtype=np.uint32).view("U1")
    classes[np.strings.isupper(characters) & (classes == LOWER)] = UPPER
    classes[np.strings.isspace(characters)] = SPACE
    classes[ord("\n")] = NEWLINE
    return classes


@cache
def _lowercase_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for code in np.flatnonzero(character_classes() == UPPER):
        table[code] = ord(chr(code).lower()[0])
    return table


@dataclass(frozen=True)
class Words:
    """Word spans in a block, grouped by text. The words of text i are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)


class TextBlock:
    """Concatenated texts, each terminated by a newline. Text i starts at offset `bounds[i]`."""

    def __init__(self, texts: Sequence[str]):
        self.texts = texts
        self.bounds = ragged.bounds_of([len(text) + 1 for text in texts])

    def __len__(self) -> int:
        return len(self.texts)

    @cached_property
    def codes(self) -> np.ndarray:
        """The code point at each position."""
        return code_points("\n".join([*self.texts, ""]))

    @cached_property
    def classes(self) -> np.ndarray:
        """The character class at each position."""
        return character_classes().take(self.codes)

    @cached_property
    def lowered(self) -> np.ndarray:
        """The lowercased code point at each position."""
        return _lowercase_table().take(self.codes)

    @cached_property
    def hash_spans(self) -> SpanHasher:
        """A callable that maps start and end offsets to case-insensitive span hashes."""
        return SpanHasher(self.lowered)

    def words(self, min_class: int = SYMBOL) -> Words:
        """Return the maximal runs of characters with class >= `min_class`. The default splits on whitespace."""
        boundaries = np.flatnonzero(np.diff(self.classes >= min_class, prepend=False))
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        return Words(starts, ends, np.searchsorted(starts, self.bounds))


def iter_blocks(
    texts: Sequence[str], block_chars: int = BLOCK_CHARS
) -> Iterator[TextBlock]:
    """Yield the texts in size-limited blocks, preserving order."""
    for batch_slice in ragged.batch_slices(
        [len(text) + TEXT_OVERHEAD for text in texts], block_chars
    ):
        yield TextBlock(texts[batch_slice])
