"""Tokens, the segments of them that could be personal data, and features of those segments as a whole."""

from functools import cached_property

import numpy as np

from reelscore.llm.text import blocks, ragged
from reelscore.llm.text.blocks import TextBlock
from reelscore.llm.text.hashing import GOLDEN_RATIO_64, SpanHasher

MAX_TOKENS = 14
MAX_NAME_TOKENS = 5

# Token shape IDs. Numbers get one shape per length, and each non-alphanumeric ASCII character gets its own.
LOWER_CASE, CAPITALISED, INITIAL, UPPER_CASE, MIXED, LONG_MIXED, NUMBER = range(7)
LONG_TOKEN = 20
CHARACTER = NUMBER + LONG_TOKEN + 1


class Tokens:
    """A tokenized text block. Each alphanumeric run and each other non-space character is one token.

    Newlines are tokens. No segment or feature crosses a newline, so texts are independent of each other.
    """

    def __init__(self, block: TextBlock):
        self._block, char_classes = block, block.classes
        is_alnum = char_classes >= blocks.DIGIT
        is_symbol = ~is_alnum & (char_classes != blocks.SPACE)
        self.starts = np.flatnonzero(is_symbol | is_alnum & ~np.roll(is_alnum, 1))
        self.ends = np.flatnonzero(is_symbol | is_alnum & ~np.roll(is_alnum, -1)) + 1
        self._digit_places = np.flatnonzero(
            (block.codes >= ord("0")) & (block.codes <= ord("9"))
        )
        self._n_digits = np.bincount(
            np.searchsorted(self.ends, self._digit_places, "right"),
            minlength=len(self.ends),
        )

        first_class = char_classes[self.starts]
        last_class = char_classes[self.ends - 1]
        sizes = self.ends - self.starts
        cases = [
            (
                first_class < blocks.DIGIT,
                CHARACTER + np.minimum(block.codes[self.starts], 128),
            ),
            (self._n_digits == sizes, NUMBER + np.minimum(sizes, LONG_TOKEN)),
            (self._n_digits > 0, np.where(sizes < LONG_TOKEN, MIXED, LONG_MIXED)),
            (first_class != blocks.UPPER, LOWER_CASE),
            (sizes == 1, INITIAL),
            (last_class == blocks.UPPER, UPPER_CASE),
        ]
        self._shapes = np.select(*zip(*cases, strict=True), CAPITALISED)
        self._glued = (char_classes[self.starts - 1] > blocks.NEWLINE) & (
            first_class != blocks.NEWLINE
        )
        self._breaks = np.concatenate(
            [[-1], np.flatnonzero(first_class == blocks.NEWLINE)]
        )
        # Exact numeric values carry no signal, so tokens containing digits are represented by shape only.
        self._words = block.hash_spans(self.starts, self.ends)
        self._words[self._n_digits > 0] = self._shapes[self._n_digits > 0]

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Return [start, end) token indices of segments that contain a digit or an at sign, or resemble a name."""
        token_idx = np.arange(len(self.starts))
        is_word = self._shapes < CHARACTER
        is_obfuscated_at = (self._words == _word_hash("at")) & np.roll(
            self._is("[("), 1
        )
        next_anchor = _next_true_index(
            (self._n_digits > 0) | self._is("@") | is_obfuscated_at
        )
        max_ends = np.minimum(token_idx + MAX_TOKENS, _next_true_index(self._is("\n")))
        anchored = np.flatnonzero((is_word | self._is("+(")) & (next_anchor < max_ends))

        is_capitalised = (self._shapes == CAPITALISED) | (self._shapes == INITIAL)
        is_connector = self._glued & (
            self._is("-'") | self._is(".") & np.roll(self._shapes == INITIAL, 1)
        )
        name_idx = np.flatnonzero(is_capitalised)
        name_ends = np.minimum(
            name_idx + MAX_NAME_TOKENS,
            _next_true_index(~(is_capitalised | is_connector))[name_idx],
        )

        min_lasts = np.concatenate([next_anchor[anchored], name_idx])
        counts = np.concatenate([max_ends[anchored], name_ends]) - min_lasts
        starts = np.repeat(np.concatenate([anchored, name_idx]), counts)
        lasts = ragged.concat_ranges(min_lasts, counts)
        return starts[is_word[lasts]], lasts[is_word[lasts]] + 1

    def features(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return 64-bit feature IDs, with one row per feature template and one column per segment."""
        lasts = ends - 1
        line_idx = np.searchsorted(self._breaks, starts)
        left = [
            np.maximum(starts - distance, self._breaks[line_idx - 1])
            for distance in (1, 2, 3)
        ]
        right = [
            np.minimum(lasts + distance, self._breaks[line_idx]) for distance in (1, 2)
        ]
        words, forms = self._words, self._forms
        n_digits, n_gaps, n_lower, n_large = (
            self._totals[:, ends] - self._totals[:, starts]
        )
        n_gaps = n_gaps - ~self._glued[starts]
        pattern = self._patterns(starts + 1, ends)
        is_luhn_valid = self._passes_luhn(starts, ends)
        # Cross context with segment type so that numbers and names get separate weights.
        segment_type = np.where(n_digits > 0, self._shapes[starts] + 1, 0)
        templates = [
            (ends - starts, n_digits > 0),
            (self._shapes[starts], pattern),
            (self._shapes[starts], self._shapes[lasts], n_gaps),
            (np.minimum(n_digits, LONG_TOKEN), is_luhn_valid & (n_digits >= 12)),
            (self._outlines(starts + 1, ends), n_large > 0),
            (n_gaps, n_lower),
            (words[starts],),
            (words[lasts], n_digits > 0),
            (
                words[starts] == words[lasts],
                words[starts] == words[left[0]],
                words[lasts] == words[right[0]],
            ),
            (words[left[0]], n_digits > 0),
            (words[left[1]], words[left[0]]),
            (words[left[2]], forms[left[1]], forms[left[0]]),
            (forms[left[1]], forms[left[0]], self._glued[starts], n_digits > 0),
            (forms[left[0]], self._glued[starts], segment_type),
            (forms[right[0]], self._shapes[lasts]),
            (forms[right[0]], forms[right[1]], n_digits > 0),
        ]
        return np.stack(
            [
                _feature_ids(template_id, values)
                for template_id, values in enumerate(templates)
            ]
        )

    def _is(self, characters: str) -> np.ndarray:
        return np.any(
            [self._shapes == CHARACTER + ord(character) for character in characters],
            axis=0,
        )

    @cached_property
    def _forms(self) -> np.ndarray:
        return (2 * self._shapes + self._glued).astype(np.uint64)

    @cached_property
    def _patterns(self) -> SpanHasher:
        return SpanHasher(self._forms)

    @cached_property
    def _outlines(self) -> SpanHasher:
        """A coarser version of `_patterns`, with one shape for all numbers and one for all other words."""
        coarse = np.select(
            [self._shapes < NUMBER, self._shapes < CHARACTER],
            [LOWER_CASE, NUMBER],
            self._shapes,
        )
        return SpanHasher((2 * coarse + self._glued).astype(np.uint64))

    @cached_property
    def _digits(self) -> np.ndarray:
        return self._block.codes[self._digit_places] - ord("0")

    @cached_property
    def _totals(self) -> np.ndarray:
        """Prefix counts of digits, whitespace gaps, lowercase words and numbers above 255 before each token."""
        digit_offsets = ragged.bounds_of(self._n_digits)
        is_three_digit = self._shapes == NUMBER + 3
        large = self._n_digits > 3
        large[is_three_digit] = (
            self._digits[digit_offsets[:-1][is_three_digit, None] + [0, 1, 2]]
            @ [100, 10, 1]
            > 255
        )
        return np.stack(
            [
                digit_offsets,
                *map(
                    ragged.bounds_of, [~self._glued, self._shapes == LOWER_CASE, large]
                ),
            ]
        )

    def _passes_luhn(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Run the Luhn check using one prefix sum per parity, as a segment's end determines which digits to double."""
        doubled = sum(np.divmod(2 * self._digits, 10))
        parity = np.arange(len(self._digits)) % 2
        prefix_sums = np.stack(
            [
                ragged.bounds_of(np.where(parity == p, doubled, self._digits))
                for p in (0, 1)
            ]
        )
        start = self._totals[0, starts]
        end = self._totals[0, ends]
        return (prefix_sums[end % 2, end] - prefix_sums[end % 2, start]) % 10 == 0


def _next_true_index(mask: np.ndarray) -> np.ndarray:
    """Return the first true index at or after each position, or `len(mask)` if there is none."""
    indices = np.append(np.flatnonzero(mask), len(mask))
    return np.repeat(indices, np.diff(indices, prepend=-1))[:-1]


def _word_hash(word: str) -> np.ndarray:
    return TextBlock([word]).hash_spans(np.array([0]), np.array([len(word)]))


def _feature_ids(template_id: int, values: tuple[np.ndarray, ...]) -> np.ndarray:
    hashes = np.zeros(len(values[0]), np.uint64)
    for value in values:
        hashes = (hashes + value.astype(np.uint64)) * GOLDEN_RATIO_64
    return hashes + template_id
