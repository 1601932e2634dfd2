"""Word-level tokenization cache that avoids re-encoding every occurrence of a word."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelscore.llm.text import ragged
from reelscore.llm.text.blocks import code_points

ID_TYPE = np.dtype("<u4")

# Together, these limits cap each worker's cache at about 25 MB for typical words.
MAX_WORDS = 2**19
MAX_WORD_CHARS = 24
MAX_CHUNKS = 256
# Large blocks are more efficient because each distinct word is looked up only once per block.
BLOCK_CHARS = 2**19


class WordCache:
    """Caching wrapper for a tokenizer that encodes each word of a text independently.

    `can_split` returns a mask indicating whether a word boundary is allowed between each pair of adjacent code points.
    `encode_words` returns the token ids of each word as bytes of ID_TYPE.
    """

    def __init__(
        self,
        can_split: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[str]], Iterable[bytes]],
    ):
        self._may_cut = can_split
        self._encode_words = encode_words
        self._known = pa.schema(
            {"word": pa.large_string(), "ids": pa.large_binary()}
        ).empty_table()

    def encode(self, texts: Sequence[str]) -> pa.LargeBinaryArray:
        """Return the token ids of each text as bytes of ID_TYPE."""
        words = self._split(texts)
        encoded = words.values.dictionary_encode()
        text_ids = pa.LargeListArray.from_arrays(
            words.offsets, self._look_up(encoded.dictionary).take(encoded.indices)
        )
        return pc.binary_join(text_ids, pa.scalar(b"", pa.large_binary()))

    def _split(self, texts: Sequence[str]) -> pa.LargeListArray:
        joined_text = "".join(texts)
        text_bounds = ragged.bounds_of([len(text) for text in texts])
        is_boundary = np.zeros(len(joined_text) + 1, bool)
        is_boundary[1:-1] = self._may_cut(code_points(joined_text))
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        # Every UTF-8 byte except a continuation byte (10xxxxxx) starts a character. The appended space marks the end.
        utf8_bytes = np.frombuffer(f"{joined_text} ".encode(), np.uint8)
        offsets = np.flatnonzero(utf8_bytes & 0xC0 != 0x80)[word_bounds]
        words = pa.LargeStringArray.from_buffers(
            len(word_bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(utf8_bytes)
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(word_bounds, text_bounds), words
        )

    def _look_up(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Return the token ids of distinct words, encoding any cache misses.

        The hash table is built on `words` and probed with the cached words, which keeps it smaller.
        """
        match_indices = pc.index_in(self._known["word"], words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = pa.array(
            self._encode_words(new_words.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(match_indices.is_valid()).chunks, new_ids]
        )
        self._remember(pa.table({"word": new_words, "ids": new_ids}))
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _remember(self, entries: pa.Table) -> None:
        cacheable = entries.filter(
            pc.less_equal(pc.utf8_length(entries["word"]), MAX_WORD_CHARS)
        )
        if cacheable := cacheable.slice(0, MAX_WORDS - len(self._known)):
            cache = pa.concat_tables([self._known, cacheable])
            self._known = (
                cache.combine_chunks()
                if cache["word"].num_chunks > MAX_CHUNKS
                else cache
            )
