"""Tokenize documents and split them into pieces that fit in a training sequence."""

from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from reelscore.llm.runtime import prepare_session, to_strings
from reelscore.llm.text import blocks, ragged
from reelscore.llm.tokens import word_cache
from reelscore.llm.tokens.vocabulary_files import read_vocabulary
from reelscore.llm.tokens.word_cache import ID_TYPE, WordCache

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Detects tokenizers that depend on context across word boundaries, e.g. by marking the start of a text.
PROBE_TEXT = "One, two.\nThree's  café... (it is 4,000.5) of the!\n\nend"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize documents and return one row per piece of at most `max_length` tokens.

    The output columns are doc_id, piece (0-based), start (token offset in the document), length and ids (little-endian
    32-bit values).

    Each text is encoded with a `tokenizers` library file, without special tokens, and `end_id` is appended. Only
    documents longer than `max_length` are split, and every piece but the last is full. Null or empty text yields one
    piece containing `end_id`. Every row is treated as a document, even if its doc_id is null or duplicated.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    prepare_session(docs.sparkSession)
    tokenize = partial(
        _tokenize_batches, read_vocabulary(tokenizer_file), max_length, end_id
    )
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, PIECE_SCHEMA
    )


def _tokenize_batches(
    vocabulary: bytes, max_length: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = _get_encoder(vocabulary)
    end_token = np.array([end_id], ID_TYPE).tobytes()
    piece_bytes = max_length * ID_TYPE.itemsize
    for batch in batches:
        text_blocks = blocks.iter_blocks(
            to_strings(batch["text"]), word_cache.BLOCK_CHARS
        )
        encoded_docs = [
            ids + end_token
            for block in text_blocks
            for ids in encoder.encode(block.texts).to_pylist()
        ]
        pieces = [
            ids[start : start + piece_bytes]
            for ids in encoded_docs
            for start in range(0, len(ids), piece_bytes)
        ]
        n_pieces = np.array([-(-len(ids) // piece_bytes) for ids in encoded_docs])
        piece_indices = ragged.concat_ranges(0, n_pieces)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(ragged.parent_indices(n_pieces)),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_length,
                "length": [len(ids) // ID_TYPE.itemsize for ids in pieces],
                "ids": pieces,
            }
        )


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: bytes) -> WordCache:
    """Return the worker's cached encoder, which encodes per word if the tokenizer allows it, otherwise per text."""
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[str]) -> Iterator[bytes]:
        for word in words:
            yield array(
                "I", tokenizer.encode(word, add_special_tokens=False).ids
            ).tobytes()

    word_encoder = WordCache(_word_ends, encode)
    if word_encoder.encode([PROBE_TEXT]).to_pylist() == list(encode([PROBE_TEXT])):
        return word_encoder
    return WordCache(lambda codes: np.zeros_like(codes[1:], bool), encode)


def _word_ends(codes: np.ndarray) -> np.ndarray:
    """Mark word boundaries before a space that follows non-whitespace, or a period or comma after a Latin-1 letter.

    Other letters are excluded because normalization may decompose them.
    """
    prev_class = blocks.character_classes().take(codes[:-1])
    next_code = codes[1:]
    after_letter = (prev_class >= blocks.LOWER) & (codes[:-1] < 256)
    return (prev_class > blocks.NEWLINE) & (next_code == ord(" ")) | after_letter & (
        (next_code == ord(".")) | (next_code == ord(","))
    )
