"""SentencePiece encoding and decoding as column functions, producing the same ids as the `sentencepiece` library.

The library is only used for normalization. Normalized texts are split at boundaries that no piece can span, and each
batch's uncached words are concatenated and segmented together by `lattice`.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from reelscore.arrays import to_list_array
from reelscore.llm.runtime import apply_arrow_udf, per_text, to_strings
from reelscore.llm.text import ragged
from reelscore.llm.tokens import piece_model, word_cache
from reelscore.llm.tokens.lattice import MergeLattice, UnigramLattice
from reelscore.llm.tokens.piece_model import SPACE_MARK, PieceModel
from reelscore.llm.tokens.vocabulary_files import read_vocabulary
from reelscore.llm.tokens.word_cache import ID_TYPE, WordCache

# No piece can contain this character, so pieces never span two concatenated words.
SEPARATOR = "\0"
INDEXED_CHARS = 2**17
# Number of low bits per character used to distinguish character pairs in the lookup table.
PAIR_BITS = 10
UNKNOWN_TEXT = " ⁇ "


class SentencePieceTokenizer:
    """Tokenizer backed by a SentencePiece unigram or BPE model file."""

    def __init__(self, model_file: str):
        self._content = read_vocabulary(model_file)
        self.n_ids = len(PieceModel.parse(self._content).texts)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text yields an empty array.

        Out-of-vocabulary characters fall back to their UTF-8 bytes if the model has byte pieces. Otherwise, each run
        of such characters becomes a single unknown token.
        """
        content = self._content
        return per_text(
            lambda block: _get_encoder(content)(block.texts),
            "array<int>",
            text,
            word_cache.BLOCK_CHARS,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids into the model's normalized text. A null array yields an empty string.

        Null and out-of-range ids are decoded as the unknown token. Invalid UTF-8 bytes are replaced with U+FFFD.
        """
        content = self._content
        return apply_arrow_udf(
            lambda batch: _get_decoder(content)(batch), "string", ids
        )


class _Encoder:
    def __init__(self, content: bytes):
        model = PieceModel.parse(content)
        piece_ids = model.ids_of(piece_model.NORMAL)
        lattice_cls = (
            MergeLattice if model.algorithm == piece_model.BPE else UnigramLattice
        )
        self._lattice = lattice_cls(
            {piece: model.scores[token_id] for piece, token_id in piece_ids.items()}
        )
        self._piece_ids = {
            piece: _packed([token_id]) for piece, token_id in piece_ids.items()
        }
        self._byte_ids = model.ids_of(piece_model.BYTE)
        self._unknown_id = model.kinds.index(piece_model.UNKNOWN)
        self._normalize = SentencePieceProcessor(model_proto=content).normalize
        self._in_no_piece = np.ones(4**PAIR_BITS, bool)
        pairs = np.array(
            [pair for piece in piece_ids for pair in pairwise(map(ord, piece))], np.intp
        ).reshape(-1, 2)
        self._in_no_piece[_pair_keys(*pairs.T)] = False
        self._words = WordCache(self._may_cut, self._encode_words)

    def __call__(self, texts: Sequence[str]) -> pa.ListArray:
        encoded = self._words.encode([self._normalize(text) for text in texts])
        documents = [np.frombuffer(ids, ID_TYPE) for ids in encoded.to_pylist()]
        if not self._byte_ids:
            documents = [
                ids[(ids != self._unknown_id) | (np.diff(ids, prepend=-1) != 0)]
                for ids in documents
            ]
        return to_list_array(
            np.concatenate(documents).astype(np.int32), [len(ids) for ids in documents]
        )

    def _may_cut(self, codes: np.ndarray) -> np.ndarray:
        return self._in_no_piece.take(_pair_keys(codes[:-1], codes[1:]))

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        for batch_slice in ragged.batch_slices(
            [len(word) + 1 for word in words], INDEXED_CHARS
        ):
            pieces = iter(
                self._lattice.segment(SEPARATOR.join([*words[batch_slice], ""]))
            )
            for word in words[batch_slice]:
                ids, remaining_chars = [], len(word)
                for piece in pieces:
                    if remaining_chars == 0:
                        break
                    ids.append(self._piece_ids.get(piece) or self._fall_back(piece))
                    remaining_chars -= len(piece)
                yield b"".join(ids)

    def _fall_back(self, character: str) -> bytes:
        if self._byte_ids:
            return _packed(
                [self._byte_ids[f"<0x{byte:02X}>"] for byte in character.encode()]
            )
        return _packed([self._unknown_id])


class _Decoder:
    def __init__(self, content: bytes):
        model = PieceModel.parse(content)
        self._surfaces = pa.array(
            map(_surface_form, model.texts, model.kinds), pa.binary()
        )
        self._unknown_id = model.kinds.index(piece_model.UNKNOWN)
        self._added_prefix = " " if model.adds_leading_space else ""

    def __call__(self, documents: pa.ListArray) -> pa.Array:
        ids = documents.flatten().fill_null(-1).to_numpy()
        surface_forms = self._surfaces.take(
            np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        )
        texts = pc.binary_join(
            to_list_array(
                surface_forms, documents.value_lengths().fill_null(0).to_numpy()
            ),
            b"",
        )
        return pa.array(
            [text.removeprefix(self._added_prefix) for text in to_strings(texts)],
            pa.string(),
        )


@lru_cache(maxsize=1)
def _get_encoder(content: bytes) -> _Encoder:
    return _Encoder(content)


@lru_cache(maxsize=1)
def _get_decoder(content: bytes) -> _Decoder:
    return _Decoder(content)


def _surface_form(text: str, kind: int) -> bytes:
    if kind == piece_model.BYTE:
        return bytes([int(text[1:-1], 16)])
    surface_text = {piece_model.CONTROL: "", piece_model.UNKNOWN: UNKNOWN_TEXT}.get(
        kind, text
    )
    return surface_text.replace(SPACE_MARK, " ").encode()


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def _pair_keys(left_codes: np.ndarray, right_codes: np.ndarray) -> np.ndarray:
    return ((left_codes << PAIR_BITS) ^ right_codes) & (4**PAIR_BITS - 1)
