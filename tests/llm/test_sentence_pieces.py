"""Tests that encoding and decoding match the sentencepiece library."""

import struct
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from reelscore.llm import jobs
from reelscore.llm.tokens import piece_model
from reelscore.llm.tokens.lattice import MergeLattice, UnigramLattice
from reelscore.llm.tokens.sentence_pieces import SentencePieceTokenizer
from reelscore.llm.tokens.vocabulary_files import read_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, to_spark_df, apply_to_texts, run_sql

MODEL_FILE = "piece_bpe_32k.model"

vocabularies = st.dictionaries(
    st.text("abc", min_size=2, max_size=5), st.integers(-9, -1), max_size=25
)


def build_model_bytes(
    scores: dict[str, float], algorithm: int, piece_type: int = piece_model.NORMAL
) -> bytes:
    """Serialize a synthetic SentencePiece model without byte-fallback pieces to protobuf."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, piece_model.UNKNOWN),
        *(encode_piece(text, score, piece_type) for text, score in scores.items()),
    ]
    return b"".join(
        [
            *pieces,
            encode_field(2, bytes([0x18, algorithm])),
            encode_field(3, b"\x18\x00"),
        ]
    )


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_vocabulary(MODEL_FILE))


@settings(deadline=None)
@given(vocabularies, st.text("abc\0\U0010ffff", max_size=40))
def test_suffix_array_finds_all_occurrences_in_order(scores, text):
    spans = [(start, end) for end in range(len(text) + 1) for start in range(end)]
    assert list(UnigramLattice(scores).edges(text)) == [
        (s, e) for s, e in spans if e == s + 1 or text[s:e] in scores
    ]


@settings(deadline=None, max_examples=300)
@given(vocabularies, st.text("abc", max_size=40))
def test_unigram_and_bpe_segmentation_match_library_including_ties(
    multi_char_scores, text
):
    scores = multi_char_scores | dict.fromkeys("abc", -5)
    for lattice_cls, algorithm in [
        (UnigramLattice, piece_model.UNIGRAM),
        (MergeLattice, piece_model.BPE),
    ]:
        expected = SentencePieceProcessor(
            model_proto=build_model_bytes(scores, algorithm)
        ).encode(text, out_type=str)
        assert lattice_cls(scores).segment(text) == expected


def test_edge_case_texts_match_library_ids_and_round_trip(spark, library):
    tokenizer = SentencePieceTokenizer(MODEL_FILE)
    texts = [*EDGE_CASE_TEXTS, " " * 50 + "x", EDGE_CASE_TEXTS[6]]
    assert apply_to_texts(spark, tokenizer.encode, texts) == [
        library.encode(text or "") for text in texts
    ]
    assert apply_to_texts(
        spark, lambda text: tokenizer.decode(tokenizer.encode(text)), texts
    ) == [t or "" for t in texts]


def test_consecutive_unknown_characters_encode_to_one_id_without_byte_fallback(
    spark, tmp_path
):
    model_bytes = build_model_bytes(
        {"a": -2, "b": -2, "ab": -3, "▁": -1}, piece_model.UNIGRAM
    )
    (tmp_path / "small.model").write_bytes(model_bytes)
    texts = ["".join(Random(seed).choices("abxy ", k=30)) for seed in range(20)]
    actual = apply_to_texts(
        spark, SentencePieceTokenizer(str(tmp_path / "small.model")).encode, texts
    )
    assert actual == SentencePieceProcessor(model_proto=model_bytes).encode(texts)


def test_decode_handles_null_control_and_invalid_ids(spark, library):
    word_ids = library.encode("word")
    ids = pa.array(
        [
            None,
            [],
            [1, *word_ids, 2],
            [*word_ids, None, -1, 10**6],
            [*word_ids, 3 + 0xFF],
        ],
        pa.list_(pa.int32()),
    )
    decoded_df = to_spark_df(spark, pa.table({"ids": ids})).select(
        SentencePieceTokenizer(MODEL_FILE).decode("ids")
    )
    assert [text for (text,) in decoded_df.collect()] == [
        "",
        "",
        "word",
        library.decode([*word_ids, 0, 0, 0]),
        "word�",
    ]


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        piece_model.PieceModel.parse(
            build_model_bytes({"a": 0}, piece_model.BPE, piece_model.USER_DEFINED)
        )


def test_job_matches_library_encoding_on_sample_data(spark, small_dir, library):
    result = jobs.encode_documents(spark, small_dir).toArrow().sort_by("doc_id")
    texts = run_sql(small_dir, "SELECT text FROM documents ORDER BY doc_id")[
        "text"
    ].to_pylist()
    assert result["ids"].to_pylist() == library.encode(texts)
    assert all(result["restored"].to_pylist())
