"""Parser for SentencePiece protobuf model files."""

import struct
from collections import defaultdict
from dataclasses import dataclass

# Field numbers and enum values from the SentencePiece protobuf schema.
PIECES_FIELD = 1
TRAINER_FIELD = 2
NORMALIZER_FIELD = 3
TEXT_FIELD, SCORE_FIELD, KIND_FIELD = 1, 2, 3
ALGORITHM_FIELD, DUMMY_PREFIX_FIELD = 3, 3
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: the text, score and kind of each piece, indexed by token id."""

    texts: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    adds_leading_space: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Read a unigram or BPE model. Others, and those with user-defined or unused pieces, are refused."""
        model = _fields(content)
        pieces = [_fields(piece) for piece in model[PIECES_FIELD]]
        kinds = [piece.get(KIND_FIELD, [NORMAL])[-1] for piece in pieces]
        algorithm = _fields(b"".join(model[TRAINER_FIELD])).get(
            ALGORITHM_FIELD, [UNIGRAM]
        )[-1]
        if algorithm not in (UNIGRAM, BPE) or {USER_DEFINED, UNUSED} & set(kinds):
            raise ValueError(
                "Only unigram and BPE models without user-defined or unused pieces are supported"
            )
        return cls(
            texts=[piece[TEXT_FIELD][-1].decode() for piece in pieces],
            scores=[
                struct.unpack("<f", piece.get(SCORE_FIELD, [bytes(4)])[-1])[0]
                for piece in pieces
            ],
            kinds=kinds,
            algorithm=algorithm,
            adds_leading_space=bool(
                _fields(b"".join(model[NORMALIZER_FIELD])).get(DUMMY_PREFIX_FIELD, [1])[
                    -1
                ]
            ),
        )

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a mapping from piece text to token id for pieces of the given kind."""
        return {
            self.texts[token_id]: token_id
            for token_id, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        }


def _fields(message: bytes) -> defaultdict[int, list]:
    """Parse a protobuf message into values keyed by field number: integers for varints, bytes otherwise."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
