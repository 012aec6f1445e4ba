"""Load the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from shardloom.runtime import storage
from shardloom.runtime.storage import Location

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, in order.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2
_FIXED_WIDTHS = {1: 8, 5: 4}


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """Pieces indexed by token id, the leading-space flag, and the unknown token's surface form."""

    pieces: tuple[Piece, ...]
    leading_space: bool = True
    unknown_surface: str = " ⁇ "

    @classmethod
    def load(cls, location: Location) -> PieceModel:
        """Load a BPE model that uses byte fallback and does not normalize text.

        Raises ``ValueError`` for any other model, since texts would be encoded incorrectly.
        """
        fields = list(_fields(storage.read_bytes(location)))
        trainer, normalizer, denormalizer = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = tuple(
            _parse_piece(value)
            for field_number, value in fields
            if field_number == _PIECE
        )
        piece_types = {piece.kind for piece in pieces}
        unsupported_conditions = {
            "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "maps characters": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "squeezes spaces": normalizer.get(_SQUEEZE_SPACES, True),
            "does not mark spaces": not normalizer.get(_ESCAPE_SPACES, True),
            "marks spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "has user-defined or unused pieces": piece_types
            & {PieceType.USER_DEFINED, PieceType.UNUSED},
        }
        if errors := [
            reason for reason, applies in unsupported_conditions.items() if applies
        ]:
            raise ValueError(f"unsupported model: it {', '.join(errors)}")
        unknown_surface = trainer.get(
            _UNKNOWN_SURFACE, cls.unknown_surface.encode()
        ).decode()
        return cls(pieces, bool(normalizer.get(_LEADING_SPACE, True)), unknown_surface)


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = io.BytesIO(message)

    def read_varint() -> int:
        value = shift = 0
        while (byte := stream.read(1)[0]) > 127:
            value = value | (byte & 127) << shift
            shift = shift + 7
        return value | byte << shift

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            yield field_number, stream.read(
                _FIXED_WIDTHS.get(wire_type) or read_varint()
            )
