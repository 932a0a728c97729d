"""Read the vocabulary from a SentencePiece BPE model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Field numbers and enum values from the SentencePiece protobuf schema.
PIECES = 1
TRAINER = 2
NORMALIZER = 3
DENORMALIZER = 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
BEGIN_ID = 41
END_ID = 42
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
TRIM_SPACES = 4
ESCAPE_SPACES = 5
BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece vocabulary and settings. ``pieces``, ``scores`` and ``kinds`` are indexed by token ID."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    begin_id: int
    end_id: int
    dummy_prefix: bool
    unknown_surface: bytes


def read_model(path: str) -> PieceModel:
    """Load a BPE model and validate that it is lossless: byte fallback enabled and no text normalization."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == PIECES
    ]
    trainer, normalizer, denormalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (TRAINER, NORMALIZER, DENORMALIZER)
    )
    piece_types = tuple(entry.get(PIECE_KIND, NORMAL) for entry in entries)
    begin_id = trainer.get(BEGIN_ID, 1)
    end_id = trainer.get(END_ID, 2)
    error_conditions = {
        "is not of the merge type": trainer.get(MODEL_TYPE) != BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(BYTE_FALLBACK),
        "has no begin or end id": max(begin_id, end_id) >= len(entries),
        "has user-defined or unused pieces": USER_DEFINED in piece_types
        or UNUSED in piece_types,
        "rewrites characters": normalizer.get(CHARACTER_MAP)
        or denormalizer.get(CHARACTER_MAP),
        "trims spaces": normalizer.get(TRIM_SPACES, True),
        "does not mark spaces before words": trainer.get(SPACE_AS_SUFFIX)
        or not normalizer.get(ESCAPE_SPACES, True),
    }
    if errors := [reason for reason, failed in error_conditions.items() if failed]:
        raise ValueError(f"The model {path} is not supported: it {', '.join(errors)}.")
    return PieceModel(
        pieces=tuple(entry[PIECE_TEXT].decode() for entry in entries),
        scores=tuple(
            struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0]
            for entry in entries
        ),
        kinds=piece_types,
        begin_id=begin_id,
        end_id=end_id,
        dummy_prefix=bool(normalizer.get(DUMMY_PREFIX, True)),
        unknown_surface=trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        shift, offset = shift + 7, offset + 1
    return value | message[offset] << shift, offset + 1
