"""Read the pieces and scores of a trained SentencePiece model."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

# Constants from the SentencePiece protobuf schema: field numbers, then the model type and piece type enums.
_PIECE, _TRAINER = 1, 2
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_KIND, _BYTE_FALLBACK = 3, 35
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

SPACE_MARK = "▁"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file, by default in ``$TOKENIZER_DIR``. Only the driver reads it."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Piece:
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary. Scores are log probabilities for ``UNIGRAM`` and merge order for ``BPE``."""

    pieces: list[Piece]
    kind: int
    byte_fallback: bool = False

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        pieces, trainer_spec = [], {}
        for field_number, value in _parse_protobuf_fields(Path(path).read_bytes()):
            if field_number == _PIECE:
                piece = dict(_parse_protobuf_fields(value))
                (score,) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
                pieces.append(
                    Piece(piece[_TEXT].decode(), score, piece.get(_KIND, NORMAL))
                )
            elif field_number == _TRAINER:
                trainer_spec = dict(_parse_protobuf_fields(value))
        return cls(
            pieces,
            trainer_spec.get(_MODEL_KIND, UNIGRAM),
            bool(trainer_spec.get(_BYTE_FALLBACK)),
        )

    @property
    def scores(self) -> dict[str, float]:
        """Scores of the ``NORMAL`` pieces, which are the ones matched against input text."""
        return {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` from a protobuf message. Varints are decoded; other values stay bytes."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                _read_varint(stream) if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )


def _read_varint(stream: BytesIO) -> int:
    has_more, value = divmod(stream.read(1)[0], 128)
    return value + 128 * _read_varint(stream) if has_more else value
