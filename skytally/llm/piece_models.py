"""Read SentencePiece model files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 24, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. `ids` maps normal pieces to token ids, which index `scores` and decoded `surfaces`."""

    is_bpe: bool
    dummy_prefix: bool
    ids: dict[str, int]
    scores: list[float]
    surfaces: list[bytes]
    byte_ids: list[int]


def parse_model(content: bytes) -> PieceModel:
    """Parse a lossless BPE or unigram model: one with byte fallback and a normalizer that only escapes spaces.

    Raises ValueError for any other model, since the token ids would not match SentencePiece's output.
    """
    fields = list(_iter_protobuf_fields(content))
    trainer_spec, normalizer_spec = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALISER)
    )
    pieces = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]

    ids, byte_ids, surfaces = {}, {}, []
    for token_id, piece in enumerate(pieces):
        text = piece[_TEXT].decode()
        piece_type = piece.get(_KIND, _NORMAL)
        if piece_type == _NORMAL:
            ids[text] = token_id
            surfaces.append(text.replace(SPACE_MARK, " ").encode())
        elif piece_type == _BYTE:
            surfaces.append(bytes.fromhex(text[3:5]))
            byte_ids[surfaces[-1]] = token_id
        elif piece_type in (_UNKNOWN, _CONTROL):
            surfaces.append(
                trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
                if piece_type == _UNKNOWN
                else b""
            )
        else:
            raise ValueError(
                "Models with user-defined or unused pieces are not supported."
            )

    model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
    requirements = {
        "BPE or unigram pieces": model_type in (_UNIGRAM, _BPE),
        "byte fallback": len(byte_ids) == 256,
        "every character of its pieces as a piece": set("".join(ids)) <= ids.keys(),
        "a lossless normaliser": not normalizer_spec.get(_CHARACTER_MAP)
        and not normalizer_spec.get(_SQUEEZE_SPACES, 1),
        "space marks before words": normalizer_spec.get(_ESCAPE_SPACES, 1)
        and not trainer_spec.get(_SPACE_AS_SUFFIX),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The model must have {', '.join(unmet)}.")
    return PieceModel(
        is_bpe=model_type == _BPE,
        dummy_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, 1)),
        ids=ids,
        scores=[
            struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
        ],
        surfaces=surfaces,
        byte_ids=[token_id for _, token_id in sorted(byte_ids.items())],
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield `(field_number, value)` for each field of a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value, shift, offset = (
                value | (message[offset] & 127) << shift,
                shift + 7,
                offset + 1,
            )
            if message[offset - 1] < 128:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            yield field_number, message[offset : offset + length]
            offset += length
