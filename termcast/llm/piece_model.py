"""Load a SentencePiece BPE model file into lookup tables for encoding and decoding."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

SPACE = "▁"
N_CODE_POINTS = 0x110000
NO_MERGE = np.iinfo(np.int32).max

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE = 2


@dataclass(frozen=True)
class PieceModel:
    """BPE lookup tables. A symbol is a piece id, or `size` plus the code point of an out-of-vocabulary character."""

    begin_id: int
    end_id: int
    dummy_prefix: bool
    surfaces: pa.Array
    is_byte: np.ndarray
    opens_with_space: np.ndarray
    byte_ids: np.ndarray
    character_symbols: np.ndarray
    neighbours: pd.Index
    pairs: pd.Index
    pair_ranks: np.ndarray
    pair_results: np.ndarray

    @property
    def size(self) -> int:
        return len(self.surfaces)

    def merges(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merge rank (lower merges first; NO_MERGE if none) and merged piece id for each symbol pair."""
        indices = self.pairs.get_indexer(_pair_key(left, right))
        return self.pair_ranks[indices], self.pair_results[indices]

    def can_touch(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of characters is adjacent in any vocabulary piece."""
        return self.neighbours.get_indexer(_pair_key(left, right)) >= 0


def load_piece_model(path: str) -> PieceModel:
    """Load a BPE model with byte fallback and no text normalisation. Raise `ValueError` for unsupported models."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    trainer, normalizer, denormalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    texts = [piece[_TEXT].decode() for piece in pieces]
    piece_types = np.array([piece.get(_KIND, _NORMAL) for piece in pieces])
    vocab = {
        text: index for index, text in enumerate(texts) if piece_types[index] == _NORMAL
    }
    unsupported = {
        "another algorithm than BPE": trainer.get(_MODEL_TYPE) != _BPE,
        "no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "normalisation rules": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "rules for white space": normalizer.get(_SQUEEZE_SPACES, 1)
        or not normalizer.get(_ESCAPE_SPACES, 1),
        "user-defined or unused pieces": not np.isin(
            piece_types, [_NORMAL, _UNKNOWN, _CONTROL, _BYTE]
        ).all(),
        "pieces that span words": trainer.get(_SPACE_AS_SUFFIX)
        or any(SPACE in text.lstrip(SPACE) for text in vocab),
        "characters without a piece inside pieces": not set("".join(vocab)) | {SPACE}
        <= vocab.keys(),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"{path} is not supported, as it has {', '.join(reasons)}")

    scores = np.array(
        [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
    )
    ranks = np.unique(-scores, return_inverse=True)[1]
    splits = ((text[:i], text[i:], text) for text in vocab for i in range(1, len(text)))
    left, right, merged = np.array(
        [
            [vocab[part] for part in split]
            for split in splits
            if vocab.keys() >= {*split}
        ]
    ).T
    adjacent_pairs = np.array(
        [(vocab[a], vocab[b]) for text in vocab for a, b in zip(text, text[1:])]
    ).T

    character_symbols = np.arange(N_CODE_POINTS, dtype=np.int32) + len(pieces)
    for text in (text for text in vocab if len(text) == 1):
        character_symbols[ord(text)] = vocab[text]
    character_symbols[ord(" ")] = vocab[SPACE]

    unk_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
    surfaces = [
        _piece_to_bytes(text, piece_type, unk_surface)
        for text, piece_type in zip(texts, piece_types)
    ]
    return PieceModel(
        begin_id=trainer.get(_BEGIN_ID, 1),
        end_id=trainer.get(_END_ID, 2),
        dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
        surfaces=pa.array(surfaces, pa.large_binary()),
        is_byte=piece_types == _BYTE,
        opens_with_space=np.array([text.startswith(SPACE) for text in texts])
        & (piece_types == _NORMAL),
        byte_ids=np.array(
            sorted(np.flatnonzero(piece_types == _BYTE), key=surfaces.__getitem__),
            np.int32,
        ),
        character_symbols=character_symbols,
        neighbours=pd.Index(np.unique(_pair_key(*adjacent_pairs))),
        pairs=pd.Index(_pair_key(left, right)),
        pair_ranks=np.append(ranks[merged], NO_MERGE).astype(np.int32),
        pair_results=np.append(merged, -1).astype(np.int32),
    )


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) * 4_194_319 + right


def _piece_to_bytes(text: str, piece_type: int, unk_surface: bytes) -> bytes:
    if piece_type == _BYTE:
        return bytes([int(text[1:-1], 16)])
    return {_CONTROL: b"", _UNKNOWN: unk_surface}.get(
        piece_type, text.replace(SPACE, " ").encode()
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message. Varints are decoded; other values stay as bytes."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            length, position = (
                _read_varint(message, position)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, position)
            )
            value = message[position : position + length]
            position = position + length
        yield tag >> 3, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[position : position + 10]):
        value |= (byte & 0x7F) << (7 * index)
        if byte < 0x80:
            return value, position + index + 1
    raise ValueError("Not a SentencePiece model file")
