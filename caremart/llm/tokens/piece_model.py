"""Reading a SentencePiece model file and rebuilding it with the tokenizers library."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from itertools import pairwise, product
from string import punctuation, whitespace
from typing import NamedTuple

import numpy as np
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers of the model's protobuf messages.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
# Protobuf wire types, and the byte sizes of the fixed-width types.
_VARINT, _DELIMITED = 0, 2
_FIXED_SIZES = {1: 8, 5: 4}

_DEFAULT_SURFACE = " \N{DOUBLE QUESTION MARK} "
# Unigram models use this score for user-defined pieces, ignoring the score in the model file.
_USER_SYMBOL_SCORE = -0.1


class Algorithm(IntEnum):
    UNIGRAM = 1
    BPE = 2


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
    type: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary and encoding settings. A piece's id is its index in `pieces`."""

    pieces: tuple[Piece, ...]
    algorithm: Algorithm
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a unigram or BPE model that prefixes words with a space marker; reject others."""
        fields = list(_fields(serialized))
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(
                        value for field_num, value in fields if field_num == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        if trainer.get(_MARKER_AS_SUFFIX) or not normalizer.get(_ESCAPE_SPACES, True):
            raise ValueError(
                "Only models that put a marker before each word are supported"
            )
        return cls(
            pieces=tuple(
                _parse_piece(value)
                for field_num, value in fields
                if field_num == _PIECES
            ),
            algorithm=Algorithm(trainer.get(_ALGORITHM, Algorithm.UNIGRAM)),
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK, False)),
            unknown_surface=trainer.get(
                _UNKNOWN_SURFACE, _DEFAULT_SURFACE.encode()
            ).decode(),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
        )

    @property
    def unknown_id(self) -> int:
        return [piece.type for piece in self.pieces].index(PieceType.UNKNOWN)

    @property
    def user_symbols(self) -> list[str]:
        """User-defined pieces, longest first. BPE models isolate these before applying merges."""
        symbols = (
            piece.text for piece in self.pieces if piece.type is PieceType.USER_DEFINED
        )
        return sorted(symbols, key=len, reverse=True)

    def seams(self) -> np.ndarray | None:
        """Return a lookup table of byte pairs where text can be split without changing its ids.

        A pair qualifies if it ends in whitespace or punctuation and occurs in no piece. Returns
        None if the model must encode each text as a whole.
        """
        has_normalization = self.character_map or self.squeeze_spaces
        if (
            has_normalization
            or self.algorithm is not Algorithm.BPE
            or not self.byte_fallback
        ):
            return None
        split_table = np.zeros((256, 256), bool)
        split_table[:, list((whitespace + punctuation).encode())] = True
        for pair in {pair for piece in self.pieces for pair in pairwise(piece.text)}:
            for left, right in product(
                *({char, char.replace(SPACE_MARKER, " ")} for char in pair)
            ):
                split_table[left.encode()[-1], right.encode()[0]] = False
        return split_table

    def build_tokenizer(self) -> Tokenizer:
        """Build an equivalent tokenizer. Its decoder keeps the space added as the dummy prefix."""
        is_unigram = self.algorithm is Algorithm.UNIGRAM
        tokenizer = Tokenizer(self._unigram() if is_unigram else self._byte_pairs())
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(normalizers.Replace(Regex(r"\A +| +\z|(?<= ) +"), ""))
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        tokenizer.normalizer = normalizers.Sequence(
            [*steps, normalizers.Replace(" ", SPACE_MARKER)]
        )
        if self.user_symbols and not is_unigram:
            symbol_pattern = Regex("|".join(map(re.escape, self.user_symbols)))
            tokenizer.pre_tokenizer = pre_tokenizers.Split(symbol_pattern, "isolated")
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.Replace(SPACE_MARKER, " "),
                decoders.ByteFallback(),
                decoders.Fuse(),
            ]
        )
        return tokenizer

    def _names(self) -> list[str]:
        """Return each piece's token string. Tokens with a space never match normalized text."""

        def to_token(piece: Piece) -> str:
            if piece.type is PieceType.UNKNOWN:
                return self.unknown_surface
            is_reserved = piece.type in (PieceType.CONTROL, PieceType.UNUSED)
            return f" {piece.text}" if is_reserved else piece.text

        return list(map(to_token, self.pieces))

    def _unigram(self) -> models.Unigram:
        # Byte pieces cannot be renamed, so a very low score stops literal text from matching them.
        penalty_score = 10 * min(piece.score for piece in self.pieces) - 100
        overrides = {
            PieceType.BYTE: penalty_score,
            PieceType.USER_DEFINED: _USER_SYMBOL_SCORE,
        }
        scores = [overrides.get(piece.type, piece.score) for piece in self.pieces]
        vocabulary = list(zip(self._names(), scores, strict=True))
        return models.Unigram(vocabulary, self.unknown_id, self.byte_fallback)

    def _byte_pairs(self) -> models.BPE:
        """Build a BPE model, deriving merges from the vocabulary since the model file has none.

        Any two pieces that form another piece can merge, ranked by the merged piece's score. Ties
        must go to the leftmost pair, which is achieved by sorting longer left parts first.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.type is PieceType.NORMAL
        }
        merges = sorted(
            (-score, -split_point, text[:split_point], text[split_point:])
            for text, score in scores.items()
            for split_point in range(1, len(text))
            if text[:split_point] in scores and text[split_point:] in scores
        )
        return models.BPE(
            {token: token_id for token_id, token in enumerate(self._names())},
            [(left, right) for _, _, left, right in merges],
            unk_token=self.unknown_surface,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=bool(self.user_symbols),
        )


def disable_dummy_prefix(serialized: bytes) -> bytes:
    """Return the serialized model with its dummy prefix (the added leading space) disabled.

    Appending the setting is enough because protobuf uses the last value it reads for a field.
    """
    setting = bytes([_DUMMY_PREFIX << 3 | _VARINT, False])
    return serialized + bytes([_NORMALIZER << 3 | _DELIMITED, len(setting)]) + setting


def _parse_piece(serialized: bytes) -> Piece:
    fields = dict(_fields(serialized))
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_TYPE, PieceType.NORMAL))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_num, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            is_delimited = wire_type == _DELIMITED
            size, pos = (
                _read_varint(message, pos)
                if is_delimited
                else (_FIXED_SIZES.get(wire_type), pos)
            )
            if size is None or pos + size > len(message):
                raise ValueError("This is not a SentencePiece model")
            value, pos = message[pos : pos + size], pos + size
        yield field_num, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[pos : pos + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, pos + i + 1
    raise ValueError("This is not a SentencePiece model")
