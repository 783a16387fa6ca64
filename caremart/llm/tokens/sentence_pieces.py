"""SentencePiece encoding and decoding with the tokenizers library, including parity checks."""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from caremart.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    map_slices,
)
from caremart.llm.corpus import documents
from caremart.llm.tokens.fragments import (
    FragmentCache,
    find_split_points,
    configure_tokenizer_threads,
)
from caremart.llm.tokens.piece_model import (
    SPACE_MARKER,
    Piece,
    PieceModel,
    PieceType,
    disable_dummy_prefix,
)
from caremart.shipping import ship_library

_ID_DTYPE = np.dtype("<i4")
# Encoding and decoding a slice takes about 40x its size in working memory.
_SLICE_BYTES = 384 << 10
# Fragments per cache. Each worker keeps its codec and caches for the lifetime of the process.
_CACHE_CAPACITY = 200_000
_ENCODED_SCHEMA = """
    doc_id long, ids array<int>, n_tokens long, n_byte_tokens long, round_trip boolean,
    parity boolean
"""


def encode_pieces(docs: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Encode each document, checking the round trip and parity with the SentencePiece library.

    Returns `doc_id`, `ids` (with no control symbols added), `n_tokens`, `n_byte_tokens` (the
    number of byte fallback tokens), `round_trip` (whether the ids decode to the exact input) and
    `parity` (whether both libraries produced the same ids). On a mismatch, SentencePiece's ids
    are used.

    Null or empty text produces no ids. Rows with a null `doc_id` are dropped, the rest are
    deduplicated by `doc_id`, and extra columns are ignored. Text is never truncated, and empty
    input produces no rows.

    Args:
        threads: Number of threads each Python worker uses to encode and decode batches.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(_read_model(model_path))

    def encode_batches(slices: Batches) -> Batches:
        for batch in slices:
            codec = _get_worker_codec(model_broadcast.value, threads)
            ids, offsets, parity = codec.encode(batch["text"])
            byte_token_indices = np.flatnonzero(codec.types[ids] == PieceType.BYTE)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_list_array(ids, offsets),
                    "n_tokens": np.diff(offsets),
                    "n_byte_tokens": np.diff(
                        np.searchsorted(byte_token_indices, offsets)
                    ),
                    "round_trip": pc.equal(codec.decode(ids, offsets), batch["text"]),
                    "parity": parity,
                }
            )

    return map_slices(
        documents(docs), encode_batches, _ENCODED_SCHEMA, slice_bytes=_SLICE_BYTES
    )


def decode_pieces(
    encoded_df: DataFrame, model_path: str, threads: int = 2
) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`.

    A null `ids` array decodes to an empty string. Control symbols are skipped, and null or
    out-of-vocabulary ids decode as the unknown piece. Each input row produces one output row,
    regardless of its `doc_id`.
    """
    ship_library(encoded_df.sparkSession)
    model_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        _read_model(model_path)
    )

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch["ids"].flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(
                batch["ids"].value_lengths().fill_null(0).to_numpy()
            )
            texts = _get_worker_codec(model_broadcast.value, threads).decode(
                ids, offsets
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")


class PieceCodec:
    """Convert between Arrow strings and flat token ids, word by word if the model allows it."""

    def __init__(self, serialized: bytes) -> None:
        self.model = PieceModel.parse(serialized)
        self.types = np.array([piece.type for piece in self.model.pieces], np.uint8)
        self._opens_word = np.array(
            [piece.text.startswith(SPACE_MARKER) for piece in self.model.pieces]
        )
        self._opens_character = np.array(list(map(_opens_character, self.model.pieces)))
        self._is_seam, self._unknown_id = self.model.seams(), self.model.unknown_id

        # Fragments must not each get the dummy prefix, so `encode` adds it once per text instead.
        self._adds_prefix = self.model.dummy_prefix and self._is_seam is not None
        if self._adds_prefix:
            serialized = disable_dummy_prefix(serialized)
        self._tokenizer = PieceModel.parse(serialized).build_tokenizer()
        self._original = SentencePieceProcessor(model_proto=serialized)
        self._encoded = FragmentCache(self._encode, _CACHE_CAPACITY)
        self._decoded = FragmentCache(self._decode, _CACHE_CAPACITY)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flat token ids, row offsets, and whether both libraries matched on each text."""
        data, offsets = flatten_bytes(texts)
        if self._adds_prefix:
            has_text = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][has_text], ord(" "))
            offsets = offsets + lengths_to_offsets(has_text)
        split_points = (
            offsets if self._is_seam is None else find_split_points(data, self._is_seam)
        )
        packed, offsets = self._encoded(data, offsets, split_points)
        ids = packed.view(_ID_DTYPE).copy()
        offsets = offsets // _ID_DTYPE.itemsize
        mismatch_indices = np.flatnonzero(ids < 0)
        ids[mismatch_indices] = ~ids[mismatch_indices]
        return ids, offsets, np.diff(np.searchsorted(mismatch_indices, offsets)) == 0

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        ids = np.where(
            (ids < 0) | (ids >= len(self.types)), self._unknown_id, ids
        ).astype(_ID_DTYPE)
        control_indices = np.flatnonzero(self.types[ids] == PieceType.CONTROL)
        ids = np.delete(ids, control_indices)
        offsets = offsets - np.searchsorted(control_indices, offsets)
        split_points = np.flatnonzero(self._opens_character[ids])
        texts = to_binary_array(*self._decoded(ids, offsets, split_points))
        if self.model.dummy_prefix:
            has_prefix = self._opens_word[np.append(ids, 0)[offsets[:-1]]]
            texts = pc.if_else(
                has_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts
            )
        return texts.cast(pa.string())

    def _encode(self, fragments: list[bytes]) -> list[bytes]:
        """Encode each fragment, flagging parity mismatches by bit-inverting SentencePiece's ids."""
        texts = [fragment.decode(errors="replace") for fragment in fragments]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        expected = self._original.encode(texts, num_threads=1)
        checked_ids = [
            (
                ids
                if (ids := encoding.ids) == expected_ids
                else [~token_id for token_id in expected_ids]
            )
            for encoding, expected_ids in zip(encodings, expected, strict=True)
        ]
        return [np.array(ids, _ID_DTYPE).tobytes() for ids in checked_ids]

    def _decode(self, fragments: list[bytes]) -> list[bytes]:
        ids = np.frombuffer(b"".join(fragments), _ID_DTYPE).tolist()
        offsets = lengths_to_offsets(
            [len(fragment) // _ID_DTYPE.itemsize for fragment in fragments]
        ).tolist()
        sequences = [ids[start:end] for start, end in pairwise(offsets)]
        return [text.encode() for text in self._tokenizer.decode_batch(sequences)]


def _opens_character(piece: Piece) -> bool:
    """Return True unless the piece is a UTF-8 continuation byte (<0x80> to <0xBF>)."""
    return piece.type is not PieceType.BYTE or piece.text[3] not in "89AB"


def _read_model(path: str) -> bytes:
    """Read and validate the model file, so an unsupported model fails before any job starts."""
    serialized = Path(path).read_bytes()
    PieceModel.parse(serialized)
    return serialized


@lru_cache(maxsize=1)
def _get_worker_codec(serialized: bytes, threads: int) -> PieceCodec:
    configure_tokenizer_threads(threads)
    return PieceCodec(serialized)
