from __future__ import annotations

import json
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer

from caremart.llm.tokens.blocks import Block
from caremart.llm.tokens.fragments import resolve_tokenizer_path
from caremart.llm.tokens.piece_model import SPACE_MARKER, PieceModel, PieceType
from caremart.llm.tokens.rans import CorruptBlockError, FrequencyTable
from caremart.llm.tokens.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from caremart.llm.tokens.token_files import (
    TextEncoder,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_docs_df,
    create_dirty_docs_df,
    generate_text,
)

TEXT_FRAGMENTS = [
    *"   \n\t.,|'sñé1漢😀\x85\xa0",
    *[
        "the",
        "ing",
        "<s>",
        "<0x41>",
        "<unk>",
        "<|endoftext|>",
        " " * 9,
        SPACE_MARKER,
        "\N{EM SPACE}",
    ],
]
FUZZ_TEXTS = [
    "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=n % 40)) for n in range(2000)
]
TEXTS = (
    EDGE_CASE_TEXTS
    | dict(enumerate(FUZZ_TEXTS[:60]))
    | {70: generate_text(1, 40_000), 80: "x" * 5000}
)


def split_by_offsets(values: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [row.tolist() for row in np.split(values, offsets[1:-1])]


@pytest.mark.parametrize("count", [0, 1, 511, 512, 100_003])
@pytest.mark.parametrize("n_symbols", [1, 2, 70_000])
def test_rans_round_trips_with_size_near_entropy(count, n_symbols):
    symbols = np.random.default_rng(count).zipf(1.3, count) % n_symbols
    counts = np.bincount(symbols, minlength=n_symbols)
    table = FrequencyTable.from_bytes(FrequencyTable.from_counts(counts).to_bytes())
    states, words = table.encode(symbols)
    assert np.array_equal(table.decode(states, words, count), symbols)
    assert 32 * len(words) <= 1.01 * np.log2(count / counts[symbols]).sum()


def test_unpack_detects_block_corruption():
    ids = np.arange(40) % 7
    table = FrequencyTable.from_counts(np.bincount(ids))
    packed = Block(5, np.array([8, 9]), np.array([30, 10]), ids).pack(table)
    assert Block.unpack(packed, table).ids.tolist() == ids.tolist()
    for pos, byte in enumerate(packed):
        for corrupted in (
            packed[:pos],
            packed[:pos] + bytes([byte ^ 1]) + packed[pos + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                Block.unpack(corrupted, table)
    with pytest.raises(CorruptBlockError, match="another frequency table"):
        Block.unpack(packed, FrequencyTable.from_counts(np.ones(7, int)))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragment_encoding_matches_full_text_encoding(name):
    definition = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    expected = Tokenizer.from_str(definition).encode_batch(
        FUZZ_TEXTS, add_special_tokens=False
    )
    encoder = TextEncoder(definition, "<u2")
    for _ in range(2):
        assert split_by_offsets(*encoder(pa.array(FUZZ_TEXTS))) == [
            encoding.ids for encoding in expected
        ]


def test_lossy_vocabulary_preserves_text_boundaries():
    definition = json.loads(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    definition["model"] |= {
        "vocab": {"t": 0, "h": 1, "e": 2, "th": 3},
        "merges": [["t", "h"]],
    }
    lossy_json = json.dumps(definition | {"added_tokens": []})
    expected = Tokenizer.from_str(lossy_json).encode_batch(
        FUZZ_TEXTS, add_special_tokens=False
    )
    assert split_by_offsets(*TextEncoder(lossy_json, "<u2")(pa.array(FUZZ_TEXTS))) == [
        encoding.ids for encoding in expected
    ]


def test_token_files_store_all_documents_in_order(strained, tmp_path):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    output_dir = tmp_path / "tokens"
    write_token_files(
        create_dirty_docs_df(strained, TEXTS),
        str(output_dir),
        tokenizer_path,
        0,
        block_tokens=200,
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = {}
    offset = 0
    for doc_id, text in sorted(TEXTS.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected[doc_id] = (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        offset += len(ids)

    def read_docs(doc_ids=None):
        rows = index_by_id(read_token_files(strained, str(output_dir), doc_ids))
        return {doc_id: tuple(row) for doc_id, row in rows.items()}

    first_file, *other_files = sorted(output_dir.glob("*.rans"))
    (output_dir / "left-by-a-lost-task.rans").write_bytes(first_file.read_bytes())
    assert other_files
    assert read_docs() == expected

    # Corrupt the first block; only reads that touch it should fail.
    first_file.write_bytes(b"????" + first_file.read_bytes()[4:])
    assert read_docs((59, 70)) == {doc_id: expected[doc_id] for doc_id in (59, 70)}
    with pytest.raises(PythonException, match="damaged"):
        read_docs()
    with pytest.raises(FileExistsError):
        write_token_files(
            create_docs_df(strained, {}), str(output_dir), tokenizer_path, 0
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(
        create_docs_df(spark, {}),
        str(tmp_path),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        0,
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
    assert (
        encode_pieces(
            create_docs_df(spark, {}), resolve_tokenizer_path("piece_bpe_32k.model")
        ).count()
        == 0
    )


def test_piece_encoding_and_decoding_match_sentencepiece(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    reference = SentencePieceProcessor(model_file=path)
    expected = {}
    for doc_id, text in TEXTS.items():
        ids = reference.encode(text or "")
        is_lossless = reference.decode(ids) == (text or "")
        expected[doc_id] = (
            doc_id,
            ids,
            len(ids),
            sum(map(reference.is_byte, ids)),
            is_lossless,
            True,
        )
    encoded = index_by_id(encode_pieces(create_dirty_docs_df(spark, TEXTS), path))
    assert {doc_id: tuple(row) for doc_id, row in encoded.items()} == expected

    valid_rows = [row[:2] for row in expected.values()] + [
        (100, [1, 272, 0, 200, 2]),
        (101, [0, 272]),
    ]
    invalid_rows = [(102, None), (103, [272, None, 99_999])]
    decoded_df = decode_pieces(
        spark.createDataFrame(valid_rows + invalid_rows, "doc_id long, ids array<int>"),
        path,
    )
    sanitized_rows = [*valid_rows, (102, []), (103, [272, 0, 0])]
    assert dict(decoded_df.collect()) == {
        doc_id: reference.decode(ids) for doc_id, ids in sanitized_rows
    }


def encode_proto_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def encode_proto_piece(text: str, piece_type: PieceType, score: float = 0) -> bytes:
    score_and_type = b"\x15" + struct.pack("<f", score) + bytes([0x18, piece_type])
    return encode_proto_field(1, encode_proto_field(1, text.encode()) + score_and_type)


def assert_tokenizer_parity(model_proto: bytes, texts: list[str]) -> None:
    reference = SentencePieceProcessor(model_proto=model_proto)
    codec = PieceCodec(model_proto)
    ids, offsets, parity = codec.encode(pa.array(texts))
    assert split_by_offsets(ids, offsets) == reference.encode(texts)
    assert [
        text for text, matches in zip(texts, parity, strict=True) if not matches
    ] == []
    assert codec.decode(ids, offsets).to_pylist() == list(
        map(reference.decode, split_by_offsets(ids, offsets))
    )


def build_unigram_model(byte_fallback: bool, squeeze_spaces: bool) -> bytes:
    """Build a serialized unigram model with synthetic pieces and scores."""
    rng = random.Random(0)
    texts = [
        *"theings.<>0x41",
        SPACE_MARKER,
        "th",
        "he",
        "in",
        "ing",
        "gt",
        f"{SPACE_MARKER}the",
        SPACE_MARKER * 2,
    ]
    pieces = [
        encode_proto_piece("<unk>", PieceType.UNKNOWN),
        encode_proto_piece("<s>", PieceType.CONTROL),
    ]
    pieces += [
        encode_proto_piece(f"<0x{byte:02X}>", PieceType.BYTE)
        for byte in range(256 * byte_fallback)
    ]
    pieces += [
        encode_proto_piece(text, PieceType.NORMAL, -rng.randrange(8, 80) / 8)
        for text in texts
    ]
    trainer_spec = encode_proto_field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
    return (
        b"".join(pieces)
        + trainer_spec
        + encode_proto_field(3, bytes([0x20, squeeze_spaces]))
    )


@pytest.mark.parametrize("options", [None, (True, False), (True, True), (False, False)])
def test_rebuilt_tokenizer_matches_sentencepiece(options):
    model_path = Path(resolve_tokenizer_path("piece_bpe_32k.model"))
    model_proto = build_unigram_model(*options) if options else model_path.read_bytes()
    texts = [text for text in FUZZ_TEXTS if not options or SPACE_MARKER not in text]
    assert_tokenizer_parity(
        model_proto, texts + [f"a{' ' * width}b" for width in range(70)]
    )


@pytest.mark.parametrize("is_unigram", [False, True])
def test_user_defined_symbol_encoding_matches_sentencepiece(is_unigram):
    model_path = Path(resolve_tokenizer_path("piece_bpe_32k.model"))
    model_proto = (
        build_unigram_model(True, False) if is_unigram else model_path.read_bytes()
    )
    symbols = ["<turn>", "<turn>.+", "[sep|1]", "hegt"]
    model_proto += b"".join(
        encode_proto_piece(symbol, PieceType.USER_DEFINED) for symbol in symbols
    )
    fragments = [*symbols, "the", "ing", " ", "<", "t", "漢"]
    texts = ["".join(random.Random(n).choices(fragments, k=n % 12)) for n in range(500)]
    assert_tokenizer_parity(model_proto, texts)


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nmt_nfkc_cf"])
def test_charsmap_normalization_matches_sentencepiece(rule):
    normalizer = SentencePieceNormalizer(
        rule_name=rule,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    fragments = [*" \t\n\xa0\N{EM SPACE}ｔｈｅﬁ①½™漢é", "THE", "ing", "Ⅳ"]
    texts = ["".join(random.Random(n).choices(fragments, k=n % 12)) for n in range(500)]
    assert_tokenizer_parity(
        build_unigram_model(True, True) + normalizer.serialized_model_proto(), texts
    )


def test_parity_mismatch_is_flagged_and_falls_back_to_sentencepiece(monkeypatch):
    model_proto = build_unigram_model(byte_fallback=True, squeeze_spaces=False)
    mismatched_tokenizer = PieceModel.parse(
        build_unigram_model(True, squeeze_spaces=True)
    ).build_tokenizer()
    monkeypatch.setattr(PieceModel, "build_tokenizer", lambda _: mismatched_tokenizer)
    texts = ["the thing", "the   thing"]
    ids, offsets, parity = PieceCodec(model_proto).encode(pa.array(texts))
    assert parity.tolist() == [True, False]
    assert split_by_offsets(ids, offsets) == SentencePieceProcessor(
        model_proto=model_proto
    ).encode(texts)


def test_rejects_truncated_model_file():
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        PieceModel.parse(build_unigram_model(True, False)[:-1])
