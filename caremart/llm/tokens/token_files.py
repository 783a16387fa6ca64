"""Read and write a tokenized corpus as compressed files that can be decoded in parallel.

The directory contains one corpus-wide frequency table, block files whose names sort in document
order, and a Parquet index with one row per block. Spark commits the index last and readers only
open the files it lists, so orphan files from failed or retried tasks are never read.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, groupby, pairwise
from pathlib import Path
from string import ascii_letters, punctuation
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caremart.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    map_slices,
)
from caremart.llm.corpus import documents
from caremart.llm.storage import (
    to_absolute_path,
    create_folder,
    resolve_filesystem,
    short_lived_shuffles,
)
from caremart.llm.tokens.blocks import Block
from caremart.llm.tokens.fragments import (
    FragmentCache,
    find_split_points,
    configure_tokenizer_threads,
)
from caremart.llm.tokens.rans import FrequencyTable
from caremart.scratch import materialize, temporary_steps
from caremart.shipping import ship_library

_TABLE_FILE = "frequencies.bin"
_INDEX_FOLDER = "index"
_INDEX_SCHEMA = """
    file string, offset long, n_bytes long, start long, n_tokens long, first_doc_id long,
    last_doc_id long
"""
_TOKENS_PER_READER = 32_000_000
_FRAGMENTS_PER_TEXT = 32


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 1 << 21,
) -> None:
    """Tokenize all documents and write the token ids to a new directory, sorted by `doc_id`.

    The only special token added is `end_id` after each document, so null or empty text produces
    just that id. Rows with a null `doc_id` are dropped, the rest are deduplicated by `doc_id`, and
    extra columns are ignored. Text is never truncated, and empty input produces an empty index.

    Args:
        tokenizer_path: Path to a JSON tokenizer definition for the tokenizers library.
        block_tokens: Approximate maximum tokens per block. Documents never span blocks.
    """
    spark = docs.sparkSession
    path = to_absolute_path(path)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = (
        max(max(Tokenizer.from_str(definition).get_vocab().values()), end_id) + 1
    )
    layout = "<u2" if vocab_size <= 1 << 16 else "<u4"
    create_folder(path)

    definition_broadcast = spark.sparkContext.broadcast(definition)
    tokenize = partial(
        _tokenize, definition=definition_broadcast, layout=layout, end_id=end_id
    )
    with temporary_steps(spark), short_lived_shuffles(spark):
        sorted_df = (
            documents(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        )
        schema = "doc_id long, part int, offset long, n_tokens long, ids binary"
        tokenized_df = materialize(
            map_slices(sorted_df, tokenize, schema, slice_bytes=4 << 20)
        )

        table = FrequencyTable.from_counts(_count_ids(tokenized_df, layout, vocab_size))
        filesystem, directory = resolve_filesystem(path)
        with filesystem.open_output_stream(f"{directory}/{_TABLE_FILE}") as stream:
            stream.write(table.to_bytes())

        write = partial(
            _write_blocks,
            path=path,
            layout=layout,
            part_starts=_compute_partition_offsets(tokenized_df),
        )
        block_bytes = block_tokens * np.dtype(layout).itemsize
        index_df = map_slices(tokenized_df, write, _INDEX_SCHEMA, "ids", block_bytes)
        index_df.write.parquet(f"{path}/{_INDEX_FOLDER}")


def read_token_files(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32 bytes).

    Each task decodes its own blocks. A checksum mismatch in any block fails the query.

    Args:
        doc_id_range: Inclusive (min, max) filter on `doc_id`. Blocks outside it are not read.
    """
    ship_library(spark)
    path = to_absolute_path(path)
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/{_INDEX_FOLDER}")
    if doc_id_range:
        index_df = index_df.filter(
            f"last_doc_id >= {doc_id_range[0]} AND first_doc_id <= {doc_id_range[1]}"
        )
    n_tokens = index_df.agg(F.sum("n_tokens")).first()[0] or 0
    n_tasks = max(
        n_tokens // _TOKENS_PER_READER, 2 * spark.sparkContext.defaultParallelism
    )
    tokens_df = (
        index_df.repartitionByRange(n_tasks, "start")
        .sortWithinPartitions("start")
        .mapInArrow(
            partial(_read_blocks, path=path),
            "doc_id long, start long, n_tokens long, ids binary",
        )
    )
    return (
        tokens_df.filter(F.col("doc_id").between(*doc_id_range))
        if doc_id_range
        else tokens_df
    )


class TextEncoder:
    """Encode Arrow strings to flat token ids, word by word when that gives identical results."""

    def __init__(self, definition: str, layout: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._layout = np.dtype(layout)
        self._is_seam = _build_split_table(json.loads(definition))
        self._token_bytes = _token_bytes(self._tokenizer)
        self._memo = FragmentCache(self._encode)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        ids, offsets = self._memo(data, offsets, find_split_points(data, self._is_seam))
        return ids.view(self._layout), offsets // self._layout.itemsize

    def _encode(self, fragments: list[bytes]) -> list[bytes]:
        texts = [fragment.decode(errors="replace") for fragment in fragments]
        ids, offsets = self._encode_joined(texts) or self._encode_each(texts)
        return to_binary_array(ids, offsets).to_numpy(zero_copy_only=False).tolist()

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), self._layout), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encode_joined(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Encode fragments concatenated at safe split points, to reduce per-text overhead.

        Token byte lengths are used to map the ids back to their fragments. Returns None if the
        tokenizer has no safe split points or the token and fragment boundaries do not align.
        """
        if not self._is_seam.any():
            return None
        data, offsets = flatten_bytes(pa.array(texts, pa.large_string()))
        split_mask = np.ones(len(offsets), bool)
        inner_offsets = offsets[1:-1]
        split_mask[1:-1] = ~self._is_seam[data[inner_offsets - 1], data[inner_offsets]]
        split_mask[::_FRAGMENTS_PER_TEXT] = True
        ids, _ = self._encode_each(
            to_binary_array(data, offsets[split_mask]).cast(pa.string()).to_pylist()
        )
        token_byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        id_offsets = np.minimum(np.searchsorted(token_byte_offsets, offsets), len(ids))
        is_aligned = id_offsets[-1] == len(ids) and np.array_equal(
            token_byte_offsets[id_offsets], offsets
        )
        return (ids, id_offsets) if is_aligned else None


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by token id. Assumes a byte-level vocabulary."""
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(token.content.encode())
    return byte_lengths


def _build_split_table(definition: dict) -> np.ndarray:
    """Build a lookup table of the byte pairs that the ByteLevel pre-tokenizer always splits.

    Splits occur where whitespace begins and where punctuation follows a letter. The table is all
    False unless the tokenizer uses a plain ByteLevel configuration.
    """
    split_table = np.zeros((256, 256), bool)
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_plain_byte_level = (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition["model"].get("dropout")
        and not any(token["rstrip"] or token["single_word"] for token in added_tokens)
    )
    if is_plain_byte_level:
        spaces = (
            chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
        )
        word_end_bytes = sorted(
            set(range(0x21, 0xC0)) - {space.encode()[-1] for space in spaces}
        )
        split_table[np.ix_(word_end_bytes, list(b" \t\r\n"))] = True
        split_table[
            np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))
        ] = True
        for token in added_tokens:
            for pair in pairwise(token["content"].encode()):
                split_table[pair] = False
    return split_table


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str, layout: str) -> TextEncoder:
    configure_tokenizer_threads(TaskContext.get().cpus())
    return TextEncoder(definition, layout)


def _tokenize(
    slices: Batches, definition: Broadcast, layout: str, end_id: int
) -> Batches:
    """Tokenize each document, recording its partition (`part`) and token `offset` within it."""
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in slices:
        ids, offsets = _get_worker_encoder(definition.value, layout)(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": np.full(len(batch), partition_id, np.int32),
                "offset": token_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
        )
        token_offset += len(ids)


def _count_ids(tokenized_df: DataFrame, layout: str, vocab_size: int) -> np.ndarray:
    def count_tokens(slices: Batches) -> Batches:
        totals = np.zeros(vocab_size, np.int64)
        for batch in slices:
            totals += np.bincount(
                flatten_bytes(batch["ids"])[0].view(layout), minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts = map_slices(
        tokenized_df.select("ids"), count_tokens, "id long, n long", "ids"
    )
    return _sum_by_index(partial_counts, "id", "n", vocab_size)


def _compute_partition_offsets(tokenized_df: DataFrame) -> np.ndarray:
    return lengths_to_offsets(_sum_by_index(tokenized_df, "part", "n_tokens"))


def _sum_by_index(
    rows: DataFrame, index_col: str, value_col: str, min_length: int = 0
) -> np.ndarray:
    """Sum `value_col` by `index_col` into a dense array on the driver. Indices must be bounded."""
    aggregated = rows.groupBy(index_col).sum(value_col).toArrow()
    indices, sums = (column.to_numpy() for column in aggregated.columns)
    totals = np.zeros(max(indices.max(initial=-1) + 1, min_length), np.int64)
    totals[indices] = sums
    return totals


def _iter_blocks(
    slices: Batches, layout: str, part_starts: np.ndarray
) -> Iterator[tuple[int, Block]]:
    """Yield a task's documents as blocks, keyed by the start offset of their contiguous run."""
    run_start = run_end = None
    for batch in slices:
        ids = flatten_bytes(batch["ids"])[0].view(layout)
        lengths = batch["n_tokens"].to_numpy()
        starts = part_starts[batch["part"].to_numpy()] + batch["offset"].to_numpy()
        doc_ids = batch["doc_id"].to_numpy()
        offsets = lengths_to_offsets(lengths)
        gap_indices = np.flatnonzero(starts[1:] != (starts + lengths)[:-1]) + 1
        for first, end in pairwise([0, *gap_indices, len(batch)]):
            token_ids = ids[offsets[first] : offsets[end]]
            block = Block(
                int(starts[first]), doc_ids[first:end], lengths[first:end], token_ids
            )
            run_start = run_start if block.start == run_end else block.start
            run_end = block.end
            yield run_start, block


def _write_blocks(
    slices: Batches, path: str, layout: str, part_starts: np.ndarray
) -> Batches:
    (filesystem, directory), table = resolve_filesystem(path), _read_frequency_table(
        path
    )
    for start, run_blocks in groupby(
        _iter_blocks(slices, layout, part_starts), lambda item: item[0]
    ):
        file_name = f"{start:020d}-{uuid4().hex[:12]}.rans"
        entries = []
        offset = 0
        with filesystem.open_output_stream(f"{directory}/{file_name}") as stream:
            for _, block in run_blocks:
                n_bytes = stream.write(block.pack(table))
                entries.append(
                    {
                        "file": file_name,
                        "offset": offset,
                        "n_bytes": n_bytes,
                        "start": block.start,
                        "n_tokens": len(block.ids),
                        "first_doc_id": block.doc_ids[0],
                        "last_doc_id": block.doc_ids[-1],
                    }
                )
                offset += n_bytes
        yield pa.RecordBatch.from_pylist(entries)


def _read_blocks(index: Batches, path: str) -> Batches:
    (filesystem, directory), table = resolve_filesystem(path), _read_frequency_table(
        path
    )
    entries = (entry for batch in index for entry in batch.to_pylist())
    for file_name, file_entries in groupby(entries, lambda entry: entry["file"]):
        with filesystem.open_input_file(f"{directory}/{file_name}") as stream:
            for entry in file_entries:
                block = Block.unpack(
                    stream.read_at(entry["n_bytes"], entry["offset"]), table
                )
                offsets = lengths_to_offsets(block.lengths)
                yield pa.record_batch(
                    {
                        "doc_id": block.doc_ids,
                        "start": block.start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(block.ids, offsets),
                    }
                )


def _read_frequency_table(path: str) -> FrequencyTable:
    filesystem, directory = resolve_filesystem(path)
    with filesystem.open_input_file(f"{directory}/{_TABLE_FILE}") as stream:
        return FrequencyTable.from_bytes(stream.read())
