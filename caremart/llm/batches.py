"""NumPy utilities for processing Arrow text batches in size-bounded slices.

Variable-length values are stored in a flat array, where row i spans `offsets[i]:offsets[i + 1]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from caremart.shipping import ship_library

type Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 16


def map_slices(
    rows: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    sized_by: str = "text",
    slice_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply `func` via `mapInArrow` to slices with about `slice_bytes` of the `sized_by` column.

    Rows are never split. Spark's Arrow batch size is also lowered unless the session sets it.
    Workers are reused across tasks, so each task ends by releasing unused memory to the OS.
    """
    ship_library(rows.sparkSession)
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)

    def slice_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            sizes = (
                pc.binary_length(batch[sized_by]).fill_null(0).to_numpy() + _ROW_BYTES
            )
            offsets = lengths_to_offsets(sizes)
            splits = np.linspace(
                0, offsets[-1], max(round(offsets[-1] / slice_bytes), 1) + 1
            )
            for start, end in pairwise(np.unique(np.searchsorted(offsets, splits))):
                yield batch.slice(start, end - start)

    def process_partition(batches: Batches) -> Batches:
        yield from func(slice_batches(batches))
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order; much faster than `np.unique` for integers."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the row offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's values into a single binary value."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the 64-bit word hashes and row offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    return hashes[codes[is_word]], offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Update each sequence hash with one more value, using SplitMix64."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
    mixed ^= np.asarray(values, np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))
