"""Content-defined suffix sampling, so that identical passages select the same suffixes to rank.

Anchors are minimizers (Roberts et al., 2004): among any `spacing` consecutive positions, the
leftmost one whose k-gram has the smallest hash. Selection depends only on nearby bytes, so two
identical windows have their first anchor at the same offset and agree on subsequent anchors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from caremart.llm.batches import (
    combine_hashes,
    flatten_bytes,
    to_list_array,
    run_start_mask,
)

ANCHOR_SCHEMA = "doc_id long, seed array<long>, start array<int>, n_core array<int>"

_WORD_BYTES = 8
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Chunk size in bytes for computing minimizers; keeps the working set in the CPU cache.
_STRIDE = 1 << 15


@dataclass(frozen=True)
class AnchorSampling:
    """Anchor sampling scheme for detecting duplicate windows of `length` bytes."""

    length: int

    @property
    def spacing(self) -> int:
        """Maximum distance between anchors in bytes; the typical distance is half of this.

        Any spacing with a non-negative `reach` finds the same repeats.
        """
        return max(3 * (self.length - _WORD_BYTES) // 7, 1)

    @property
    def gram(self) -> int:
        """Length in bytes of the k-gram hashed at each position to select minimizers."""
        return min(self.spacing, _WORD_BYTES)

    @property
    def seed(self) -> int:
        """Prefix length for the first ranking pass. Each seed extends at least to the next anchor."""
        return self.spacing + self.gram - 1

    @property
    def reach(self) -> int:
        """Distance past a window's first anchor where its bytes alone determine anchors (its core)."""
        return self.length - self.seed - (self.spacing - 1)

    def anchors(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the `start` offset, `seed` hash and core size of each anchor, per document."""
        data, doc_offsets = flatten_bytes(batch["text"])
        padded = np.concatenate([data, np.zeros(self.seed + _WORD_BYTES, np.uint8)])
        words = np.ndarray(len(data) + self.seed, "<u8", padded, strides=(1,))

        positions = self._minimizers(words, doc_offsets)
        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(0, self.seed, _WORD_BYTES):
            hashes = combine_hashes(
                hashes,
                words[positions + offset] & _leading_bytes_mask(self.seed - offset),
            )

        anchor_bounds = np.searchsorted(positions, doc_offsets)
        anchor_counts = np.diff(anchor_bounds)
        core_ends = np.searchsorted(positions, positions + self.reach, side="right")
        core_ends = np.minimum(core_ends, np.repeat(anchor_bounds[1:], anchor_counts))
        columns = {
            "seed": hashes.view(np.int64),
            "start": (positions - np.repeat(doc_offsets[:-1], anchor_counts)).astype(
                np.int32
            ),
            "n_core": (core_ends - np.arange(len(positions))).astype(np.int32),
        }
        list_arrays = {
            name: to_list_array(values, anchor_bounds)
            for name, values in columns.items()
        }
        return pa.record_batch({"doc_id": batch["doc_id"], **list_arrays})

    def _minimizers(self, words: np.ndarray, doc_offsets: np.ndarray) -> np.ndarray:
        """Return the sorted positions of minimizers whose full seed fits within their document."""
        chunks = [np.zeros(0, np.uint64)]
        doc_lengths = np.diff(doc_offsets)
        n_valid = np.maximum(doc_lengths - self.seed + 1, 0)
        run_lengths = np.column_stack([n_valid, doc_lengths - n_valid]).ravel()
        is_valid_start = np.repeat(
            np.tile([True, False], len(doc_lengths)), run_lengths
        )
        for start in range(0, doc_offsets[-1], _STRIDE):
            stop = min(start + _STRIDE, doc_offsets[-1]) + self.spacing - 1
            minima = (
                words[start:stop] & _leading_bytes_mask(self.gram)
            ) * _HASH_MULTIPLIER & ~_POSITION_MASK
            minima |= np.arange(start, stop, dtype=np.uint64)
            width = 1
            while width < self.spacing:
                step = min(width, self.spacing - width)
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            minimizers = minima[is_valid_start[start : start + _STRIDE]]
            chunks.append(minimizers[run_start_mask(minimizers)] & _POSITION_MASK)
        positions = np.concatenate(chunks).astype(np.int64)
        return positions[run_start_mask(positions) & is_valid_start[positions]]


def _leading_bytes_mask(n_bytes: int) -> np.uint64:
    return np.uint64((1 << 8 * min(n_bytes, _WORD_BYTES)) - 1)
