"""Shingle sets and prefix filtering with token-combination signatures (Wang et al., SIGMOD 2016).

A token is a 62-bit shingle hash with its frequency class in the top two bits, so sorting a set
puts its rare tokens first. Tokens of class k are indexed in combinations of k: singly if rare, in
pairs or triples if frequent, which keeps the posting lists of common phrases short. Each class is
partitioned into hash ranges, and only tokens in the same range are combined, so there are few
combinations per token regardless of set size.

Two sets that share no combination have at most k - 1 common tokens in each range of class k.
Every additional token in a range is therefore a mismatch: a token missing from the other set. The
prefix is extended until it implies more mismatches than the similarity threshold allows.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caremart.llm.batches import (
    lengths_to_offsets,
    combine_hashes,
    distinct,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    hash_words,
)

# Minimum document frequencies for indexing a token in pairs and in triples, respectively.
CLASS_FREQUENCY_THRESHOLDS = (8, 256)

_CLASS_SHIFT = 62
_CLASS_TABLE_SIZE = 1 << 23
# Number of tokens a range can hold without forming a combination, summed over all classes.
_UNCOMBINED = sum(range(len(CLASS_FREQUENCY_THRESHOLDS) + 1))


def build_shingle_sets(
    texts: pa.Array, width: int, class_table: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the sorted, distinct tokens of each text.

    A text with fewer than `width` words yields one token, or none if it has no words.
    """
    word_hashes, word_offsets = hash_words(pc.ascii_lower(texts))
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)

    # Zero-pad between texts so that a short text still fills one shingle.
    padded = np.zeros(len(word_hashes) + width * (len(texts) + 1), np.uint64)
    padded[
        np.arange(len(word_hashes)) + width * offsets_to_row_indices(word_offsets)
    ] = word_hashes
    hashes = padded[:-width]
    for offset in range(1, width):
        hashes = combine_hashes(hashes, padded[offset : offset - width])
    starts = concat_ranges(
        word_offsets[:-1] + width * np.arange(len(texts)), n_shingles
    )
    tokens = hashes[starts] >> np.uint64(64 - _CLASS_SHIFT)

    if class_table is not None:
        tokens |= class_table[_class_table_indices(tokens)].astype(
            np.uint64
        ) << np.uint64(_CLASS_SHIFT)
    return [
        distinct(tokens[start:end])
        for start, end in pairwise(lengths_to_offsets(n_shingles).tolist())
    ]


def build_class_table(tokens: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Build a fixed-size lookup table from token to zero-based frequency class.

    Colliding tokens take the higher class. The class assignment never changes which pairs match.
    """
    table = np.zeros(_CLASS_TABLE_SIZE, np.uint8)
    classes = np.searchsorted(
        CLASS_FREQUENCY_THRESHOLDS, frequencies, side="right"
    ).astype(np.uint8)
    np.maximum.at(table, _class_table_indices(tokens), classes)
    return table


def compute_prefix_signatures(
    tokens: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's prefix signatures and the overlap upper bound (`room`) for each.

    Sets that meet the `percent` similarity threshold share a signature. Their overlap is at most
    either set's bound for the first signature they share.
    """
    size = len(tokens)
    min_overlap = -(-size * percent // 100)
    prefix_len = min(size - min_overlap + 1, size)
    if not size or tokens[prefix_len - 1] >> _CLASS_SHIFT == 0:
        return tokens[:prefix_len], size - np.arange(prefix_len)

    # Both sets must use the same hash ranges, so cover every magnitude the smaller set could have.
    magnitudes = range(min_overlap.bit_length() - 1, size.bit_length())
    range_counts = {
        ((percent << magnitude) - 1) // (100 * _UNCOMBINED) for magnitude in magnitudes
    }
    results = [
        _hash_prefix_combinations(tokens, prefix_len, n_ranges)
        for n_ranges in range_counts
    ]
    signatures, mismatches = map(np.concatenate, zip(*results, strict=True))
    order = np.lexsort((mismatches, signatures))
    order = order[run_start_mask(signatures[order])]
    return signatures[order], size - mismatches[order]


def parity_bitmap(tokens: np.ndarray) -> bytes:
    """Encode a set as its size followed by the parity of the token count in each hash bin.

    The number of bins is a power of two.
    """
    n_bins = max(4 << len(tokens).bit_length(), 64)
    is_odd = np.bincount(tokens.view(np.int64) & (n_bins - 1), minlength=n_bins) & 1
    return np.uint64(len(tokens)).tobytes() + np.packbits(is_odd.astype(bool)).tobytes()


def may_be_similar(one: bytes, other: bytes, percent: int) -> bool:
    """Return False only if the bitmaps prove similarity is below `percent` (Sandes et al., 2020).

    Each differing bit implies at least one token in the symmetric difference of the sets.
    """
    shorter, longer = sorted(
        (np.frombuffer(bitmap, np.uint64) for bitmap in (one, other)), key=len
    )
    folded = np.bitwise_xor.reduce(longer[1:].reshape(-1, len(shorter) - 1))
    hamming_distance = int(np.bitwise_count(folded ^ shorter[1:]).sum())
    return (100 + percent) * hamming_distance <= (100 - percent) * int(
        shorter[0] + longer[0]
    )


def _hash_prefix_combinations(
    tokens: np.ndarray, prefix_len: int, n_ranges: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each token combination in the prefix and the mismatch count before it."""
    n_extra = (tokens >> np.uint64(_CLASS_SHIFT)).astype(np.int64) * (n_ranges > 0)
    leading_bits = (tokens >> np.uint64(32)).astype(np.int64)
    is_range_start = run_start_mask(leading_bits * n_ranges >> (_CLASS_SHIFT - 32))
    positions = np.arange(len(tokens))
    range_start = np.maximum.accumulate(positions * is_range_start)

    # Build each combination from its last token, adding one earlier token in the range per step.
    min_positions = np.flatnonzero(positions - range_start >= n_extra)[:prefix_len]
    hashes = tokens[min_positions]
    mismatches = np.arange(len(min_positions))
    combinations = []
    for n_added in range(len(CLASS_FREQUENCY_THRESHOLDS) + 1):
        is_complete = n_extra[min_positions] == n_added
        combinations.append((hashes[is_complete], mismatches[is_complete]))
        n_choices = (min_positions - range_start[min_positions]) * ~is_complete
        min_positions = concat_ranges(range_start[min_positions], n_choices)
        hashes = combine_hashes(np.repeat(hashes, n_choices), tokens[min_positions])
        mismatches = np.repeat(mismatches, n_choices)
    return tuple(map(np.concatenate, zip(*combinations, strict=True)))


def _class_table_indices(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64) & (_CLASS_TABLE_SIZE - 1)
