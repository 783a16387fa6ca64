"""Fragment splitting and caching, to tokenize each distinct word once instead of per occurrence."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import batched, islice

import numpy as np
import pyarrow as pa

from caremart.llm.batches import to_binary_array, flatten_bytes, run_start_mask

_MAX_CACHED_FRAGMENT_BYTES = 64
_CONVERSION_BATCH_SIZE = 8192


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the tokenizer's path in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def configure_tokenizer_threads(n_threads: int) -> None:
    """Set the tokenizers library's thread pool size, unless already configured in this process."""
    os.environ.setdefault("RAYON_NUM_THREADS", str(n_threads))
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")


def find_split_points(data: np.ndarray, split_table: np.ndarray) -> np.ndarray:
    """Return the byte offsets that no token can span, using a 256x256 byte pair lookup table."""
    byte_pairs = np.ndarray(max(len(data) - 1, 0), ">u2", data, strides=(1,))
    return np.flatnonzero(split_table.ravel()[byte_pairs]) + 1


class FragmentCache:
    """Memoize a bytes-to-bytes conversion per fragment.

    Concatenating the converted fragments must give the same result as converting the whole input.

    Roughly `capacity` short fragments are cached across calls. The earliest entries tend to be
    the most frequent, so the newer half is evicted when the cache exceeds its capacity.
    """

    def __init__(
        self, convert: Callable[[list[bytes]], list[bytes]], capacity: int = 400_000
    ) -> None:
        self._convert = convert
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def __call__(
        self, data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert flattened rows, split at sorted `split_points`, to flat bytes and row offsets."""
        boundaries = np.insert(
            split_points, np.searchsorted(split_points, offsets), offsets
        )
        boundaries = boundaries[run_start_mask(boundaries)]
        fragments = to_binary_array(data, boundaries).dictionary_encode()
        converted = self._look_up(
            fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        result, result_offsets = flatten_bytes(
            pa.array(converted, pa.large_binary()).take(fragments.indices)
        )
        return result, result_offsets[np.searchsorted(boundaries, offsets)]

    def _look_up(self, fragments: list[bytes]) -> list[bytes]:
        results = list(map(self._known.get, fragments))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        if len(self._known) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        for batch_indices in batched(miss_indices, _CONVERSION_BATCH_SIZE):
            converted = self._convert([fragments[i] for i in batch_indices])
            for i, result in zip(batch_indices, converted, strict=True):
                results[i] = result
                if len(fragments[i]) <= _MAX_CACHED_FRAGMENT_BYTES:
                    self._known[fragments[i]] = result
        return results
