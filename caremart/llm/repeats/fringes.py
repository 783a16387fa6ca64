"""Resolve the exact byte boundaries of repeats, which sampled suffix ranks cannot determine.

Anchors with identical cores form a group. A window around a core is a duplicate if and only if
another member of the group has the same flanks (the bytes before and after its core) at the same
`split`, the offset of the anchor within the window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions import alias_columns
from caremart.llm.batches import flatten_bytes, run_start_mask
from caremart.llm.repeats.anchors import AnchorSampling
from caremart.llm.ties import rank_duplicate_keys
from caremart.operators.relational import union_all
from caremart.scratch import materialize

_CORES_PER_BUCKET = 20_000
# Overlapping flanks can exceed the corpus size, so process buckets in batches to limit disk usage.
_TURNS = 2


def find_repeated_windows(
    texts: DataFrame, cores: DataFrame, sampling: AnchorSampling
) -> DataFrame:
    """Return spans (`doc_id`, `start`, `end`) covering exactly the repeated windows around cores.

    Args:
        cores: Complete groups, with columns `doc_id`, `start`, `end`, `group` and `is_crowded`.
    """
    n_cores, n_skewed = cores.selectExpr("count(*)", "count_if(is_crowded)").first()
    bucket_id = F.pmod(
        F.xxhash64("group"), F.lit(n_cores // _CORES_PER_BUCKET + _TURNS)
    )

    def process_bucket(bucket: pa.Table) -> pa.Table:
        return _compare_flanks(bucket, sampling)

    span_dfs = []
    for batch_index in range(_TURNS):
        batch_cores = cores.filter("NOT is_crowded").filter(
            bucket_id % _TURNS == batch_index
        )
        buckets = _with_flanks(texts, batch_cores, sampling).groupBy(bucket_id)
        span_dfs.append(
            materialize(
                buckets.applyInArrow(process_bucket, "doc_id long, start int, end int")
            )
        )
    if n_skewed:
        skewed_cores = _with_flanks(texts, cores.filter("is_crowded"), sampling)
        span_dfs.append(_rank_windows(materialize(skewed_cores), sampling))
    return union_all(span_dfs)


def _with_flanks(
    texts: DataFrame, cores: DataFrame, sampling: AnchorSampling
) -> DataFrame:
    """Add the padded bytes `before` and `after` each core, and the range of valid splits.

    The core count grows in proportion to the suffix count, so this always uses a shuffle join.
    """
    length = sampling.length
    spacing = sampling.spacing
    cores_by_doc = cores.groupBy("doc_id").agg(
        *alias_columns(cores="collect_list(struct(start, end, group))")
    )
    return (
        texts.join(cores_by_doc, "doc_id")
        .selectExpr("doc_id", "binary(text) AS data", "cores")
        .selectExpr("doc_id", "data", "inline(cores)")
        .withColumn("last_split", F.least("start", F.lit(spacing - 1)))
        .select(
            "doc_id",
            "start",
            "end",
            "group",
            "last_split",
            *alias_columns(
                first_split=f"greatest(start + {length} - length(data), 0)",
                before=f"lpad(substr(data, start - last_split + 1, last_split), {spacing}, x'00')",
                after=f"rpad(substr(data, end + 1, start + {length} - end), "
                f"{length - sampling.seed + 1}, x'00')",
            ),
        )
        .filter("first_split <= last_split")
    )


def _rank_windows(cores: DataFrame, sampling: AnchorSampling) -> DataFrame:
    """Find duplicate windows with a Spark sort, for skewed groups too large for a single task.

    Cores with identical flanks match at every split, so only one of them is exploded into windows.
    """
    length = sampling.length
    key_cols = ["group", "flanks"]
    hash_input_sql = "before, after, binary(first_split || '-' || last_split)"
    cores = cores.withColumn("flanks", F.expr(f"unhex(md5(concat({hash_input_sql})))"))
    full_span_cols = alias_columns(
        start="start - last_split", end=f"start - first_split + {length}"
    )
    exact_duplicates = rank_duplicate_keys(
        cores.select("doc_id", *key_cols, *full_span_cols), key_cols
    )

    before_sql = f"substr(before, {sampling.spacing} - split + 1, split)"
    after_sql = f"substr(after, 1, start - split + {length} - end)"
    window_cols = alias_columns(
        start="start - split",
        end=f"start - split + {length}",
        flanks=f"unhex(md5(concat({before_sql}, {after_sql})))",
    )
    windows = (
        materialize(cores.dropDuplicates(key_cols))
        .selectExpr("*", "explode(sequence(first_split, last_split)) AS split")
        .select("doc_id", "group", "split", *window_cols)
    )
    duplicates = exact_duplicates.unionByName(
        rank_duplicate_keys(windows, [*key_cols, "split"])
    )
    return duplicates.select("doc_id", "start", "end")


def _compare_flanks(cores: pa.Table, sampling: AnchorSampling) -> pa.Table:
    start, end, group, first_split, last_split = (
        cores[name].to_numpy()
        for name in ("start", "end", "group", "first_split", "last_split")
    )
    before, after = (
        flatten_bytes(cores[name].combine_chunks())[0].reshape(len(cores), -1)
        for name in ("before", "after")
    )
    left = _SortedFlanks(group, before[:, ::-1])
    right = _SortedFlanks(group, after)
    n_flank_bytes = sampling.length - (end - start)

    min_split, max_split = np.full((2, len(cores)), -1, np.int32)
    for split in range(sampling.spacing):
        valid_rows = np.flatnonzero((first_split <= split) & (split <= last_split))
        n_before = np.full(len(cores), split)
        window_keys = left.classes(n_before) * len(cores) + right.classes(
            n_flank_bytes - n_before
        )
        _, inverse, counts = np.unique(
            window_keys[valid_rows], return_inverse=True, return_counts=True
        )
        duplicate_rows = valid_rows[counts[inverse] > 1]
        max_split[duplicate_rows] = split
        min_split[duplicate_rows[min_split[duplicate_rows] < 0]] = split

    # Windows around the same anchor overlap, so the outermost two cover all those in between.
    spans = {"start": start - max_split, "end": start - min_split + sampling.length}
    return pa.table({"doc_id": cores["doc_id"], **spans}).filter(max_split >= 0)


class _SortedFlanks:
    """Byte strings sorted within each group, with a longest common prefix (LCP) array."""

    def __init__(self, group: np.ndarray, flanks: np.ndarray) -> None:
        width = flanks.shape[1]
        self._order = np.lexsort(
            (np.ascontiguousarray(flanks).view(f"S{width}")[:, 0], group)
        )
        sorted_flanks = flanks[self._order]
        mismatches = sorted_flanks != np.roll(sorted_flanks, 1, axis=0)
        self._shared = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), width
        )
        self._shared[run_start_mask(group[self._order])] = -1

    def classes(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Assign equivalence class IDs to rows by group and first `prefix_lengths` bytes."""
        class_ids = np.empty(len(self._order), np.int64)
        class_ids[self._order] = (
            np.cumsum(self._shared < prefix_lengths[self._order]) - 1
        )
        return class_ids
