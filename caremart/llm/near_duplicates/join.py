"""Group near-duplicate documents by the Jaccard similarity of their shingle sets.

Documents that share a signature form a bucket, and every similar pair shares at least one bucket.
Comparing all pairs in a bucket would be quadratic for a large group of duplicates, and is not
needed to find the connected components:

1. Deduplicate identical sets, keeping one representative.
2. Compare each bucket member only with the bucket's pivot, its most typical member.
3. Skip buckets whose members are now all connected. In the rest, compare members outside the
   largest component with members of other components. Most of these pairs are false positives,
   which a compact bitmap filter prunes before any text is shuffled.

Every edge that could merge two components is checked, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from caremart.functions import alias_columns
from caremart.llm.batches import (
    Batches,
    lengths_to_offsets,
    to_list_array,
    map_slices,
    run_start_mask,
)
from caremart.llm.corpus import documents, broadcast_if_small
from caremart.llm.near_duplicates.signatures import (
    CLASS_FREQUENCY_THRESHOLDS,
    build_class_table,
    may_be_similar,
    parity_bitmap,
    compute_prefix_signatures,
    build_shingle_sets,
)
from caremart.llm.storage import short_lived_shuffles
from caremart.llm.ties import rank_duplicate_keys
from caremart.operators.graph import connected_components
from caremart.operators.lookup import Lookup
from caremart.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)
from caremart.sizing import SINGLE_TASK_ROWS

_PROFILE_SCHEMA = """
    doc_id long, size int, digest binary, bitmap binary, signature array<long>, room array<int>
"""
# Number of tokens a task buffers before counting the recurring ones.
_TOKENS_PER_COUNT_CHUNK = 4_000_000
# Maximum number of tokens classified as frequent. Affects performance only, never the result.
_MAX_FREQUENT_TOKENS = 1_000_000
# Bytes of text that count as one narrow row when estimating broadcast size.
_BYTES_PER_ROW = 8


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the minimum `doc_id` in its group.

    Text is split on ASCII whitespace, with A to Z lowercased. Each document is represented by its
    set of `width`-word shingles; a shorter text yields one shingle. Two documents match if their
    Jaccard similarity is at least `percent` percent, and matches are grouped transitively. Null or
    blank text has an empty set and no matches. Rows with a null id are dropped, duplicate ids count
    once, and other columns are ignored. Text is never truncated, and empty input returns no rows.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("The width must be positive and the percentage from 1 to 100")
    with short_lived_shuffles(docs.sparkSession):
        return materialize_with_cleanup(
            docs.sparkSession, _SimilarityJoin(documents(docs), width, percent).groups
        )


class _SimilarityJoin:
    def __init__(self, texts: DataFrame, width: int, percent: int) -> None:
        self.spark = texts.sparkSession
        self.texts = texts
        self.width = width
        self.percent = percent

    def groups(self) -> DataFrame:
        profiles = self._with_representatives(self._profiles())
        members = materialize(
            _get_bucket_members(profiles.filter("doc_id = representative"))
        )

        pivot_pairs = materialize(self._candidates(members, "pivot", "member"))
        edges = materialize(self._verified(pivot_pairs))
        components = _find_components(edges)

        cross_pairs = self._candidates(
            _get_cross_component_pairs(members, components), "outsider", "member"
        )
        unverified, metrics = materialize_with_metrics(
            cross_pairs.join(pivot_pairs, ["a", "b"], "left_anti")
        )
        if metrics["row_count"]:
            bitmap_filter = partial(_check_bitmap_similarity, percent=self.percent)
            candidates = _filter_pairs(
                unverified, profiles.select("doc_id", "bitmap"), bitmap_filter
            )
            unverified, metrics = materialize_with_metrics(candidates)
        if metrics["row_count"]:
            components = _find_components(edges.unionByName(self._verified(unverified)))

        labeled = profiles.join(components, F.expr("representative = node"), "left")
        return labeled.select(
            "doc_id",
            *alias_columns(
                n_shingles="bigint(size)",
                component_id="coalesce(component, representative)",
            ),
        )

    def _profiles(self) -> DataFrame:
        """Compute each set's size, digest, bitmap and signatures using a global token order."""
        count_tokens = partial(_count_recurring_tokens, width=self.width)
        frequent_tokens = (
            map_slices(
                self.texts.select("text"), count_tokens, "token long, n_docs long"
            )
            .groupBy("token")
            .agg(F.sum("n_docs").alias("n_docs"))
            .filter(F.col("n_docs") >= CLASS_FREQUENCY_THRESHOLDS[0])
        )
        frequent_tokens, metrics = materialize_with_metrics(frequent_tokens)
        if metrics["row_count"] > _MAX_FREQUENT_TOKENS:
            frequent_tokens = frequent_tokens.orderBy(F.desc("n_docs"), "token").limit(
                _MAX_FREQUENT_TOKENS
            )
        class_table = build_class_table(
            *(column.to_numpy() for column in frequent_tokens.toArrow().columns)
        )
        broadcast_table = self.spark.sparkContext.broadcast(class_table)
        width, percent = self.width, self.percent

        def profile_slices(slices: Batches) -> Batches:
            return (
                _build_profiles(batch, width, percent, broadcast_table.value)
                for batch in slices
            )

        return materialize(map_slices(self.texts, profile_slices, _PROFILE_SCHEMA))

    @staticmethod
    def _with_representatives(profiles: DataFrame) -> DataFrame:
        duplicates = (
            profiles.filter("size > 0")
            .groupBy("digest")
            .agg(*alias_columns(representative="min(doc_id)", n_copies="count(*)"))
            .filter("n_copies > 1")
            .drop("n_copies")
        )
        joined = Lookup.materialized(duplicates).join(
            profiles, "digest", how="left", spread_by=["doc_id"]
        )
        return joined.withColumn(
            "representative", F.coalesce("representative", "doc_id")
        )

    def _candidates(self, pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
        """Return distinct pairs whose overlap upper bound (`room`) meets the Jaccard threshold."""
        max_overlap = f"least({left_col}.room, {right_col}.room)"
        total_size = f"bigint({left_col}.size) + {right_col}.size"
        ids = f"{left_col}.doc_id, {right_col}.doc_id"
        return (
            pairs.filter(
                f"{100 + self.percent}L * {max_overlap} >= {self.percent} * ({total_size})"
            )
            .select(*alias_columns(a=f"least({ids})", b=f"greatest({ids})"))
            .filter("a != b")
            .distinct()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs (`a`, `b`) whose exact Jaccard similarity meets the threshold."""
        exact_filter = partial(
            _check_exact_similarity, width=self.width, percent=self.percent
        )
        return _filter_pairs(pairs, self.texts, exact_filter)


def _filter_pairs(
    pairs: DataFrame,
    values: DataFrame,
    predicate: Callable[[pa.Array, pa.Array], list[bool]],
) -> DataFrame:
    """Filter pairs by applying `predicate` to the values of both documents.

    `values` must have a `doc_id` column followed by one string or binary column.
    """

    def filter_slices(slices: Batches) -> Batches:
        return (
            batch.select(["a", "b"]).filter(predicate(batch["one"], batch["value"]))
            for batch in slices
        )

    ids = broadcast_if_small(
        pairs.selectExpr("explode(array(a, b)) AS doc_id").distinct()
    )
    referenced_values, metrics = materialize_with_metrics(
        values.toDF("doc_id", "value").join(ids, "doc_id", "left_semi"),
        weight=f"coalesce(sum(octet_length(value) DIV {_BYTES_PER_ROW} + 1), 0)",
    )
    lookup = Lookup(referenced_values, metrics["weight"])
    with_left = lookup.join(pairs, "a", spread_by=["b"]).withColumnRenamed(
        "value", "one"
    )
    with_both = lookup.join(with_left, "b", spread_by=["a"], origin=pairs)
    return map_slices(with_both, filter_slices, "a long, b long", sized_by="value")


def _get_bucket_members(profiles: DataFrame) -> DataFrame:
    """Return each `member` with its bucket's `pivot`, skipping single-member buckets.

    The pivot is the member with the fewest rarer tokens before the signature, which is typically
    the original in a group of near-duplicates.
    """
    entries = profiles.selectExpr(
        "doc_id", "size", "inline(arrays_zip(signature, room))"
    )
    member = F.struct("doc_id", "size", "room")
    pivot = F.min(
        F.struct(F.expr("size - room").alias("lacking"), "doc_id", "size", "room")
    )
    return rank_duplicate_keys(
        entries, ["signature"], pivot=pivot, n_members=F.count("*")
    ).select(
        "pivot",
        *alias_columns(
            bucket="rank", member=member, is_pair="n_members = 2 AND NOT is_crowded"
        ),
    )


def _find_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` to its `component`, identified by the minimum node id."""
    labels = connected_components(edges).withColumnRenamed("component", "label")
    min_ids = Lookup.materialized(
        labels.groupBy("label").agg(F.min("node").alias("component"))
    )
    return broadcast_if_small(
        min_ids.join(labels, "label", spread_by=["node"]).drop("label")
    )


def _get_cross_component_pairs(members: DataFrame, components: DataFrame) -> DataFrame:
    """Pair each `outsider` with every `member` of a different component in the same bucket.

    An outsider is a member outside the bucket's largest component. The join key is salted to
    spread each bucket over as many tasks as its pair count requires.
    """
    labeled = (
        members.filter("NOT is_pair")
        .join(components, F.expr("member.doc_id = node"), "left")
        .selectExpr(
            "bucket", "member", "coalesce(component, member.doc_id) AS component"
        )
    )
    rows_per_task = SINGLE_TASK_ROWS.of(members.sparkSession)
    unresolved_buckets = (
        labeled.groupBy("bucket", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("bucket")
        .agg(
            *alias_columns(
                largest="max_by(component, n)",
                ways=f"least(ceil(sum(n) / {rows_per_task} * (sum(n) - max(n))), sum(n))",
            )
        )
        .filter("ways > 0")
    )
    unresolved = materialize(
        Lookup.materialized(unresolved_buckets).join(
            labeled, "bucket", spread_by=["member"]
        )
    )
    outsiders = unresolved.filter("component != largest").select(
        "bucket",
        *alias_columns(
            outsider="member", home="component", way="explode(sequence(0, ways - 1))"
        ),
    )
    salted = unresolved.withColumn(
        "way", F.pmod(F.xxhash64("member.doc_id"), F.col("ways"))
    )
    return outsiders.join(salted, ["bucket", "way"]).filter(
        "component = largest OR component < home"
    )


def _count_recurring_tokens(slices: Batches, width: int) -> Batches:
    """Yield document frequencies for tokens that recur within a chunk of a task's input.

    Summing over all chunks gives a lower bound that is close for frequent tokens, the only ones
    that matter here, and avoids shuffling the rest.
    """

    def count_chunk(shingle_sets: list[np.ndarray]) -> pa.RecordBatch:
        tokens = np.concatenate(shingle_sets).view(np.int64)
        tokens.sort()
        duplicates = tokens[~run_start_mask(tokens)]
        starts = np.flatnonzero(run_start_mask(duplicates))
        n_docs = np.diff(starts, append=len(duplicates)) + 1
        return pa.record_batch({"token": duplicates[starts], "n_docs": n_docs})

    buffer: list[np.ndarray] = []
    for batch in slices:
        buffer.append(np.concatenate(build_shingle_sets(batch["text"], width)))
        if sum(map(len, buffer)) >= _TOKENS_PER_COUNT_CHUNK:
            yield count_chunk(buffer)
            buffer = []
    if buffer:
        yield count_chunk(buffer)


def _build_profiles(
    batch: pa.RecordBatch, width: int, percent: int, class_table: np.ndarray
) -> pa.RecordBatch:
    sets = build_shingle_sets(batch["text"], width, class_table)
    signatures, max_overlaps = zip(
        *(compute_prefix_signatures(tokens, percent) for tokens in sets), strict=True
    )
    offsets = lengths_to_offsets([len(doc_signatures) for doc_signatures in signatures])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "size": pa.array(map(len, sets), pa.int32()),
            "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
            "bitmap": pa.array(map(parity_bitmap, sets), pa.binary()),
            "signature": to_list_array(
                np.concatenate(signatures).view(np.int64), offsets
            ),
            "room": to_list_array(
                np.concatenate(max_overlaps).astype(np.int32), offsets
            ),
        }
    )


def _check_bitmap_similarity(
    ones: pa.Array, others: pa.Array, percent: int
) -> list[bool]:
    return list(
        map(
            partial(may_be_similar, percent=percent),
            ones.to_pylist(),
            others.to_pylist(),
        )
    )


def _check_exact_similarity(
    ones: pa.Array, others: pa.Array, width: int, percent: int
) -> list[bool]:
    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * overlap >= percent * (len(left) + len(right) - overlap)

    return list(
        map(
            is_similar,
            build_shingle_sets(ones, width),
            build_shingle_sets(others, width),
        )
    )
