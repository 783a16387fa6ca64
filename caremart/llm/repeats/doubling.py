"""Exact substring deduplication (Lee et al., 2022) using distributed prefix doubling.

As in the Manber-Myers algorithm, each pass pairs a suffix's rank with the rank at an offset, sorts
the pairs in Spark, reranks them and doubles the offset. A suffix is discarded once it is unique
(Dementiev et al., 2008) or its tied prefix reaches the length threshold, confirming a repeat. Only
suffixes that start at anchors are ranked (about one in 41 by default), and offsets are measured in
anchors. The exact byte boundaries of each repeat are resolved afterwards by `fringes`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions import alias_columns
from caremart.llm.batches import map_slices
from caremart.llm.corpus import documents, broadcast_if_small
from caremart.llm.repeats.anchors import ANCHOR_SCHEMA, AnchorSampling
from caremart.llm.repeats.fringes import find_repeated_windows
from caremart.llm.storage import short_lived_shuffles
from caremart.llm.ties import rank_duplicate_keys
from caremart.operators.lookup import Lookup
from caremart.operators.relational import union_all
from caremart.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

# Upper bound on the pass count, so `rank * _MAX_PASSES + pass_index` is unique across passes.
_MAX_PASSES = 32
_RANK_PAIR_COLUMNS = ("first_rank", "second_rank", "distance")


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every substring of `length` bytes that occurs more than once in the corpus.

    Text is compared as UTF-8, and matches never cross document boundaries. All occurrences are
    removed, including the first, even if they overlap or are in the same document. Null text is
    treated as empty, and text shorter than `length` is unchanged. Rows with a null ID are dropped
    and the rest are deduplicated by ID, so rows sharing an ID do not match each other. Extra columns
    are ignored. Text of any length is searched in full, and empty input returns no rows.

    Returns `doc_id`, `n_bytes`, the merged `removed` spans (`start`, exclusive `end`) and the
    `kept` bytes. A span boundary may fall inside a multi-byte character.
    """
    if length < 1:
        raise ValueError("The length must be positive")
    spark, texts = docs.sparkSession, documents(docs)
    with short_lived_shuffles(spark):
        spans = materialize_with_cleanup(
            spark, lambda: _find_repeated_spans(texts, AnchorSampling(length))
        )

    def build_substring_sql(start: str, end: str) -> str:
        return f"string(substr(data, coalesce({start}, 0) + 1, {end} - coalesce({start}, 0)))"

    segments_sql = f"transform(removed, (run, at) -> {build_substring_sql('get(removed, at - 1).end', 'run.start')})"
    tail_sql = build_substring_sql("try_element_at(removed, -1).end", "length(data)")
    return (
        texts.join(broadcast_if_small(spans, "sum(size(removed))"), "doc_id", "left")
        .select(
            "doc_id",
            *alias_columns(data="binary(text)", removed="coalesce(removed, array())"),
        )
        .select(
            "doc_id",
            F.length("data").cast("long").alias("n_bytes"),
            "removed",
            *alias_columns(kept=f"binary(concat_ws('', {segments_sql}, {tail_sql}))"),
        )
    )


def _find_repeated_spans(texts: DataFrame, sampling: AnchorSampling) -> DataFrame:
    """Return the merged duplicate spans as `removed`, for each document that has any."""
    ranked = materialize_with_cleanup(
        texts.sparkSession, lambda: _find_confirmed_and_unresolved(texts, sampling)
    )
    confirmed_spans = ranked.filter("group IS NULL").select("doc_id", "start", "end")
    boundary_spans = find_repeated_windows(
        texts, ranked.filter("group IS NOT NULL"), sampling
    )
    spans_by_doc = _merge_spans(confirmed_spans.unionByName(boundary_spans)).groupBy(
        "doc_id"
    )
    return spans_by_doc.agg(
        *alias_columns(removed="sort_array(collect_list(struct(start, end)))")
    )


def _find_confirmed_and_unresolved(
    texts: DataFrame, sampling: AnchorSampling
) -> DataFrame:
    """Return confirmed duplicate spans (null `group`) and the cores of each unresolved `group`."""
    prefixes = _find_duplicate_prefixes(texts, sampling)
    cores = prefixes.filter("is_core").select(
        "group", "doc_id", "start", "end", "is_crowded"
    )
    unresolved_groups = Lookup.materialized(_find_unresolved_groups(prefixes, sampling))
    unresolved_cores = unresolved_groups.matching(
        cores, "group", spread_by=["doc_id", "start"]
    )
    return union_all(
        [unresolved_cores, _merge_spans(prefixes.filter("is_repeat"))],
        fill_missing=True,
    )


def _find_duplicate_prefixes(texts: DataFrame, sampling: AnchorSampling) -> DataFrame:
    """Return the duplicate prefixes from all passes; identical prefixes share a `group`.

    `is_repeat` marks prefixes that reach the length threshold. `is_core` marks the longest prefix
    of a suffix that fits inside every window whose first anchor is that suffix.
    """
    ranks = materialize_with_cleanup(
        texts.sparkSession, lambda: _rank_seeds(texts, sampling)
    )
    is_short = F.col("end") - F.col("start") < sampling.length
    metric_exprs = {
        "n_short": F.count_if(is_short),
        "n_crowded": F.count_if("is_crowded"),
    }
    ranks_by_pass = [ranks]
    metrics = ranks.agg(*alias_columns(**metric_exprs)).first()
    while metrics["n_short"]:
        pairs = _rank_pairs(ranks, 1 << (len(ranks_by_pass) - 1), is_short)
        reranked = rank_duplicate_keys(
            pairs, _RANK_PAIR_COLUMNS, may_be_crowded=metrics["n_crowded"] > 0
        )
        ranks, metrics = materialize_with_metrics(reranked, **metric_exprs)
        ranks_by_pass.append(ranks)
    return union_all(
        [
            ranks.withColumns(
                {
                    "group": F.col("rank") * _MAX_PASSES + pass_index,
                    "is_core": F.shiftright("n_core", pass_index) == 1,
                    "is_repeat": ~is_short,
                }
            )
            for pass_index, ranks in enumerate(ranks_by_pass)
        ]
    )


def _rank_seeds(texts: DataFrame, sampling: AnchorSampling) -> DataFrame:
    eligible_texts = texts.filter(F.octet_length("text") >= sampling.length)
    anchors = map_slices(
        eligible_texts, lambda batches: map(sampling.anchors, batches), ANCHOR_SCHEMA
    )
    suffixes = materialize(anchors).selectExpr(
        "doc_id", "posexplode(arrays_zip(seed, start, n_core)) AS (place, anchor)"
    )
    ranks = rank_duplicate_keys(
        suffixes.select("doc_id", "place", "anchor.*"), ["seed"]
    )
    return ranks.withColumn("end", F.col("start") + sampling.seed)


def _rank_pairs(ranks: DataFrame, offset: int, is_short: Column) -> DataFrame:
    """Pair the rank of each below-threshold prefix with the rank `offset` anchors ahead.

    If any suffix in that range was discarded as unique, the extended prefix is also unique.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("place")

    def lead(column: str) -> Column:
        return F.lead(column, offset).over(doc_window)

    pairs = ranks.select(
        "doc_id",
        "place",
        "start",
        "n_core",
        *alias_columns(
            goes_on=is_short & (lead("place") == F.col("place") + offset),
            end=lead("end"),
            first_rank="rank",
            second_rank=lead("rank"),
            distance=lead("start") - F.col("start"),
        ),
    )
    return pairs.filter("goes_on").drop("goes_on")


def _find_unresolved_groups(prefixes: DataFrame, sampling: AnchorSampling) -> DataFrame:
    """Return the groups with a core whose windows may extend beyond the confirmed repeats."""
    max_lookback = sampling.spacing - 1

    def max_confirmed_end(lookback: int) -> Column:
        window = Window.partitionBy("doc_id").orderBy("start")
        window = window.rangeBetween(Window.unboundedPreceding, -lookback)
        return F.coalesce(
            F.max(F.when(F.col("is_repeat"), F.col("end"))).over(window), F.lit(-1)
        )

    start = F.col("start")
    is_resolved = (max_confirmed_end(max_lookback) >= start) & (
        max_confirmed_end(0) >= start + sampling.length
    )
    return (
        prefixes.filter("is_core OR is_repeat")
        .withColumn("is_settled", is_resolved)
        .filter("is_core AND NOT is_settled")
        .select("group")
        .distinct()
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    max_prev_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.when(F.col("start") > F.coalesce(max_prev_end, F.lit(-1)), True)
        )
        .withColumn("run", F.count("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(*alias_columns(start="min(start)", end="max(end)"))
    )
