"""Benchmark contamination detection using a size-partitioned MinHash containment search.

A short item and a long document have very low Jaccard similarity even when the document contains
the whole item, so comparing signatures would miss most leaks. As in containment MinHash (Koslicki
and Zabeti, 2019), only the items are sketched, and every document shingle is tested against the
sketches. As in LSH Ensemble (Zhu et al., 2016), the items are partitioned by size, and each
partition's upper bound sets its sketch length. That length exceeds the number of shingles a match
may lack, so there are no false negatives. Candidates are then verified by exact shingle overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions import alias_columns
from caremart.llm.corpus import documents, broadcast_if_small
from caremart.llm.expressions import let, find_all_matches, word_ngrams
from caremart.operators.lookup import Lookup
from caremart.scratch import materialize, materialize_with_metrics

# Sketch entries in excess of the misses allowed for a match. Using two prevents a single shared
# phrase from producing a candidate.
_MIN_SKETCH_HITS = 2


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Find the benchmark items (`item_id`, `text`) contained in each document.

    A document contains an item if it has at least `percent` of the item's distinct shingles of
    `width` words. Words are lowercased alphanumeric tokens, so punctuation and formatting do not
    hide a leak. A text with fewer words forms one shingle, so such an item only matches a document
    of exactly those words. Null text and text without words match nothing. In both tables, rows
    with a null ID are dropped, rows are deduplicated by ID, and other columns are ignored. Text is
    never truncated, and items with identical text are all reported. An empty corpus returns no
    rows, and an empty benchmark marks every document as clean.

    Returns `doc_id`, `contaminated`, `n_items`, `item_ids` in ascending order and the maximum
    `containment` among them, which is 0 for a clean document.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("The width must be positive and the percentage from 1 to 100")
    corpus = documents(docs)
    items = _build_benchmark_lookup(benchmark, width, percent)
    sketches = Lookup.materialized(_build_item_sketches(items.table, percent))
    candidates = materialize(_candidates(corpus, sketches, width))
    matches = (
        _verified(corpus, candidates, items, width)
        .groupBy("doc_id")
        .agg(
            *alias_columns(
                item_ids="sort_array(collect_list(item_id))",
                containment="max(containment)",
            )
        )
    )
    return corpus.join(matches, "doc_id", "left").select(
        "doc_id",
        *alias_columns(
            contaminated="item_ids IS NOT NULL",
            n_items="bigint(coalesce(array_size(item_ids), 0))",
            item_ids="coalesce(item_ids, array())",
            containment="coalesce(containment, 0D)",
        ),
    )


def _words() -> Column:
    return find_all_matches(F.lower("text"), r"[\p{L}\p{M}\p{N}]+")


def _shingles(width: int) -> Column:
    return F.array_distinct(let(_words(), lambda words: word_ngrams(words, width)))


def _build_benchmark_lookup(benchmark: DataFrame, width: int, percent: int) -> Lookup:
    """Build a lookup of each item's shingles and minimum `overlap`, sized by shingle count."""
    items, metrics = materialize_with_metrics(
        documents(benchmark, key="item_id")
        .select("item_id", _shingles(width).alias("item_shingles"))
        .withColumn("size", F.size("item_shingles").cast("long"))
        .withColumn("overlap", F.expr(f"(size * {percent} + 99) DIV 100")),
        entries="coalesce(sum(size + 1), 0)",
    )
    return Lookup(items, metrics["entries"])


def _build_item_sketches(items: DataFrame, percent: int) -> DataFrame:
    """Build each item's bottom-k hash sketch, with the number of hits required for a match.

    Shingles shared by several items, such as a question template, are ranked last. Otherwise every
    document with that phrase would join to all of those items.
    """
    hashed = items.select(
        "item_id",
        "size",
        "overlap",
        *alias_columns(
            upper_size="shiftleft(1L, int(ceil(log2(size))))",
            hash="explode(transform(item_shingles, shingle -> xxhash64(split(shingle, ' '))))",
        ),
    )
    hash_counts = hashed.groupBy("hash").agg(F.count("*").alias("n_sharing"))
    sketch_size = F.expr(
        f"least(size, upper_size * {100 - percent} DIV 100 + {_MIN_SKETCH_HITS})"
    )
    slot = F.row_number().over(
        Window.partitionBy("item_id").orderBy("n_sharing", "hash")
    )
    return (
        hashed.join(hash_counts, "hash")
        .withColumns(
            {"slot": slot, "hits_needed": sketch_size - F.expr("size - overlap")}
        )
        .filter(F.col("slot") <= sketch_size)
        .select("hash", "item_id", "slot", "overlap", "hits_needed")
    )


def _candidates(corpus: DataFrame, sketches: Lookup, width: int) -> DataFrame:
    """Return the candidate (`doc_id`, `item_id`) pairs that have enough sketch hits."""
    # xxhash64 skips nulls, so this also hashes shingles shorter than `width` correctly.
    shingle_hash = F.xxhash64(
        *(F.get("words", F.col("start") + i) for i in range(width))
    )
    probes = (
        corpus.select("doc_id", _words().alias("words"))
        .withColumn("n_windows", F.greatest(F.size("words") - width + 1, F.lit(1)))
        .withColumn("start", F.expr("explode(sequence(0, n_windows - 1))"))
        .select("doc_id", "n_windows", shingle_hash.alias("hash"))
    )
    return (
        sketches.join(probes, "hash", spread_by=["doc_id"])
        .filter("n_windows >= overlap")
        .groupBy("doc_id", "item_id", "hits_needed")
        .agg(F.size(F.collect_set("slot")).alias("hits"))
        .filter("hits >= hits_needed")
        .select("doc_id", "item_id")
    )


def _verified(
    corpus: DataFrame, candidates: DataFrame, items: Lookup, width: int
) -> DataFrame:
    """Verify candidates by exact shingle overlap and return the matches with their `containment`.

    Each document is shingled once regardless of its number of candidate items, since some are
    copies of a whole benchmark. Only shingles that occur in an item are kept for the comparison.
    """
    item_shingle = F.explode("item_shingles").alias("shingle")
    candidate_shingles = items.join(candidates, "item_id", spread_by=["doc_id"]).select(
        "doc_id", "item_id", "size", "overlap", item_shingle
    )
    candidate_docs = corpus.join(
        broadcast_if_small(candidates.select("doc_id").distinct()), "doc_id"
    )
    doc_shingles = candidate_docs.select(
        "doc_id", F.explode(_shingles(width)).alias("shingle")
    )
    benchmark_shingles = Lookup(
        items.table.select(item_shingle).distinct(), items.row_count
    )
    matched_shingles = benchmark_shingles.matching(
        doc_shingles, "shingle", spread_by=["doc_id"]
    )
    return (
        candidate_shingles.join(matched_shingles, ["doc_id", "shingle"], "left_semi")
        .groupBy("doc_id", "item_id", "size", "overlap")
        .agg(F.count("*").alias("shared"))
        .filter("shared >= overlap")
        .selectExpr("doc_id", "item_id", "shared / size AS containment")
    )
