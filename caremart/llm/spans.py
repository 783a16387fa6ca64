"""Find, summarize and redact text spans using only built-in Spark functions.

A span has a `kind`, a `start` and an exclusive `end`. Offsets are zero-based, in code points.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions import alias_columns
from caremart.llm.corpus import deduplicate_by_id, broadcast_if_small
from caremart.llm.expressions import let, find_all_matches


class RegexSearch(NamedTuple):
    """A Java regex, which must never match an empty string, and a predicate for rows to search."""

    kind: str
    regex: str
    applies: Column


def find_spans(
    texts: DataFrame,
    key_col: str,
    searches: Sequence[RegexSearch],
    context_chars: int = 0,
) -> DataFrame:
    """Find the leftmost non-overlapping matches of each search. `key_col` must be unique per row.

    Returns the key, the span, the `matched` text, and up to `context_chars` characters `before` and
    `after` it, stopping at adjacent matches. Spark's functions do not return all match offsets, so
    they are computed by splitting the text on its matches and taking a running sum of the lengths.
    This takes linear time regardless of the number of matches, and only the matches are shuffled.
    """

    def extract_matches(search: RegexSearch) -> Column:
        matches = F.struct(
            F.lit(search.kind).alias("kind"),
            F.split("text", search.regex).alias("gaps"),
            find_all_matches("text", search.regex).alias("found"),
        )
        return F.when(search.applies & F.col("text").rlike(search.regex), matches)

    match_window = Window.partitionBy(key_col, "kind").orderBy("place")
    cumulative_window = match_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        texts.select(key_col, F.inline(F.array(*map(extract_matches, searches))))
        .filter("kind IS NOT NULL")
        .withColumn("next_gaps", F.expr("slice(gaps, 2, size(found))"))
        .selectExpr(
            key_col,
            "kind",
            "posexplode(arrays_zip(gaps, found, next_gaps)) AS (place, part)",
        )
        .filter("part.found IS NOT NULL")
        .select(
            key_col,
            "kind",
            "place",
            *alias_columns(
                matched="part.found",
                advance="length(part.gaps) + length(part.found)",
                before=f"right(part.gaps, {context_chars})",
                after=f"left(part.next_gaps, {context_chars})",
            ),
        )
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .withColumn("start", F.col("end") - F.length("matched"))
        .select(key_col, "kind", "start", "end", "matched", "before", "after")
    )


def summarize_spans(
    doc_ids: DataFrame,
    spans: DataFrame,
    base_kinds: Sequence[str],
    kinds: Sequence[str],
) -> DataFrame:
    """Aggregate spans, which must have an `is_base` column, into one row per document.

    `spans` lists every span as `kind:start:end`, sorted by start and then by position in `kinds`.
    `base_sha256` is the digest of that list for base spans only, and `n_<kind>` counts base spans.
    """

    def format_spans(span_array: Column) -> Column:
        return F.concat_ws(",", span_array["label"])

    def count_base_spans(kind: str) -> Column:
        n_spans = F.array_size(F.filter(base_spans, lambda span: span["kind"] == kind))
        return F.coalesce(n_spans, F.lit(0)).cast("long").alias(f"n_{kind}")

    span_struct = F.struct(
        "start",
        F.array_position(F.lit(list(kinds)), F.col("kind")),
        F.concat_ws(":", "kind", "start", "end").alias("label"),
        "kind",
        "is_base",
    )
    base_spans = F.filter("found", lambda span: span["is_base"])
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(span_struct)).alias("found")
    )
    return doc_ids.join(spans_by_doc, "doc_id", "left").select(
        "doc_id",
        *map(count_base_spans, base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def max_preceding_end() -> Column:
    """Return the maximum `end` of a document's preceding spans, ordered by start, longest first."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "kind")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.max("end").over(preceding_window), F.lit(0))


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span with a `[KIND]` placeholder, preserving all document columns.

    Overlapping spans collapse into the first span's placeholder. Text without spans, including
    null text, is unchanged.
    """

    def apply_redactions(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(
                utf32_bytes,
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), segment), "UTF-32")

        def redact_span(span: Column) -> Column:
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            preceding_text = slice_text(span["covered"], span["start"])
            return F.when(
                span["start"] >= span["covered"], F.concat(preceding_text, placeholder)
            )

        trailing_text = slice_text(F.array_max("edits.end"), F.length("row.text"))
        return F.concat_ws("", F.transform("edits", redact_span), trailing_text)

    edits = (
        spans.withColumn("covered", max_preceding_end())
        .groupBy("doc_id")
        .agg(
            *alias_columns(
                edits="sort_array(collect_list(struct(start, covered, end, kind)))"
            )
        )
    )
    # UTF-32 uses a fixed four bytes per code point, so slicing needs no scan from the start.
    redacted = let(F.encode(F.make_valid_utf8("row.text"), "UTF-32"), apply_redactions)
    text = F.when(F.col("edits").isNotNull(), redacted).otherwise(F.col("row.text"))
    return (
        deduplicate_by_id(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(broadcast_if_small(edits, "sum(size(edits))"), "doc_id", "left")
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )
