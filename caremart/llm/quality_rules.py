"""Heuristic quality rules, stored as a table of per-document metrics and failure bitmasks.

`build_quality_metrics` scans the text once. A policy is a mask over the failure bits, so evaluating
another policy or running a rule ablation reads only the narrow metrics table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.functions import alias_columns
from caremart.llm.corpus import documents
from caremart.llm.expressions import let, find_all_matches, word_ngrams
from caremart.scratch import materialize

REPEAT_WINDOW = 8

# Failure condition for each rule. A rule's bit position is its index here, and persisted metrics
# depend on it, so always append new or changed rules at the end.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 50 * n_lines",
    "few_letters": "100 * n_letterless_words > 30 * n_words",
    "shouting": "100 * n_capital_runs > 50 * n_words",
    "tiny_vocabulary": "n_distinct_words * n_distinct_words < 4 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "placeholder_text": "has_placeholder",
    "too_long": "n_words > 100000",
    "few_sentences": "100 * n_sentence_lines < 12 * n_lines",
    "no_stop_words": "n_stop_words < 2",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}

# The most common function words in English, German, French and Spanish.
_STOP_WORDS = """
    the be to of and that have with a in is
    der die das und zu den von nicht mit ist
    le la les de des et un une que est
    el los las y en por con para del se
""".split()


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules used to reject documents."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def violations(self) -> Column:
        """Return `failed_bits` masked to the rules in this policy."""
        return F.col("failed_bits").bitwiseAND(self.mask)


# These rules also reject good books, verse and prose in other languages.
_STRICT_ONLY_RULES = ("too_long", "few_sentences", "no_stop_words")

BASE = Policy(1, ("too_short", "repeated_passages"))
STANDARD = Policy(2, tuple(name for name in RULES if name not in _STRICT_ONLY_RULES))
STRICT = Policy(3, tuple(RULES))
POLICIES = (BASE, STANDARD, STRICT)


def build_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Persist and return `doc_id`, all quality metrics and `failed_bits` for each document.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are not counted. Null
    or empty text scores 0 on every metric and fails `too_short`. Rows with a null ID are dropped,
    the rest are deduplicated by ID, and extra columns are ignored. Text is never truncated, and
    empty input produces an empty table.

    Args:
        path: Output directory, which must not exist. Defaults to the session's scratch directory.
    """
    bitmask_sql = " | ".join(
        f"if({RULES[name]}, {bit}L, 0L)" for name, bit in RULE_BITS.items()
    )
    metrics = _compute_text_metrics(documents(docs)).withColumn(
        "failed_bits", F.expr(bitmask_sql)
    )
    if path is None:
        return materialize(metrics)
    metrics.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add `policy_version` and a `kept` flag that is true for documents that pass the policy."""
    return metrics.withColumns(
        {"policy_version": F.lit(policy.version), "kept": policy.violations() == 0}
    )


def run_rule_ablation(
    metrics: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Measure the effect of each rule on each policy. Empty input returns no rows.

    For each `policy_version` and `rule`, counts the documents that fail the rule (`n_failed`), pass
    the policy (`n_kept`) and pass the policy without the rule (`n_kept_without`), plus the words
    recovered by dropping the rule (`words_regained`). `ever_with` and `always_with` are bitmasks of
    the rules failed by any and by all of the documents that fail this rule, respectively.
    """
    totals = alias_columns(n_docs="count(*)", n_words="sum(n_words)")
    policy_rules = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            F.lit(RULE_BITS[rule]).cast("long").alias("bit"),
            policy.violations().alias("violations"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    mask_counts = (
        metrics.groupBy("failed_bits")
        .agg(*totals)
        .select("*", F.inline(F.array(*policy_rules)))
    )
    return mask_counts.groupBy("policy_version", "rule").agg(
        *alias_columns(
            n_failed="sum(if(violations & bit != 0, n_docs, 0))",
            n_kept="sum(if(violations = 0, n_docs, 0))",
            n_kept_without="sum(if(violations & ~bit = 0, n_docs, 0))",
            words_regained="sum(if(violations = bit, n_words, 0))",
            ever_with="bit_or(if(violations & bit != 0, violations, NULL))",
            always_with="bit_and(if(violations & bit != 0, violations, NULL))",
        )
    )


def _compute_text_metrics(docs: DataFrame) -> DataFrame:
    def count_matches(regex: str) -> Column:
        return F.regexp_count(F.concat(F.lit(" "), "text"), F.lit(regex))

    def count_matching_lines(
        substring_fn: Callable[[Column, Column], Column], regex: str
    ) -> Column:
        return F.size(
            F.filter(
                "lines", lambda line: substring_fn(F.trim(line), F.lit(8)).rlike(regex)
            )
        )

    tokenized = docs.select(
        "doc_id",
        "text",
        find_all_matches("text", r"\S+").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    ).withColumn("vocabulary", F.array_distinct("words"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size("vocabulary"),
        "n_stop_words": F.size(F.array_intersect("vocabulary", F.lit(_STOP_WORDS))),
        "n_letterless_words": count_matches(r"\s[^\s\p{L}]++(?!\S)"),
        "n_capital_runs": count_matches(r"\p{Lu}\p{Lu}+"),
        "n_broken_chars": count_matches(r"\x{FFFD}"),
        "n_bullet_lines": count_matching_lines(F.left, r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching_lines(F.right, r"(\.\.\.|…)\s*$"),
        "n_sentence_lines": count_matching_lines(F.right, r"[.!?\"”。]\s*$"),
    }
    return tokenized.select(
        "doc_id",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        F.col("text").contains("Lorem ipsum").alias("has_placeholder"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the document.

    A hash pre-check rules out most documents. For the rest, the n-grams are sorted and compared
    as strings, so the count is exact and needs no shuffle.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, index - 1)
            next_ngram = F.get(sorted_ngrams, index + 1)
            return (ngram["text"] == prev_ngram["text"]) | (
                ngram["text"] == next_ngram["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, n: acc + n
        )

    def hash_ngrams(hashes: Column, width: int = 1) -> Column:
        def double_width(current: Column) -> Column:
            return F.zip_with(
                current, F.slice(current, width + 1, F.size(current)), _hash_pair
            )

        return (
            hashes
            if width == REPEAT_WINDOW
            else hash_ngrams(let(hashes, double_width), 2 * width)
        )

    ngrams = F.transform(
        word_ngrams(words, REPEAT_WINDOW),
        lambda text, start: F.struct(text.alias("text"), start.alias("start")),
    )
    may_have_duplicates = F.size(F.array_distinct(hash_ngrams(words))) < F.size(words)
    exact_count = let(
        let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return F.when(may_have_duplicates, exact_count).otherwise(0)


def _hash_pair(first: Column, second: Column) -> Column:
    return F.xxhash64(first, second)
