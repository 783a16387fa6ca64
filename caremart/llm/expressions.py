"""Column expressions shared by the operators that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    An expression used inside an array lambda is otherwise re-evaluated for every element.
    """
    return F.transform(F.array(value), body)[0]


def find_all_matches(text: Column | str, regex: str) -> Column:
    """Return all non-overlapping regex matches, from left to right."""
    return F.regexp_extract_all(text, F.lit(regex), 0)


def word_ngrams(words: Column, width: int) -> Column:
    """Return `width`-word n-grams as strings, in order. Shorter non-empty input yields one."""

    def ngram_at(start: Column) -> Column:
        # Inside a lambda, `slice` would copy the whole array for every n-gram.
        return F.concat_ws(" ", *(F.get(words, start + i) for i in range(width)))

    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
    return F.when(F.size(words) > 0, F.transform(starts, ngram_at)).otherwise(words)
