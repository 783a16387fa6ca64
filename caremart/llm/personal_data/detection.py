"""Detect PII spans: extract candidates, apply labelers, fit the label model, and classify.

All text and span processing uses built-in Spark expressions. The models are fitted on corpus-wide
counts of the distinct vote and feature patterns. There are at most 3^4 * 2^5 patterns per PII
type, regardless of corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.functions import alias_columns
from caremart.llm.corpus import documents
from caremart.llm.personal_data.label_model import (
    LabelModel,
    fit_label_model,
    fit_span_classifier,
)
from caremart.llm.personal_data.labelers import (
    BASE_PII_TYPES,
    PII_TYPES,
    LABELERS,
    build_vote_columns,
)
from caremart.llm.spans import RegexSearch, max_preceding_end, find_spans
from caremart.scratch import materialize

_CONTEXT_CHARS = 48

# Candidate features that the classifier uses in addition to the labeler votes.
_SPAN_FEATURES = {
    "is_long": "length(matched) > 14",
    "has_spaces": "contains(matched, ' ')",
    "follows_colon": r"before RLIKE r'[:=]\s*$'",
    "opens_line": r"before RLIKE r'(^|\n)\s*$'",
    "ends_clause": r"after RLIKE r'^([.,;\n]|$)'",
}


@dataclass(frozen=True)
class SpanModel:
    """The fitted label model and classifier weights for one PII type."""

    labels: LabelModel
    weights: np.ndarray

    def probability(self) -> Column:
        bias, *coefs = self.weights.tolist()
        terms = zip((*LABELERS, *_SPAN_FEATURES), coefs, strict=True)
        return 1 / (
            1 + F.exp(-sum((F.col(name) * coef for name, coef in terms), F.lit(bias)))
        )


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return PII spans with `doc_id`, `kind`, `start`, `end`, `probability` and `is_base`.

    Base spans (well-formed email addresses, IP addresses, card numbers and phone numbers) are
    always returned. Any other candidate is returned if its probability is at least `threshold` and
    it is not contained in another span. Null or empty text has no spans. Rows with a null id are
    dropped, duplicate ids count once, and other columns are ignored. Text is never truncated, and
    empty input returns no spans.
    """
    candidates = materialize(label_candidates(docs))
    return classify_spans(candidates, fit_span_models(candidates), threshold)


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return every candidate span with its labeler votes and features, but without its text."""
    char_classes = sorted({pii_type.needs for pii_type in PII_TYPES})
    presence_flags = F.array(
        *(F.col("text").rlike(char_class) for char_class in char_classes)
    )
    searches = [
        RegexSearch(t.name, t.regex, F.col("present")[char_classes.index(t.needs)])
        for t in PII_TYPES
    ]
    texts = documents(docs).withColumn("present", presence_flags)
    span_features = {
        name: f"int({condition})" for name, condition in _SPAN_FEATURES.items()
    }
    return find_spans(texts, "doc_id", searches, _CONTEXT_CHARS).select(
        "doc_id",
        "kind",
        "start",
        "end",
        *alias_columns(**build_vote_columns(), **span_features),
    )


def fit_span_models(candidates: DataFrame) -> dict[str, SpanModel]:
    """Fit a model for each PII type that has candidates."""
    patterns = sorted(
        candidates.groupBy("kind", *LABELERS, *_SPAN_FEATURES).count().collect()
    )
    models = {}
    for kind, rows in groupby(patterns, lambda row: row.kind):
        matrix = np.array([row[1:] for row in rows], dtype=float)
        votes = matrix[:, : len(LABELERS)]
        span_features = matrix[:, len(LABELERS) : -1]
        counts = matrix[:, -1]
        label_model = fit_label_model(votes, counts)
        models[kind] = SpanModel(
            label_model, fit_span_classifier(label_model, votes, span_features, counts)
        )
    return models


def classify_spans(
    candidates: DataFrame, models: dict[str, SpanModel], threshold: float = 0.5
) -> DataFrame:
    """Return the candidates classified as PII. Types without a model keep only their base spans."""
    scores = (
        F.when(F.col("kind") == kind, model.probability())
        for kind, model in models.items()
    )
    return (
        candidates.withColumn("probability", F.coalesce(*scores, F.lit(0.0)))
        .withColumn(
            "is_base", F.col("kind").isin(*BASE_PII_TYPES) & (F.col("form") == 1)
        )
        .filter(F.col("is_base") | (F.col("probability") >= threshold))
        .withColumn("covered", max_preceding_end())
        .filter("is_base OR end > covered")
        .select("doc_id", "kind", "start", "end", "probability", "is_base")
    )
