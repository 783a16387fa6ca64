from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from caremart.llm.quality_classifier import (
    N_FEATURES,
    fit_linear_svm,
    extract_features,
    log_count_ratios,
    train_classifier,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_docs_df,
    create_dirty_docs_df,
    generate_text,
)

# The synthetic spam uses the same words as the good texts, so only bigrams distinguish them.
SPAM = "click here to win now"
GOOD = "now win to here click"
TEXTS = {
    n: f"{generate_text(n, 15)} {GOOD if n % 3 else SPAM} {generate_text(-n - 1, 9)}"
    for n in range(300)
}
LABELS = [(n, int(n % 3 > 0)) for n in range(200)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int").coalesce(1)


def test_classifies_held_out_texts_and_scores_edge_cases(spark):
    texts = TEXTS | EDGE_CASE_TEXTS | {400: TEXTS[201], 401: generate_text(1, 40_000)}
    docs_df = create_dirty_docs_df(spark, texts)
    dirty_labels = [(None, 1), (1, 1), (201, None), (202, 7), (999, 0)]
    model = train_classifier(
        docs_df, labels(spark, LABELS + dirty_labels), sample_rows=120
    )
    scores = {
        doc_id: row.score for doc_id, row in index_by_id(model.score(docs_df)).items()
    }
    assert scores.keys() == texts.keys()
    assert all((scores[n] > 0.5) == (n % 3 > 0) for n in range(200, 300))
    assert all(0 <= score <= 1 for score in scores.values())
    assert (scores[400], scores[-5]) == (scores[201], scores[-(2**63)])

    counts = np.zeros((2, N_FEATURES))
    for doc_id, label in LABELS:
        counts[label, extract_features(pa.array([TEXTS[doc_id]]))[0]] += 1
    assert np.allclose(model.ratios, log_count_ratios(counts))


@pytest.mark.parametrize(
    ("known", "low", "high"), [([], 0.5, 0.5), ([(0, 0), (3, 0)], 0, 0.4)]
)
def test_scores_reflect_available_labels_when_classes_are_missing(
    spark, known, low, high
):
    docs_df = create_docs_df(spark, TEXTS)
    model = train_classifier(docs_df, labels(spark, known))
    assert all(low <= row.score <= high for row in model.score(docs_df).collect())


def test_empty_input_returns_no_rows(spark):
    empty_df = create_docs_df(spark, {})
    assert (
        train_classifier(empty_df, labels(spark, LABELS)).score(empty_df).count() == 0
    )


def test_repetition_adds_indicator_features_without_new_ngrams():
    features, offsets = extract_features(pa.array(["buy now buy", "", "buy now " * 50]))
    base_features, empty_features, repeated_features = map(
        set, np.split(features, offsets[1:-1])
    )
    assert not empty_features
    assert base_features < repeated_features


def test_coordinate_descent_maximizes_margin():
    points = [(2.0, 1), (5.0, 1), (-2.0, -1), (-7.0, -1)]
    rows = [(np.array([3]), np.array([value])) for value, _ in points]
    weights, bias = fit_linear_svm(
        rows, np.array([label for _, label in points]), cost=10
    )
    assert (weights[3], bias) == pytest.approx((0.5, 0), abs=0.05)
