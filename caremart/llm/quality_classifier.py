"""Text quality classifier using an SVM with Naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by its set of hashed word unigrams and bigrams. Each binary feature is
scaled by its log-count ratio between the classes, using counts that Spark aggregates over all
labeled texts. A linear hinge-loss model is then fitted by dual coordinate descent (Hsieh et al.,
2008) on a bounded sample, and calibrated by Platt scaling on cross-validated margins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremart.llm.batches import (
    Batches,
    lengths_to_offsets,
    combine_hashes,
    distinct,
    to_list_array,
    map_slices,
    offsets_to_row_indices,
    concat_ranges,
    hash_words,
)
from caremart.llm.corpus import documents, deduplicate_by_id, broadcast_if_small
from caremart.llm.logistic import fit_logistic, sigmoid

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS

_REPEAT_STEPS = 32
_FOLDS = 3
_MOST_EPOCHS, _TOLERANCE = 30, 0.1


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size depends only on `N_FEATURES`."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    calibration: tuple[float, float] = (0.0, 1.0)

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each text's signed margin from its scaled, L2-normalized features."""
        row_indices = offsets_to_row_indices(offsets)
        n_texts = len(offsets) - 1
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(row_indices, values * values, n_texts))
        dot_products = np.bincount(
            row_indices, values * self.weights[features], n_texts
        )
        return dot_products / np.where(norms > 0, norms, 1) + self.bias

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id` and `score`, the probability that its label is 1.

        The score depends only on the text, which is never truncated, so identical texts get
        identical scores. Null or blank text is scored from the bias alone. Rows with a null id are
        dropped, duplicate ids count once, and empty input returns no rows.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_slices(slices: Batches) -> Batches:
            intercept, slope = broadcast_model.value.calibration
            for batch in slices:
                scores = sigmoid(
                    intercept
                    + slope
                    * broadcast_model.value.margins(*extract_features(batch["text"]))
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        return map_slices(documents(docs), score_slices, "doc_id long, score double")


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    sample_bytes: int = 32 << 20,
    cost: float = 1.0,
) -> QualityModel:
    """Train a classifier on the documents labeled 0 or 1 in `labels` (`doc_id`, `label`).

    Other label values, including null, and labels with no matching document are ignored. If an id
    has several labels, the maximum is used. With no labels, every score is 0.5.

    Args:
        sample_rows, sample_bytes: Size limits for the SVM training sample, which is selected by
            hashing document ids. The log-count ratios are computed from all labeled texts.
        cost: Penalty for a margin violation (the SVM's C parameter).
    """
    valid_labels = labels.select("doc_id", "label").filter("label IN (0, 1)")
    valid_labels = deduplicate_by_id(
        valid_labels.withColumn("label", F.col("label") == 1), content="label"
    )
    examples = documents(docs).join(broadcast_if_small(valid_labels), "doc_id")
    counts = _count_features_by_class(examples)
    rows, is_positive = _sample_examples(examples, sample_rows, sample_bytes)

    # Exclude each holdout fold from the ratios; leakage would make its margins overconfident.
    margins = np.zeros(len(rows))
    for fold in range(min(_FOLDS, len(rows))):
        holdout = np.arange(len(rows)) % _FOLDS == fold
        features = np.concatenate(rows[holdout])
        offsets = lengths_to_offsets([len(row) for row in rows[holdout]])
        train_counts = counts - _count(features, offsets, is_positive[holdout])
        margins[holdout] = _fit(
            train_counts, rows[~holdout], is_positive[~holdout], cost
        ).margins(features, offsets)

    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    intercept, slope = fit_logistic(margins[:, None], targets, np.ones(len(rows)))
    model = _fit(counts, rows, is_positive, cost)
    calibration = (intercept, slope) if slope > 0 else model.calibration
    return QualityModel(model.ratios, model.weights, model.bias, calibration)


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices of each text as a flat array with row offsets.

    Features are sensitive to case and punctuation. A set of n-grams does not capture repetition,
    so the first `_REPEAT_STEPS` features are a unary encoding of the fraction of repeated n-grams.
    """
    word_hashes, offsets = hash_words(texts)
    row_indices = offsets_to_row_indices(offsets)
    base_keys = np.arange(len(offsets)) << FEATURE_BITS
    is_bigram = row_indices[1:] == row_indices[:-1]
    hashes = np.concatenate(
        [word_hashes, combine_hashes(word_hashes[:-1], word_hashes[1:])[is_bigram]]
    )
    features = np.maximum(
        (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64), _REPEAT_STEPS
    )
    keys = distinct(
        np.concatenate([row_indices, row_indices[1:][is_bigram]]) << FEATURE_BITS
        | features
    )

    starts = np.searchsorted(keys, base_keys)
    ngram_counts = np.maximum(2 * np.diff(offsets) - 1, 0)
    repeat_levels = (
        _REPEAT_STEPS * (ngram_counts - np.diff(starts)) // np.maximum(ngram_counts, 1)
    )
    keys = np.insert(
        keys,
        np.repeat(starts[:-1], repeat_levels),
        concat_ranges(base_keys[:-1], repeat_levels),
    )
    return keys & (N_FEATURES - 1), starts + lengths_to_offsets(repeat_levels)


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute each feature's log-count ratio of class 1 to class 0, with add-one smoothing."""
    probabilities = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    return np.log(probabilities[1] / probabilities[0])


def fit_linear_svm(
    rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM on sparse (features, values) rows and return its weights and bias.

    Each step solves the dual problem for one row's Lagrange multiplier. The bias is learned as the
    weight of an extra feature that is always 1.
    """
    weights, bias = np.zeros(N_FEATURES), 0.0
    alphas, signs = [0.0] * len(rows), signs.tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(_MOST_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            features, values = rows[i]
            gradient = signs[i] * (float(weights.take(features) @ values) + bias) - 1
            new_alpha = min(max(alphas[i] - gradient / hessian_diag[i], 0.0), cost)
            if new_alpha != alphas[i]:
                step = (new_alpha - alphas[i]) * signs[i]
                weights[features] += step * values
                bias += step
                alphas[i], max_gradient = new_alpha, max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return weights, bias


def _fit(
    counts: np.ndarray, rows: np.ndarray, is_positive: np.ndarray, cost: float
) -> QualityModel:
    ratios = log_count_ratios(counts)

    def scale_row(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = ratios[features]
        return features, (values / (np.linalg.norm(values) or 1)).astype(np.float32)

    return QualityModel(
        ratios, *fit_linear_svm(list(map(scale_row, rows)), 2.0 * is_positive - 1, cost)
    )


def _count(
    features: np.ndarray, offsets: np.ndarray, is_positive: np.ndarray
) -> np.ndarray:
    """Return the document frequency of each feature, by class."""
    flat_indices = features + N_FEATURES * np.repeat(
        is_positive.astype(np.int64), np.diff(offsets)
    )
    return np.bincount(flat_indices, minlength=2 * N_FEATURES).reshape(2, N_FEATURES)


def _count_features_by_class(examples: DataFrame) -> np.ndarray:
    def count_slices(slices: Batches) -> Batches:
        totals = np.zeros((2, N_FEATURES), np.int64)
        for batch in slices:
            totals += _count(
                *extract_features(batch["text"]), np.asarray(batch["label"])
            )
        seen = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            {"feature": seen, "bad": totals[0, seen], "good": totals[1, seen]}
        )

    partial_counts = map_slices(
        examples, count_slices, "feature long, bad long, good long"
    )
    features, *totals = (
        partial_counts.groupBy("feature").sum("bad", "good").toArrow().columns
    )
    counts = np.zeros((2, N_FEATURES), np.int64)
    counts[:, features.to_numpy()] = [total.to_numpy() for total in totals]
    return counts


def _sample_examples(
    examples: DataFrame, max_rows: int, max_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and labels for a bounded, deterministic sample ordered by `doc_id` hash."""

    def featurize_slices(slices: Batches) -> Batches:
        for batch in slices:
            features, offsets = extract_features(batch["text"])
            feature_lists = to_list_array(features.astype(np.int32), offsets)
            yield batch.select(["total", "label"]).append_column(
                "features", feature_lists
            )

    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    sampled_ids = (
        examples.select("doc_id", (F.octet_length("text") + 1).alias("n_bytes"))
        .filter(F.col("n_bytes") <= max_bytes)
        .orderBy(*sort_keys)
        .limit(max_rows)
        .select(
            "doc_id", F.sum("n_bytes").over(Window.orderBy(*sort_keys)).alias("total")
        )
        .filter(F.col("total") <= max_bytes)
    )
    sample = examples.join(broadcast_if_small(sampled_ids), "doc_id")
    table = map_slices(
        sample, featurize_slices, "total long, label boolean, features array<int>"
    ).toArrow()
    sort_indices = np.argsort(table["total"].to_numpy())
    return (
        table["features"].to_numpy()[sort_indices],
        table["label"].to_numpy()[sort_indices],
    )
