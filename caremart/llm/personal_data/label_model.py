"""Fit the label model and span classifier from labeler votes, without ground truth.

Both are fitted on distinct patterns and their counts rather than on individual spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from caremart.llm.logistic import fit_logistic, logit, sigmoid

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.9, 20
# Constrain labelers to be better than chance to prevent label switching.
_RELIABILITY_RANGE = (0.55, 0.99)
# Bound the class prior so that a positive needs evidence, but one reliable, unopposed vote suffices.
_PREVALENCE_RANGE = (0.2, 0.4)
# Relative sample weight of the augmented patterns in which one labeler's vote is masked.
_DROPOUT = 0.02
_MOST_STEPS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """A model of conditionally independent labelers, each with its own accuracy (`reliability`)."""

    prevalence: float
    reliability: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of PII for each row of votes."""
        return sigmoid(logit(self.prevalence) + votes @ logit(self.reliability))


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit a model to votes of -1, 0 and 1 by expectation-maximization (Dawid and Skene, 1979)."""
    model = LabelModel(
        _PREVALENCE_RANGE[1], np.full(votes.shape[1], _PRIOR_RELIABILITY)
    )
    n_votes = counts @ (votes != 0)
    for _ in range(_MOST_STEPS):
        n_positive = counts * model.posterior(votes)
        n_correct = n_positive @ (votes > 0) + (counts - n_positive) @ (votes < 0)
        reliability = (n_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            n_votes + _PRIOR_VOTES
        )
        prevalence = float(np.clip(n_positive.sum() / counts.sum(), *_PREVALENCE_RANGE))
        previous = model
        model = LabelModel(prevalence, np.clip(reliability, *_RELIABILITY_RANGE))
        if (
            np.abs(model.posterior(votes) - previous.posterior(votes)).max()
            < _TOLERANCE
        ):
            break
    return model


def fit_span_classifier(
    label_model: LabelModel,
    votes: np.ndarray,
    span_features: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression on soft labels and return the bias, vote and feature weights.

    Each pattern is augmented with copies that have one vote masked. This makes the classifier
    learn from the span features, which no labeler uses, so it can classify spans on which all
    labelers abstain.
    """
    n_labelers = votes.shape[1]
    masks = np.vstack([np.ones(n_labelers), 1 - np.eye(n_labelers)])
    features = np.vstack([np.hstack([votes * mask, span_features]) for mask in masks])
    sample_weights = np.concatenate([counts, *[counts * _DROPOUT] * n_labelers])
    return fit_logistic(
        features, np.tile(label_model.posterior(votes), len(masks)), sample_weights
    )
