"""Logistic regression on small datasets, for calibration and for training on soft labels."""

from __future__ import annotations

import numpy as np

_L2_PENALTY = 0.01
_MOST_STEPS, _TOLERANCE = 100, 1e-9


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the intercept and coefficients to targets in [0, 1] using a damped Newton method."""
    design = np.column_stack([np.ones(len(features)), features])

    def loss(coef: np.ndarray) -> float:
        margin = design @ coef
        return (
            weights @ (np.logaddexp(0, margin) - targets * margin)
            + _L2_PENALTY * coef @ coef / 2
        )

    coef = np.zeros(design.shape[1])
    for _ in range(_MOST_STEPS):
        predicted = sigmoid(design @ coef)
        gradient = design.T @ (weights * (predicted - targets)) + _L2_PENALTY * coef
        hessian = (design.T * (weights * predicted * (1 - predicted))) @ design
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(coef)), gradient)
        while np.abs(step).max() >= _TOLERANCE and loss(coef - step) > loss(coef):
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            break
        coef -= step
    return coef
