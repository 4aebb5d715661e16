"""Calibrated logistic regression, for samples that fit in memory."""

from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 1e-4


class LinearModel(NamedTuple):
    """A model whose log odds are linear in the features."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, ridge: float
) -> tuple[LinearModel, np.ndarray]:
    """Fit with Newton's method and return the model and each row's leave-one-out log odds.

    The leave-one-out values are approximated by one Newton step from the fitted weights (Rad and
    Maleki, 2020), so calibration does not need a holdout set.
    """
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], ridge), 1e-6)

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + penalty @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(design @ weights)
        variances = probs * (1 - probs)
        weighted_design = design * np.sqrt(variances)[:, None]
        inverse_hessian = np.linalg.inv(
            weighted_design.T @ weighted_design + np.diag(penalty)
        )
        gradient = design.T @ (probs - targets) + penalty * weights
        step = inverse_hessian @ gradient
        if gradient @ step < _CONVERGENCE_TOLERANCE:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    leverage = np.einsum("ij,ij->i", design @ inverse_hessian, design)
    loo_correction = (
        leverage * (probs - targets) / np.maximum(1 - leverage * variances, 1e-3)
    )
    return (
        LinearModel(weights[:-1], float(weights[-1])),
        design @ weights + loo_correction,
    )


def fit_calibration(log_odds: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit Platt scaling (Platt, 1999) to map columns of held-out log odds to calibrated log odds.

    Smoothed targets keep the result finite when the classes are perfectly separable. Weights are
    constrained to be non-negative: the leave-one-out predictions of an uninformative model are
    biased against each row's label, and calibration must not learn from that artifact.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    while ((model := fit_logistic(log_odds, targets, ridge=1.0)[0]).weights < 0).any():
        log_odds = log_odds * (model.weights >= 0)
    return model
