"""Logistic regression on a bounded sample with few features."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit weights by Newton's method, L2-regularized towards ``prior``. Empty input returns the prior."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (np.logaddexp(0, logits) - labels * logits).sum() + l2_penalty / 2 * (
            (weights - prior) ** 2
        ).sum()

    weights = prior.astype(float)
    for _ in range(50):
        probs = sigmoid(features @ weights)
        grad = features.T @ (probs - labels) + l2_penalty * (weights - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features + l2_penalty * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, grad)
        while np.abs(step).max() > 1e-6 and loss(weights - step) > loss(weights):
            step /= 2
        if np.abs(step).max() <= 1e-6:
            break
        weights = weights - step
    return weights
