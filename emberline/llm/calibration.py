"""Platt scaling: calibrate scores into probabilities using held-out data (Platt, 1999)."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray,
    n_positive: np.ndarray,
    n_negative: np.ndarray,
    prior: list[float],
) -> np.ndarray:
    """Fit ``sigmoid(features @ coefficients)`` to the class counts and return the coefficients.

    Labels are smoothed with one positive and one negative pseudocount per class, keeping the fit finite on separable
    data. Weak L2 regularization towards ``prior`` resolves underdetermined coefficients; empty input returns the prior.
    """
    targets = n_positive * (1 - 1 / (n_positive.sum() + 2)) + n_negative / (
        n_negative.sum() + 2
    )
    totals, reg_param = n_positive + n_negative, 1e-3

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            totals @ np.logaddexp(0, logits)
            - targets @ logits
            + reg_param / 2 * np.sum((coefficients - prior) ** 2)
        )

    coefficients = np.zeros(len(prior))
    for _ in range(100):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (totals * probs - targets) + reg_param * (
            coefficients - prior
        )
        hessian = (
            features.T * (totals * probs * (1 - probs))
        ) @ features + reg_param * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-9:
            break
    return coefficients
