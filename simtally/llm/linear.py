"""A linear scorer on hashed features: the mean of its features' weights, through a logistic curve."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def row_means(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Mean of ``values`` by row; 0 for a row without any."""
    return np.bincount(row, values, rows) / np.maximum(np.bincount(row, minlength=rows), 1)


def fit_hashed(
    feature: np.ndarray, row: np.ndarray, target: np.ndarray, dimensions: int, least_rows: int = 5, rounds: int = 150
) -> np.ndarray:
    """Weights of ``dimensions`` features, and the bias last, for soft labels ``target`` by row.

    ``feature`` and ``row`` list the features of each row, repeats included.
    Features found in fewer than ``least_rows`` rows keep the weight 0, so
    words seen once or twice cannot memorise a label.
    """
    rows = len(target)
    pairs = np.unique(row.astype(np.int64) * dimensions + feature)
    known = np.bincount(pairs % dimensions, minlength=dimensions) >= least_rows
    weights, first, second = np.zeros((3, dimensions + 1))
    share = 1 / np.maximum(np.bincount(row, minlength=rows), 1)
    for step in range(1, rounds + 1):
        error = sigmoid(row_means(weights[feature], row, rows) + weights[-1]) - target
        slope = np.append(np.bincount(feature, (error * share)[row], dimensions) * known, error.sum()) / rows
        slope[:-1] += 1e-6 * weights[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.5 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    return weights.astype(np.float32)


def fit_dense(features: np.ndarray, target: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Logistic regression on a few dense features, the bias last, by Newton steps."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = sigmoid(x @ weights)
        ridge = 1e-3 * np.eye(x.shape[1])
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - target) + ridge @ weights)
    return weights
