"""Sparse linear classifiers trained with follow-the-regularised-leader."""

from __future__ import annotations

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, dimensions: int,
               weights: np.ndarray | None = None, rate: float = 0.5, l1: float = 1.0, l2: float = 1.0,
               epochs: int = 4, seed: int = 11) -> np.ndarray:
    """Multinomial logistic regression with elastic-net penalties.

    rows are (feature numbers, values); targets has each row's class probabilities.
    Returns weights of shape (dimensions + 1, classes), most of them zero; the last
    row is the intercept. Row order is shuffled with the seed, so reruns agree.
    """
    classes = targets.shape[1]
    z, n = np.zeros((dimensions + 1, classes)), np.zeros((dimensions + 1, classes))
    weights = np.ones(len(rows)) if weights is None else weights

    def current(at: np.ndarray) -> np.ndarray:
        kept = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -kept / ((1.0 + np.sqrt(n[at])) / rate + l2 * (penalty[at] > 0))

    penalty = np.full((dimensions + 1, 1), l1)
    penalty[-1] = 0
    shuffled = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in shuffled.permutation(len(rows)):
            at, value = np.append(rows[i][0], dimensions), np.append(rows[i][1], 1.0)
            now = current(at)
            gradient = np.outer(value, weights[i] * (softmax(value @ now) - targets[i]))
            root = np.sqrt(n[at])
            n[at] += gradient ** 2
            z[at] += gradient - (np.sqrt(n[at]) - root) / rate * now
    return current(np.arange(dimensions + 1))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits with the least log loss on rows that were not trained on; 1 without rows."""
    if not len(logits):
        return 1.0
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.05, 20, 121), key=loss))
