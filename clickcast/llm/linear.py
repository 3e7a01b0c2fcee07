"""Logistic regression on sparse rows, trained one row at a time by follow-the-regularised-leader."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

Row = tuple[np.ndarray, np.ndarray]  # distinct feature numbers, and their values


def fit_logistic(rows: Sequence[Row], labels: np.ndarray, size: int, passes: int = 3, alpha: float = 0.3,
                 beta: float = 1.0, l1: float = 0.2, l2: float = 1.0) -> np.ndarray:
    """Weights of ``size`` features for rows labelled 0 or 1; each feature has a learning rate of its own.

    Rows are visited in a fixed shuffled order. Features whose gradients do
    not add up to more than ``l1`` keep weight 0. Without rows all weights are 0.
    """
    gradients, squares = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = gradients[at]
        step = (beta + np.sqrt(squares[at])) / alpha + l2
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / step)

    order = np.random.default_rng(3)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            w = weights(at)
            slope = (probability(w @ values) - labels[i]) * values
            gradients[at] += slope - (np.sqrt(squares[at] + slope ** 2) - np.sqrt(squares[at])) / alpha * w
            squares[at] += slope ** 2
    return weights(slice(None)).astype(np.float32)


def probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each row's values, where ``first`` holds the index of each row's first value and one past the last."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]
