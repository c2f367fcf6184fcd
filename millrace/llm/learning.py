"""Numerical and training utilities shared by the package's small models."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

Weights = dict[str, np.ndarray]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates ``weights`` in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        """Apply one optimization step using the gradients of the loss."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Compute a numerically stable softmax of ``logits`` along ``axis``."""
    probs = logits - logits.max(axis=axis, keepdims=True)
    np.exp(probs, out=probs)
    probs /= probs.sum(axis=axis, keepdims=True)
    return probs


def bounded_sample(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect up to ``max_rows`` distinct rows, selected and ordered by hash so the sample is deterministic."""
    return df.distinct().orderBy(F.xxhash64(*df.columns)).take(max_rows)
