"""Logistic regression by Newton's method, for a handful of features."""

from __future__ import annotations

import numpy as np


def _logit(p: float) -> float:
    p = min(max(p, 1e-4), 1 - 1e-4)
    return float(np.log(p / (1 - p)))


class Logistic:
    """Features are standardised, and the weights kept small by ``ridge``.

    ``prior`` is the share of ones among the documents to score, where the sample was balanced otherwise.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, prior: float | None = None, ridge: float = 1.0, steps: int = 30):
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-9
        z = self._inputs(x)
        self.weights = np.zeros(z.shape[1])
        penalty = np.full(z.shape[1], ridge)
        penalty[0] = 1e-3
        for _ in range(steps):
            p = 1 / (1 + np.exp(-z @ self.weights))
            slope = z.T @ (p - y) + penalty * self.weights
            self.weights -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(penalty), slope)
        self.loss = float(-np.log(np.where(y == 1, p, 1 - p) + 1e-9).mean())
        if prior is not None and 0 < y.mean() < 1:
            self.weights[0] += _logit(prior) - _logit(y.mean())

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([np.ones((len(x), 1)), np.clip((x - self.mean) / self.scale, -10, 10)])

    def predict(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._inputs(x) @ self.weights, -50, 50)))
