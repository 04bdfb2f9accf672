"""Logistic calibration of a few document features against labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Logistic:
    """Probability of label 1 from standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        z = ((features - self.mean) / self.scale) @ self.weights[1:] + self.weights[0]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(features: np.ndarray, labels: np.ndarray, shift: float = 0.0, ridge: float = 1e-4, steps: int = 50) -> Logistic:
    """Newton's method with a small ridge penalty. With no rows, or one label only, the
    probability is that label's (smoothed) share whatever the features say.

    ``shift`` is added to the log odds, for rows whose label shares differ from those to expect."""
    n, width = features.shape
    if n == 0 or len(np.unique(labels)) < 2:
        share = (labels.sum() + 0.5) / (n + 1)
        return Logistic(np.zeros(width), np.ones(width), np.r_[np.log(share / (1 - share)) + shift, np.zeros(width)])
    mean, scale = features.mean(0), features.std(0) + 1e-9
    z = np.c_[np.ones(n), (features - mean) / scale]
    weights = np.zeros(width + 1)
    penalty = ridge * n * np.r_[0, np.ones(width)]
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        hessian = (z * (p * (1 - p))[:, None]).T @ z + np.diag(penalty + 1e-9)
        weights = weights + np.linalg.solve(hessian, z.T @ (labels - p) - penalty * weights)
    return Logistic(mean, scale, weights + np.r_[shift, np.zeros(width)])
