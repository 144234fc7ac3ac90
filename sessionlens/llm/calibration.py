"""Logistic calibration of raw scores."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 60) -> tuple[float, ...]:
    """Weights and, last, the intercept of P(y = 1) = 1 / (1 + exp(-(x @ weights + intercept))).

    ``x`` has one row a case and one column a feature. Fitted by Newton's
    method; both classes weigh the same whatever their sizes. Labels are
    smoothed a little, so a perfect separation still gives finite weights.
    Without cases of both classes all weights are 0.
    """
    x, y = np.asarray(x, float), np.asarray(y, float)
    n1, n0 = y.sum(), len(y) - y.sum()
    if not n1 or not n0:
        return (0.0,) * (x.shape[1] + 1)
    centre, spread = x.mean(0), np.where(x.std(0) > 0, x.std(0), 1.0)
    z = np.column_stack([(x - centre) / spread, np.ones(len(x))])
    weight = np.where(y == 1, 0.5 / n1, 0.5 / n0) * len(y)
    target = np.where(y == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    beta = np.zeros(z.shape[1])
    for _ in range(steps):
        p = logistic(z @ beta)
        gradient = z.T @ (weight * (target - p)) - ridge * beta
        hessian = (z * (weight * p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(beta))
        step = np.clip(np.linalg.solve(hessian, gradient), -3, 3)
        beta += step
        if np.abs(step).max() < 1e-9:
            break
    weights = beta[:-1] / spread
    return (*map(float, weights), float(beta[-1] - weights @ centre))


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
