"""A cumulative-link model over sparse features: one weight for each feature, one threshold between grades.

The chance that a text's grade exceeds ``k`` is the logistic function of its score minus threshold ``k``. All
thresholds share the weights, so with two grades this is logistic regression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class OrdinalModel:
    weights: np.ndarray  # by hashed feature
    thresholds: np.ndarray  # ascending

    def exceed(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """For one text, the chance that its grade exceeds 0, 1, and so on; their sum is the expected grade."""
        return 1 / (1 + np.exp(self.thresholds - self.weights[features] @ values))


def telling_features(rows: list[np.ndarray], positive: np.ndarray, size: int, least: float = 4.0) -> np.ndarray:
    """Features whose share of rows differs between the two classes by ``least`` standard errors or more."""
    n = np.array([max(1, (~positive).sum()), max(1, positive.sum())], float)
    seen = np.zeros((2, size))
    for row, p in zip(rows, positive):
        seen[int(p), row] += 1
    share = (seen.sum(axis=0) + 0.5) / (n.sum() + 1)
    error = np.sqrt(share * (1 - share) * (1 / n).sum())
    return np.flatnonzero(np.abs(seen[1] / n[1] - seen[0] / n[0]) >= least * error)


def fit_ordinal(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, size: int, n_grades: int,
                shares: np.ndarray | None = None, decay: float = 1e-4, steps: int = 400) -> OrdinalModel:
    """Fit to (features, values) of each row by gradient steps of adapted length.

    ``grades`` are whole numbers below ``n_grades``. With ``shares``, the chance of each row that its grade exceeds
    0, the grades of two-grade models are soft.
    """
    used = telling_features([f for f, _ in rows], (grades > 0) if shares is None else (shares > 0.5), size)
    column = np.full(size, -1)
    column[used] = np.arange(len(used))
    dense = np.zeros((len(rows), len(used)), np.float32)
    for i, (features, values) in enumerate(rows):
        at = column[features]
        np.add.at(dense[i], at[at >= 0], values[at >= 0])
    spread = np.maximum(dense.std(axis=0), 1e-6) if len(rows) else np.ones(len(used))
    dense /= spread
    over = (grades[:, None] > np.arange(n_grades - 1)) if shares is None else shares[:, None]
    base = np.clip(over.mean(axis=0), 1e-3, 1 - 1e-3) if len(rows) else np.full(n_grades - 1, 0.5)
    state = np.concatenate([np.zeros(len(used)), np.log((1 - base) / base)])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for t in range(1, steps + 1 if len(rows) else 1):
        weights, thresholds = state[:len(used)], state[len(used):]
        error = 1 / (1 + np.exp(np.clip(thresholds - (dense @ weights)[:, None], -50, 50))) - over
        slope = np.concatenate([dense.T @ error.sum(axis=1), -error.sum(axis=0)]) / len(rows)
        slope[:len(used)] += decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        state = state - 0.1 * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    weights = np.zeros(size)
    weights[used] = state[:len(used)] / spread
    return OrdinalModel(weights, np.sort(state[len(used):]))
