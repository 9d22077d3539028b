"""Logistic regression on a bounded sample, and the choice of that sample."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a classifier is fitted on; all rows are scored.
SAMPLE_ROWS = 20_000


def sample(rows: DataFrame, most: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``most`` rows, those whose ids have the least hashes: the same ones on every run."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def fit(features: np.ndarray, label: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights for the features and a constant, by Newton's method; the ridge keeps them finite on separable data."""
    x = np.column_stack([features, np.ones(len(features))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - label) + penalty * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
    return weights


def logit(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(features @ weights[:-1] + weights[-1], -30, 30)


def chance(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logit(features, weights)))
