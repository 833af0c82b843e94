"""Labels to learn from and logistic fits by Newton steps."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a classifier is fitted on, chosen by a hash of their id.
SAMPLE_ROWS = 20_000


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def known_labels(labels: DataFrame, column: str, held_out: Column) -> DataFrame:
    """``labelled_id`` and ``label`` of all documents with a label outside the held-out fold."""
    known = labels.filter(F.col(column).isNotNull() & F.col("doc_id").isNotNull() & ~held_out)
    return known.groupBy(F.col("doc_id").alias("labelled_id")).agg(F.min(column).cast("int").alias("label"))


def labelled_sample(labels: DataFrame, column: str, held_out: Column, rows: int) -> DataFrame:
    """Up to ``rows`` of the ``known_labels``, the same on every run."""
    return known_labels(labels, column, held_out).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def newton(
    sums: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], size: int, penalty: float = 1.0, steps: int = 12
) -> np.ndarray:
    """Weights of least loss; ``sums`` gives the slope and the curvature of the loss at some weights."""
    weights = np.zeros(size)
    for _ in range(steps):
        slope, curve = sums(weights)
        step = np.linalg.solve(curve + penalty * np.eye(size), slope + penalty * weights)
        weights = weights - step * min(1.0, 4 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-5:
            break
    return weights


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a logistic model without intercept; ``y`` may be probabilities."""

    def sums(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = sigmoid(x @ weights)
        return x.T @ (p - y), (x * (p * (1 - p))[:, None]).T @ x

    return newton(sums, x.shape[1], penalty, steps)
