"""Fit linear models on a bounded sample of labelled documents."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.llm.arrays import row_sums
from marketstrata.llm.corpus import deduplicate_by_id
from marketstrata.operators.joins import semi_join
from marketstrata.storage.scratch import materialize

_LBFGS_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
_TOLERANCE = 1e-9


class _CurvaturePair(NamedTuple):
    move: np.ndarray
    change: np.ndarray
    curvature: float


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix, with each row's ``columns`` and ``values`` delimited by ``bounds``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X @ weights``."""
        return row_sums(weights[self.columns] * self.values, self.bounds)

    def transposed_times(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Compute the transposed matrix-vector product ``X.T @ row_weights``."""
        return np.bincount(
            self.columns,
            np.repeat(row_weights, np.diff(self.bounds)) * self.values,
            num_columns,
        )


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the dot product on a single thread, since multithreaded BLAS is slow under CPU contention."""
    return float(np.einsum("i,i", left, right))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return ``doc_id``, full ``text`` and ``label`` for the ``sample_size`` labelled documents with the lowest ID hashes.

    ``labels`` has two columns: ID and label. Null labels are ignored. If an ID has several labels, the maximum is used.
    """
    deduplicated_labels = (
        labels.toDF("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = (
        semi_join(deduplicated_labels, documents, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    sample = documents.select("doc_id", "text").join(
        F.broadcast(materialize(sampled_labels)), "doc_id"
    )
    return deduplicate_by_id(materialize(sample))


def _compute_descent_direction(
    gradient: np.ndarray, history: deque[_CurvaturePair]
) -> np.ndarray:
    """Approximate the Newton direction from recent curvature pairs using the L-BFGS two-loop recursion."""
    if not history:
        return -gradient / (1 + np.abs(gradient).max())
    direction, alphas = -gradient, []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(dot(step, direction) / curvature)
        direction -= alphas[-1] * gradient_delta
    direction *= history[-1].curvature / dot(history[-1].change, history[-1].change)
    for (step, gradient_delta, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - dot(gradient_delta, direction) / curvature) * step
    return direction


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS (Nocedal, 1980). ``objective`` must return its value and gradient."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history: deque[_CurvaturePair] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = _compute_descent_direction(gradient, history)
        while True:
            slope = dot(gradient, step)
            if not -slope > _TOLERANCE * max(abs(value), 1):
                return point
            new_value, new_gradient = objective(point + step)
            if new_value <= value + _SUFFICIENT_DECREASE * slope:
                break
            step /= 2
        gradient_delta = new_gradient - gradient
        if (curvature := dot(step, gradient_delta)) > 0:
            history.append(_CurvaturePair(step, gradient_delta, curvature))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point
