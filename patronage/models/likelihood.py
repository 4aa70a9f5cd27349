"""Distributed maximum-likelihood estimation of a small number of positive parameters."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Takes the parameters and one array per DataFrame column; returns the log-likelihood of those rows.
LogLikelihood = Callable[..., float]

_FINITE_DIFFERENCE_STEP = 1e-3
_TOLERANCE = 1e-3
_MAX_PASSES = 100

# A weak normal prior on the log-parameters keeps the estimates finite when the data cannot identify them.
_PRIOR_PRECISION = 0.1


def fit_parameters(
    rows: DataFrame, log_likelihood: LogLikelihood, guess: Sequence[float]
) -> list[float]:
    """Maximize the likelihood using Newton's method on the log-parameters, starting from ``guess``.

    Each iteration scans ``rows`` once, so it should be checkpointed. Tasks evaluate the log-likelihood at all
    the points needed for the finite-difference gradient and Hessian, and return only one sum per point.

    Raises:
        ArithmeticError: If the optimization does not converge.
    """
    initial_point = np.log(guess)
    size = len(initial_point)
    basis = np.eye(size)
    row, column = np.triu_indices(size, 1)
    directions = np.vstack([basis, basis[row] + basis[column]])
    offsets = _FINITE_DIFFERENCE_STEP * np.vstack(
        [np.zeros(size), directions, -directions]
    )

    best_point = initial_point
    best_value = -np.inf
    step = np.zeros(size)
    for _ in range(_MAX_PASSES):
        points = best_point + step + offsets
        values = _sum_log_likelihoods(
            rows, log_likelihood, np.exp(points)
        ) - _PRIOR_PRECISION / 2 * ((points - initial_point) ** 2).sum(1)
        if values[0] > best_value:
            best_point = points[0]
            best_value = values[0]
            step = _newton_step(values, size)
        else:
            step = step / 4
        if np.abs(step).max() < _TOLERANCE:
            return np.exp(best_point + step).tolist()
    raise ArithmeticError(f"The fit had not converged after {_MAX_PASSES} passes.")


def _newton_step(values: np.ndarray, size: int) -> np.ndarray:
    """Compute a Newton step, forced to be an ascent direction and clipped to [-1, 1] along each Hessian eigenvector."""
    forward, backward = np.split(values[1:], 2)
    gradient = (forward - backward)[:size] / (2 * _FINITE_DIFFERENCE_STEP)
    second_derivatives = (
        forward + backward - 2 * values[0]
    ) / _FINITE_DIFFERENCE_STEP**2
    row, column = np.triu_indices(size, 1)
    hessian = np.diag(second_derivatives[:size])
    hessian[column, row] = (
        second_derivatives[size:] - second_derivatives[row] - second_derivatives[column]
    ) / 2
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    return eigenvectors @ np.clip(
        eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), 1e-9), -1, 1
    )


def _sum_log_likelihoods(
    rows: DataFrame, log_likelihood: LogLikelihood, candidates: np.ndarray
) -> np.ndarray:
    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(candidates))
        for batch in batches:
            columns = [column.to_numpy().astype(float) for column in batch.columns]
            totals += [
                log_likelihood(parameters, *columns) for parameters in candidates
            ]
        yield pa.record_batch(
            {"candidate": np.arange(len(candidates)), "total": totals}
        )

    sums = dict(
        rows.mapInArrow(evaluate_partition, "candidate bigint, total double")
        .groupBy("candidate")
        .sum("total")
        .collect()
    )
    return np.array([sums.get(candidate, 0.0) for candidate in range(len(candidates))])
