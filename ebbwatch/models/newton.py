"""Penalised maximum likelihood estimation for models with a few dozen parameters.

Each Newton step is one Spark aggregation of the log-likelihood, gradient and
Hessian. The fit converges to full precision in about seven passes, whereas a
quasi-Newton method needs over a hundred on the nearly collinear call counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Derivatives = tuple[float, np.ndarray, np.ndarray]
Likelihood = Callable[[pa.RecordBatch, np.ndarray], Derivatives]

_MAX_PASSES = 500
_TOLERANCE = 1e-6


class NoMaximumError(ArithmeticError):
    """Raised when the data have no finite maximum likelihood estimate."""


def design_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Build the design matrix: an intercept column of ones followed by the batch's ``inputs`` values."""
    inputs = batch["inputs"].flatten().to_numpy()
    return np.column_stack(
        [np.ones(len(batch)), inputs.reshape(len(batch), len(inputs) // len(batch))]
    )


def _aggregate_derivatives(
    df: DataFrame, likelihood: Likelihood, parameters: np.ndarray
) -> Derivatives:
    n_params = len(parameters)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + n_params + n_params * n_params)
        for batch in batches:
            sums += np.concatenate(
                [np.ravel(part) for part in likelihood(batch, parameters)]
            )
        yield pa.record_batch({"entry": np.arange(len(sums)), "amount": sums})

    totals_df = (
        df.mapInArrow(sum_partition, "entry long, amount double")
        .groupBy("entry")
        .sum("amount")
    )
    sums = np.array([total for _, total in sorted(totals_df.collect())])
    return (
        sums[0],
        sums[1 : n_params + 1],
        sums[n_params + 1 :].reshape(n_params, n_params),
    )


def _newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Compute the Newton step, using absolute eigenvalues to ensure ascent when the Hessian is indefinite.

    Parameters are rescaled first so that rounding error does not dominate low-curvature directions.
    """
    scales = np.sqrt(np.maximum(np.abs(np.diag(hessian)), 1e-9))
    eigenvalues, eigenvectors = np.linalg.eigh(hessian / np.outer(scales, scales))
    return (
        eigenvectors
        @ (
            eigenvectors.T
            @ (gradient / scales)
            / np.maximum(np.abs(eigenvalues), 1e-12)
        )
        / scales
    )


def maximise(
    df: DataFrame,
    likelihood: Likelihood,
    initial_params: np.ndarray,
    l2_penalty: np.ndarray,
    has_diverged: Callable[[np.ndarray], bool] = lambda parameters: False,
) -> np.ndarray:
    """Find the parameters that maximise the total log-likelihood minus ``l2_penalty / 2`` times their squares.

    Raises :class:`NoMaximumError` if the optimiser reaches parameters for which ``has_diverged`` is true.
    """
    best_params = initial_params
    best_objective = -math.inf
    step = np.zeros_like(initial_params)
    for _ in range(_MAX_PASSES):
        candidate_params = best_params + step
        objective, gradient, hessian = _aggregate_derivatives(
            df, likelihood, candidate_params
        )
        objective -= l2_penalty @ candidate_params**2 / 2
        if objective < best_objective - 1e-12 * abs(best_objective):
            step = step / 2
            continue
        if has_diverged(candidate_params):
            raise NoMaximumError("The likelihood grows without end")
        best_params = candidate_params
        best_objective = objective
        step = _newton_step(
            gradient - l2_penalty * candidate_params, hessian - np.diag(l2_penalty)
        )
        step_norm = np.abs(step).max()
        if step_norm < _TOLERANCE:
            return best_params + step
        step = step / max(1.0, step_norm)
    raise ArithmeticError(f"The fit did not converge in {_MAX_PASSES} passes")
