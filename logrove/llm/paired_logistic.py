"""Logistic regression with counterfactual logit pairing (Garg et al., AIES 2019), fitted on a bounded sample."""

from typing import NamedTuple

import numpy as np

_TRAINING_STEPS = 600
_L1, _L2 = 0.1, 0.5


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Return the product of the transposed matrix and a vector."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def minus(self, other: "SparseRows") -> "SparseRows":
        """Return the element-wise difference, summing entries with duplicate coordinates."""
        coords = np.concatenate(
            [[matrix.rows, matrix.columns] for matrix in (self, other)], axis=1
        )
        (rows, columns), inverse = np.unique(coords, axis=1, return_inverse=True)
        return SparseRows(
            rows,
            columns,
            np.bincount(inverse, np.append(self.values, -other.values)),
            self.shape,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_paired_logistic(
    examples: SparseRows,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    pair_diffs: SparseRows,
    pairing_strength: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimise log loss plus ``pairing_strength`` times each pair's squared logit gap.

    Weights are sparse and non-negative, so benign padding cannot contribute negative evidence to a score. The solver
    is accelerated proximal gradient descent, with a safe step size for each weight derived from its curvature bound.
    """
    ones = np.ones(examples.shape[1])
    abs_diffs = pair_diffs._replace(values=abs(pair_diffs.values))
    curvature = sample_weights * (examples.times(ones) + 1) / 4
    weight_curvature = (
        examples.transposed_times(curvature)
        + 2 * pairing_strength * abs_diffs.transposed_times(abs_diffs.times(ones))
        + _L2
    )
    step_sizes = 1 / np.append(weight_curvature, curvature.sum())
    params = lookahead = np.zeros(len(step_sizes))
    for step in range(_TRAINING_STEPS):
        weights, bias = lookahead[:-1], lookahead[-1]
        residuals = sample_weights * (sigmoid(examples.times(weights) + bias) - labels)
        penalty_grad = (
            2
            * pairing_strength
            * pair_diffs.transposed_times(pair_diffs.times(weights))
            + _L2 * weights
            + _L1
        )
        updated = lookahead - step_sizes * np.append(
            examples.transposed_times(residuals) + penalty_grad, residuals.sum()
        )
        updated[:-1] = np.maximum(updated[:-1], 0)
        params, lookahead = updated, updated + step / (step + 3) * (updated - params)
    return params[:-1], float(params[-1])
