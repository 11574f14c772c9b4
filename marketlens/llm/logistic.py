"""Logistic regression with counterfactual logit pairing, fitted with the Newton conjugate gradient method (Newton-CG).

See Garg et al., "Counterfactual Fairness in Text Classification through Robustness", 2019.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_NEWTON_ITERATIONS = 100
_MAX_CG_ITERATIONS = 100
_TOLERANCE = 1e-6
_BIAS_VARIANCE = 100.0


class SparseDataset(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with a label between 0 and 1 for each row."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    labels: np.ndarray


def fit_logistic(
    dataset: SparseDataset, variances: np.ndarray, pairing: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights ``w`` and bias that minimise ``sum(log loss) + sum(w^2 / 2 variances) + w' pairing w``.

    ``pairing`` is a weighted sum of ``d d'`` over the feature differences ``d`` of counterfactual pairs, so the last
    term sums their squared logit differences. It covers only the leading features, as no pair differs in the others.
    """
    labels = dataset.labels
    num_weights = len(variances) + 1
    num_paired = len(pairing)
    # Model the bias as an extra feature that is 1 in every row.
    rows = np.append(dataset.rows, np.arange(len(labels)))
    features = np.append(dataset.features, np.full(len(labels), num_weights - 1))
    values = np.append(dataset.values, np.ones(len(labels)))
    precisions = 1 / np.append(variances, _BIAS_VARIANCE)

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[features], len(labels))

    def transpose_matvec(
        row_values: np.ndarray, entries: np.ndarray = values
    ) -> np.ndarray:
        return np.bincount(features, entries * row_values[rows], num_weights)

    def penalty_gradient(weights: np.ndarray) -> np.ndarray:
        return precisions * weights + np.pad(
            2 * pairing @ weights[:num_paired], (0, num_weights - num_paired)
        )

    def objective(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, logits := compute_logits(weights)).sum()
            - labels @ logits
            + weights @ penalty_gradient(weights) / 2
        )

    def compute_newton_step(weights: np.ndarray) -> tuple[np.ndarray, float]:
        probabilities = sigmoid(compute_logits(weights))
        gradient = transpose_matvec(probabilities - labels) + penalty_gradient(weights)
        curvature = probabilities * (1 - probabilities)
        hessian_diagonal = (
            transpose_matvec(curvature, values**2)
            + precisions
            + np.pad(2 * pairing.diagonal(), (0, num_weights - num_paired))
        )
        step = _solve_conjugate_gradient(
            lambda v: transpose_matvec(curvature * compute_logits(v))
            + penalty_gradient(v),
            gradient,
            hessian_diagonal,
        )
        return step, gradient @ step

    coefficients = np.zeros(num_weights)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        step, squared_decrement = compute_newton_step(coefficients)
        if squared_decrement < _TOLERANCE:
            break
        current_loss = objective(coefficients)
        while objective(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step
    return coefficients[:-1], float(coefficients[-1])


def sigmoid(logits: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -logits))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) == rhs`` by conjugate gradients, with ``diagonal`` as a Jacobi preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    initial_error = error = residual @ direction
    for _ in range(_MAX_CG_ITERATIONS):
        if error <= _TOLERANCE * initial_error:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution
