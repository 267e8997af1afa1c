"""Linear classifiers for in-memory training sets, fitted with Newton's method."""

from collections.abc import Callable

import numpy as np

# Maps margins to the per-example loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_TOLERANCE = 1e-4


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its derivatives. Only margin violations contribute."""
    slack = np.maximum(0, 1 - margins)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its derivatives."""
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(values / 2)) / 2


def fit_linear(
    features: np.ndarray,
    is_positive: np.ndarray,
    sample_weights: np.ndarray,
    loss: Loss = squared_hinge,
) -> np.ndarray:
    """Fit an L2-regularized linear classifier and return its weights followed by the bias.

    Minimizes half the squared norm of the coefficients (including the bias) plus the losses scaled
    by ``sample_weights``. Stops when a step's relative improvement is at most ``_TOLERANCE``.
    """
    signs = np.where(is_positive, 1.0, -1.0)

    def transpose_dot(per_example: np.ndarray) -> np.ndarray:
        return np.append(
            per_example.astype(features.dtype) @ features, per_example.sum()
        )

    def objective(coef: np.ndarray) -> float:
        return (
            coef @ coef / 2
            + sample_weights @ loss(signs * decision_function(features, coef))[0]
        )

    coef = np.zeros(features.shape[1] + 1)
    current_objective = objective(coef)
    while True:
        _, grad, hess = loss(signs * decision_function(features, coef))
        step = _solve_conjugate_gradient(
            lambda vector: vector
            + transpose_dot(
                sample_weights * hess * decision_function(features, vector)
            ),
            -coef - transpose_dot(sample_weights * grad * signs),
        )
        while (new_objective := objective(coef + step)) > current_objective:
            step /= 2
        coef += step
        if current_objective - new_objective <= _TOLERANCE * current_objective:
            return coef
        current_objective = new_objective


def decision_function(features: np.ndarray, coef: np.ndarray) -> np.ndarray:
    """Return the decision values for one model, or for several models stacked as columns."""
    return features @ coef[:-1].astype(features.dtype, copy=False) + coef[-1]


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a linear system by conjugate gradients, to the loose tolerance a Newton step needs."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual.copy()
    sq_norm = residual @ residual
    tolerance = sq_norm * 1e-3
    for _ in range(2 * len(rhs)):
        if sq_norm <= tolerance:
            break
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        sq_norm, prev_sq_norm = residual @ residual, sq_norm
        direction = residual + sq_norm / prev_sq_norm * direction
    return solution
