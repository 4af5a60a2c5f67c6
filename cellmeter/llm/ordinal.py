"""Cumulative-link regression (McCullagh, 1980) on sparse features, with a relaxed elastic net.

A single weight vector produces a score, and ordered thresholds convert it to level probabilities:
P(level > k) = sigmoid(score - thresholds[k]).
"""

from collections import deque
from collections.abc import Callable

import numpy as np

_SELECTION_RIDGE = 2.0
_REFIT_RIDGE = 0.005
_LBFGS_HISTORY_SIZE = 10
# Caps the size of the dense Hessian block. Columns with smaller norms are fitted without preconditioning.
_PRECONDITIONED_COLUMNS = 256
_EPSILON = 1e-6
# Within this tolerance of the minimum loss, every score is within one standard error of its optimum.
_NEGLIGIBLE_LOSS = 0.5


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function. Infinite inputs are supported."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_ordinal(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    levels: np.ndarray,
    penalty: float,
    max_iter: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit column weights and increasing thresholds to a sparse matrix in coordinate (COO) format.

    ``levels`` holds each row's zero-based label, and every level up to the highest must occur. The first
    fit selects columns whose loss gradient exceeds ``penalty`` times their scale, which rarely happens by
    chance; its ridge term keeps correlated columns from displacing each other. A refit on only the
    selected columns removes the shrinkage.
    """
    sums = np.bincount(columns, values)
    sums_of_squares = np.bincount(columns, np.square(values, dtype=float))
    scales = np.sqrt(np.maximum(sums_of_squares - sums**2 / len(levels), 1))
    weights, _ = _fit(
        rows, columns, values, levels, penalty * scales, _SELECTION_RIDGE, max_iter
    )
    selected = np.flatnonzero(weights)
    is_selected = weights[columns] != 0
    entries = (
        rows[is_selected],
        np.searchsorted(selected, columns[is_selected]),
        values[is_selected],
    )
    weights[selected], thresholds = _fit(
        *entries, levels, np.zeros(len(selected)), _REFIT_RIDGE, max_iter
    )
    return weights, thresholds


def _fit(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    levels: np.ndarray,
    l1_penalties: np.ndarray,
    ridge: float,
    max_iter: int,
) -> tuple[np.ndarray, np.ndarray]:
    num_cols = len(l1_penalties)
    num_thresholds = levels.max()

    def get_thresholds(params: np.ndarray) -> np.ndarray:
        # Parameterize by the first threshold and the log of each gap so the thresholds stay ordered.
        return np.cumsum(
            np.concatenate(
                [params[num_cols : num_cols + 1], np.exp(params[num_cols + 1 :])]
            )
        )

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_cols]
        scores = np.bincount(rows, values * weights[columns], len(levels))
        edges = np.concatenate([[-np.inf], get_thresholds(params), [np.inf]])
        lower = edges[levels] - scores
        upper = edges[levels + 1] - scores
        gap_factor = -np.expm1(lower - upper)
        loss = np.sum(
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        d_upper = 1 - 1 / gap_factor - sigmoid(-upper)
        d_lower = sigmoid(lower) + 1 / gap_factor - 1
        d_weights = np.bincount(columns, values * -(d_upper + d_lower)[rows], num_cols)
        d_edges = np.bincount(levels + 1, d_upper, num_thresholds + 2) + np.bincount(
            levels, d_lower, num_thresholds + 2
        )
        d_gaps = np.cumsum(d_edges[num_thresholds:0:-1])[::-1] * np.concatenate(
            [[1], np.exp(params[num_cols + 1 :])]
        )
        return loss + ridge / 2 * weights @ weights, np.concatenate(
            [d_weights + ridge * weights, d_gaps]
        )

    best = _minimise(
        loss_and_grad,
        np.concatenate([l1_penalties, np.zeros(num_thresholds)]),
        max_iter,
    )
    if not l1_penalties.any():
        top_cols = np.argsort(np.bincount(columns, np.square(values), num_cols))[
            -_PRECONDITIONED_COLUMNS:
        ]
        best = _minimise_preconditioned(
            loss_and_grad,
            best,
            np.append(top_cols, num_cols + np.arange(num_thresholds)),
            max_iter,
        )
    return best[:num_cols], get_thresholds(best)


def _minimise_preconditioned(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    indices: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Resume minimisation from unconverged ``params``, preconditioned by the Hessian block at ``indices``.

    Correlated columns make the problem ill-conditioned, so where plain L-BFGS stops depends on rounding.
    """
    _, gradient = objective(params)
    perturbed = (
        params + _EPSILON * (np.arange(len(params)) == index) for index in indices
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        [(objective(x)[1] - gradient)[indices] / _EPSILON for x in perturbed]
    )
    inv_sqrt_hessian = (
        eigenvectors / np.sqrt(np.maximum(eigenvalues, _REFIT_RIDGE)) @ eigenvectors.T
    )

    def precondition(vector: np.ndarray) -> np.ndarray:
        result = vector.copy()
        result[indices] = inv_sqrt_hessian @ vector[indices]
        return result

    def preconditioned_objective(delta: np.ndarray) -> tuple[float, np.ndarray]:
        loss, raw_gradient = objective(params + precondition(delta))
        return loss, precondition(raw_gradient)

    if np.sum(precondition(gradient) ** 2) / 2 < _NEGLIGIBLE_LOSS:
        return params
    return params + precondition(
        _minimise(preconditioned_objective, np.zeros(len(params)), max_iter)
    )


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    l1_penalties: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a smooth ``objective(x)`` plus ``l1_penalties @ abs(x)`` by OWL-QN (Andrew and Gao, 2007)."""
    params = np.zeros(len(l1_penalties))
    value, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        subgradient_at_zero = np.sign(gradient) * np.maximum(
            np.abs(gradient) - l1_penalties, 0
        )
        pseudo_gradient = np.where(
            params == 0, subgradient_at_zero, gradient + l1_penalties * np.sign(params)
        )
        if np.abs(pseudo_gradient).max() < 1e-6:
            break
        orthant = np.where(params == 0, -np.sign(pseudo_gradient), np.sign(params))
        direction = -_newton_step(
            pseudo_gradient, history, (params != 0) | (pseudo_gradient != 0)
        )
        for step_size in 0.5 ** np.arange(30):
            trial = params + step_size * direction
            trial[(l1_penalties > 0) & (np.sign(trial) != orthant)] = 0
            with np.errstate(all="ignore"):
                loss, trial_gradient = objective(trial)
            trial_value = loss + l1_penalties @ np.abs(trial)
            if trial_value <= value + 1e-4 * min(pseudo_gradient @ (trial - params), 0):
                break
        else:
            break
        history.append((trial - params, trial_gradient - gradient))
        params = trial
        value = trial_value
        gradient = trial_gradient
    return params


def _newton_step(
    gradient: np.ndarray, history: deque, is_free: np.ndarray
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, restricted to the free coordinates.

    This is the L-BFGS two-loop recursion over the parameter changes ``s`` and gradient changes ``y``.
    """
    pairs = [(s[is_free], y[is_free]) for s, y in history]
    pairs = [(s, y) for s, y in pairs if s @ y > 1e-12]
    step, alphas = gradient[is_free], []
    for s, y in reversed(pairs):
        alphas.append(s @ step / (s @ y))
        step = step - alphas[-1] * y
    step *= (
        pairs[-1][0] @ pairs[-1][1] / (pairs[-1][1] @ pairs[-1][1])
        if pairs
        else 1 / np.linalg.norm(step)
    )
    for (s, y), alpha in zip(pairs, reversed(alphas), strict=True):
        step += (alpha - y @ step / (s @ y)) * s
    full_step = np.zeros(len(gradient))
    full_step[is_free] = step
    return full_step
