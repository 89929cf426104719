"""Newton's method for regularized linear classifiers, which needs few passes over the data.

Spark aggregates the rows into a loss, a gradient and a Hessian per model. These sums are used to
update the coefficients of all models at once (proximal Newton; Lee, Sun and Saunders 2014). The
last coefficient is the intercept and is never penalized.
"""

from collections.abc import Callable
from functools import cache

import numpy as np

MAX_PASSES = 200
TOLERANCE = 1e-4

_SUFFICIENT_DECREASE = 1e-4
_LOSS_NOISE_TOLERANCE = 1e-13
_MAX_STEP_SIZE = 10.0
_MAX_SWEEPS = 200
_SATURATED_LOGIT = 100.0
_VALUES_PER_CHUNK = 24_576


def with_intercept(features: np.ndarray) -> np.ndarray:
    """Append a row of ones to a features-by-rows matrix, returning it in double precision."""
    return np.vstack([features, np.ones(features.shape[1])])


def split_row_chunks(num_rows: int, num_models: int = 1) -> list[slice]:
    """Split rows into slices whose working set for `num_models` models fits in the CPU cache."""
    chunk_size = max(64, _VALUES_PER_CHUNK // (num_models + 8))
    return [
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    ]


def compute_logistic_terms(
    inputs: np.ndarray, logits: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return one matrix per model (row of `logits`) with the weighted log loss and its derivatives.

    The Hessian is the top-left block, the gradient the last row and the loss the bottom-right
    entry. The top-right entry holds the duality gap of the hinge loss that this loss smooths.
    Intermediate buffers are reused in place so that they stay in the CPU cache.
    """
    terms = np.zeros((len(logits), len(inputs) + 1, len(inputs) + 1))
    abs_logits, odds, min_probs, scratch = np.empty((4, *logits.shape))
    np.abs(logits, out=abs_logits)
    np.negative(abs_logits, out=odds).clip(-_SATURATED_LOGIT, 0.0, out=odds)
    np.exp(odds, out=odds)
    np.divide(odds, np.add(odds, 1, out=min_probs), out=min_probs)
    terms[:, 0, -1] = np.vecdot(
        np.multiply(weights, min_probs, out=scratch), abs_logits
    )

    losses = np.add(logits, abs_logits, out=abs_logits)
    losses *= 0.5
    losses -= np.multiply(targets, logits, out=scratch)
    losses += np.log1p(odds, out=odds)
    terms[:, -1, -1] = np.vecdot(weights, losses)

    residuals = np.copysign(
        np.subtract(0.5, min_probs, out=scratch), logits, out=scratch
    )
    residuals += 0.5 - targets
    residuals *= weights
    terms[:, -1, :-1] = residuals @ inputs.T

    curvatures = np.multiply(weights, min_probs, out=scratch)
    curvatures *= np.subtract(1, min_probs, out=min_probs)
    terms[:, :-1, :-1] = _compute_hessians(inputs, curvatures)
    return terms


def minimize(
    evaluate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    initial_coeffs: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
    tolerance: float = TOLERANCE,
) -> np.ndarray:
    """Minimize loss + l1 * sum|w| + l2 / 2 * sum(w^2) for each model (row of `initial_coeffs`).

    `evaluate(model_indices, coeffs)` makes one pass and returns `compute_logistic_terms` for the
    active models. A model converges once a step changes no coefficient by more than `tolerance`.
    """
    penalty_mask = np.arange(initial_coeffs.shape[1]) < initial_coeffs.shape[1] - 1
    l1 = np.outer(l1, penalty_mask)
    l2 = np.outer(l2, penalty_mask)
    coeffs = initial_coeffs.astype(float)
    step = np.zeros(initial_coeffs.shape)
    objective = np.full(len(initial_coeffs), np.inf)
    slope = np.zeros(len(initial_coeffs))
    is_active = np.ones(len(initial_coeffs), bool)

    for _ in range(MAX_PASSES):
        if not is_active.any():
            return coeffs + step
        active = np.flatnonzero(is_active)
        trial = coeffs[active] + step[active]
        terms = evaluate(active, trial)
        trial_objective = terms[:, -1, -1] + (
            l1[active] * abs(trial) + l2[active] * trial**2 / 2
        ).sum(1)
        delta = trial_objective - objective[active]
        is_accepted = (
            delta
            <= _SUFFICIENT_DECREASE * slope[active]
            + _LOSS_NOISE_TOLERANCE * trial_objective
        )

        rejected = active[~is_accepted]
        backtrack_factor = np.clip(
            slope[rejected] / (2 * (slope[rejected] - delta[~is_accepted])), 0.1, 0.5
        )
        step[rejected] *= backtrack_factor[:, None]
        slope[rejected] *= backtrack_factor

        accepted = active[is_accepted]
        coeffs[accepted], objective[accepted] = (
            trial[is_accepted],
            trial_objective[is_accepted],
        )
        step[accepted], slope[accepted] = _compute_newton_step(
            terms[is_accepted], coeffs[accepted], l1[accepted], l2[accepted]
        )
        can_improve = -slope[accepted] > _LOSS_NOISE_TOLERANCE * (
            1 + objective[accepted]
        )
        is_active[accepted] = can_improve & (abs(step[accepted]).max(1) > tolerance)
    raise ArithmeticError(
        f"{is_active.sum()} fits did not converge in {MAX_PASSES} passes"
    )


def _compute_hessians(inputs: np.ndarray, curvatures: np.ndarray) -> np.ndarray:
    """Compute each model's Hessian; with many models, share pairwise input products for speed."""
    if 2 * len(curvatures) <= len(inputs):
        return np.stack([(inputs * curvature) @ inputs.T for curvature in curvatures])
    pair_indices = _pair_index_matrix(len(inputs))
    products = np.empty((pair_indices[-1, -1] + 1, inputs.shape[1]))
    for i, offset in enumerate(pair_indices.diagonal().tolist()):
        np.multiply(
            inputs[i], inputs[i:], out=products[offset : offset + len(inputs) - i]
        )
    return (curvatures @ products.T).take(pair_indices, axis=1)


@cache
def _pair_index_matrix(size: int) -> np.ndarray:
    """Return a symmetric matrix mapping each input pair to its row-major upper-triangle index."""
    rows, columns = np.triu_indices(size)
    pair_indices = np.empty((size, size), np.intp)
    pair_indices[rows, columns] = pair_indices[columns, rows] = np.arange(len(rows))
    return pair_indices


def _compute_newton_step(
    terms: np.ndarray, coeffs: np.ndarray, l1: np.ndarray, l2: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the proximal Newton step, capped in size, and the objective's slope along it."""
    hessian = terms[:, :-1, :-1]
    jitter = _LOSS_NOISE_TOLERANCE * (1 + np.trace(hessian, axis1=1, axis2=2))
    hessian = hessian + (l2 + jitter[:, None])[:, :, None] * np.eye(coeffs.shape[1])
    gradient = terms[:, -1, :-1] + l2 * coeffs
    step = (
        _solve_lasso(hessian, np.matvec(hessian, coeffs) - gradient, l1, coeffs)
        - coeffs
    )
    max_step = _MAX_STEP_SIZE + abs(coeffs).max(1, keepdims=True)
    step *= max_step / np.maximum(max_step, abs(step).max(1, keepdims=True))
    return step, (gradient * step + l1 * (abs(coeffs + step) - abs(coeffs))).sum(1)


def _solve_lasso(
    hessian: np.ndarray, linear: np.ndarray, l1: np.ndarray, x0: np.ndarray
) -> np.ndarray:
    """Minimize x'Hx / 2 - linear'x + sum(l1 * |x|) for a batch of problems.

    Each coordinate descent sweep picks the active set and its signs. The iterate then moves toward
    the linear solution on that set until a sign would flip, which avoids slow convergence on
    strongly correlated features.
    """
    x, identity = x0.copy(), np.eye(x0.shape[1])
    for _ in range(_MAX_SWEEPS):
        x_prev = x.copy()
        for j in range(x.shape[1]):
            x[:, j] = 0
            residual = linear[:, j] - np.vecdot(hessian[:, j], x)
            x[:, j] = (
                np.sign(residual)
                * np.maximum(abs(residual) - l1[:, j], 0)
                / hessian[:, j, j]
            )
        active = (x != 0) | (l1 == 0)
        system = np.where(active[:, :, None] & active[:, None, :], hessian, identity)
        solution = np.linalg.solve(
            system, (active * (linear - l1 * np.sign(x)))[:, :, None]
        )[:, :, 0]
        sign_flips = (l1 > 0) & (x * solution < 0)
        step_limits = np.divide(x, x - solution, out=np.ones(x.shape), where=sign_flips)
        x += step_limits.min(1, keepdims=True) * (solution - x)
        if np.allclose(x, x_prev, rtol=1e-9, atol=1e-12):
            break
    return x
