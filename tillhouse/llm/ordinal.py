"""Cumulative-link ordinal regression with the logit link (McCullagh, "Regression Models for Ordinal Data", 1980).

One weight vector gives each row a latent score, and ordered thresholds divide that scale into grades:
``P(grade > k) = sigmoid(score - threshold[k])``.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

from tillhouse.llm.texts import SparseRows, sigmoid

# Each grade gets a featureless pseudo-example, which keeps the thresholds finite and distinct. This is the combined
# weight of the higher grades' pseudo-examples relative to the lowest grade's, so the lowest is predicted without data.
_PRIOR_ODDS = 0.1
_LBFGS_HISTORY_SIZE = 10


def fit_ordinal(
    rows: SparseRows, grades: np.ndarray, levels: int, width: int, l2: float
) -> tuple[np.ndarray, ...]:
    """Return the ``width`` weights and ``levels - 1`` ascending thresholds that maximize the L2-penalized likelihood."""
    sample_weights = np.concatenate(
        [np.ones(rows.count + 1), np.full(levels - 1, _PRIOR_ODDS / (levels - 1))]
    )
    grades = np.concatenate([grades, np.arange(levels)])

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        # Parameterize by the first threshold and the log gaps, so unconstrained parameters give ordered thresholds.
        return np.cumsum([params[width], *np.exp(params[width + 1 :])])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:width]
        cutpoints = np.array([-np.inf, *compute_thresholds(params), np.inf])
        scores = np.concatenate([rows.dot(weights), np.zeros(levels)])
        lower_logits = cutpoints[grades] - scores
        upper_logits = scores - cutpoints[grades + 1]
        grade_weights = np.bincount(grades, sample_weights, levels)[1:-1]
        gaps = np.exp(params[width + 1 :])
        # A grade's probability factors into sigmoid(-lower_logits) * sigmoid(-upper_logits) * (1 - exp(-gap)).
        loss = sample_weights @ (
            np.logaddexp(0, lower_logits) + np.logaddexp(0, upper_logits)
        ) - grade_weights @ np.log(-np.expm1(-gaps))

        lower_grad = sample_weights * sigmoid(lower_logits)
        upper_grad = sample_weights * sigmoid(upper_logits)
        weight_grad = (
            np.bincount(
                rows.features,
                (upper_grad - lower_grad).take(rows.owners) * rows.values,
                width,
            )
            + l2 * weights
        )
        threshold_grad = (
            np.bincount(grades, lower_grad, levels)[1:]
            - np.bincount(grades, upper_grad, levels)[:-1]
        )
        cumulative_grad = np.cumsum(threshold_grad[::-1])[::-1]
        log_gap_grad = (
            cumulative_grad[1:] + grade_weights * np.exp(-gaps) / np.expm1(-gaps)
        ) * gaps
        return loss + l2 / 2 * weights @ weights, np.concatenate(
            [weight_grad, cumulative_grad[:1], log_gap_grad]
        )

    best_params = _minimize_lbfgs(loss_and_gradient, np.zeros(width + levels - 1))
    return best_params[:width], compute_thresholds(best_params)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 300,
):
    """Minimize ``objective`` using L-BFGS with a backtracking (Armijo) line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        step /= max(np.abs(step).max() / 5, 1)
        while (trial := objective(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step and np.abs(step).max() > 1e-12:
            step /= 2
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        params, improvement, (loss, gradient) = params + step, loss - trial[0], trial
        if improvement <= 1e-8 * loss:
            break
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply a gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
