"""L-BFGS with a strong Wolfe line search (Nocedal and Wright, 2006, algorithms 3.5, 3.6 and 7.4).

The optimizer only operates on model-sized vectors. Each objective evaluation runs a Spark job.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

# These match MLlib's optimizer settings.
CORRECTIONS = 10
COMPARED_LOSSES = 20
MAX_TRIALS = 20
SUFFICIENT_DECREASE = 1e-4
CURVATURE = 0.9
STEP_GROWTH = 1.5


class _LineSearchTrial(NamedTuple):
    """The loss, directional derivative and gradient at ``step`` along the search direction."""

    step: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimize(
    objective: Objective, point: np.ndarray, max_iter: int, tolerance: float
) -> np.ndarray:
    """Minimize ``objective`` from ``point`` for ``max_iter`` steps, or until the loss plateaus."""
    loss, gradient = objective(point)
    history = deque(maxlen=CORRECTIONS)
    losses = [loss]
    while len(losses) <= max_iter and not _has_converged(losses, gradient, tolerance):
        direction = _search_direction(gradient, history)
        step = 1.0 if len(losses) > 1 else 1 / np.linalg.norm(direction)
        start = _LineSearchTrial(0.0, losses[-1], gradient @ direction, gradient)
        if accepted := _line_search(objective, point, direction, start, step):
            delta_x = accepted.step * direction
            history.append((delta_x, accepted.gradient - gradient))
            point = point + delta_x
            gradient = accepted.gradient
            losses.append(accepted.loss)
        elif history:
            history.clear()
        else:
            break
    return point


def _has_converged(
    losses: Sequence[float], gradient: np.ndarray, tolerance: float
) -> bool:
    decrease = (
        losses[-COMPARED_LOSSES] - losses[-1]
        if len(losses) > COMPARED_LOSSES
        else math.inf
    )
    gradient_converged = np.linalg.norm(gradient) <= max(
        tolerance * abs(losses[-1]), 1e-8
    )
    return gradient_converged or decrease <= tolerance * abs(losses[0])


def _search_direction(gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    """Compute the quasi-Newton direction from recent updates using the two-loop recursion."""
    direction, alphas = -gradient, []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction -= alphas[-1] * delta_grad
    if history:
        delta_x, delta_grad = history[-1]
        direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for delta_x, delta_grad in history:
        direction += (
            alphas.pop() - delta_grad @ direction / (delta_x @ delta_grad)
        ) * delta_x
    return direction


def _line_search(
    objective: Objective,
    point: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchTrial,
    step: float,
) -> _LineSearchTrial | None:
    """Return a trial that satisfies the strong Wolfe conditions, or None if the search fails."""
    best, bound = start, None
    for _ in range(MAX_TRIALS):
        loss, gradient = objective(point + step * direction)
        trial = _LineSearchTrial(step, loss, gradient @ direction, gradient)
        if (
            loss > start.loss + SUFFICIENT_DECREASE * step * start.slope
            or loss >= best.loss
        ):
            bound = trial
        elif abs(trial.slope) <= CURVATURE * abs(start.slope):
            return trial
        elif trial.slope * (bound.step - best.step if bound else 1) >= 0:
            best, bound = trial, best
        else:
            best = trial
        step = _interpolate_cubic_step(best, bound) if bound else step * STEP_GROWTH
    return None


def _interpolate_cubic_step(*endpoints: _LineSearchTrial) -> float:
    """Return the minimizer of the cubic through two trials, clamped away from both endpoints."""
    left, right = sorted(endpoints, key=lambda trial: trial.step)
    width = right.step - left.step
    with np.errstate(all="ignore"):
        d1 = left.slope + right.slope - 3 * np.divide(right.loss - left.loss, width)
        d2 = np.sqrt(d1**2 - left.slope * right.slope)
        fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.step - width * (
        0.5 if np.isnan(fraction) else np.clip(fraction, 0.1, 0.9)
    )
