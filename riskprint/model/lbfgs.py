"""L-BFGS (Nocedal 1980) for a convex objective evaluated by the caller, for example with a table scan."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

HISTORY_SIZE = 30

# Armijo sufficient-decrease coefficient, and the tolerance for floating-point error in a large sum.
REQUIRED_GAIN, ROUNDING = 1e-4, 1e-13


class _Evaluation(NamedTuple):
    point: np.ndarray
    loss: float
    gradient: np.ndarray


class LBFGSOptimiser:
    """L-BFGS optimiser with an ask-and-tell interface.

    Evaluate the objective at ``point`` and pass the result to ``tell`` until ``done``; ``point`` is then the minimum.
    ``preconditioner`` multiplies a gradient by an approximate inverse Hessian of the objective.
    """

    def __init__(
        self,
        start: np.ndarray,
        preconditioner: Callable[[np.ndarray], np.ndarray],
        tolerance: float,
    ):
        self.point, self.done = start, False
        self._precondition = preconditioner
        self._tolerance = tolerance
        self._best: _Evaluation | None = None
        self._steps: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=HISTORY_SIZE)

    def tell(self, loss: float, gradient: np.ndarray) -> None:
        if np.abs(gradient).max() <= self._tolerance:
            self.done = True
            return
        if self._best is not None:
            step = self.point - self._best.point
            grad_diff = gradient - self._best.gradient
            slope = self._best.gradient @ step
            if loss > self._best.loss + REQUIRED_GAIN * slope + ROUNDING:
                self.point = self._best.point + step * np.clip(
                    -slope / (grad_diff @ step), 0.01, 0.5
                )
                return
            self._steps.append((step, grad_diff))
        self._best = _Evaluation(self.point, loss, gradient)
        self.point = self.point - self._over_curvature(gradient)

    def _over_curvature(self, gradient: np.ndarray) -> np.ndarray:
        """Multiply the gradient by the approximate inverse Hessian, using two-loop recursion over the step history."""
        alphas = []
        for step, grad_diff in reversed(self._steps):
            alphas.append(step @ gradient / (step @ grad_diff))
            gradient = gradient - alphas[-1] * grad_diff
        direction = self._precondition(gradient)
        if self._steps:
            step, grad_diff = self._steps[-1]
            direction = direction * (
                step @ grad_diff / (grad_diff @ self._precondition(grad_diff))
            )
        for (step, grad_diff), alpha in zip(self._steps, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        return direction
