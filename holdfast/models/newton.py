"""Driver-side Newton's method for small convex models whose aggregates are computed in Spark."""

from collections.abc import Callable

import numpy as np

MAX_EVALUATIONS = 200
TOLERANCE = 1e-7

# Relative increase in the loss that is tolerated as floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-12

Objective = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]


def minimize(objective: Objective, num_params: int) -> np.ndarray:
    """Return the minimizer of a strictly convex loss, given its value, gradient and Hessian.

    A step that increases the loss is halved. Convergence is quadratic, so once the final step is
    below ``TOLERANCE``, the remaining error is roughly its square.
    """
    params = np.zeros(num_params)
    step = np.zeros(num_params)
    best_loss = np.inf
    for _ in range(MAX_EVALUATIONS):
        loss, gradient, hessian = objective(params + step)
        if loss <= best_loss + _ROUNDING_TOLERANCE * abs(best_loss):
            params, best_loss = params + step, loss
            step = -np.linalg.solve(hessian, gradient)
        else:
            step /= 2
        if np.abs(step).max() < TOLERANCE:
            return params + step
    raise ArithmeticError(f"The fit did not converge in {MAX_EVALUATIONS} evaluations")
