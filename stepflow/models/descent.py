"""Full-batch training with exact gradients aggregated across all tasks.

Each pass is one Spark job: every task sums the gradient over its rows, and the total drives one
quasi-Newton step (L-BFGS; Nocedal, 1980). Updates are independent of partitioning, so the model is
the same on any cluster, and the number of passes doesn't grow with the data.
"""

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from stepflow.models.passes import Sums
from stepflow.sources.tables import literal_table

Weights = dict[str, np.ndarray]

_LBFGS_HISTORY_SIZE = 10
# Inputs are correlated, so a full first step based on diagonal curvature would overshoot.
_INITIAL_STEP_SIZE = 0.1


def minimize_lbfgs(
    objective: Callable[[Weights], Sums],
    initial_weights: Weights,
    precision: dict[str, float],
    n_passes: int,
) -> Iterator[tuple[Weights, dict[str, float]]]:
    """Run L-BFGS indefinitely, yielding the weights and mean losses every ``n_passes`` passes.

    ``objective`` returns sums over all rows: ``n_rows``, any losses and, keyed by weight name, the
    gradient stacked on a curvature estimate. A Gaussian prior with the given ``precision``
    regularizes each weight array towards its value in ``initial_weights``.
    """
    offsets = np.cumsum([value.size for value in initial_weights.values()])[:-1]
    initial_params = np.concatenate(
        [value.ravel() for value in initial_weights.values()]
    )
    prior = np.concatenate(
        [
            np.full(value.size, precision[name])
            for name, value in initial_weights.items()
        ]
    )

    def unflatten(params: np.ndarray) -> Weights:
        return {
            n: part.reshape(initial_weights[n].shape)
            for n, part in zip(initial_weights, np.split(params, offsets))
        }

    def evaluate(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict[str, float]]:
        sums = objective(unflatten(params))
        n_rows = sums.pop("n_rows", 0)
        if not n_rows:
            return np.zeros_like(params), prior, {}
        gradient, curvature = np.hstack(
            [sums.pop(name).reshape(2, -1) for name in initial_weights]
        )
        losses = {name: float(total / n_rows) for name, total in sums.items()}
        return gradient + prior * (params - initial_params), curvature + prior, losses

    params, history, step_size = initial_params, deque(maxlen=_LBFGS_HISTORY_SIZE), 1.0
    gradient, curvature, losses = evaluate(params)
    while True:
        for _ in range(n_passes if gradient.any() else 0):
            step = -step_size * _apply_inverse_hessian(history, curvature, gradient)
            candidate = evaluate(params + step)
            # Accept or reject the step using the directional derivatives at both endpoints,
            # because the loss can be discontinuous where a prediction flips.
            slope_before = gradient @ step
            slope_after = candidate[0] @ step
            if slope_after > slope_before:
                history.append((step, candidate[0] - gradient))
            if slope_before + 2 * slope_after < 0:
                params, (gradient, curvature, losses), step_size = (
                    params + step,
                    candidate,
                    1.0,
                )
            else:
                step_size /= 2
        yield unflatten(params), losses


def _apply_inverse_hessian(
    history: deque, curvature: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return _INITIAL_STEP_SIZE * gradient / curvature
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ (grad_diff / curvature)) / curvature
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def weights_to_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Convert weights to a DataFrame of ``(name, shape, cells)`` rows for storage."""
    rows = [
        (name, value.shape, value.ravel().astype(float))
        for name, value in weights.items()
    ]
    return literal_table(
        spark, rows, "name STRING, shape ARRAY<INT>, cells ARRAY<DOUBLE>"
    )


def weights_from_table(df: DataFrame) -> Weights:
    """Collect the weights stored by ``weights_to_table``; their size was checked at training."""
    return {
        row["name"]: np.array(row["cells"]).reshape(row["shape"])
        for row in df.toArrow().to_pylist()
    }
