"""Mini-batch training with batch assignment that is independent of partitioning.

Rows are assigned to batches by hashing their key. For each batch, Spark sums the exact gradient
over its rows, then one Adam step is applied (Kingma and Ba, 2015). The model is therefore the same
for any cluster and row order, up to floating-point rounding.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice, repeat
from typing import Any

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from stepflow.models.descent import Weights
from stepflow.models.passes import Sums

# Exponential decay rates for the first and second moment estimates.
_ADAM_BETA1 = 0.7
_ADAM_BETA2 = 0.999
# Damps updates for gradients below this value, so rounding errors are not amplified.
_ADAM_EPSILON = 1e-5


def assign_batch(key: str, n_batches: int, seed: int) -> Column:
    """Hash ``key`` to a batch ID that stays the same across epochs."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(n_batches))


@dataclass(frozen=True)
class Progress:
    """The weights and Adam optimizer state needed to resume training after an epoch."""

    weights: Weights
    means: Weights
    """First moment estimate of each weight's gradient; ``squares`` holds the second moment."""
    squares: Weights
    n_steps: int = 0
    n_epochs: int = 0

    @classmethod
    def at(cls, start: Weights) -> "Progress":
        zeros = {name: np.zeros_like(value) for name, value in start.items()}
        return cls(start, zeros, zeros)

    def step(self, gradients: Weights, learning_rate: float) -> "Progress":
        """Apply one bias-corrected Adam update and return the new state."""
        weights = {}
        means = {}
        squares = {}
        n_steps = self.n_steps + 1
        for name, gradient in gradients.items():
            means[name] = _ADAM_BETA1 * self.means[name] + (1 - _ADAM_BETA1) * gradient
            squares[name] = (
                _ADAM_BETA2 * self.squares[name] + (1 - _ADAM_BETA2) * gradient**2
            )
            mean = means[name] / (1 - _ADAM_BETA1**n_steps)
            rms = np.sqrt(squares[name] / (1 - _ADAM_BETA2**n_steps))
            weights[name] = self.weights[name] - learning_rate * mean / (
                rms + _ADAM_EPSILON
            )
        return Progress(weights, means, squares, n_steps, self.n_epochs)


# Training state and the metrics of the batches processed so far in the epoch.
EpochResult = tuple[Progress, list[dict[str, float]]]


def fold_by_number(
    epoch: EpochResult, batches: Sequence[int], measure: Callable, update: Callable
) -> EpochResult:
    """Apply the batch updates in the current process; ``measure`` looks up each batch by ID."""
    for batch in batches:
        epoch = update(epoch, measure(epoch, batch))
    return epoch


def minimize_adam(
    measure: Callable[[Weights, Any], Sums],
    start: Weights,
    decay: dict[str, float],
    n_batches: int,
    learning_rate: float,
    seed: int,
    progress: Progress | None = None,
    fold: Callable[
        [EpochResult, Sequence[int], Callable, Callable], EpochResult
    ] = fold_by_number,
) -> Iterator[EpochResult]:
    """Run Adam indefinitely, yielding the training state and per-batch metrics after each epoch.

    The metrics are ``n_rows`` and the mean losses. ``measure`` returns the same sums as the
    ``minimize_lbfgs`` objective, but for one batch; curvature is unused. ``fold`` (for example
    ``StoredBatches.fold``) supplies the batches. Each epoch randomizes the batch order and skips
    empty batches. ``decay`` is the per-row L2 regularization strength towards ``start``.
    Pass the ``progress`` of an earlier run to resume it as if it had not been interrupted.
    """
    progress = progress or Progress.at(start)
    rng = np.random.default_rng(seed)
    evaluate = partial(_evaluate_batch, measure)
    update = partial(_apply_batch_update, start, decay, learning_rate)
    for batch_order in islice(
        map(rng.permutation, repeat(n_batches)), progress.n_epochs, None
    ):
        progress, batch_metrics = fold(
            (progress, []), batch_order.tolist(), evaluate, update
        )
        progress = replace(progress, n_epochs=progress.n_epochs + 1)
        yield progress, batch_metrics


def _evaluate_batch(
    measure: Callable[[Weights, Any], Sums], epoch: EpochResult, batch: Any
) -> Sums:
    return measure(epoch[0].weights, batch)


def _apply_batch_update(
    start: Weights,
    decay: dict[str, float],
    learning_rate: float,
    epoch: EpochResult,
    sums: Sums,
) -> EpochResult:
    (progress, batch_metrics), n_rows = epoch, sums.pop("n_rows", 0)
    if not n_rows:
        return epoch
    l2_gradients = {
        name: decay[name] * (progress.weights[name] - start[name]) for name in start
    }
    gradients = {
        name: sums.pop(name)[0] / n_rows + l2_gradients[name] for name in start
    }
    losses = {name: float(total / n_rows) for name, total in sums.items()}
    return progress.step(gradients, learning_rate), [
        *batch_metrics,
        losses | {"n_rows": n_rows},
    ]
