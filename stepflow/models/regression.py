"""Fit many L2-regularised logistic regressions at once with Newton's method.

All unconverged models share each pass over the data, so hundreds of models need about as many
passes as one, and tasks return only aggregates. With few terms, one pass computes the full
Hessians. With many, the solver is Hessian-free: it finds each step by conjugate gradients, using a
few passes of Hessian-vector products. Both solvers reach the same optimum.

A block belongs to one ``design`` (a feature set) and holds its ``inputs`` as ``SparseRows``, the
number of binomial ``trials`` per row, and the row indices, outcomes and counts of its
``successes``. Intercepts are not penalised.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
from pyspark.sql import SparkSession

from stepflow.functions.arrays import log_odds, sigmoid, softplus
from stepflow.models.passes import Block, Blocks, Sums, add_up
from stepflow.models.sparse_rows import (
    conjugate_gradients,
    penalty_weights,
    build_preconditioner,
)
from stepflow.sizing import MAX_MODEL_CELLS, limit, require_model_size

# Maximum Newton iterations per fit, and minimum treatment steps required to model a drug.
MAX_ITERATIONS = 1000
MIN_POSITIVES = 2
# Newton's method converges quadratically, so a final step this small leaves an error of about 1e-8.
_STEP_TOLERANCE = 3e-5
_MAX_STEP_SIZE = 2.5
_PASSES_PER_FREE_STEP = 5

log = logging.getLogger(__name__)


class OutcomeCounts:
    """Counts of each outcome, overall and in rows where the flag with the same index is set."""

    def __init__(self, blocks: Blocks, n_outcomes: int):
        def count_outcomes(block: Block) -> Sums:
            inputs, trials = block["inputs"], block["trials"]
            rows, outcomes, successes = block["successes"]
            flag_keys = inputs.rows * n_outcomes + inputs.flags
            is_flagged = np.isin(rows * n_outcomes + outcomes, flag_keys)
            counts = [
                np.full(n_outcomes, trials.sum()),
                np.bincount(outcomes, successes, n_outcomes),
                np.bincount(inputs.flags, trials[inputs.rows], n_outcomes),
                np.bincount(outcomes, successes * is_flagged, n_outcomes),
            ]
            return {block["design"]: np.array(counts, dtype=np.int64)}

        counts_by_design = blocks.sum(
            lambda partition: add_up(map(count_outcomes, partition))
        )
        counts = counts_by_design.get(0, np.zeros((4, n_outcomes), dtype=np.int64))
        self.trials, self.positives, self.flagged, self.flagged_positives = counts

    def learnable(self) -> np.ndarray:
        """Return the outcomes with at least ``MIN_POSITIVES`` positives and one negative."""
        return np.flatnonzero(
            (self.positives >= MIN_POSITIVES) & (self.positives < self.trials)
        )

    def starting_point(self, outcomes: np.ndarray, n_terms: int) -> np.ndarray:
        """Return initial coefficients based only on each drug's frequency and continuation rate."""
        unflagged_logits = log_odds(
            self.positives - self.flagged_positives, self.trials - self.flagged
        )
        flagged_logits = log_odds(self.flagged_positives, self.flagged)
        shrinkage_factor = self.flagged_positives / (self.flagged_positives + 4.0)
        initial_coefs = np.zeros((len(outcomes), n_terms))
        initial_coefs[np.arange(len(outcomes)), outcomes] = (
            shrinkage_factor * (flagged_logits - unflagged_logits)
        )[outcomes]
        initial_coefs[:, -1] = unflagged_logits[outcomes]
        return initial_coefs


@dataclass(frozen=True)
class FittedGroup:
    """Fitted models for a group of ``outcomes``, indexed by design and outcome."""

    outcomes: np.ndarray
    coefficients: np.ndarray
    is_converged: np.ndarray


@dataclass(frozen=True)
class _NewtonEvaluation:
    """Loss, Newton step and linear solver status at a point, indexed by design and outcome."""

    loss: np.ndarray
    newton: np.ndarray
    is_solved: np.ndarray


def max_dense_width(spark: SparkSession, n_terms: int) -> int:
    """Return the maximum dense columns in a fit: one per term or, with many terms, one per model.

    Each block adds a partial sum per model and term, so blocks should be as large as this allows.
    """
    return max(1, min(n_terms, limit(spark, MAX_MODEL_CELLS) // n_terms))


def fit_logistic(
    blocks: Blocks, counts: OutcomeCounts, n_designs: int, n_terms: int
) -> Iterator[FittedGroup]:
    """Fit models for all learnable outcomes, in groups small enough for a task's memory.

    Each model minimises its summed log loss plus half the sum of its squared coefficients. Uses
    the full-Hessian or Hessian-free solver, whichever needs fewer passes.
    """
    outcomes = counts.learnable()
    max_cells = limit(blocks.spark, MAX_MODEL_CELLS)
    require_model_size(blocks.spark, 2 * n_designs * n_terms, "the model of one drug")
    evaluate_fn = _evaluate_hessian_free
    group_size = max_cells // (2 * n_designs * n_terms)
    if n_hessians := max_cells // (n_designs * n_terms**2):
        n_hessian_free_passes = _PASSES_PER_FREE_STEP * ceil(len(outcomes) / group_size)
        if ceil(len(outcomes) / n_hessians) <= n_hessian_free_passes:
            evaluate_fn = _evaluate_with_hessians
            group_size = n_hessians
    for offset in range(0, len(outcomes), group_size):
        group = outcomes[offset : offset + group_size]
        initial_coefs = np.tile(
            counts.starting_point(group, n_terms), (n_designs, 1, 1)
        )
        yield _minimize(evaluate_fn, blocks, group, initial_coefs)


def _minimize(
    evaluate_fn: Callable[..., _NewtonEvaluation],
    blocks: Blocks,
    outcomes: np.ndarray,
    start: np.ndarray,
) -> FittedGroup:
    """Run Newton's method with a capped step size, halving a model's step if its objective rises."""
    penalty = penalty_weights(start.shape[-1])
    best_coefs, step = start, np.zeros_like(start)
    best_objective = np.full(start.shape[:2], np.inf)
    is_open = np.ones(start.shape[:2], dtype=bool)
    for iteration in range(MAX_ITERATIONS):
        log.info("Newton step %d with %d open models", iteration, is_open.sum())
        candidate = best_coefs + step
        result = evaluate_fn(blocks, outcomes, candidate, is_open)
        objective = result.loss + 0.5 * (candidate * candidate) @ penalty
        step_norm = np.abs(result.newton).max(axis=-1)

        improved = is_open & (objective <= best_objective * (1 + 1e-11))
        step[is_open & ~improved] /= 2
        best_coefs[improved], best_objective[improved] = (
            candidate[improved],
            objective[improved],
        )
        step[improved] = (
            result.newton / np.maximum(1, step_norm / _MAX_STEP_SIZE)[..., None]
        )[improved]
        is_open = is_open & ~(
            improved & result.is_solved & (step_norm <= _STEP_TOLERANCE)
        )
        if not is_open.any():
            break
    else:
        log.warning(
            "%d models did not converge in %d steps", is_open.sum(), MAX_ITERATIONS
        )
    return FittedGroup(outcomes, best_coefs + step, ~is_open)


def _evaluate_with_hessians(
    blocks: Blocks, outcomes: np.ndarray, point: np.ndarray, is_open: np.ndarray
) -> _NewtonEvaluation:
    def aggregate_block(block: Block, model_index: tuple) -> Sums:
        x = block["inputs"].dense()
        loss, errors, variance = _log_loss_and_derivatives(
            block, outcomes[model_index[1]], point[model_index] @ x.T
        )
        upper = np.zeros((len(loss), x.shape[1], x.shape[1]))
        for term in range(x.shape[1]):
            # Flags are sparse, and only rows with the flag set contribute to its Hessian row.
            rows = (
                np.flatnonzero(x[:, term])
                if term < block["inputs"].n_flags
                else slice(None)
            )
            upper[:, term, term:] = variance[:, rows] @ (
                x[rows, term:] * x[rows, term, None]
            )
        return {"loss": loss, "gradient": errors @ x, "upper": upper}

    sums = _sum_per_model(blocks, is_open, aggregate_block)
    penalty = penalty_weights(point.shape[-1])
    gradient = (sums["gradient"] + point * penalty)[is_open]
    upper = sums["upper"][is_open]
    hessians = upper + np.triu(upper, 1).transpose(0, 2, 1) + np.diag(penalty)
    newton_step = np.zeros_like(point)
    newton_step[is_open] = -np.linalg.solve(hessians, gradient[..., None])[..., 0]
    return _NewtonEvaluation(sums["loss"], newton_step, is_open)


def _evaluate_hessian_free(
    blocks: Blocks, outcomes: np.ndarray, point: np.ndarray, is_open: np.ndarray
) -> _NewtonEvaluation:
    penalty = penalty_weights(point.shape[-1])

    def aggregate_block(block: Block, model_index: tuple) -> Sums:
        x = block["inputs"]
        loss, errors, variance = _log_loss_and_derivatives(
            block, outcomes[model_index[1]], x.outputs(point[model_index])
        )
        return {"loss": loss, "gradient": x.weighted_sums(errors)} | x.gram_outline(
            variance
        )

    def apply_hessian(directions: np.ndarray, is_unsolved: np.ndarray) -> np.ndarray:
        def multiply_block(block: Block, model_index: tuple) -> Sums:
            x = block["inputs"]
            p = sigmoid(x.outputs(point[model_index]))
            weighted_outputs = (
                block["trials"] * p * (1 - p) * x.outputs(directions[model_index])
            )
            return {"product": x.weighted_sums(weighted_outputs)}

        return (
            _sum_per_model(blocks, is_unsolved, multiply_block)["product"]
            + directions * penalty
        )

    sums = _sum_per_model(blocks, is_open, aggregate_block)
    neg_gradient = -(sums["gradient"] + point * penalty) * is_open[..., None]
    precondition = build_preconditioner(sums["diagonal"], sums["corner"])
    # Loosen the tolerance far from the optimum, where an inexact Newton step is sufficient.
    tolerance = np.abs(precondition(neg_gradient)).max(axis=-1).clip(1e-3, 0.1)
    return _NewtonEvaluation(
        sums["loss"],
        *conjugate_gradients(apply_hessian, precondition, neg_gradient, tolerance),
    )


def _sum_per_model(
    blocks: Blocks, is_open: np.ndarray, aggregate_block: Callable[[Block, tuple], Sums]
) -> Sums:
    """Sum ``aggregate_block`` per design in one pass; models not marked in ``is_open`` get 0."""

    def iter_partial_sums(partition: Iterator[Block]) -> Iterator[Sums]:
        for block in partition:
            if is_open[design := block["design"]].any():
                sums = aggregate_block(block, (design, is_open[design]))
                yield {(name, design): value for name, value in sums.items()}

    totals = {}
    for (name, design), value in blocks.sum(
        lambda partition: add_up(iter_partial_sums(partition))
    ).items():
        if name not in totals:
            totals[name] = np.zeros(is_open.shape + value.shape[1:])
        totals[name][design, is_open[design]] = value
    return totals


def _log_loss_and_derivatives(
    block: Block, outcomes: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each model's loss and its first and second derivatives with respect to each logit."""
    rows, entry_outcomes, counts = block["successes"]
    is_selected = np.isin(entry_outcomes, outcomes)
    successes = np.zeros_like(logits)
    successes[
        np.searchsorted(outcomes, entry_outcomes[is_selected]), rows[is_selected]
    ] = counts[is_selected]
    probabilities = sigmoid(logits)
    expected = block["trials"] * probabilities
    loss = softplus(logits) @ block["trials"] - np.vecdot(successes, logits)
    return loss, expected - successes, expected * (1 - probabilities)
