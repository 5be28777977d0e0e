"""Tests for aggregating per-task results and running L-BFGS on the summed gradients."""

import numpy as np
import pytest

from stepflow.models.descent import minimize_lbfgs, weights_from_table, weights_to_table
from stepflow.models.passes import Blocks, add_up


def numbers(spark, n_rows: int, n_tasks: int) -> Blocks:
    return Blocks(
        spark.range(0, n_rows, 1, n_tasks),
        lambda batch: [{"ids": batch["id"].to_numpy()}],
    )


def test_tree_aggregation_is_correct_before_and_after_unpersist(spark):
    def sum_by_parity(blocks):
        return add_up(
            {int(row_id % 2): row_id} for block in blocks for row_id in block["ids"]
        )

    with numbers(spark, n_rows=30, n_tasks=40) as blocks:
        assert blocks.sum(sum_by_parity) == {0: 210, 1: 225}
        blocks.rows.unpersist(blocking=True)
        assert blocks.sum(sum_by_parity) == {0: 210, 1: 225}


def test_lbfgs_converges_to_regularized_optimum_across_partitions(spark):
    def compute_block_loss(weights, block) -> dict:
        inputs = np.vander(block["ids"], 2)
        residuals = inputs @ weights["line"] - block["ids"] ** 2
        derivatives = np.stack([inputs.T @ residuals, (inputs**2).sum(axis=0)])
        return {
            "n_rows": len(residuals),
            "loss": residuals @ residuals / 2,
            "line": derivatives,
        }

    with numbers(spark, n_rows=7, n_tasks=3) as blocks:

        def evaluate_objective(weights) -> dict:
            return blocks.sum(
                lambda partition: add_up(
                    compute_block_loss(weights, block) for block in partition
                )
            )

        weights, means = next(
            minimize_lbfgs(
                evaluate_objective, {"line": np.zeros(2)}, {"line": 0.5}, n_passes=12
            )
        )
    inputs = np.vander(np.arange(7), 2)
    targets = np.arange(7) ** 2
    optimum = np.linalg.solve(inputs.T @ inputs + 0.5 * np.eye(2), inputs.T @ targets)
    assert weights["line"] == pytest.approx(optimum)
    assert means == {
        "loss": pytest.approx(np.mean((inputs @ optimum - targets) ** 2) / 2)
    }


def test_weights_of_any_shape_round_trip_through_table(spark):
    weights = {"layer": np.arange(6.0).reshape(2, 3) / 7, "unused": np.zeros((0, 4))}
    np.testing.assert_equal(
        weights_from_table(weights_to_table(spark, weights)), weights
    )
