"""A network that jointly predicts a step's drug set and duration.

Clinical features, time context and the previous step's drugs feed a shared hidden layer and a skip
connection, producing one logit per drug and a duration. The logits also get a fixed bias from the
adjusted effects of the record's features. Features covered by that bias are excluded from the skip
connection, which would otherwise learn to cancel it. The objective is the mean log loss plus half
the mean squared error of the duration.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.domain import TIME_CONTEXT
from stepflow.functions.arrays import (
    slice_batches,
    log_odds,
    sigmoid,
    softplus,
    to_multi_hot,
    to_lists,
    to_matrix,
)
from stepflow.functions.columns import quoted
from stepflow.models.descent import Weights, minimize_lbfgs
from stepflow.models.layers import Layers, init_layers
from stepflow.models.passes import Block, Blocks, Sums, add_up
from stepflow.operators.features import Scaler
from stepflow.operators.step_scores import BIAS_WEIGHT, TIME_LOSS_WEIGHT
from stepflow.sizing import collect_model_part, require_model_size, task_count

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepTraining:
    """Configuration for a training run."""

    n_epochs: int = 5
    passes_per_epoch: int = 3
    """Each pass reads all training steps and updates the weights once."""
    n_hidden: int = 32
    penalty: float = 0.3
    """Strength of L2 regularisation towards the initial weights, relative to the summed loss."""
    use_scaled_time: bool = True
    """Measure the time error in standard deviations instead of days."""
    seed: int = 42


@dataclass(frozen=True)
class StepNetwork:
    """A trained network and its preprocessing state, for steps with features and drug indices."""

    numeric: list[str]
    drugs: list[str]
    scaler: Scaler
    """Fitted on the numeric inputs and ``step_time``."""
    weights: Weights
    """Includes the non-trainable ``effect_bias``, with shape (numeric inputs, drugs)."""

    def predict(self, steps: DataFrame) -> DataFrame:
        """Add ``probabilities``, one per vocabulary drug, and ``time_pred`` in days."""

        @F.arrow_udf("probabilities ARRAY<DOUBLE>, time DOUBLE")
        def predict_batch(values: pa.Array, prev_drugs: pa.Array) -> pa.Array:
            inputs, bias = self._prepare(values, prev_drugs)
            outputs = Layers(self.weights, inputs).outputs
            columns = [
                to_lists(sigmoid(outputs[:, :-1] + bias)),
                pa.array(outputs[:, -1], pa.float64()),
            ]
            return pa.StructArray.from_arrays(columns, ["probabilities", "time"])

        scored = steps.withColumn(
            "_output", predict_batch(self._values(), "prev_drug_nos")
        )
        days = self.scaler.unscaled("step_time", F.col("_output.time"))
        return scored.select(
            "*", "_output.probabilities", days.alias("time_pred")
        ).drop("_output")

    def blocks(self, steps: DataFrame) -> Blocks:
        """Convert steps to evenly partitioned training blocks."""
        scaled_time = self.scaler.scaled("step_time").alias("time")
        rows = steps.select(
            self._values().alias("values"), "prev_drug_nos", "drug_nos", scaled_time
        )
        n_tasks = task_count(steps.sparkSession, self.scaler.n_rows, row_cost=10)
        return Blocks(rows.repartition(n_tasks), self._unpack)

    def _values(self) -> Column:
        return F.expr(
            f"array({', '.join(f'double({quoted(name)})' for name in self.numeric)})"
        )

    def _prepare(
        self, values: pa.Array, prev_drugs: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the network's input matrix and the effect bias to add to the logits."""
        raw = to_matrix(values, len(self.numeric))
        means, scales = _get_scaler_params(self.scaler, self.numeric)
        # arcsinh is monotonic and compresses the tails, so outliers keep their rank without dominating.
        transformed = np.arcsinh((raw - means) / scales)
        inputs = np.column_stack(
            [transformed, to_multi_hot(prev_drugs, len(self.drugs))]
        )
        return inputs, raw @ self.weights["effect_bias"]

    def _unpack(self, batch: pa.RecordBatch) -> Iterator[Block]:
        for chunk in slice_batches([batch]):
            inputs, bias = self._prepare(chunk["values"], chunk["prev_drug_nos"])
            drugs = to_multi_hot(chunk["drug_nos"], len(self.drugs))
            yield {
                "inputs": inputs,
                "bias": bias,
                "drugs": drugs,
                "time": chunk["time"].to_numpy(),
            }


def train_step_network(
    steps: DataFrame,
    features: Sequence[str],
    drugs: Sequence[str],
    effects: DataFrame | None,
    config: StepTraining = StepTraining(),
) -> tuple[StepNetwork, list[float | None]]:
    """Train on ``steps`` and return the network with each epoch's mean training loss."""
    effect_lookup = _collect_effects(effects)
    bias_features = {
        feature for (feature, _), effect in effect_lookup.items() if effect
    } & set(features)
    numeric_cols = sorted(
        [*features, *TIME_CONTEXT], key=lambda name: name not in bias_features
    )
    bias = BIAS_WEIGHT * np.array(
        [[effect_lookup.get((n, drug), 0.0) for drug in drugs] for n in numeric_cols]
    )
    scaler = Scaler.fit(steps, [*numeric_cols, "step_time"])
    network = StepNetwork(numeric_cols, list(drugs), scaler, {"effect_bias": bias})
    time_scale = 1.0 if config.use_scaled_time else scaler.scales["step_time"]

    losses = []
    with network.blocks(steps) as blocks:

        def compute_loss_and_gradients(weights: Weights) -> Sums:
            return blocks.sum(
                lambda partition: add_up(
                    backpropagate(weights, block, time_scale) for block in partition
                )
            )

        weights = _init_weights(network, blocks, len(bias_features), config)
        require_model_size(
            blocks.spark, sum(w.size for w in weights.values()), "the network"
        )
        l2_penalties = dict.fromkeys(weights, config.penalty)
        epochs = minimize_lbfgs(
            compute_loss_and_gradients, weights, l2_penalties, config.passes_per_epoch
        )
        for weights, metrics in islice(epochs, config.n_epochs):
            losses.append(metrics.get("loss"))
            log.info("epoch %d: mean training loss %s", len(losses) - 1, losses[-1])
    return replace(network, weights=network.weights | weights), losses


def _get_scaler_params(
    scaler: Scaler, names: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    return np.array([scaler.means[n] for n in names]), np.array(
        [scaler.scales[n] for n in names]
    )


def _collect_effects(effects: DataFrame | None) -> dict[tuple[str, str], float]:
    if effects is None:
        return {}
    rows = collect_model_part(
        effects.select("feature", "drug", "effect"), "the effect matrix"
    )
    return {(row.feature, row.drug): row.effect for row in rows}


def _init_weights(
    network: StepNetwork, blocks: Blocks, n_bias_features: int, config: StepTraining
) -> Weights:
    """Initialise weights to predict drug base rates and the mean duration for an average record."""
    counts = blocks.sum(
        lambda partition: add_up(
            {"drugs": block["drugs"].sum(axis=0)} for block in partition
        )
    )
    mean_bias = (
        _get_scaler_params(network.scaler, network.numeric)[0]
        @ network.weights["effect_bias"]
    )
    output_bias = np.append(
        log_odds(counts.get("drugs", 0), network.scaler.n_rows) - mean_bias, 0
    )
    n_inputs = len(network.numeric) + len(network.drugs)
    return init_layers(
        n_inputs, n_inputs - n_bias_features, config.n_hidden, output_bias, config.seed
    )


def backpropagate(weights: Weights, block: Block, time_scale: float) -> Sums:
    """Compute a block's summed joint loss, and the gradient and curvature for each weight."""
    drugs = block["drugs"]
    layers = Layers(weights, block["inputs"])
    n_drugs = max(drugs.shape[1], 1)
    time_weight = TIME_LOSS_WEIGHT * time_scale**2
    logits = layers.outputs[:, :-1] + block["bias"]
    error = layers.outputs[:, -1] - block["time"]
    loss = (
        softplus(logits) - drugs * logits
    ).sum() / n_drugs + time_weight * error @ error

    p = sigmoid(logits)
    output_gradient = np.column_stack([(p - drugs) / n_drugs, 2 * time_weight * error])
    curvature = np.column_stack(
        [p * (1 - p) / n_drugs, np.full(len(p), 2 * time_weight)]
    )
    return {
        "n_rows": len(drugs),
        "loss": loss,
        **layers.backward(output_gradient, curvature),
    }
