"""Train the visit recommender and score visits.

Each row of ``build_visit_inputs`` includes its own history, so neither training nor scoring
requires partitioning by patient.
"""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.functions.arrays import (
    slice_batches,
    log_odds,
    to_multi_hot,
    to_lists,
    to_index_lists,
)
from stepflow.functions.numeric import sigmoid
from stepflow.models import visit_network
from stepflow.models.descent import Weights, minimize_lbfgs
from stepflow.models.minibatch import Progress, assign_batch, minimize_adam
from stepflow.models.passes import Block, Blocks, Sums
from stepflow.models.stored_batches import StoredBatches
from stepflow.models.visit_inputs import (
    CHUNK_SIZE,
    VISIT_COST,
    VISIT_WIDTH,
    build_interaction_matrix,
    pack_visits,
    iter_packed_chunks,
    unpack_visits,
    visit_runs,
)
from stepflow.models.visit_network import InteractionTarget, VisitNetwork
from stepflow.operators.evaluation import (
    REPORT_METRICS,
    VISIT_METRIC_TYPES,
    evaluate,
    compute_visit_metrics,
)
from stepflow.operators.interactions import deduplicate_interactions
from stepflow.operators.predictions import predicted_drugs
from stepflow.operators.training_log import select_best_epochs
from stepflow.sizing import collect_model_part, require_model_size, task_count
from stepflow.sources.scratch import materialize
from stepflow.sources.tables import literal_table

# Every task in a step transfers the whole model, so mini-batches use fewer tasks than full scans.
_BATCHED_VISIT_COST = 2
# L2 penalty multipliers for the weights that overfit first.
_PENALTY_FACTORS = {"Med.votes": 10, "hidden": 10, "heads": 10}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VisitTraining:
    """Configuration for a training run."""

    n_epochs: int = 5
    passes_per_epoch: int = 2
    """In full-batch mode, each pass reads all training visits and takes one L-BFGS step."""
    batch_size: int = 0
    """Approximate mini-batch size. If nonzero, use Adam at ``learning_rate`` instead of L-BFGS."""
    min_batches: int = 4
    """Minimum mini-batches per epoch, so that small datasets still get enough updates."""
    learning_rate: float = 0.2
    width: int = 32
    penalty: float = 0.02
    """Strength of L2 regularisation towards the initial weights, relative to the summed loss."""
    target_interaction_rate: float = InteractionTarget.target_rate
    interaction_coefficient: float = InteractionTarget.coefficient
    seed: int = 0
    run_id: int = 0
    """Identifies this run in a shared training log."""

    def __post_init__(self) -> None:
        if (
            min(self.n_epochs, self.min_batches) < 1
            or not 0 <= self.batch_size <= 1 << 30
        ):
            raise ValueError("n_epochs, min_batches or batch_size is out of range")
        if min(self.learning_rate, self.target_interaction_rate) <= 0:
            raise ValueError(
                "learning_rate and target_interaction_rate must be positive"
            )


@dataclass(frozen=True)
class Recommender:
    """Learned ``weights``, and ``fixed`` code features, effects, limits and interactions."""

    weights: Weights
    fixed: Weights

    def score(self, inputs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Score ``build_visit_inputs`` rows; return ids, ``carry``, ``med_codes`` and ``scores``."""
        passthrough_schema = inputs.select(
            "visit_id", "patient_id", *carry, "targets"
        ).schema.toNullable()

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in slice_batches(batches, CHUNK_SIZE):
                logits = VisitNetwork(
                    self.weights, self.fixed, unpack_visits(chunk)
                ).logits
                yield chunk.select(passthrough_schema.names).append_column(
                    "logits", to_lists(logits)
                )

        scored = inputs.mapInArrow(
            score_batches, f"{passthrough_schema.toDDL()}, logits ARRAY<DOUBLE>"
        )
        scores_col = F.expr(
            "transform(logits, (logit, med_code) -> struct(logit, med_code)) AS scores"
        )
        return scored.select(*passthrough_schema.names, scores_col).withColumnRenamed(
            "targets", "med_codes"
        )

    def recommend(self, inputs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return ids, ``carry`` and the ``recommendations`` columns, computed in the scoring task."""
        passthrough_schema = inputs.select(
            "visit_id", "patient_id", *carry
        ).schema.toNullable()

        def recommend_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in slice_batches(batches, CHUNK_SIZE):
                network = VisitNetwork(self.weights, self.fixed, unpack_visits(chunk))
                probabilities = to_lists(network.probabilities)
                rows = chunk.select(passthrough_schema.names).append_column(
                    "probabilities", probabilities
                )
                # Negate the comparison to match Spark, which orders NaN above all numbers.
                yield rows.append_column(
                    "recommended", to_index_lists(~(network.logits < 0))
                )

        schema = f"{passthrough_schema.toDDL()}, probabilities ARRAY<DOUBLE>, recommended ARRAY<INT>"
        return inputs.mapInArrow(recommend_batches, schema)

    def measure(self, inputs: DataFrame, interactions: DataFrame) -> DataFrame:
        """Compute metrics for ``evaluation`` from packed or unpacked ``build_visit_inputs`` rows.

        Tasks emit only ids and ``VISIT_METRIC_TYPES`` columns per visit, not a score for every drug.
        """
        id_cols = ["visit_id", "patient_id"]
        ddi_matrix = build_interaction_matrix(
            deduplicate_interactions(interactions), len(self.weights["base"])
        )

        def evaluate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (chunk for batch in batches for chunk in visit_runs(batch)):
                logits = VisitNetwork(
                    self.weights, self.fixed, unpack_visits(chunk)
                ).logits
                metrics = compute_visit_metrics(
                    logits,
                    to_multi_hot(chunk["targets"], len(ddi_matrix)) > 0,
                    ddi_matrix,
                )
                yield pa.record_batch(
                    {name: chunk[name].cast("int64") for name in id_cols} | metrics
                )

        column_types = dict.fromkeys(id_cols, "BIGINT") | VISIT_METRIC_TYPES
        return inputs.mapInArrow(
            evaluate_batches, ", ".join(map(" ".join, column_types.items()))
        )


def recommendations(scored: DataFrame) -> DataFrame:
    """Add ``probabilities`` in drug order and the ``recommended`` drugs in ascending order."""
    probabilities = F.transform("scores.logit", sigmoid)
    return scored.withColumns(
        {"probabilities": probabilities, "recommended": predicted_drugs()}
    )


def train_epochs(
    inputs: DataFrame,
    vocab_sizes: Mapping[str, int],
    fixed: Weights,
    config: VisitTraining,
    checkpoint: Progress | None = None,
) -> Iterator[tuple[Recommender, dict]]:
    """Yield the model and its training metrics (see ``_compute_epoch_metrics``) after each epoch.

    In mini-batch mode the metrics include ``progress``; pass it as ``checkpoint`` to resume a run.
    """
    spark = inputs.sparkSession
    n_rows = inputs.count()
    n_drugs = vocab_sizes["Med"]
    ddi_target = InteractionTarget(
        config.target_interaction_rate, config.interaction_coefficient
    )
    drug_counts = (
        inputs.select(F.explode("targets").alias("drug")).groupBy("drug").count()
    )
    counts = dict(collect_model_part(drug_counts, "the drug frequencies"))
    base_logits = log_odds(
        np.array([counts.get(drug, 0) for drug in range(n_drugs)]), n_rows
    )
    initial_weights = visit_network.init_weights(
        vocab_sizes, fixed, config.width, base_logits, config.seed
    )
    require_model_size(
        spark, sum(w.size for w in initial_weights.values()), "the network"
    )
    l2_penalties = {
        name: config.penalty * _PENALTY_FACTORS.get(name, 1) for name in initial_weights
    }

    with ExitStack() as stack:
        if config.batch_size:
            n_batches = max(config.min_batches, ceil(n_rows / config.batch_size))
            decay = {
                name: value / max(n_rows, 1) for name, value in l2_penalties.items()
            }
            lr, seed = config.learning_rate, config.seed
            fold = _store_batches(inputs, fixed, n_rows, n_batches, seed).fold
            gradient_fn = partial(_compute_gradient, fixed, ddi_target)
            adam_epochs = minimize_adam(
                gradient_fn,
                initial_weights,
                decay,
                n_batches,
                lr,
                seed,
                checkpoint,
                fold,
            )
            epochs = (
                (state.weights, _compute_epoch_metrics(stats) | {"progress": state})
                for state, stats in adam_epochs
            )
        else:
            rows = pack_visits(inputs, fixed).repartition(
                task_count(spark, n_rows, VISIT_COST)
            )
            blocks = stack.enter_context(Blocks(rows, _unpack))

            def compute_loss_and_gradients(weights: Weights) -> Sums:
                return blocks.sum(
                    partial(visit_network.backpropagate, weights, fixed, ddi_target)
                )

            lbfgs_epochs = minimize_lbfgs(
                compute_loss_and_gradients,
                initial_weights,
                l2_penalties,
                config.passes_per_epoch,
            )
            epochs = (
                (w, _compute_epoch_metrics([metrics | {"n_rows": n_rows}]))
                for w, metrics in lbfgs_epochs
            )
        start_epoch = checkpoint.n_epochs if checkpoint else 0
        for epoch, (weights, metrics) in zip(
            range(start_epoch, config.n_epochs), epochs
        ):
            log.info(
                "run %d, epoch %d: mean loss %s", config.run_id, epoch, metrics["loss"]
            )
            yield Recommender(weights, fixed), metrics


def _store_batches(
    inputs: DataFrame, fixed: Weights, n_rows: int, n_batches: int, seed: int
) -> StoredBatches:
    spark = inputs.sparkSession
    n_parts = task_count(spark, ceil(n_rows / n_batches), _BATCHED_VISIT_COST)
    partition_cols = {
        "batch_no": assign_batch("visit_id", n_batches, seed),
        "part_no": F.pmod(F.hash("visit_id"), F.lit(n_parts)),
    }
    n_tasks = task_count(spark, n_rows * VISIT_WIDTH)
    rows = (
        inputs.withColumns(partition_cols)
        .repartition(n_tasks, *partition_cols)
        .sortWithinPartitions(*partition_cols)
    )
    return StoredBatches(pack_visits(rows, fixed, by=list(partition_cols)))


def _compute_gradient(
    fixed: Weights, goal: InteractionTarget, weights: Weights, cells: Iterable[bytes]
) -> Sums:
    chunks = map(unpack_visits, iter_packed_chunks(cells))
    return visit_network.backpropagate(
        weights, fixed, goal, chunks, with_curvature=False
    )


def _unpack(batch: pa.RecordBatch) -> Iterator[Block]:
    return map(unpack_visits, visit_runs(batch))


def _compute_epoch_metrics(batch_metrics: list[dict]) -> dict:
    """Return the mean ``loss``, ``ddi_loss`` and ``ja`` over visits, plus ``batches`` for logging."""
    non_empty = [batch for batch in batch_metrics if batch["n_rows"]]
    n_rows = sum(batch["n_rows"] for batch in non_empty)
    means = {
        name: (
            sum(batch[name] * batch["n_rows"] / n_rows for batch in non_empty)
            if non_empty
            else None
        )
        for name in ("loss", "ddi_loss", "ja")
    }
    return means | {
        "batches": [(b["n_rows"], b["loss"], b["ddi_loss"]) for b in non_empty]
    }


def train_and_select_best(
    training: DataFrame,
    validation: DataFrame,
    interactions: DataFrame,
    vocab_sizes: Mapping[str, int],
    fixed: Weights,
    config: VisitTraining,
) -> tuple[Recommender, int, DataFrame]:
    """Train and return the best model by validation Jaccard, its epoch number and the full log.

    The log has the schema expected by the ``training_log`` reports. Each epoch is evaluated
    while the next one trains. Falls back to the last epoch if none qualifies.
    """
    spark = training.sparkSession
    packed_validation = materialize(pack_visits(validation, fixed))

    def evaluate_epoch(epoch: int, model: Recommender, train_metrics: dict) -> tuple:
        visit_metrics = model.measure(packed_validation, interactions)
        report = evaluate(visit_metrics, interactions).select(*REPORT_METRICS).first()
        train_values = map(train_metrics.get, ("ja", "loss", "ddi_loss", "batches"))
        return config.run_id, epoch, *report, *train_values

    models, futures = [], []
    with ThreadPoolExecutor(max_workers=3) as pool:
        for epoch, (model, train_metrics) in enumerate(
            train_epochs(training, vocab_sizes, fixed, config)
        ):
            models.append(model)
            futures.append(
                pool.submit(
                    inheritable_thread_target(spark)(evaluate_epoch),
                    epoch,
                    model,
                    train_metrics,
                )
            )
    metric_names = (*REPORT_METRICS, "train_ja", "mean_loss", "mean_ddi_loss")
    history = literal_table(
        spark,
        [future.result() for future in futures],
        f"run_id BIGINT, epoch_no INT, {', '.join(f'{name} DOUBLE' for name in metric_names)},"
        " batches ARRAY<STRUCT<n_rows BIGINT, loss DOUBLE, ddi_loss DOUBLE>>",
    )
    best_epoch = select_best_epochs(history).first().epoch_no or len(models) - 1
    return models[best_epoch], best_epoch, history
