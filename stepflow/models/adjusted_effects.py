"""Estimate named features' log-odds effects on each drug, adjusted for the previous step's drugs."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.domain import NAMED_FEATURES
from stepflow.functions.arrays import flatten_with_row_indices
from stepflow.models.passes import Block, Blocks
from stepflow.models.regression import OutcomeCounts, max_dense_width, fit_logistic
from stepflow.models.sparse_rows import SparseRows, iter_bounded_chunks
from stepflow.operators.features import Scaler
from stepflow.sizing import task_count
from stepflow.sources.tables import literal_table


def adjusted_effects(
    steps: DataFrame, drugs: Sequence[str], scaler: Scaler
) -> DataFrame:
    """Fit a logistic regression for each feature-drug pair.

    Returns ``(feature, drug, n_positive, effect, is_converged)``. ``steps`` must contain cleaned
    features and drug indices, and ``scaler`` must be fitted on its named features. The effect is
    the coefficient of the feature's z-score. It is 0 if the feature is constant or missing, or if
    the drug appears in fewer than two steps or in every step.
    """
    spark, n_drugs = steps.sparkSession, len(drugs)
    max_width = max_dense_width(spark, n_drugs + 2)
    z_scores = [
        scaler.scaled_sql(name) if name in steps.columns else "0d"
        for name in NAMED_FEATURES
    ]

    def unpack(batch: pa.RecordBatch) -> Iterator[Block]:
        design_ids = batch["design"].to_numpy()
        for design_id in np.unique(design_ids):
            for chunk in iter_bounded_chunks(
                batch.filter(design_ids == design_id), max_width
            ):
                row_indices, outcomes = flatten_with_row_indices(chunk["outcomes"])
                counts = chunk["counts"].flatten().to_numpy()
                is_drug = outcomes < n_drugs
                yield {
                    "design": int(design_id),
                    "inputs": SparseRows.of(
                        chunk["prev_drug_nos"], n_drugs, chunk["z"].to_numpy()
                    ),
                    "trials": counts[~is_drug].astype(float),
                    "successes": (
                        row_indices[is_drug],
                        outcomes[is_drug],
                        counts[is_drug],
                    ),
                }

    n_tasks = task_count(spark, scaler.n_rows, row_cost=len(NAMED_FEATURES))
    aggregated_df = _aggregate_identical_steps(
        steps, z_scores, n_drugs, n_tasks
    ).sortWithinPartitions("design")
    effects = np.zeros((len(NAMED_FEATURES), n_drugs))
    is_converged = np.ones(effects.shape, bool)
    with Blocks(aggregated_df, unpack) as blocks:
        counts = OutcomeCounts(blocks, n_drugs)
        for group in fit_logistic(
            blocks, counts, len(NAMED_FEATURES), n_terms=n_drugs + 2
        ):
            effects[:, group.outcomes] = group.coefficients[:, :, n_drugs]
            is_converged[:, group.outcomes] = group.is_converged
    rows = [
        (feature, *drug_result)
        for feature, *results in zip(
            NAMED_FEATURES, effects.tolist(), is_converged.tolist()
        )
        for drug_result in zip(drugs, counts.positives.tolist(), *results)
    ]
    schema = "feature STRING, drug STRING, n_positive BIGINT, effect DOUBLE, is_converged BOOLEAN"
    return literal_table(spark, rows, schema)


def _aggregate_identical_steps(
    steps: DataFrame, z_scores: list[str], n_drugs: int, n_tasks: int
) -> DataFrame:
    """Aggregate steps with identical covariates into one row of ``outcomes`` and their ``counts``.

    Outcomes are drug indices plus the sentinel ``n_drugs``, which counts all steps. Features have
    low cardinality and few drug sets are common, so the result grows much more slowly than
    ``steps``, which is never scanned again.
    """
    group_keys = ["design", "z", "prev_drug_nos"]
    return (
        steps.selectExpr(
            "*", f"posexplode(array({', '.join(z_scores)})) AS (design, z)"
        )
        .selectExpr(
            *group_keys, f"explode(array_append(drug_nos, {n_drugs})) AS outcome"
        )
        .groupBy(*group_keys, "outcome")
        .count()
        .repartition(n_tasks, *group_keys)
        .groupBy(*group_keys)
        .agg(F.collect_list(F.struct("outcome", "count")).alias("tallies"))
        .selectExpr(
            *group_keys, "tallies.outcome AS outcomes", "tallies.count AS counts"
        )
    )
