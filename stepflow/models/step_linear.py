"""Linear models for treatment steps: a logistic model per drug and a ridge model for duration.

The inputs are the standardised clinical features and time context, and the previous step's drugs.
A step's own time and drugs are never inputs. The number of drug model coefficients is quadratic in
the vocabulary size, so the models are fitted, stored and applied one group of drugs at a time.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.domain import STEP_KEY, TIME_CONTEXT
from stepflow.functions.arrays import flatten_with_row_indices, to_lists, to_matrix
from stepflow.functions.columns import string_array_literal
from stepflow.functions.numeric import sigmoid
from stepflow.models.passes import Block, Blocks, Sums, add_up
from stepflow.models.regression import (
    FittedGroup,
    OutcomeCounts,
    max_dense_width,
    fit_logistic,
)
from stepflow.models.sparse_rows import (
    SparseRows,
    iter_bounded_chunks,
    conjugate_gradients,
    penalty_weights,
    build_preconditioner,
)
from stepflow.operators.features import Scaler
from stepflow.sizing import MAX_MODEL_CELLS, collect_model_part, limit
from stepflow.sources.scratch import materialize
from stepflow.sources.tables import literal_table

_DRUG_MODELS_SCHEMA = "drug STRING, term STRING, coef DOUBLE, is_converged BOOLEAN"
_RIDGE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class StepInputs:
    """Builds linear model inputs from steps with cleaned features and drug indices."""

    numeric: list[str]
    drugs: list[str]
    scaler: Scaler
    """Fitted on the numeric inputs and ``step_time``."""

    @classmethod
    def fit(
        cls, steps: DataFrame, features: Sequence[str], drugs: Sequence[str]
    ) -> "StepInputs":
        numeric_cols = [*features, *TIME_CONTEXT]
        return cls(
            numeric_cols, list(drugs), Scaler.fit(steps, [*numeric_cols, "step_time"])
        )

    @property
    def terms(self) -> list[str]:
        return [*(f"prev:{drug}" for drug in self.drugs), *self.numeric, "intercept"]

    def z_scores(self) -> Column:
        return F.expr(
            f"array({', '.join(map(self.scaler.scaled_sql, self.numeric))}) AS z"
        )

    def rows_of(self, batch: pa.RecordBatch) -> SparseRows:
        """Build the design matrix from a batch's ``z`` (see ``z_scores``) and ``prev_drug_nos``."""
        values = to_matrix(batch["z"], len(self.numeric))
        return SparseRows.of(batch["prev_drug_nos"], len(self.drugs), values)

    def blocks(self, steps: DataFrame) -> Blocks:
        """Convert steps to training blocks for ``fit_drug_models`` and ``fit_time_model``."""
        width = max_dense_width(steps.sparkSession, len(self.terms))

        def unpack(batch: pa.RecordBatch) -> Iterator[Block]:
            for chunk in iter_bounded_chunks(batch, width):
                rows, drugs = flatten_with_row_indices(chunk["drug_nos"])
                yield {
                    "design": 0,
                    "inputs": self.rows_of(chunk),
                    "trials": np.ones(chunk.num_rows),
                    "successes": (rows, drugs, np.ones(len(rows))),
                    "time": chunk["time"].to_numpy(),
                }

        scaled_time = self.scaler.scaled("step_time").alias("time")
        return Blocks(
            steps.select(self.z_scores(), "prev_drug_nos", "drug_nos", scaled_time),
            unpack,
        )


def fit_drug_models(blocks: Blocks, inputs: StepInputs) -> DataFrame:
    """Fit a logistic model for each drug that occurs in at least two steps but not in all.

    Returns rows of ``(drug, term, coef, is_converged)``.
    """

    def to_dataframe(group: FittedGroup) -> DataFrame:
        models = {
            "drug": [inputs.drugs[drug_no] for drug_no in group.outcomes],
            "coef": to_lists(group.coefficients[0]),
            "is_converged": group.is_converged[0],
        }
        exploded_coefs = F.inline(
            F.arrays_zip(string_array_literal(inputs.terms), "coef")
        ).alias("term", "coef")
        materialized = materialize(blocks.spark.createDataFrame(pa.table(models)))
        return materialized.select("drug", exploded_coefs, "is_converged")

    counts = OutcomeCounts(blocks, len(inputs.drugs))
    groups = map(
        to_dataframe,
        fit_logistic(blocks, counts, n_designs=1, n_terms=len(inputs.terms)),
    )
    return reduce(
        DataFrame.union, groups, literal_table(blocks.spark, [], _DRUG_MODELS_SCHEMA)
    )


def fit_time_model(blocks: Blocks, inputs: StepInputs) -> DataFrame:
    """Fit a ridge regression of scaled time with penalty 1; return ``(term, coef, is_converged)``.

    The normal equations are built in a single pass if they fit in a task's memory. Otherwise they
    are solved by conjugate gradients, with one pass per matrix-vector product.
    """
    penalty = penalty_weights(len(inputs.terms))
    use_direct_solver = len(penalty) ** 2 <= limit(blocks.spark, MAX_MODEL_CELLS)

    def build_normal_equations(block: Block) -> Sums:
        x = block["inputs"]
        sums = {"moment": x.weighted_sums(block["time"][None])}
        if use_direct_solver:
            dense = x.dense()
            return sums | {"gram": dense.T @ dense}
        return sums | x.gram_outline(block["trials"][None])

    def matvec(direction: np.ndarray, _is_unsolved: np.ndarray) -> np.ndarray:
        def multiply_block(block: Block) -> Sums:
            return {
                "product": block["inputs"].weighted_sums(
                    block["inputs"].outputs(direction)
                )
            }

        return (
            blocks.sum(lambda partition: add_up(map(multiply_block, partition)))[
                "product"
            ]
            + direction * penalty
        )

    coefficients, is_converged = np.zeros(len(penalty)), True
    sums = blocks.sum(lambda partition: add_up(map(build_normal_equations, partition)))
    if sums and use_direct_solver:
        coefficients = np.linalg.solve(
            sums["gram"] + np.diag(penalty), sums["moment"][0]
        )
    elif sums:
        precondition = build_preconditioner(sums["diagonal"], sums["corner"])
        (coefficients,), (is_converged,) = conjugate_gradients(
            matvec, precondition, sums["moment"], _RIDGE_TOLERANCE
        )
    rows = [
        (*term_coef, bool(is_converged))
        for term_coef in zip(inputs.terms, coefficients.tolist())
    ]
    return literal_table(
        blocks.spark, rows, "term STRING, coef DOUBLE, is_converged BOOLEAN"
    )


def score_steps(
    steps: DataFrame,
    inputs: StepInputs,
    drug_models: DataFrame,
    time_model: DataFrame,
    passthrough_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Score steps, returning one row per step and modelled ``drug``.

    Each row includes ``probability``, ``time_pred`` in days, and ``passthrough_cols``.
    """
    terms = pa.array(inputs.terms)
    time_coefs = dict(
        collect_model_part(time_model.select("term", "coef"), "the time model")
    )
    drug_rows = collect_model_part(
        drug_models.select("drug").distinct(), "the drug vocabulary"
    )
    modelled_drugs = sorted(drug for (drug,) in drug_rows)
    group_size = max(1, limit(steps.sparkSession, MAX_MODEL_CELLS) // len(terms))
    rows = steps.select(
        *STEP_KEY, *passthrough_cols, inputs.z_scores(), "prev_drug_nos"
    )
    if len(modelled_drugs) > group_size:
        rows = materialize(rows)

    def score_group(drugs: list[str]) -> DataFrame:
        in_group = F.col("drug").between(drugs[0], drugs[-1]) if drugs else F.lit(False)
        coef_table = (
            drug_models.filter(in_group).select("drug", "term", "coef").toArrow()
        )
        coefficients = np.zeros((len(drugs) + 1, len(terms)))
        model_indices = pc.index_in(
            coef_table["drug"], pa.array(drugs, pa.string())
        ).to_numpy()
        coefficients[
            model_indices, pc.index_in(coef_table["term"], terms).to_numpy()
        ] = coef_table["coef"]
        coefficients[-1] = [time_coefs[term] for term in inputs.terms]
        return _apply_models(rows, inputs, drugs, coefficients)

    offsets = range(0, len(modelled_drugs) or 1, group_size)
    return reduce(
        DataFrame.union,
        (score_group(modelled_drugs[i : i + group_size]) for i in offsets),
    )


def _apply_models(
    rows: DataFrame, inputs: StepInputs, drugs: list[str], coefficients: np.ndarray
) -> DataFrame:
    """Score ``rows``. ``coefficients`` has one row per drug and a final row for the time model."""
    passthrough_schema = rows.drop("z", "prev_drug_nos").schema

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_bounded_chunks(batch, len(coefficients))
        ):
            outputs = inputs.rows_of(chunk).outputs(coefficients)
            yield chunk.select(passthrough_schema.names).append_column(
                "outputs", to_lists(outputs.T)
            )

    return (
        rows.mapInArrow(
            score_batches,
            f"{passthrough_schema.toNullable().toDDL()}, outputs ARRAY<DOUBLE>",
        )
        .select(
            "*", F.posexplode(string_array_literal(drugs)).alias("model_no", "drug")
        )
        .select(
            *passthrough_schema.names,
            "drug",
            sigmoid(F.get("outputs", "model_no")).alias("probability"),
            inputs.scaler.unscaled("step_time", F.element_at("outputs", -1)).alias(
                "time_pred"
            ),
        )
    )
