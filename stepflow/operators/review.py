"""Adjust a visit's drug scores using the effects of its diagnoses and procedures on each drug.

A drug's logit is decreased if the maximum diagnosis and procedure effects are both weak. Otherwise
it is increased if either is strong.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.domain import SOURCE_KINDS
from stepflow.functions.arrays import RowGroups, flatten_with_row_indices, to_lists
from stepflow.functions.codes import explode_by_kind, code_set, known_codes
from stepflow.operators.cooccurrence import (
    CELL_KEY,
    EffectThresholds,
    compute_effect_thresholds,
    count_grid_cells,
    to_matrix_rows,
    compute_risk_differences,
)
from stepflow.operators.joins import salted_lookup
from stepflow.sizing import can_broadcast, require_model_size
from stepflow.sources.scratch import materialize

# Amount added to or subtracted from an adjusted logit.
LOGIT_ADJUSTMENT = 0.01
# Effects this close to a threshold are treated as equal to it, to absorb floating-point error.
_COMPARISON_TOLERANCE = 1e-12

Effects = TypeVar("Effects", Column, np.ndarray)


def compute_max_effects(
    matrix: np.ndarray, row_indices: np.ndarray, codes: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return the maximum effect of each visit's codes on each drug, floored at 0.

    ``row_indices`` must be sorted ascending.
    """
    return RowGroups(row_indices, codes, n_rows).reduce(matrix, np.maximum)


def classify_effects(
    max_diag: Effects, max_proc: Effects, thresholds: Sequence[Sequence[float]]
) -> tuple[Effects, Effects]:
    """Return whether both effects are weak and whether either is strong, by per-kind thresholds."""
    (diag_low, diag_high), (proc_low, proc_high) = thresholds
    return (
        (max_diag < diag_low - _COMPARISON_TOLERANCE)
        & (max_proc < proc_low - _COMPARISON_TOLERANCE),
        (max_diag > diag_high + _COMPARISON_TOLERANCE)
        | (max_proc > proc_high + _COMPARISON_TOLERANCE),
    )


@dataclass(frozen=True)
class EffectReview:
    """The effects of codes on drugs and the thresholds that classify them as weak or strong."""

    effects: DataFrame
    limits: Mapping[str, EffectThresholds]
    sizes: Mapping[str, int]

    @classmethod
    def fit(
        cls, training_visits: DataFrame, vocab_sizes: Mapping[str, int]
    ) -> "EffectReview":
        """Estimate the effects and their thresholds from the training visits."""
        effects = materialize(
            compute_risk_differences(training_visits, vocab_sizes).select(
                *CELL_KEY, "effect"
            )
        )
        return cls(effects, compute_effect_thresholds(effects), vocab_sizes)

    def explain(self, scored_visits: DataFrame) -> DataFrame:
        """Return one row per score with its maximum effects, adjustment and adjusted logit."""
        return (
            self._with_strongest(scored_visits)
            .select("*", F.inline_outer("scores"))
            .select(
                "visit_id",
                "med_code",
                *[
                    _get_drug_effect(kind, F.col("med_code")).alias(
                        f"max_{kind.lower()}"
                    )
                    for kind in SOURCE_KINDS
                ],
                self._adjustment(F.col("med_code")).alias("adjustment"),
                "logit",
            )
            .withColumn("reviewed_logit", F.expr("logit + adjustment"))
            .drop("logit")
        )

    def with_reviewed_scores(self, scored_visits: DataFrame) -> DataFrame:
        """Add the adjusted scores as ``reviewed_scores``, with the same schema as ``scores``."""

        def adjust_score(score: Column) -> Column:
            return score.withField(
                "logit", score["logit"] + self._adjustment(score["med_code"])
            )

        reviewed_scores = F.transform("scores", adjust_score).alias("reviewed_scores")
        return self._with_strongest(scored_visits).select(
            *scored_visits.columns, reviewed_scores
        )

    def as_arrays(self) -> dict[str, np.ndarray]:
        """Export ``<kind>.effects`` and ``limits`` for a model that adjusts its own scores."""
        require_model_size(
            self.effects.sparkSession,
            count_grid_cells(self.sizes),
            "the effect matrices",
        )
        matrices = {
            f"{kind}.effects": matrix for kind, matrix in self._matrices().items()
        }
        return matrices | {"limits": np.array(self._bounds())}

    def _bounds(self) -> list[tuple[float, float]]:
        """Return the ``(low, high)`` thresholds per kind.

        A kind with no codes has no thresholds. They default to 0, which never triggers.
        """
        return [
            (self.limits[kind].low_limit or 0.0, self.limits[kind].high_limit or 0.0)
            for kind in SOURCE_KINDS
        ]

    def _adjustment(self, med_code: Column) -> Column:
        is_weak, is_strong = classify_effects(
            _get_drug_effect("Diag", med_code),
            _get_drug_effect("Proc", med_code),
            self._bounds(),
        )
        return (
            F.when(is_weak, -LOGIT_ADJUSTMENT)
            .when(is_strong, LOGIT_ADJUSTMENT)
            .otherwise(0.0)
        )

    def _matrices(self) -> dict[str, np.ndarray]:
        positive_effects = self.effects.where("effect > 0").toArrow().to_pandas()
        matrices = {
            kind: np.zeros((self.sizes[kind], self.sizes["Med"]))
            for kind in SOURCE_KINDS
        }
        for kind, group in positive_effects.groupby("kind"):
            matrices[kind][group["code"], group["med_code"]] = group["effect"]
        return matrices

    def _with_strongest(self, visits: DataFrame) -> DataFrame:
        """Add ``_Diag`` and ``_Proc``, each visit's maximum effects indexed by drug code."""
        if can_broadcast(visits.sparkSession, count_grid_cells(self.sizes)):
            return self._strongest_by_broadcast(visits)
        return self._strongest_by_join(visits)

    def _strongest_by_broadcast(self, visits: DataFrame) -> DataFrame:
        matrices = visits.sparkSession.sparkContext.broadcast(self._matrices())

        def get_max_effects(kind: str) -> Column:
            @F.arrow_udf("array<double>")
            def max_effects_udf(codes: pa.Array) -> pa.Array:
                return to_lists(
                    compute_max_effects(
                        matrices.value[kind],
                        *flatten_with_row_indices(codes),
                        len(codes),
                    )
                )

            return max_effects_udf(known_codes(kind, self.sizes[kind]))

        return visits.withColumns(
            {f"_{kind}": get_max_effects(kind) for kind in SOURCE_KINDS}
        )

    def _strongest_by_join(self, visits: DataFrame) -> DataFrame:
        max_exprs = [
            F.expr(
                f"""aggregate(collect_list(if(kind = '{kind}', cells, NULL)), array(0d),
                (so_far, cells) -> zip_with(so_far, cells, (a, b) -> greatest(a, b, 0d))
            ) AS _{kind}"""
            )
            for kind in SOURCE_KINDS
        ]
        code_sets = visits.select("visit_id", explode_by_kind(code_set, SOURCE_KINDS))
        codes = code_sets.select("visit_id", "kind", F.explode("codes").alias("code"))
        effect_rows = to_matrix_rows(self.effects, "effect")
        joined = salted_lookup(codes, effect_rows, ["kind", "code"], F.col("visit_id"))
        return visits.join(
            joined.groupBy("visit_id").agg(*max_exprs), "visit_id", "left"
        )


def _get_drug_effect(kind: str, med_code: Column) -> Column:
    return F.coalesce(F.get(f"_{kind}", med_code), F.lit(0.0))
