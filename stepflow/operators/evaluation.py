"""Evaluation reports aggregated over all patients.

Accuracy is averaged over a patient's visits and then over patients, so every patient has equal
weight. The interaction rate and the number of drugs are pooled over all visits. Both steps are
sums that Spark partially aggregates before the shuffle, so a patient with many visits does not
cause skew.

Scored visits contain either ``scores`` or, if the model computes metrics during scoring, the
precomputed columns in ``VISIT_METRIC_TYPES``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.functions.numeric import safe_divide, total
from stepflow.operators.interactions import (
    count_flagged_interactions,
    count_interactions,
)
from stepflow.operators.ordering import add_row_index
from stepflow.operators.visit_metrics import compute_logit_metrics, with_visit_metrics
from stepflow.sizing import hint_shuffle_join
from stepflow.sources.scratch import materialize
from stepflow.sources.tables import literal_table

# Report column -> the per-visit metric it averages.
_AVERAGED_METRICS = {
    "ja": "jaccard",
    "prauc": "average_precision",
    "avg_p": "set_precision",
    "avg_r": "set_recall",
    "avg_f1": "f1",
    "avg_fp": "fp_rate",
    "avg_fn": "fn_rate",
}
_POOLED_COUNTS = ("n_drugs", "n_pairs", "n_interacting")
# Per-visit metrics required by the reports, with their SQL types.
VISIT_METRIC_TYPES = dict.fromkeys(
    _AVERAGED_METRICS.values(), "DOUBLE"
) | dict.fromkeys(_POOLED_COUNTS, "BIGINT")
REPORT_METRICS = (
    "ddi_rate",
    "ja",
    "prauc",
    "avg_p",
    "avg_r",
    "avg_f1",
    "avg_med",
    "avg_fp",
    "avg_fn",
)
# Name in the bootstrap report -> report column.
RESAMPLED_METRICS = {
    "ja": "ja",
    "ddi_rate": "ddi_rate",
    "avg_f1": "avg_f1",
    "prauc": "prauc",
    "med": "avg_med",
    "avg_fp": "avg_fp",
    "avg_fn": "avg_fn",
}
# Floating-point tolerance: equal metrics may differ by this much depending on summation order.
_ROUNDING_TOLERANCE = 1e-12


def compute_visit_metrics(
    logits: np.ndarray, is_true: np.ndarray, interactions: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the ``VISIT_METRIC_TYPES`` metrics in a task from matrices with a column per drug."""
    metrics = compute_logit_metrics(logits, is_true)
    metrics.update(
        zip(
            _POOLED_COUNTS,
            count_flagged_interactions(metrics["predicted"], interactions),
        )
    )
    return {name: metrics[name] for name in VISIT_METRIC_TYPES}


def summarize_patients(
    scored: DataFrame, interactions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Average the accuracy metrics and sum the pooled counts for each patient."""
    visit_metrics = scored
    if "scores" in scored.columns:
        visits = with_visit_metrics(scored).select(
            *by, "visit_id", "patient_id", *_AVERAGED_METRICS.values(), "predicted"
        )
        visit_metrics = count_interactions(visits, "predicted", interactions)
    return visit_metrics.groupBy(*by, "patient_id").agg(
        F.count("*").alias("n_visits"),
        *[F.avg(metric).alias(name) for name, metric in _AVERAGED_METRICS.items()],
        *[F.sum(name).alias(name) for name in _POOLED_COUNTS],
    )


def _aggregate_report(
    patients: DataFrame, by: Sequence[str] = (), times: str = "1"
) -> DataFrame:
    """Aggregate averaged and pooled metrics, weighting each patient by the expression ``times``."""

    def weighted_sum(name: str) -> Column:
        return total(F.expr(f"{times} * {name}"))

    n_patients = weighted_sum("int(patient_id IS NOT NULL)")
    return (
        patients.groupBy(*by)
        .agg(
            n_patients.alias("n_patients"),
            weighted_sum("n_visits").alias("n_visits"),
            safe_divide(weighted_sum("n_interacting"), weighted_sum("n_pairs")).alias(
                "ddi_rate"
            ),
            F.try_divide(weighted_sum("n_drugs"), weighted_sum("n_visits")).alias(
                "avg_med"
            ),
            *[
                F.try_divide(weighted_sum(name), n_patients).alias(name)
                for name in _AVERAGED_METRICS
            ],
        )
        .select(*by, "n_patients", "n_visits", *REPORT_METRICS)
    )


def evaluate(scored: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return one row with ``n_patients``, ``n_visits`` and ``REPORT_METRICS``."""
    return _aggregate_report(summarize_patients(scored, interactions))


def evaluate_groups(
    scored: DataFrame, interactions: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the ``evaluate`` report for visits grouped by the ``by`` columns."""
    return _aggregate_report(summarize_patients(scored, interactions, by), by)


def evaluate_variants(
    scored: DataFrame, interactions: DataFrame, variants: dict[str, str]
) -> DataFrame:
    """Evaluate several score columns of the same visits at once, returning one row per variant."""
    variant_structs = [
        F.struct(F.lit(v).alias("variant"), F.col(c).alias("scores"))
        for v, c in variants.items()
    ]
    stacked = scored.select(
        "visit_id", "patient_id", "med_codes", F.inline(F.array(*variant_structs))
    )
    patients = summarize_patients(stacked, interactions, by=["variant"])
    # Placeholder rows with a null patient keep every variant in the report if nothing was scored.
    placeholders = literal_table(
        scored.sparkSession, [[name] for name in variants], "variant STRING"
    )
    return _aggregate_report(
        patients.unionByName(placeholders, allowMissingColumns=True), by=["variant"]
    )


@dataclass(frozen=True)
class Resamples:
    """Bootstrap samples of patients, drawn with replacement and stored as counts, not row copies.

    Visit metrics are computed once. Each patient's summary gets ``draws``, the number of times the
    patient appears in each resample. These counts serve as weights in a single aggregation.
    """

    patients: DataFrame
    n_draws: int
    """The size of each resample."""

    @classmethod
    def of(
        cls,
        scored: DataFrame,
        interactions: DataFrame,
        n_resamples: int = 10,
        share: float = 0.8,
        seed: int = 0,
    ) -> "Resamples":
        """Draw resamples of exactly ``round(share * n_patients)`` patients each.

        Each draw is a hash of its index, so sampling is deterministic across reruns, retries and
        cluster sizes.
        """
        summaries = materialize(summarize_patients(scored, interactions))
        n_patients = summaries.count()
        n_draws = round(share * n_patients)
        draws = (
            scored.sparkSession.range(n_resamples * n_draws)
            .groupBy(
                F.expr(
                    f"pmod(xxhash64({seed}, id), {max(n_patients, 1)}) AS patient_no"
                )
            )
            .agg(F.expr(f"collect_list(int(id % {n_resamples})) AS draws"))
        )
        indexed = add_row_index(summaries, ["patient_id"], "patient_no")
        patients = indexed.join(hint_shuffle_join(draws), "patient_no", "left")
        counts = F.expr(f"""transform(sequence(0, {n_resamples - 1}), resample ->
            coalesce(size(draws) - size(array_remove(draws, resample)), 0))""")
        return cls(patients.withColumn("draws", counts), n_draws)

    def of_same_patients(
        self, scored: DataFrame, interactions: DataFrame
    ) -> "Resamples":
        """Apply these draws to another model's scores for the same patients."""
        draws = hint_shuffle_join(self.patients.select("patient_id", "draws"))
        patients = summarize_patients(scored, interactions).join(draws, "patient_id")
        return Resamples(patients, self.n_draws)

    def by_resample(self) -> DataFrame:
        """Return a report row per ``resample``, numbered from 1, plus row 0 for all patients."""
        # A placeholder row with a null patient keeps resample 0 when there are no patients.
        placeholder = literal_table(
            self.patients.sparkSession, [[[]]], "draws ARRAY<INT>"
        )
        patients = self.patients.unionByName(placeholder, allowMissingColumns=True)
        weights = F.posexplode(F.array_prepend("draws", 1)).alias("resample", "times")
        return _aggregate_report(
            patients.select("*", weights), ["resample"], times="times"
        )

    def report(self) -> DataFrame:
        """Return each metric's full-sample value and its bootstrap mean and standard deviation."""
        reports = self.by_resample()
        summaries = [
            F.struct(
                F.lit(metric).alias("metric"),
                F.expr(f"{self.n_draws}L AS n_draws"),
                F.expr(f"max({column}) FILTER (WHERE resample = 0) AS full_value"),
                F.expr(f"avg({column}) FILTER (WHERE resample > 0) AS round_mean"),
                F.expr(
                    f"stddev_pop({column}) FILTER (WHERE resample > 0) AS round_std"
                ),
            )
            for metric, column in RESAMPLED_METRICS.items()
        ]
        return reports.agg(F.array(*summaries).alias("metrics")).select(
            F.inline("metrics")
        )


def bootstrap(
    scored: DataFrame,
    interactions: DataFrame,
    n_resamples: int = 10,
    share: float = 0.8,
    seed: int = 0,
) -> DataFrame:
    """Draw bootstrap samples of the patients and return ``Resamples.report``."""
    return Resamples.of(scored, interactions, n_resamples, share, seed).report()


def paired_bootstrap(
    baseline: DataFrame,
    challenger: DataFrame,
    interactions: DataFrame,
    n_resamples: int,
) -> DataFrame:
    """Assess, per ``metric``, whether two models differ significantly on the same visits.

    Both models use the same resamples, so variation in patient difficulty cancels out. The result
    has each model's value over all patients, the mean and standard deviation of challenger minus
    baseline, and the numbers of resamples in which the challenger is higher and lower.
    """
    resamples = Resamples.of(baseline, interactions, n_resamples)
    metrics = [
        F.col(column).alias(metric) for metric, column in RESAMPLED_METRICS.items()
    ]
    by_model = {
        "baseline": resamples,
        "challenger": resamples.of_same_patients(challenger, interactions),
    }
    baseline_metrics, challenger_metrics = (
        model_resamples.by_resample().unpivot("resample", metrics, "metric", name)
        for name, model_resamples in by_model.items()
    )
    difference = F.expr("if(resample > 0, challenger - baseline, NULL)")
    return (
        baseline_metrics.join(challenger_metrics, ["resample", "metric"])
        .groupBy("metric")
        .agg(
            *(
                F.expr(f"max({name}) FILTER (WHERE resample = 0) AS {name}_value")
                for name in by_model
            ),
            F.avg(difference).alias("difference_mean"),
            F.stddev_pop(difference).alias("difference_std"),
            F.count(difference).alias("n_resamples"),
            F.count_if(difference > _ROUNDING_TOLERANCE).alias("n_higher"),
            F.count_if(difference < -_ROUNDING_TOLERANCE).alias("n_lower"),
        )
    )
