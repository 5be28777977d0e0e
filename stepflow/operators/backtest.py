"""Backtesting of next-step recommendations against the actual next steps.

Many steps continue the previous step's drugs, so a model can score well just by repeating them.
That baseline is therefore evaluated alongside the model, and steps that change the drugs are
reported separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.domain import STEP_KEY
from stepflow.functions.numeric import safe_divide

THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7)

_STEP_RESULTS_SCHEMA = """ARRAY<STRUCT<
    method STRING, threshold DOUBLE, n_named BIGINT, n_right BIGINT, days DOUBLE>>"""


def outcome_columns() -> list[Column]:
    """Return the step columns to pass through scoring for ``build_backtest_report``."""
    outcome = F.expr("""struct(
        size(array_distinct(drugs)) AS n_given,
        size(array_distinct(prev_drugs)) AS n_previous,
        size(array_intersect(drugs, prev_drugs)) AS n_continued,
        step_time,
        prev_step_time) AS outcome""")
    return [F.col("drugs"), outcome]


def build_backtest_report(
    scored: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute backtest metrics averaged over steps.

    ``scored`` has one row per step and ``drug``, with ``probability`` and ``time_pred``. For each
    ``situation`` present ('continued', 'changed' and 'all'), the report has one row for ``method``
    'model' at each ``threshold`` and one for 'repeat_last'. An administered drug without a model
    counts as a false negative, and ratios with a zero denominator are 0. Scores are aggregated
    map-side, so only one small row per step is shuffled regardless of the number of drugs.
    """
    if not all(0 <= threshold <= 1 for threshold in thresholds):
        raise ValueError("thresholds must lie between 0 and 1")
    is_actual = F.array_contains("drugs", F.col("drug"))
    outcome = F.col("outcome")

    def evaluate_threshold(threshold: float) -> Column:
        is_predicted = F.col("probability") >= threshold
        counts = F.count_if(is_predicted), F.count_if(is_predicted & is_actual)
        return _build_step_result("model", threshold, *counts, F.max("time_pred"))

    baseline = (
        outcome[name] for name in ("n_previous", "n_continued", "prev_step_time")
    )
    results = [
        *map(evaluate_threshold, sorted(set(thresholds))),
        _build_step_result("repeat_last", None, *baseline),
    ]
    situation_expr = """explode(array('all',
        if(n_continued = greatest(n_given, n_previous), 'continued', 'changed'))) AS situation"""
    n_predicted, n_correct, n_actual = map(F.col, ("n_named", "n_right", "n_given"))
    return (
        scored.groupBy(*STEP_KEY, "outcome")
        .agg(F.concat(*results).alias("attempts"))
        .select("outcome.*", F.inline("attempts"))
        .selectExpr("*", situation_expr)
        .groupBy("situation", "method", "threshold")
        .agg(
            F.count("*").alias("n_steps"),
            F.avg(safe_divide(n_correct, n_predicted + n_actual - n_correct)).alias(
                "jaccard"
            ),
            F.avg(safe_divide(n_correct, n_predicted)).alias("set_precision"),
            F.avg(safe_divide(n_correct, n_actual)).alias("set_recall"),
            F.avg((n_correct == F.greatest(n_predicted, n_actual)).cast("int")).alias(
                "exact_share"
            ),
            F.avg(n_predicted).alias("mean_drugs"),
            F.avg(F.abs(F.col("days") - F.col("step_time"))).alias("days_error"),
        )
    )


def _build_step_result(
    method: str, threshold: float | None, *metrics: Column
) -> Column:
    return F.array(F.struct(F.lit(method), F.lit(threshold), *metrics)).cast(
        _STEP_RESULTS_SCHEMA
    )
