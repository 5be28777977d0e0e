"""Evaluate a step model against naive baselines on held-out patients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Clip probabilities away from 0 and 1 so that confident wrong predictions have a finite loss.
_CLIP_EPSILON = 1e-6


def _clip_probability(probability: str) -> str:
    return f"least(greatest({probability}, {_CLIP_EPSILON}), 1 - {_CLIP_EPSILON})"


def build_validation_report(predictions: DataFrame) -> DataFrame:
    """Return one row comparing the validation log loss and time MSE with their baselines.

    ``predictions`` must contain ``split``, ``probabilities``, ``drug_nos``, ``time_pred`` and
    ``step_time``. The baselines predict each drug's training frequency and the mean training time.
    """
    steps = predictions.withColumn("is_held_out", F.expr("split = 'validation'"))
    likelihood = _clip_probability("if(is_true, probability, 1 - probability)")
    drug_losses = (
        steps.selectExpr("*", "posexplode(probabilities) AS (drug_no, probability)")
        .withColumn("is_true", F.expr("array_contains(drug_nos, drug_no)"))
        .groupBy("drug_no")
        .agg(
            F.expr(
                f"{_clip_probability('avg(int(is_true)) FILTER (WHERE NOT is_held_out)')} AS frequency"
            ),
            F.expr("count_if(is_held_out) AS n"),
            F.expr("count_if(is_held_out AND is_true) AS n_true"),
            F.expr(f"sum(-ln({likelihood})) FILTER (WHERE is_held_out) AS loss"),
        )
        .selectExpr("""struct(
            try_divide(sum(loss), sum(n)) AS model,
            try_divide(-sum(n_true * ln(frequency) + (n - n_true) * ln(1 - frequency)), sum(n))
                AS baseline
        )""")
    )
    time_errors = steps.selectExpr(
        "count_if(is_held_out) AS n_steps",
        "avg(pow(time_pred - step_time, 2)) FILTER (WHERE is_held_out) AS time_error",
        """var_pop(step_time) FILTER (WHERE is_held_out)
           + pow(avg(step_time) FILTER (WHERE is_held_out)
                 - avg(step_time) FILTER (WHERE NOT is_held_out), 2) AS baseline_time_error""",
    )
    return time_errors.withColumn("drugs", drug_losses.scalar()).selectExpr(
        "n_steps",
        "drugs.model AS log_loss",
        "drugs.baseline AS baseline_log_loss",
        "try_divide(drugs.model, drugs.baseline) AS log_loss_ratio",
        "time_error",
        "baseline_time_error",
        "try_divide(time_error, baseline_time_error) AS time_error_ratio",
    )
