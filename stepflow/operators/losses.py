"""Training losses for a visit-level recommender, computed from its stored scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.functions.numeric import safe_divide, sigmoid, softplus, sum_over
from stepflow.operators.interactions import (
    count_interactions,
    compute_interaction_penalty,
)
from stepflow.operators.predictions import predicted_drugs
from stepflow.operators.visit_metrics import with_true_logits

# Accuracy loss weights, the target interaction rate, and how fast those losses decay above it.
LOG_LOSS_WEIGHT = 0.95
MARGIN_WEIGHT = 0.05
TARGET_INTERACTION_RATE = 0.06
INTERACTION_COEFFICIENT = 2.5


def with_accuracy_losses(scored: DataFrame) -> DataFrame:
    """Add ``n_scored``, ``n_true``, ``log_loss`` and ``margin_loss``.

    The margin loss sums ``max(0, 1 - (p_true - p_other))`` over all pairs of a positive and a
    negative drug. For probabilities that term is never clipped, so the sum decomposes into one sum
    per class and the pairs never need to be enumerated.
    """
    other_logits = (
        "filter(scores, s -> array_contains(med_codes, s.med_code) IS NOT TRUE).logit"
    )
    split_logits = with_true_logits(scored).selectExpr(
        "*",
        f"{other_logits} AS other_logits",
        "size(scores) AS n_scored",
        "size(true_logits) AS n_true",
    )
    positive_error = sum_over("true_logits", lambda logit: sigmoid(-logit))
    negative_error = sum_over("other_logits", sigmoid)
    margin_sum = (
        F.size("other_logits") * positive_error + F.col("n_true") * negative_error
    )
    log_loss_sum = sum_over("true_logits", lambda z: softplus(-z)) + sum_over(
        "other_logits", softplus
    )
    return split_logits.withColumns(
        {
            "log_loss": safe_divide(log_loss_sum, "n_scored"),
            "margin_loss": safe_divide(margin_sum, "n_scored"),
        }
    )


def compute_training_objective(
    scored: DataFrame,
    interactions: DataFrame,
    target_rate: float = TARGET_INTERACTION_RATE,
    coefficient: float = INTERACTION_COEFFICIENT,
) -> DataFrame:
    """Compute each visit's loss, shifting weight to the interaction penalty above the target rate.

    ``beta`` is the weight that remains on the accuracy losses.
    """
    base_loss = LOG_LOSS_WEIGHT * F.col("log_loss") + MARGIN_WEIGHT * F.col(
        "margin_loss"
    )
    visits = with_accuracy_losses(scored).select(
        "visit_id",
        "log_loss",
        base_loss.alias("base_loss"),
        "scores",
        predicted_drugs().alias("predicted"),
    )
    interaction_counts = count_interactions(
        compute_interaction_penalty(visits, interactions), "predicted", interactions
    )
    rate, beta = F.col("ddi_rate"), F.col("beta")
    decay = F.exp(coefficient * (1.0 - rate / target_rate))
    return (
        interaction_counts.withColumn(
            "ddi_rate", safe_divide("n_interacting", "n_pairs")
        )
        .withColumn("beta", F.when(rate <= target_rate, 1.0).otherwise(decay))
        .withColumn("loss", beta * F.col("base_loss") + (1.0 - beta) * F.col("penalty"))
        .select("visit_id", "log_loss", "base_loss", "ddi_rate", "beta", "loss")
    )
