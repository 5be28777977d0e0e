"""Queries on an external model's visit scores: recommended sets, metrics, losses and review."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepflow.functions.codes import code_set
from stepflow.operators import evaluation, losses, predictions, visit_metrics
from stepflow.operators.interactions import (
    compute_interaction_penalty,
    compute_pooled_interaction_rate,
)
from stepflow.queries.inputs import fit_effect_review
from stepflow.sources.tables import read_table


def _read_packed_scores(spark: SparkSession, folder: str) -> DataFrame:
    return predictions.pack_scores(read_table(spark, folder, "visit_scores"))


def _read_scored_visits(spark: SparkSession, folder: str) -> DataFrame:
    return predictions.join_scores_to_visits(
        read_table(spark, folder, "visit_scores"),
        read_table(spark, folder, "patient_visits"),
    )


def _read_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "drug_interactions")


def predicted_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Threshold the scores into a recommended drug set for each visit."""
    return predictions.build_recommended_sets(_read_packed_scores(spark, folder))


def greedy_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily decode each visit's per-slot candidates into a list of distinct drugs."""
    return predictions.decode_greedily(read_table(spark, folder, "decoder_scores"))


def visit_set_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-visit confusion counts and set metrics for predicted vs. prescribed drugs."""
    return visit_metrics.with_visit_metrics(_read_scored_visits(spark, folder)).select(
        "visit_id",
        "patient_id",
        *visit_metrics.CONFUSION_COUNTS,
        *visit_metrics.set_metrics()
    )


def visit_average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average precision of each visit's scores against its prescribed drugs."""
    metrics = visit_metrics.with_visit_metrics(_read_scored_visits(spark, folder))
    return metrics.select("visit_id", "n_true", "average_precision")


def patient_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ROC AUC per patient, with prescribed drugs as the positive class."""
    return visit_metrics.roc_auc_per_patient(_read_scored_visits(spark, folder))


def patient_precision_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision@k per patient for k = 1, 3 and 5."""
    return visit_metrics.precision_at_k_per_patient(_read_scored_visits(spark, folder))


def decoded_list_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the decoded drug lists against the prescriptions for each patient."""
    visits = read_table(spark, folder, "patient_visits")
    return visit_metrics.list_metrics_per_patient(greedy_decode(spark, folder), visits)


def interaction_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the interaction rate and mean size of prescribed, predicted and decoded drug sets."""
    visits = read_table(spark, folder, "patient_visits", spread=True)
    drug_sets = {
        "prescribed": visits.select(code_set("med_codes")),
        "predicted": _read_packed_scores(spark, folder).select(
            predictions.predicted_drugs()
        ),
        "decoded": greedy_decode(spark, folder).select("decoded"),
    }
    interactions = _read_interactions(spark, folder)
    rates = [
        compute_pooled_interaction_rate(
            drugs.toDF("drugs"), "drugs", interactions
        ).select(F.lit(origin).alias("origin"), "*")
        for origin, drugs in drug_sets.items()
    ]
    return reduce(DataFrame.union, rates)


def evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single row of accuracy metrics and the interaction rate over all patients."""
    return evaluation.evaluate(
        _read_scored_visits(spark, folder), _read_interactions(spark, folder)
    )


def bootstrap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each metric's mean and standard deviation over ten bootstrap samples of patients."""
    return evaluation.bootstrap(
        _read_scored_visits(spark, folder), _read_interactions(spark, folder)
    )


def visit_effect_review(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust each drug's logit based on the effects of the visit's diagnoses and procedures."""
    review, _ = fit_effect_review(spark, folder)
    return review.explain(_read_scored_visits(spark, folder))


def reviewed_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate held-out patients before and after an effect review fitted on training patients."""
    review, is_training = fit_effect_review(spark, folder)
    held_out = review.with_reviewed_scores(
        _read_scored_visits(spark, folder).filter(~is_training)
    )
    variants = {"raw": "scores", "reviewed": "reviewed_scores"}
    return evaluation.evaluate_variants(
        held_out, _read_interactions(spark, folder), variants
    )


def visit_interaction_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each visit's penalty for assigning high probabilities to interacting drugs."""
    return compute_interaction_penalty(
        _read_packed_scores(spark, folder), _read_interactions(spark, folder)
    )


def visit_margin_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each visit's multi-label margin loss between prescribed and non-prescribed drugs."""
    with_losses = losses.with_accuracy_losses(_read_scored_visits(spark, folder))
    return with_losses.select("visit_id", "n_scored", "n_true", "margin_loss")


def visit_training_objective(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-visit training loss, a weighted sum of accuracy loss and interaction penalty."""
    return losses.compute_training_objective(
        _read_scored_visits(spark, folder), _read_interactions(spark, folder)
    )
