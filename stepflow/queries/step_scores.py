"""Queries that apply bias terms to an external model's step scores and evaluate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepflow.domain import STEP_KEY
from stepflow.operators import step_scores
from stepflow.operators.features import Scaler
from stepflow.operators.steps import unfold_steps
from stepflow.plans.named_features import NamedFeatureSteps
from stepflow.queries.inputs import read_records
from stepflow.sources.tables import read_table


def _read_scored_steps(spark: SparkSession, folder: str, steps: DataFrame) -> DataFrame:
    return step_scores.join_scores_to_steps(
        read_table(spark, folder, "step_scores"), steps
    )


def _read_score_entries(
    spark: SparkSession, folder: str, steps: DataFrame
) -> DataFrame:
    return step_scores.explode_scores(_read_scored_steps(spark, folder, steps))


def step_effect_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Add a bias to each logit based on the adjusted effects of its record's features."""
    feature_steps = NamedFeatureSteps(read_records(spark, folder))
    entries = _read_score_entries(spark, folder, feature_steps.steps)
    return step_scores.with_effect_bias(
        entries, feature_steps.effects(), feature_steps.scaler
    ).selectExpr(
        *STEP_KEY, "drug", "bias", "standardized_bias", "logit + bias AS adjusted_logit"
    )


def step_relevance_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Add a bias to each logit from its drug's relevance to diagnostic and procedure features."""
    feature_steps = NamedFeatureSteps(read_records(spark, folder))
    entries = _read_score_entries(spark, folder, feature_steps.steps)
    return step_scores.with_relevance_bias(
        entries, feature_steps.relevance()
    ).selectExpr(
        *STEP_KEY,
        "drug",
        "diag_score",
        "proc_score",
        "logit + relevance_bias AS adjusted_logit"
    )


def step_bias_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare log loss and Jaccard across the raw logits and each bias variant."""
    feature_steps = NamedFeatureSteps(read_records(spark, folder))
    entries = _read_score_entries(spark, folder, feature_steps.steps)
    entries = step_scores.with_effect_bias(
        entries, feature_steps.effects(), feature_steps.scaler
    )
    entries = step_scores.with_relevance_bias(entries, feature_steps.relevance())
    variants = {
        "none": F.expr("logit"),
        "effect": F.expr("logit + bias"),
        "effect_standardized": F.expr("logit + standardized_bias"),
        "relevance": F.expr("logit + relevance_bias"),
    }
    return step_scores.compare_logits(entries, variants)


def step_drug_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute F1, Jaccard and average precision per drug."""
    steps = unfold_steps(read_records(spark, folder))
    return step_scores.compute_metrics_per_drug(
        _read_score_entries(spark, folder, steps)
    )


def step_joint_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the drug loss, the time loss and the joint loss used in training."""
    steps = unfold_steps(read_records(spark, folder))
    return step_scores.joint_loss(
        _read_scored_steps(spark, folder, steps), Scaler.fit(steps, ["step_time"])
    )


def step_time_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error metrics for the predicted step times, in days."""
    steps = unfold_steps(read_records(spark, folder))
    return step_scores.compute_time_errors(
        _read_scored_steps(spark, folder, steps), Scaler.fit(steps, ["step_time"])
    )
