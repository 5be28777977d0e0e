"""Modeling queries on the step table: relevance, adjusted effects and predictive models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepflow.operators.step_relevance import get_top_effects
from stepflow.plans import step_workflow
from stepflow.plans.linear_models import (
    fit_linear_models,
    recommend_next_steps,
    score_records,
)
from stepflow.plans.model_monitoring import backtest_next_steps, measure_drift
from stepflow.plans.named_features import NamedFeatureSteps
from stepflow.plans.preprocess import preprocess_records
from stepflow.queries.inputs import read_records
from stepflow.sources.store import Store, Version


def _build_preprocessed_store(spark: SparkSession, folder: str) -> Store:
    store = Store.scratch(spark)
    preprocess_records(read_records(spark, folder), store)
    return store


def _build_trained_store(spark: SparkSession, folder: str) -> Store:
    store = _build_preprocessed_store(spark, folder)
    step_workflow.build_adjusted_effects(store)
    step_workflow.train_step_model(store)
    return store


def _split_reference_and_new(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Split records into a reference set (discharged before 2024) and a new set (all others)."""
    records = read_records(spark, folder)
    is_reference = F.expr("(discharged_at < TIMESTAMP_NTZ '2024-01-01') IS TRUE")
    return records.filter(is_reference), records.filter(~is_reference)


def _measure_new_record_drift(spark: SparkSession, folder: str) -> Version:
    (reference_df, new_df), store = _split_reference_and_new(
        spark, folder
    ), Store.scratch(spark)
    fit_linear_models(reference_df, store, tables=())
    return measure_drift(new_df, store)


def step_relevance_build(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and save each drug's frequency among steps where a named feature is present."""
    return step_workflow.build_step_relevance(
        _build_preprocessed_store(spark, folder)
    ).table("relevance")


def adjusted_effects_build(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save each named feature's log-odds effect on each drug, adjusted for prior drugs."""
    version = step_workflow.build_adjusted_effects(
        _build_preprocessed_store(spark, folder)
    )
    return version.table("effects").drop("is_converged")


def top_adjusted_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three features with the strongest adjusted effect for each drug."""
    return get_top_effects(NamedFeatureSteps(read_records(spark, folder)).effects())


def step_model_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the step network with the effect bias; return its predictions."""
    return (
        _build_trained_store(spark, folder)
        .open(step_workflow.STEP_MODEL)
        .table("predictions")
    )


def step_model_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Train the step network and compare its held-out errors with a constant baseline."""
    return step_workflow.validate_step_model(_build_trained_store(spark, folder))


def drug_logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save one logistic regression per drug; return the coefficients."""
    version = fit_linear_models(
        read_records(spark, folder), Store.scratch(spark), ("drug_models",)
    )
    return version.table("drug_models").drop("is_converged")


def step_time_ridge_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the ridge regression for scaled step time; return the coefficients."""
    version = fit_linear_models(
        read_records(spark, folder), Store.scratch(spark), ("time_model",)
    )
    return version.table("time_model").drop("is_converged")


def step_batch_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save both linear models, then score every step with the saved models."""
    records = read_records(spark, folder)
    store = Store.scratch(spark)
    fit_linear_models(records, store)
    return score_records(records, store).table("predictions")


def next_step_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on pre-2024 discharges and recommend the next step for each remaining record."""
    (reference_df, new_df), store = _split_reference_and_new(
        spark, folder
    ), Store.scratch(spark)
    fit_linear_models(reference_df, store)
    return recommend_next_steps(new_df, store).table("recommendations")


def next_step_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest pre-2024 models on new records by threshold, against a repeat-last-step baseline."""
    (reference_df, new_df), store = _split_reference_and_new(
        spark, folder
    ), Store.scratch(spark)
    fit_linear_models(reference_df, store)
    return backtest_next_steps(new_df, store).table("report")


def export_unseen_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the categories and drugs not seen in pre-2024 discharges, with record counts."""
    return _measure_new_record_drift(spark, folder).table("unseen_values")


def export_input_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each model input's drift in the new records relative to pre-2024 discharges."""
    return _measure_new_record_drift(spark, folder).table("input_shifts")
