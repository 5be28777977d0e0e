"""Training, scoring and evaluation queries for the visit recommender."""

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepflow.models.recommender import VisitTraining, recommendations
from stepflow.operators.evaluation import RESAMPLED_METRICS
from stepflow.operators.joins import lookup
from stepflow.plans.visit_runs import compare_runs, model_output_name, train_runs
from stepflow.plans.visit_training import (
    assess_recommender,
    compare_recommenders,
    train_recommender,
)
from stepflow.sources.store import Store

_BASELINE_SETTINGS = VisitTraining(run_id=1, n_epochs=6, batch_size=100_000)
_STRICT_SETTINGS = replace(
    _BASELINE_SETTINGS,
    run_id=2,
    target_interaction_rate=0.03,
    interaction_coefficient=5.0,
)


def visit_model_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train the recommender on codes and history, save it, and score the held-out visits."""
    run = train_recommender(folder, Store.scratch(spark))
    return run.model.recommend(run.held_out)


def visit_network_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train the recommender with molecule graphs and causal roles, then score every visit."""
    run = train_recommender(folder, Store.scratch(spark), use_graphs=True)
    return run.model.recommend(run.inputs)


def visit_model_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Train the recommender and evaluate it on bootstrap samples of the test patients."""
    store = Store.scratch(spark)
    train_recommender(folder, store, test_share=Fraction(1, 2))
    return assess_recommender(folder, store).table("report")


def visit_model_test(spark: SparkSession, folder: str) -> DataFrame:
    """Return each test visit's probabilities, its patient's bootstrap draws and overall metrics."""
    store = Store.scratch(spark)
    train_recommender(folder, store, test_share=Fraction(1, 2))
    test_results = assess_recommender(folder, store)
    report = {row.metric: row for row in test_results.table("report").collect()}
    summary_columns = [
        F.lit([report[metric][statistic] for metric in RESAMPLED_METRICS])
        .cast("array<double>")
        .alias(f"{statistic}s")
        for statistic in ("round_mean", "round_std")
    ]
    visits = recommendations(test_results.table("visits"))
    draws = test_results.table("draws")
    joined = lookup(
        visits, draws, ["patient_id"], F.col("visit_id"), n_cells=11 * draws.count()
    )
    return joined.select(
        "visit_id", "patient_id", "probabilities", "draws", *summary_columns
    )


def visit_training_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Train with the baseline and strict target interaction rates and compare the runs by epoch."""
    return compare_runs(
        train_runs(folder, Store.scratch(spark), [_BASELINE_SETTINGS, _STRICT_SETTINGS])
    )


def visit_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Report test metric differences between the baseline and strict models, with uncertainty."""
    store = Store.scratch(spark)
    configs = [_BASELINE_SETTINGS, _STRICT_SETTINGS]
    train_runs(folder, store, configs, test_share=Fraction(1, 2))
    model_names = (model_output_name(config.run_id) for config in configs)
    return compare_recommenders(folder, store, *model_names).table("report")
