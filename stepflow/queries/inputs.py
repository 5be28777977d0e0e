"""Input helpers shared across query modules."""

from pyspark.sql import Column, DataFrame, SparkSession

from stepflow.operators.review import EffectReview
from stepflow.operators.visits import get_vocabulary_sizes
from stepflow.plans.visit_artifacts import load_sizes_and_train_filter
from stepflow.sources.tables import read_table


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the treatment records, partitioned across all cores for parallel parsing."""
    return read_table(spark, folder, "treatment_records", spread=True)


def read_vocab_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the number of codes of each kind in the vocabulary."""
    return get_vocabulary_sizes(read_table(spark, folder, "code_vocab"))


def fit_effect_review(spark: SparkSession, folder: str) -> tuple[EffectReview, Column]:
    """Fit an ``EffectReview`` on the training patients and return it with the training filter."""
    vocab_sizes, is_training = load_sizes_and_train_filter(spark, folder)
    visits = read_table(spark, folder, "patient_visits", spread=True)
    return EffectReview.fit(visits.filter(is_training), vocab_sizes), is_training
