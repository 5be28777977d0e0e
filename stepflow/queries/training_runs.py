"""Queries on the logs of previous training runs."""

from pyspark.sql import DataFrame, SparkSession

from stepflow.operators import training_log
from stepflow.sources.tables import read_table


def epoch_mean_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate batch losses into a mean per run and epoch."""
    return training_log.compute_mean_losses(read_table(spark, folder, "training_log"))


def history_tail_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a five-epoch rolling mean of each run's evaluation metrics."""
    return training_log.compute_rolling_means(read_table(spark, folder, "training_log"))


def best_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's best epoch by Jaccard, with that epoch's metrics."""
    return training_log.select_best_epochs(read_table(spark, folder, "training_log"))


def overfit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find each run's held-out and training Jaccard peaks; a large gap suggests overfitting."""
    return training_log.find_jaccard_peaks(read_table(spark, folder, "training_log"))
