"""Reports on per-epoch training logs, computed with aggregations rather than per-run windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.functions.missing import finite, is_finite

EPOCH_KEY = ["run_id", "epoch_no"]
ROLLING_WINDOW_EPOCHS = 5
_SMOOTHED_METRICS = ("ddi_rate", "avg_med", "ja", "avg_f1", "prauc")
_REPORTED_METRICS = ("ja", "ddi_rate", "prauc", "avg_f1", "avg_med")


def compute_mean_losses(log: DataFrame) -> DataFrame:
    """Compute each epoch's mean loss, weighted by batch size, and unweighted mean DDI loss.

    Batch arrays are aggregated within each row, so only the aggregates are shuffled.
    """
    valid_batches = log.selectExpr(
        *EPOCH_KEY,
        "filter(batches, b -> b.n_rows IS NOT NULL AND abs(b.loss) < double('inf')) AS usable",
        "filter(batches.ddi_loss, loss -> abs(loss) < double('inf')) AS ddi_losses",
    )
    epoch_totals = valid_batches.selectExpr(
        *EPOCH_KEY,
        "coalesce(aggregate(usable, 0L, (n, b) -> n + b.n_rows), 0) AS n_rows",
        "aggregate(usable, 0d, (so_far, b) -> so_far + b.loss * b.n_rows) AS loss_sum",
        "try_divide(aggregate(ddi_losses, 0d, (so_far, loss) -> so_far + loss), size(ddi_losses))"
        " AS mean_ddi_loss",
    )
    mean_loss = F.try_divide("loss_sum", "n_rows").alias("mean_loss")
    return epoch_totals.dropDuplicates(EPOCH_KEY).select(
        *EPOCH_KEY, "n_rows", mean_loss, "mean_ddi_loss"
    )


def compute_rolling_means(
    log: DataFrame, n_epochs: int = ROLLING_WINDOW_EPOCHS
) -> DataFrame:
    """Average each metric over the last ``n_epochs`` epoch numbers, starting at epoch ``n_epochs``.

    Each epoch is exploded into the few rolling windows that contain it, so even a very long run
    is distributed across all tasks.
    """
    epochs = log.select(
        *EPOCH_KEY, *[finite(name).alias(name) for name in _SMOOTHED_METRICS]
    )
    epoch_windows = epochs.dropDuplicates(EPOCH_KEY).withColumn(
        "tail_end",
        F.expr(f"explode(sequence(bigint(epoch_no), epoch_no + {n_epochs - 1}L))"),
    )
    return (
        epoch_windows.filter(F.col("tail_end") >= n_epochs)
        .groupBy("run_id", "tail_end")
        .agg(
            F.max("epoch_no").alias("epoch_no"),
            F.count("*").cast("int").alias("n_epochs"),
            *[F.avg(name).alias(name) for name in _SMOOTHED_METRICS],
        )
        .filter("epoch_no = tail_end")
        .drop("tail_end")
    )


def select_best_epochs(log: DataFrame) -> DataFrame:
    """Return each run's earliest epoch with the highest Jaccard, or all zeros if none qualifies.

    Only epochs after epoch 0 with a finite, positive Jaccard qualify.
    """
    sort_key = F.when(
        F.expr("epoch_no > 0 AND ja > 0") & is_finite("ja"),
        F.expr("struct(ja, -epoch_no)"),
    )
    best_epoch = F.max_by(F.struct("epoch_no", *_REPORTED_METRICS), sort_key)
    default = F.struct(
        F.lit(0).alias("epoch_no"),
        *[F.lit(0.0).alias(name) for name in _REPORTED_METRICS],
    )
    return (
        log.groupBy("run_id")
        .agg(F.coalesce(best_epoch, default).alias("best"))
        .select("run_id", "best.*")
    )


def find_jaccard_peaks(log: DataFrame) -> DataFrame:
    """Find each run's peak evaluation and training Jaccard and the first epoch to reach each."""
    peak_aggs = []
    for split, metric in (("eval", "ja"), ("train", "train_ja")):
        sort_key = F.when(
            is_finite(metric), F.expr(f"struct({metric}, -bigint(epoch_no))")
        )
        peak_aggs.append(F.max(finite(metric)).alias(f"{split}_peak"))
        peak_aggs.append(F.max_by("epoch_no", sort_key).alias(f"{split}_epoch"))
    return log.groupBy("run_id").agg(*peak_aggs)
