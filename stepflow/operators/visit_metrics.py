"""Per-visit and per-patient metrics that evaluate drug scores against prescriptions.

The input comes from ``predictions.join_scores_to_visits``. Only a visit's scored drugs are
evaluated: a drug is a true label if it is in ``med_codes`` and is predicted if its logit is >= 0.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.functions.codes import code_set
from stepflow.functions.numeric import safe_divide, sum_over
from stepflow.operators.predictions import predicted_drugs
from stepflow.sizing import hint_shuffle_join

TOP_KS = (1, 3, 5)
CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")


def with_true_logits(scored_visits: DataFrame) -> DataFrame:
    """Add ``true_logits``, the logits of the prescribed drugs."""
    true_logits = (
        "filter(scores, score -> array_contains(med_codes, score.med_code)).logit"
    )
    return scored_visits.withColumn("true_logits", F.expr(true_logits))


def set_metrics() -> dict[str, Column]:
    """Return metric expressions over ``CONFUSION_COUNTS``; each is 0 if its denominator is 0."""
    f1_positive = F.expr("try_divide(2 * tp, 2 * tp + fp + fn)")
    f1_negative = F.expr("try_divide(2 * tn, 2 * tn + fp + fn)")
    return {
        "set_precision": safe_divide("tp", F.expr("tp + fp")),
        "set_recall": safe_divide("tp", F.expr("tp + fn")),
        "f1": F.coalesce(f1_positive, F.lit(0.0)),
        "jaccard": safe_divide("tp", F.expr("tp + fp + fn")),
        "fp_rate": safe_divide("fp", F.expr("fp + tn")),
        "fn_rate": safe_divide("fn", F.expr("fn + tp")),
        "macro_f1": F.coalesce(
            (f1_positive + f1_negative) / 2, f1_positive, f1_negative
        ),
    }


def _count_at_least(sorted_col: str, logit: Column) -> Column:
    """Count the values >= ``logit`` in an ascending array, which must contain ``logit``."""
    return F.size(sorted_col) - F.array_position(sorted_col, logit) + 1


def with_visit_metrics(scored_visits: DataFrame) -> DataFrame:
    """Add ``predicted``, ``n_true``, ``average_precision``, confusion counts and ``set_metrics``.

    Column pruning ensures that Spark computes only the metrics selected downstream.
    """

    def precision_at(logit: Column) -> Column:
        return _count_at_least("true_ascending", logit) / _count_at_least(
            "all_ascending", logit
        )

    return (
        with_true_logits(scored_visits)
        .withColumn("predicted", predicted_drugs())
        .selectExpr(
            "*",
            "size(true_logits) AS n_true",
            "size(filter(true_logits, logit -> logit >= 0)) AS tp",
            "size(predicted) AS n_predicted",
            "sort_array(true_logits) AS true_ascending",
            "sort_array(scores.logit) AS all_ascending",
        )
        .selectExpr(
            "*",
            "n_predicted - tp AS fp",
            "n_true - tp AS fn",
            "size(scores) - n_predicted - n_true + tp AS tn",
        )
        .withColumns(set_metrics())
        .withColumn(
            "average_precision",
            safe_divide(sum_over("true_ascending", precision_at), "n_true"),
        )
    )


def compute_logit_metrics(
    logits: np.ndarray, is_true: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the reported subset of ``with_visit_metrics`` from a dense logit matrix in one task.

    Both inputs, and ``predicted`` in the result, have shape ``(n_visits, n_drugs)``.
    """
    # Match Spark, which sorts NaN above all numbers.
    logits = np.fmin(logits, np.inf)
    predicted, (n_visits, n_drugs) = logits >= 0, logits.shape
    true_indices = np.flatnonzero(is_true)
    visit_indices = true_indices // max(n_drugs, 1)
    true_logits = logits.take(true_indices)
    n_true = np.bincount(visit_indices, minlength=n_visits)
    n_predicted = predicted.sum(axis=1)
    tp = np.bincount(visit_indices[true_logits >= 0], minlength=n_visits)

    # A drug's rank is the number of logits >= its own, so ties get the maximum rank.
    offsets = visit_indices * (n_drugs + 1)
    offset_ranks = np.sort(
        offsets + n_drugs - _count_below(np.sort(logits), visit_indices, true_logits)
    )
    hits_at_rank = (
        np.searchsorted(offset_ranks, offset_ranks, "right")
        - (np.cumsum(n_true) - n_true)[visit_indices]
    )
    precision_sums = np.bincount(
        visit_indices, hits_at_rank / (offset_ranks - offsets), n_visits
    )
    ratios = {
        "set_precision": (tp, n_predicted),
        "set_recall": (tp, n_true),
        "f1": (2 * tp, n_predicted + n_true),
        "jaccard": (tp, n_predicted + n_true - tp),
        "fp_rate": (n_predicted - tp, n_drugs - n_true),
        "fn_rate": (n_true - tp, n_true),
        "average_precision": (precision_sums, n_true),
    }
    metrics = {
        name: numer / np.maximum(denom, 1) for name, (numer, denom) in ratios.items()
    }
    return metrics | {"predicted": predicted}


def _count_below(
    sorted_rows: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Count the elements below each value by binary search; its sorted row must contain it."""
    n_cols = sorted_rows.shape[1]
    positions = row_indices * n_cols
    row_ends = (row_indices + 1) * n_cols - 1
    for bit in reversed(range(n_cols.bit_length())):
        positions += (
            sorted_rows.take(np.minimum(positions + (1 << bit) - 1, row_ends)) < values
        ) << bit
    return positions - row_indices * n_cols


def roc_auc_per_patient(scored_visits: DataFrame) -> DataFrame:
    """Compute each patient's mean ROC AUC over visits, giving tied scores half credit.

    AUC is undefined for a visit with only one label class. Such a visit sets the patient's
    ``roc_auc`` to 0 and is excluded from ``defined_auc``.
    """

    def mean_rank(logit: Column) -> Column:
        max_rank = F.size("descending") + 1 - F.array_position("descending", logit)
        return (F.array_position("ascending", logit) + max_rank) / 2

    ranked = (
        with_true_logits(scored_visits)
        .selectExpr(
            "*",
            "sort_array(scores.logit) AS ascending",
            "double(size(true_logits)) AS n_true",
        )
        .withColumn("descending", F.reverse("ascending"))
        .withColumn("rank_sum", sum_over("true_logits", mean_rank))
    )
    auc_sql = "try_divide(rank_sum - n_true * (n_true + 1) / 2, n_true * (size(ascending) - n_true))"
    return (
        ranked.select("patient_id", F.expr(auc_sql).alias("area"))
        .groupBy("patient_id")
        .agg(
            F.expr("count(*) AS n_visits"),
            F.expr("count_if(area IS NULL) AS n_one_class"),
            F.expr("if(count_if(area IS NULL) > 0, 0d, avg(area)) AS roc_auc"),
            F.expr("avg(area) AS defined_auc"),
        )
    )


def _average_per_patient(visits: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    means = [F.avg(metric).alias(name) for name, metric in metrics.items()]
    return visits.groupBy("patient_id").agg(F.count("*").alias("n_visits"), *means)


def _hits_at_k(ranking_col: str, k: int) -> Column:
    return F.expr(f"size(array_intersect(slice({ranking_col}, 1, {k}), truth))")


def precision_at_k_per_patient(
    scored_visits: DataFrame, ks: Sequence[int] = TOP_KS
) -> DataFrame:
    """Compute each patient's mean precision@k over visits, breaking ties by the higher code."""
    ranked = scored_visits.select(
        "patient_id",
        F.expr("sort_array(scores, false).med_code AS ranking"),
        code_set("med_codes").alias("truth"),
    )
    return _average_per_patient(
        ranked,
        {
            f"p_at_{k}": _hits_at_k("ranking", k) / F.expr(f"least({k}, size(ranking))")
            for k in ks
        },
    )


def list_metrics_per_patient(
    decoded: DataFrame, visits: DataFrame, ks: Sequence[int] = TOP_KS
) -> DataFrame:
    """Evaluate decoded ``by_score`` lists against all prescribed drugs, averaged per patient."""
    confusion_counts = (
        decoded.join(hint_shuffle_join(visits), "visit_id")
        .withColumn("truth", code_set("med_codes"))
        .withColumn("tp", F.size(F.array_intersect("by_score", "truth")))
        .selectExpr("*", "size(by_score) - tp AS fp", "size(truth) - tp AS fn")
    )
    metric_exprs = set_metrics()
    metrics = {
        name: metric_exprs[name]
        for name in ("set_precision", "set_recall", "f1", "jaccard")
    }
    return _average_per_patient(
        confusion_counts,
        metrics | {f"p_at_{k}": _hits_at_k("by_score", k) / k for k in ks},
    )
