"""Feature-based bias adjustments and evaluation metrics for step model scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.domain import (
    DIAGNOSTIC_FEATURES,
    NAMED_FEATURES,
    PROCEDURE_FEATURES,
    STEP_KEY,
)
from stepflow.functions.columns import quoted
from stepflow.functions.missing import finite, is_finite
from stepflow.functions.numeric import log_loss, safe_divide, sum_over, total
from stepflow.operators.features import Scaler
from stepflow.operators.ordering import OrderedRows, running_sum
from stepflow.operators.visit_metrics import set_metrics
from stepflow.sizing import broadcast_if_small, hint_shuffle_join
from stepflow.sources.scratch import materialize

# Default weights for the logit bias and for the time term of the joint loss.
BIAS_WEIGHT = 0.1
TIME_LOSS_WEIGHT = 0.5


def join_scores_to_steps(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Inner-join deduplicated ``time_pred`` (null unless finite) and ``drug_logits`` to steps."""
    predictions = scores.select(
        *STEP_KEY, finite("time_pred").alias("time_pred"), "drug_logits"
    )
    return predictions.dropDuplicates(STEP_KEY).join(hint_shuffle_join(steps), STEP_KEY)


def explode_scores(scored_steps: DataFrame) -> DataFrame:
    """Explode to one row per step and valid ``(drug, logit)``, adding the label ``is_true``."""
    return (
        scored_steps.select("*", F.inline("drug_logits"))
        .filter(F.isnotnull("drug") & is_finite("logit"))
        .withColumn("is_true", F.array_contains("drugs", F.col("drug")))
        .drop("drug_logits")
    )


def _with_weights(
    drug_scores: DataFrame, matrix: DataFrame, value_col: str, features: Sequence[str]
) -> DataFrame:
    """Add ``_weights``, the drug's vector in a ``(feature, drug, value_col)`` matrix, or null."""
    weight_map = F.map_from_entries(F.collect_list(F.struct("feature", value_col)))
    weight_vector = F.transform(
        F.lit(list(features)).cast("array<string>"),
        lambda feature: F.coalesce(F.try_element_at("cells", feature), F.lit(0.0)),
    )
    drug_weights = materialize(
        matrix.groupBy("drug")
        .agg(weight_map.alias("cells"))
        .select("drug", weight_vector.alias("_weights"))
    )
    n_cells = drug_weights.count() * (len(features) + 1)
    return drug_scores.join(broadcast_if_small(drug_weights, n_cells), "drug", "left")


def _weighted_sum(exprs_by_index: Mapping[int, str]) -> Column:
    """Sum the SQL expressions, multiplying each by the ``_weights`` element at its index."""
    terms = [f"({expr}) * _weights[{index}]" for index, expr in exprs_by_index.items()]
    return F.expr(f"coalesce({' + '.join(terms) or 'NULL'}, 0d)")


def _index_present_features(df: DataFrame, features: Sequence[str]) -> dict[int, str]:
    """Return the features present in ``df``, keyed by their index in ``NAMED_FEATURES``."""
    return {NAMED_FEATURES.index(name): name for name in features if name in df.columns}


def with_effect_bias(
    drug_scores: DataFrame,
    effects: DataFrame | None,
    scaler: Scaler,
    weight: float = BIAS_WEIGHT,
) -> DataFrame:
    """Add ``bias`` from the raw named features and ``standardized_bias`` from their z-scores.

    The effects were fitted on z-scores, so ``standardized_bias`` is more statistically sound.
    Both are 0 if ``effects`` is None or has no rows for the drug.
    """
    if effects is None:
        return drug_scores.withColumns(
            {"bias": F.lit(0.0), "standardized_bias": F.lit(0.0)}
        )
    raw_features = _index_present_features(drug_scores, NAMED_FEATURES)
    z_scores = {index: scaler.scaled_sql(name) for index, name in raw_features.items()}
    biases = {
        "bias": weight * _weighted_sum(raw_features),
        "standardized_bias": weight * _weighted_sum(z_scores),
    }
    return (
        _with_weights(drug_scores, effects, "effect", NAMED_FEATURES)
        .withColumns(biases)
        .drop("_weights")
    )


def with_relevance_bias(
    drug_scores: DataFrame, relevance: DataFrame, weight: float = BIAS_WEIGHT
) -> DataFrame:
    """Add the relevance-weighted sums ``diag_score`` and ``proc_score``, and ``relevance_bias``."""
    relevance_scores = {
        "diag_score": _weighted_sum(
            _index_present_features(drug_scores, DIAGNOSTIC_FEATURES)
        ),
        "proc_score": _weighted_sum(
            _index_present_features(drug_scores, PROCEDURE_FEATURES)
        ),
    }
    return (
        _with_weights(drug_scores, relevance, "relevance", NAMED_FEATURES)
        .withColumns(relevance_scores)
        .withColumn("relevance_bias", weight * F.expr("diag_score + proc_score"))
        .drop("_weights")
    )


def with_clinical_bias(
    drug_scores: DataFrame,
    matrix: DataFrame,
    features: Sequence[str],
    drugs: Sequence[str],
    weight: float = BIAS_WEIGHT,
) -> DataFrame:
    """Add ``bias`` by applying a ``(feature, drug, weight)`` matrix to all clinical features.

    Raises ``ValueError`` unless the matrix has exactly one cell per feature and drug pair.
    """
    is_expected = F.col("feature").isin(list(features)) & F.col("drug").isin(
        list(drugs)
    )
    n_cells, n_matched = matrix.agg(
        F.count("*"), F.count_distinct(F.when(is_expected, F.struct("feature", "drug")))
    ).first()
    if not n_cells == n_matched == len(features) * len(drugs):
        raise ValueError(
            f"the matrix must be {len(features)} clinical features by {len(drugs)} drugs,"
            f" but fills {n_matched} of these cells with {n_cells} values"
        )
    bias = weight * _weighted_sum(dict(enumerate(map(quoted, features))))
    return (
        _with_weights(drug_scores, matrix, "weight", features)
        .withColumn("bias", bias)
        .drop("_weights")
    )


def compare_logits(drug_scores: DataFrame, variants: Mapping[str, Column]) -> DataFrame:
    """Compute ``n_steps``, ``log_loss``, ``jaccard`` and ``avg_predicted`` per logit variant."""
    logits = drug_scores.withColumns(
        {f"z_{i}": logit for i, logit in enumerate(variants.values())}
    )
    step_aggs = [F.expr("count(*) AS n_entries")]
    variant_metrics = []
    for i, variant in enumerate(variants):
        step_aggs += [
            F.sum(log_loss(F.col(f"z_{i}"), F.col("is_true"))).alias(f"loss_{i}"),
            F.expr(f"count_if(z_{i} >= 0) AS n_predicted_{i}"),
            F.expr(f"count_if(z_{i} >= 0 AND is_true) AS n_both_{i}"),
            F.expr(f"count_if(z_{i} >= 0 OR is_true) AS n_either_{i}"),
        ]
        variant_metrics.append(
            F.struct(
                F.lit(variant).alias("variant"),
                F.expr("count(*) AS n_steps"),
                F.expr(f"sum(loss_{i}) / sum(n_entries) AS log_loss"),
                F.avg(safe_divide(f"n_both_{i}", f"n_either_{i}")).alias("jaccard"),
                F.avg(f"n_predicted_{i}").alias("avg_predicted"),
            )
        )
    per_step = logits.groupBy(*STEP_KEY).agg(*step_aggs)
    return per_step.agg(F.array(*variant_metrics).alias("variants")).select(
        F.inline("variants")
    )


def compute_metrics_per_drug(drug_scores: DataFrame) -> DataFrame:
    """Compute confusion counts, F1, Jaccard and exact average precision per drug over all steps.

    Each drug has one row per step, so rows are pre-aggregated by distinct logit and then ranked
    across partitions rather than in a single task per drug.
    """
    logit_counts = materialize(
        drug_scores.groupBy("drug", F.expr("-logit AS doubt")).agg(
            F.count("*").alias("n"), F.count_if("is_true").alias("n_true")
        )
    )
    ranked = OrderedRows.of(logit_counts, ["drug", "doubt"]).scan_groups(
        n_so_far=running_sum("n"), true_so_far=running_sum("n_true")
    )
    precision_sum = F.expr("sum(n_true * (true_so_far / n_so_far))")
    counts = ranked.rows.groupBy("drug").agg(
        F.expr("sum(n) AS n_scored"),
        F.expr("sum(if(doubt <= 0, n_true, 0)) AS tp"),
        F.expr("sum(if(doubt <= 0, n - n_true, 0)) AS fp"),
        F.expr("sum(if(doubt > 0, n_true, 0)) AS fn"),
        safe_divide(precision_sum, F.sum("n_true")).alias("average_precision"),
    )
    metric_exprs = set_metrics()
    return counts.withColumns(
        {name: metric_exprs[name] for name in ("f1", "jaccard")}
    ).select("drug", "n_scored", "tp", "fp", "fn", "f1", "jaccard", "average_precision")


def joint_loss(
    scored_steps: DataFrame, time_scaler: Scaler, time_weight: float = TIME_LOSS_WEIGHT
) -> DataFrame:
    """Return one row with the mean drug log loss, the scaled-time MSE and their weighted sum."""
    valid_logits_sql = "filter(drug_logits, entry -> entry.drug IS NOT NULL AND abs(entry.logit) < double('inf'))"
    per_step = scored_steps.withColumn("usable", F.expr(valid_logits_sql)).select(
        F.array_size("usable").alias("n_logits"),
        sum_over(
            "usable",
            lambda entry: log_loss(
                entry["logit"], F.array_contains("drugs", entry["drug"])
            ),
        ).alias("loss_sum"),
        (F.col("time_pred") - time_scaler.scaled("step_time")).alias("error"),
    )
    return per_step.agg(
        total("n_logits").alias("n_logits"),
        F.expr("count(error) AS n_times"),
        F.expr("try_divide(sum(loss_sum), sum(n_logits)) AS drug_loss"),
        F.expr("avg(error * error) AS time_loss"),
    ).withColumn("joint_loss", F.col("drug_loss") + time_weight * F.col("time_loss"))


def compute_time_errors(scored_steps: DataFrame, time_scaler: Scaler) -> DataFrame:
    """Return one row with the scaler parameters and the step time prediction errors in days."""
    error = time_scaler.unscaled("step_time", F.col("time_pred")) - F.col("step_time")
    is_fitted = F.lit(time_scaler.n_rows > 0)
    return scored_steps.select(error.alias("error")).agg(
        F.expr("count(error) AS n_steps"),
        F.when(is_fitted, time_scaler.means["step_time"]).alias("time_mean"),
        F.when(is_fitted, time_scaler.scales["step_time"]).alias("time_scale"),
        F.expr("avg(abs(error)) AS mae"),
        F.expr("avg(error * error) AS mse"),
        # Clamp RMSE to at least MAE: with equal errors, rounding could make it slightly lower.
        F.expr("greatest(sqrt(avg(error * error)), avg(abs(error))) AS rmse"),
    )
