"""Convert per-visit model scores into recommended drug sets and lists.

Scores are packed into one row per visit with a single shuffle. Rows are deduplicated map-side, so
each visit has one entry per scored drug even if its scores were delivered more than once. All
per-visit metrics are then array expressions on that row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepflow.functions.missing import is_finite
from stepflow.functions.numeric import sigmoid, sum_over
from stepflow.sizing import hint_shuffle_join

# The decoder's end-of-sequence tokens.
STOP_TOKENS = (131, 132)


def pack_scores(scores: DataFrame) -> DataFrame:
    """Collect each visit's finite ``(logit, med_code)`` pairs into an unordered ``scores`` set."""
    return (
        scores.filter(is_finite("logit"))
        .groupBy("visit_id")
        .agg(F.collect_set(F.struct("logit", "med_code")).alias("scores"))
    )


def join_scores_to_visits(scores: DataFrame, visits: DataFrame) -> DataFrame:
    """Join packed ``scores`` to visits, dropping visits that have no finite scores."""
    return pack_scores(scores).join(hint_shuffle_join(visits), "visit_id")


def predicted_drugs() -> Column:
    """Return the drug codes with a predicted probability of at least 0.5."""
    return F.expr("filter(scores, score -> score.logit >= 0).med_code")


def build_recommended_sets(packed_scores: DataFrame) -> DataFrame:
    """Build ``(visit_id, predicted, n_predicted, probability_sum)`` from packed scores."""
    return packed_scores.withColumn(
        "predicted", F.sort_array(predicted_drugs())
    ).select(
        "visit_id",
        "predicted",
        F.size("predicted").alias("n_predicted"),
        sum_over("scores.logit", sigmoid).alias("probability_sum"),
    )


def _prune_candidates(candidates: DataFrame) -> DataFrame:
    """Keep at most n candidates per visit and token, where n is the number of distinct tokens.

    Until a token is selected, every slot containing it either selects a token or stops decoding,
    which can happen at most n times. Its later occurrences therefore cannot affect the result.
    """
    n_slots, n_tokens = (
        candidates.groupBy("token_code")
        .agg(F.min("slot").alias("first"), F.max("slot").alias("last"))
        .selectExpr("coalesce(1L + max(last) - min(first), 0)", "count(*)")
        .first()
    )
    if n_slots <= n_tokens:
        return candidates
    occurrence = F.row_number().over(
        Window.partitionBy("visit_id", "token_code").orderBy("slot")
    )
    return (
        candidates.distinct()
        .withColumn("nth_offer", occurrence)
        .filter(F.col("nth_offer") <= n_tokens)
    )


def decode_greedily(
    candidates: DataFrame, stop_tokens: Sequence[int] = STOP_TOKENS
) -> DataFrame:
    """Select the top-scoring unselected drug from each slot, until a stop token scores highest.

    Returns ``decoded`` (drugs in selection order), ``by_score`` (sorted by descending score at
    selection) and ``stopped``. Ties go to the higher code.
    """
    sort_key = F.expr(
        "named_struct('turn', -bigint(slot), 'score', score, 'token', token_code)"
    )
    ranked = (
        _prune_candidates(candidates.filter(is_finite("score")))
        .groupBy("visit_id")
        .agg(F.sort_array(F.collect_set(sort_key), asc=False).alias("ranked"))
    )

    def is_stop_token(candidate: Column) -> Column:
        return candidate["token"].isin(*stop_tokens)

    def decode_step(selected: Column, candidate: Column) -> Column:
        last_selected = F.try_element_at(selected, F.lit(-1))
        should_skip = (
            is_stop_token(last_selected)
            | (last_selected["turn"] == candidate["turn"])
            | F.array_contains(selected["token"], candidate["token"])
        )
        return F.when(should_skip, selected).otherwise(
            F.array_append(selected, candidate)
        )

    initial = F.expr(
        "cast(array() AS array<struct<turn bigint, score double, token int>>)"
    )
    decoded = ranked.withColumn(
        "picks", F.aggregate("ranked", initial, decode_step)
    ).withColumn(
        "drugs", F.filter("picks", lambda candidate: ~is_stop_token(candidate))
    )
    return decoded.selectExpr(
        "visit_id",
        "drugs.token AS decoded",
        "sort_array(arrays_zip(drugs.score, drugs.token), false).token AS by_score",
        "size(drugs) < size(picks) AS stopped",
    )
