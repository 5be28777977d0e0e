"""Character n-gram models of accepted and rejected URLs, using only Spark SQL functions.

Each model is a variable-order Markov chain with Witten-Bell smoothing: a character is predicted
from the longest sufficiently frequent context, interpolated with all shorter ones. A URL's score
is the per-character log-likelihood ratio of the accepted model to the rejected model. A sigmoid
fitted on held-out URLs (Platt, 1999) converts the score to a probability.
"""

from dataclasses import dataclass, replace
from math import exp, log, log1p

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.llm.expressions import unit_hash
from stepflow.operators.joins import lookup, get_shuffle_partitions
from stepflow.sizing import collect_model_part
from stepflow.sources.scratch import materialize

_START, _END = "\x02", "\x03"
_ALPHABET_SIZE = 256
_CLASSES = ("accepted", "rejected")
_SCORE_DIGITS = 3
# Log ratios are summed as integers, so a score doesn't depend on the order of addition.
_FIXED_POINT = 1e9


@dataclass(frozen=True)
class UrlModel:
    """N-gram counts for both models in one table, plus the score calibration parameters."""

    counts: DataFrame
    """Per string and class: n-gram count, context count and number of distinct continuations."""
    max_order: int
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_order: int = 5,
        min_context: int = 3,
        calibration_share: float = 0.2,
    ) -> "UrlModel":
        """Train on distinct pairs of ``address`` and the boolean ``accepted``, ignoring nulls.

        A context has at most ``max_order`` characters and needs ``min_context`` occurrences.
        ``calibration_share`` of the addresses are held out for calibration; the rest are counted.
        With only one class, every address gets the smoothed class prior; with no data, 0.5.
        """
        examples_df = materialize(
            labelled_df.select("address", "accepted").dropna().distinct()
        )
        is_holdout = unit_hash(F.col("address")) < calibration_share
        counts_df = _count_ngrams(
            examples_df.filter(~is_holdout), max_order, min_context
        )
        model = cls(materialize(counts_df), max_order)

        class_counts = dict(examples_df.groupBy("accepted").count().collect())
        if len(class_counts) < len(_CLASSES):
            odds = (class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1)
            return replace(model, slope=0.0, intercept=log(odds))
        holdout_df = examples_df.filter(is_holdout)
        bins_df = (
            holdout_df.select(
                address_key(F.col("address")).alias("address_key"), "accepted"
            )
            .join(model.score(holdout_df), "address_key")
            .groupBy(F.round("score", _SCORE_DIGITS))
            .agg(F.count_if("accepted"), F.count_if(~F.col("accepted")))
        )
        slope, intercept = fit_sigmoid(
            sorted(collect_model_part(bins_df, "the score histogram"))
        )
        return replace(model, slope=slope, intercept=intercept)

    def score(self, addresses_df: DataFrame) -> DataFrame:
        """Return ``address_key``, ``score`` and ``p_accept`` per distinct non-null ``address``.

        The models are evaluated once per distinct character n-gram, not once per position.
        """
        distinct_df = materialize(addresses_df.select("address").dropna().distinct())
        keyed_df = distinct_df.withColumn("address_key", address_key(F.col("address")))
        ngrams_df = _repartition_for_explode(keyed_df, "address_key").select(
            "address_key",
            F.explode(_char_ngrams(F.col("address"), self.max_order)).alias("window"),
        )
        unique_ngrams_df = _repartition_for_explode(
            ngrams_df.select("window").distinct(), "window"
        )
        ratios_df = materialize(self._log_ratios(unique_ngrams_df))
        joined_df = lookup(
            ngrams_df,
            ratios_df,
            ["window"],
            F.col("address_key"),
            3 * ratios_df.count(),
        )
        score = F.sum("log_ratio") / F.count("*") / _FIXED_POINT
        scored_df = joined_df.groupBy("address_key").agg(score.alias("score"))
        log_odds = self.slope * F.col("score") + self.intercept
        return scored_df.withColumn("p_accept", 1 / (1 + F.exp(-log_odds)))

    def _log_ratios(self, ngrams_df: DataFrame) -> DataFrame:
        """Compute the two models' log probability ratio for the last character of each n-gram."""
        orders = range(self.max_order + 1)
        width = self.max_order + 1
        # Even slots hold the contexts by length; each odd slot appends the predicted character.
        parts = [
            F.substring("window", width - n, n + extra)
            for n in orders
            for extra in (0, 1)
        ]
        slots_df = ngrams_df.select(
            "window", F.posexplode(F.array(*parts)).alias("slot", "string")
        )
        n_cells = self.counts.count() * len(self.counts.columns)
        joined_df = lookup(slots_df, self.counts, ["string"], F.col("window"), n_cells)

        def get_count(slot: int, name: str) -> Column:
            return F.coalesce(
                F.max(F.when(F.col("slot") == slot, F.col(name))), F.lit(0)
            )

        def estimate_probability(label: str) -> Column:
            prob = F.lit(1 / _ALPHABET_SIZE)
            for n in orders:
                # A context unseen in this class has no counts and leaves the estimate unchanged.
                n_continuations = F.greatest(
                    get_count(2 * n, f"{label}_sequels"), F.lit(1)
                )
                total = get_count(2 * n, f"{label}_total")
                count = get_count(2 * n + 1, label)
                prob = (F.least(count, total) + n_continuations * prob) / (
                    total + n_continuations
                )
            return prob

        ratio = F.log(estimate_probability("accepted")) - F.log(
            estimate_probability("rejected")
        )
        fixed_point_ratio = F.rint(ratio * _FIXED_POINT).cast("long")
        return joined_df.groupBy("window").agg(fixed_point_ratio.alias("log_ratio"))


def address_key(address: Column) -> Column:
    """Return the MD5 digest of an address as a fixed-length join key."""
    return F.unhex(F.md5(address))


def fit_sigmoid(histogram: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept to ``(score, n_positive, n_negative)`` rows.

    If either class is missing, return ``(1.0, 0.0)`` so the raw score is used as the log odds.
    """
    n_positive, n_negative = (sum(row[i] for row in histogram) for i in (1, 2))
    if not n_positive or not n_negative:
        return 1.0, 0.0
    pos_target = (n_positive + 1) / (n_positive + 2)
    neg_target = 1 / (n_negative + 2)
    bins = [
        (x, pos * pos_target + neg * neg_target, pos + neg) for x, pos, neg in histogram
    ]

    def softplus(z: float) -> float:
        return max(z, 0) + log1p(exp(-abs(z)))

    def loss(a: float, b: float) -> float:
        return sum(
            n * softplus(a * x + b) - target_sum * (a * x + b)
            for x, target_sum, n in bins
        )

    a, b = 0.0, log((n_positive + 1) / (n_negative + 1))
    for _ in range(100):
        g_a = g_b = h_ab = 0.0
        h_aa = h_bb = 1e-9 * (n_positive + n_negative)
        for x, target_sum, n in bins:
            p = exp(-softplus(-(a * x + b)))
            error = n * p - target_sum
            weight = n * p * (1 - p)
            g_a, g_b = g_a + error * x, g_b + error
            h_aa = h_aa + weight * x * x
            h_ab = h_ab + weight * x
            h_bb = h_bb + weight
        determinant = h_aa * h_bb - h_ab * h_ab
        d_a = (h_bb * g_a - h_ab * g_b) / determinant
        d_b = (h_aa * g_b - h_ab * g_a) / determinant
        current_loss = loss(a, b)
        while loss(a - d_a, b - d_b) > current_loss:
            d_a, d_b = d_a / 2, d_b / 2
        a, b = a - d_a, b - d_b
        if abs(d_a) + abs(d_b) < 1e-8:
            break
    return a, b


def _repartition_for_explode(df: DataFrame, key: str) -> DataFrame:
    """Repartition before an explode, as Spark sizes tasks by input and would create too few."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), key)


def _char_ngrams(address: Column, max_order: int) -> Column:
    """Return the ``max_order + 1``-grams ending at each character and at the end marker."""
    padded = F.concat(F.lit(_START * max_order), address, F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{max_order + 1}}}))."), 1)


def _count_ngrams(
    examples_df: DataFrame, max_order: int, min_context: int
) -> DataFrame:
    """Count the highest-order n-grams, then aggregate them to derive the lower-order counts."""
    ngrams = F.explode(_char_ngrams(F.col("address"), max_order))
    max_order_df = (
        examples_df.select("accepted", ngrams.alias("window"))
        .groupBy("window")
        .agg(F.count_if("accepted"), F.count_if(~F.col("accepted")))
        .toDF("window", *_CLASSES)
    )
    suffixes = F.array(*(F.right("window", F.lit(n + 1)) for n in range(max_order + 1)))
    counts_df = (
        max_order_df.select(F.explode(suffixes).alias("string"), *_CLASSES)
        .groupBy("string")
        .agg(*(F.sum(label).alias(label) for label in _CLASSES))
    )
    context_aggs = []
    for label in _CLASSES:
        total = F.sum(label)
        n_continuations = F.count_if(F.col(label) > 0)
        context_aggs.append(F.when(total >= min_context, total).alias(f"{label}_total"))
        context_aggs.append(
            F.when(total >= min_context, n_continuations).alias(f"{label}_sequels")
        )
    context = F.left("string", F.length("string") - 1).alias("string")
    return counts_df.join(
        counts_df.groupBy(context).agg(*context_aggs), "string", "full"
    )
