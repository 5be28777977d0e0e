"""Allocate exact block quotas to shards using a tree of multivariate hypergeometric draws.

This is equivalent to shuffling all blocks and splitting them into equal shards, but operates on
counts only: each node splits its counts between its two children, independently of other nodes.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepflow.llm.expressions import create_literal_df, let, unit_hash

# Truncate the distribution at _TAIL * (stddev + 1) from the mean. The probability of outcomes
# beyond that is negligible at double precision.
_TAIL = 9
_LEVELS_PER_STAGE = 6
_CELLS_PER_TASK = 100_000


def split_quotas(
    spark: SparkSession, quotas: Sequence[int], n_shards: int, seed: int
) -> DataFrame:
    """Return each shard's sample range per source: ``shard``, ``source_no``, ``first``, ``count``.

    A source's ranges partition ``0 .. quota - 1``, and shard sizes differ by at most one block.
    """
    base, extra = divmod(sum(quotas), n_shards)
    low, high = F.col("low"), F.col("high")
    mid = F.shiftright(low + high + 1, 1)
    n_left = (
        (mid - low) * base + F.least(mid, F.lit(extra)) - F.least(low, F.lit(extra))
    )

    def make_node(*values: Column) -> Column:
        names = ("low", "high", "firsts", "counts")
        return F.struct(*(value.alias(name) for value, name in zip(values, names)))

    def split_node(left: Column) -> Column:
        firsts = F.zip_with(
            "firsts", left, lambda first, left_count: first + left_count
        )
        counts = F.zip_with(
            "counts", left, lambda count, left_count: count - left_count
        )
        pair = F.array(
            make_node(low, mid, F.col("firsts"), left),
            make_node(mid, high, firsts, counts),
        )
        return F.filter(pair, lambda child: child["low"] < child["high"])

    root = {
        "low": 0,
        "high": n_shards,
        "firsts": [0] * len(quotas),
        "counts": list(quotas),
    }
    nodes_df = create_literal_df(
        spark,
        [root],
        "low BIGINT, high BIGINT, firsts ARRAY<BIGINT>, counts ARRAY<BIGINT>",
    )
    draws = multivariate_hypergeometric(
        F.col("counts"), n_left, F.xxhash64(F.lit(seed), low, high)
    )
    children = F.inline(let(draws, split_node))
    for level in range((n_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            n_cells = min(2 ** (level + _LEVELS_PER_STAGE), n_shards) * len(quotas)
            nodes_df = nodes_df.repartition(ceil(n_cells / _CELLS_PER_TASK), "low")
        nodes_df = nodes_df.select(children)
    ranges = F.posexplode(F.arrays_zip("firsts", "counts")).alias("source_no", "range")
    return (
        nodes_df.select(low.alias("shard"), ranges)
        .selectExpr(
            "shard", "source_no", "range.firsts AS first", "range.counts AS count"
        )
        .filter("count > 0")
    )


def multivariate_hypergeometric(
    counts: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample ``n_draws`` items without replacement and return the count per category."""

    def make_state(remaining: Column, needed: Column, draws: Column) -> Column:
        return F.struct(
            remaining.alias("remaining"), needed.alias("wanted"), draws.alias("taken")
        )

    def sample_category(acc: Column, count: Column) -> Column:
        remaining = acc["remaining"]
        needed = acc["wanted"]
        draws = acc["taken"]
        return let(
            hypergeometric(remaining, count, needed, unit_hash(seed, F.size(draws))),
            lambda k: make_state(
                remaining - count, needed - k, F.array_append(draws, k)
            ),
        )

    total = F.aggregate(counts, F.lit(0).cast("long"), lambda acc, x: acc + x)
    initial_state = make_state(
        total, n_draws.cast("long"), F.array().cast("array<long>")
    )
    return F.aggregate(counts, initial_state, sample_category, lambda acc: acc["taken"])


def hypergeometric(
    total: Column, successes: Column, n_draws: Column, quantile: Column
) -> Column:
    """Return the given quantile of the success count in ``n_draws`` draws from ``total`` items."""
    n_total, n_good, n = (value.cast("double") for value in (total, successes, n_draws))
    mean = n * n_good / n_total
    margin = _TAIL * (F.sqrt(mean * (1 - n_good / n_total) * (1 - n / n_total)) + 1)
    min_k = F.greatest(n_draws + successes - total, F.lit(0))
    max_k = F.least(successes, n_draws)
    low = F.greatest(min_k, F.floor(mean - margin))
    high = F.least(max_k, F.ceil(mean + margin))

    def accumulate_pmf(threshold: Column) -> Column:
        """Sum the unnormalized PMF from the lowest outcome until it exceeds ``threshold``."""

        def make_state(outcome: Column, weight: Column, mass: Column) -> Column:
            return F.struct(
                outcome.alias("outcome"), weight.alias("weight"), mass.alias("mass")
            )

        def step(acc: Column, k: Column) -> Column:
            ratio = (n_good - k) * (n - k) / ((k + 1) * (n_total - n_good - n + k + 1))
            next_state = make_state(
                k, acc["weight"] * ratio, acc["mass"] + acc["weight"]
            )
            return F.when(acc["mass"] > threshold, acc).otherwise(next_state)

        return F.aggregate(
            F.sequence(low, high), make_state(low, F.lit(1.0), F.lit(0.0)), step
        )

    threshold = quantile * accumulate_pmf(F.lit(float("inf")))["mass"]
    return F.when(min_k == max_k, max_k).otherwise(
        let(threshold, accumulate_pmf)["outcome"]
    )
