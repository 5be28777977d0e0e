"""Key alignment checks for tables that describe the same steps."""

from collections.abc import Mapping
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.functions.columns import quoted
from stepflow.sources.buckets import Buckets
from stepflow.sources.scratch import materialize


def build_alignment_report(
    expected: DataFrame,
    artifacts: Mapping[str, DataFrame],
    key_cols: list[str],
    target_buckets: Mapping[str, Buckets] | None = None,
) -> DataFrame:
    """Count each artifact's rows, distinct keys, and missing or extra keys versus ``expected``.

    All artifacts are compared in a single shuffle of their keys, or without a shuffle if they share
    the same bucketing. If only a few differ, ``target_buckets`` maps their names to the buckets to
    redistribute them into.
    """
    key_counts = {
        name: df.select(*key_cols, F.expr("1L AS count"))
        for name, df in artifacts.items()
    }
    for name, buckets in (target_buckets or {}).items():
        key_counts[name] = buckets.deal(artifacts[name].groupBy(*key_cols).count())
    tagged = [
        df.withColumn("source", F.lit(source))
        for source, df in enumerate(
            [expected.selectExpr(*key_cols, "1L AS count"), *key_counts.values()]
        )
    ]
    per_key = (
        reduce(DataFrame.union, tagged)
        .groupBy(*key_cols)
        .agg(
            *[
                F.expr(f"sum(if(source = {i}, count, 0)) AS n_{i}")
                for i in range(len(tagged))
            ]
        )
    )
    artifact_stats = [
        F.struct(
            F.lit(name).alias("artifact"),
            F.expr(f"coalesce(sum(n_{i}), 0) AS n_rows"),
            F.expr(f"count_if(n_{i} > 0) AS n_keys"),
            F.expr(f"count_if(n_0 > 0 AND n_{i} = 0) AS n_absent"),
            F.expr(f"count_if(n_0 = 0 AND n_{i} > 0) AS n_extra"),
        )
        for i, name in enumerate(artifacts, start=1)
    ]
    return (
        per_key.agg(F.array(*artifact_stats).alias("findings"))
        .select(F.inline("findings"))
        .withColumn(
            "aligned", F.expr("n_rows = n_keys AND n_absent = 0 AND n_extra = 0")
        )
    )


def combine_artifacts(
    artifacts: Mapping[str, DataFrame], key_cols: list[str], n_tasks: int | None = None
) -> DataFrame:
    """Combine the artifacts into one row per key.

    ``_is_aligned`` is true if every artifact contains the key exactly once. This takes one shuffle,
    or none if the artifacts share the same bucketing. ``n_tasks`` requests a shuffle into that many
    partitions instead of the session default.
    """
    nested = [
        df.select(
            *key_cols, F.struct(*map(quoted, df.drop(*key_cols).columns)).alias(name)
        )
        for name, df in artifacts.items()
    ]
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), nested)
    if n_tasks:
        unioned = unioned.repartition(n_tasks, *key_cols)
    row_lists = {name: F.collect_list(name) for name in artifacts}
    is_aligned = reduce(and_, (F.size(rows) == 1 for rows in row_lists.values()))
    return (
        unioned.groupBy(*key_cols)
        .agg(
            is_aligned.alias("_is_aligned"),
            *(F.get(v, 0).alias(n) for n, v in row_lists.items()),
        )
        .select(*key_cols, "_is_aligned", *(f"{name}.*" for name in artifacts))
    )


def join_aligned(
    artifacts: Mapping[str, DataFrame], key_cols: list[str], n_tasks: int | None = None
) -> DataFrame:
    """Materialize ``combine_artifacts`` as a scratch table; raise unless keys match one-to-one."""
    joined = materialize(combine_artifacts(artifacts, key_cols, n_tasks))
    if joined.filter("NOT _is_aligned").count():
        report = build_alignment_report(
            next(iter(artifacts.values())), artifacts, key_cols
        )
        mismatches = report.filter("NOT aligned").drop("aligned").collect()
        raise ValueError(
            f"tables don't line up: {[row.asDict() for row in mismatches]}"
        )
    return joined.drop("_is_aligned")
