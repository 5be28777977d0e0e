"""Mix sources according to target weights, using only Spark SQL functions.

Each source's documents are sorted in a seeded random order, repeated for as many epochs as its
target requires, and split into blocks of equal word count. A splitting tree distributes each
source's exact block quota across the output shards. Shards select blocks through a permutation,
which samples without replacement and interleaves epochs, and then shuffle their documents locally.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, cycle
from math import ceil, gcd, isqrt
from random import Random

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from stepflow.functions.columns import quoted, unique_column_name
from stepflow.llm.expressions import create_literal_df, unit_hash, word_count
from stepflow.llm.splitting_tree import split_quotas
from stepflow.sizing import collect_model_part, hint_shuffle_join
from stepflow.sources.scratch import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

_SOURCES_SCHEMA = (
    "name STRING, source_no INT, source_size BIGINT, target DOUBLE, quota BIGINT,"
    " n_stretches BIGINT, stride BIGINT, shift BIGINT"
)


def cyclic_weights(*weights: float) -> Weights:
    """Assign weights round-robin to the sources, sorted by name with nulls last."""
    return lambda sources: [weight for _, weight in zip(sources, cycle(weights))]


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: int
) -> list[Fraction]:
    """Allocate ``budget`` by weight, cap sources at ``max_epochs`` and redistribute the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    nonzero_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(sizes)
    words_left = Fraction(budget)
    weight_left = sum(nonzero_weights.values())
    for i in sorted(nonzero_weights, key=lambda i: sizes[i] / nonzero_weights[i]):
        targets[i] = min(
            words_left * nonzero_weights[i] / weight_left,
            Fraction(max_epochs * sizes[i]),
        )
        words_left = words_left - targets[i]
        weight_left = weight_left - nonzero_weights[i]
    return targets


@dataclass(frozen=True)
class Mixture:
    """A weighted mixture of sources with a budget of ``budget_share`` times the total word count.

    ``weights`` is either a mapping from source name to weight (missing sources get 0) or a function
    of the sorted names. A null source is treated as a separate source, and null text has zero
    words. Documents are sampled whole, at most ``max_epochs`` times. The final document of each
    source is chosen to minimize the gap to its target, so the error is at most half a document.
    Duplicate rows and rows with null ids are treated as ordinary documents, and empty input gives
    empty output. The result is deterministic for the same rows and seed, regardless of partitioning.
    """

    weights: Weights
    budget_share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 512
    seed: int = 0

    def plan(self, documents: DataFrame) -> DataFrame:
        """Return the sampling plan for each row. Reads only ``doc_id``, ``source`` and ``text``.

        The result has ``doc_id``, ``size`` in words, the source's ``source_size`` and ``target``,
        ``taken`` (words sampled across all copies), ``source``, and the copies' ``shards``.
        """
        document_columns = ("doc_id", "size", "source_size", "target", "source")
        return (
            self._draws(documents.select("doc_id", "source", "text"))
            .groupBy(*document_columns, "stretch", "place")
            .agg(
                (F.count("shard") * F.col("size")).alias("taken"),
                F.sort_array(F.collect_list("shard")).alias("shards"),
            )
            .select(*document_columns[:-1], "taken", "source", "shards")
        )

    def apply(self, documents: DataFrame, shard_column: str | None = None) -> DataFrame:
        """Return one row per sampled copy, partitioned by shard and shuffled within each shard.

        All columns are kept. If given, ``shard_column`` is added or replaced with the shard number.
        """
        join_key, shard_key, sort_key = (
            unique_column_name(documents, name) for name in ("row_key", "shard", "turn")
        )
        sampled = self._draws(documents).filter(F.isnotnull("shard"))
        sort_hash = F.xxhash64(F.lit(self.seed), "luck", "place", "epoch")
        copies = sampled.select("row_key", "shard", sort_hash).toDF(
            join_key, shard_key, sort_key
        )
        deduplicated = documents.withColumn(
            join_key, _row_key(documents)
        ).dropDuplicates([join_key])
        mixed = deduplicated.join(hint_shuffle_join(copies), join_key)
        mixed = mixed.repartition(shard_key).sortWithinPartitions(shard_key, sort_key)
        output_columns = [
            F.col(quoted(name)) for name in documents.columns if name != shard_column
        ]
        return mixed.select(
            *output_columns,
            *([F.col(shard_key).alias(shard_column)] if shard_column else [])
        )

    def _draws(self, documents: DataFrame) -> DataFrame:
        """Return one row per copy with its ``epoch`` and ``shard``, both null if not sampled."""
        spark = documents.sparkSession
        random_key = unit_hash(F.lit(self.seed), F.col("doc_id"), F.col("text"))
        document_sizes = materialize(
            documents.select(
                _row_key(documents).alias("row_key"),
                random_key.alias("luck"),
                word_count(F.col("text")).alias("size"),
                "doc_id",
                "source",
            )
        )
        totals = document_sizes.groupBy("source").agg(
            F.sum("size").alias("size"), F.count("*").alias("n")
        )
        source_metadata = self._describe(
            collect_model_part(totals, "the list of sources")
        )
        sources = F.broadcast(
            create_literal_df(spark, source_metadata, _SOURCES_SCHEMA)
        )
        with_offsets = _add_cumulative_words(
            document_sizes.join(sources, F.col("source").eqNullSafe(F.col("name")))
        )
        with_copy_counts = _count_copies(materialize(with_offsets), self.max_epochs)
        epochs = F.when(
            F.col("n_copies") > 0, F.sequence(F.lit(0), F.col("n_copies") - 1)
        )
        copies = with_copy_counts.select("*", F.explode_outer(epochs).alias("epoch"))
        # Assign each copy to the block containing its midpoint, clamped to the source's last block.
        midpoint = _start(F.col("epoch")) + F.col("size") / 2
        block = F.least(F.floor(midpoint / self.block_words), F.col("quota") - 1)
        # Salt unsampled rows with negative keys that match no block, to avoid skew in the join.
        salted_block = -1 - F.shiftrightunsigned(F.xxhash64("stretch", "place"), 1)
        copies = copies.withColumn(
            "block", F.when(F.isnull("epoch"), salted_block).otherwise(block)
        )
        shard_assignments = self._schedule(
            [source["quota"] for source in source_metadata], sources
        )
        return copies.join(
            hint_shuffle_join(shard_assignments), ["source_no", "block"], "left"
        )

    def _describe(self, totals: list[Row]) -> list[dict]:
        totals = sorted(totals, key=lambda row: (row.source is None, row.source))
        names = [row.source for row in totals]
        sizes = [row.size for row in totals]
        if callable(self.weights):
            weights = self.weights(names)
        else:
            weights = [self.weights.get(name, 0) for name in names]
        budget = Fraction(self.budget_share) * sum(sizes)
        targets = compute_capped_targets(sizes, weights, budget, self.max_epochs)
        rng, source_metadata = Random(self.seed), []
        for source_no, (row, target) in enumerate(zip(totals, targets)):
            quota = ceil(target / self.block_words)
            strides = count(rng.randrange(quota + 1))
            source_metadata.append(
                {
                    "name": row.source,
                    "source_no": source_no,
                    "source_size": row.size,
                    "target": float(target),
                    "quota": quota,
                    "n_stretches": isqrt(row.n),
                    "stride": next(
                        stride for stride in strides if gcd(stride, quota) == 1
                    ),
                    "shift": rng.randrange(quota + 1),
                }
            )
        return source_metadata

    def _schedule(self, quotas: list[int], sources: DataFrame) -> DataFrame:
        """Assign a ``shard`` to each (``source_no``, ``block``) pair."""
        n_shards = max(1, ceil(sum(quotas) / self.shard_blocks))
        draw_indices = F.explode(
            F.sequence("first", F.col("first") + F.col("count") - 1)
        )
        permuted_block = F.expr(
            "pmod(cast(draw AS decimal(19)) * stride + shift, quota)"
        )
        return (
            split_quotas(sources.sparkSession, quotas, n_shards, self.seed)
            .select("shard", "source_no", draw_indices.alias("draw"))
            .join(sources, "source_no")
            .select("source_no", permuted_block.cast("long").alias("block"), "shard")
        )


def _row_key(documents: DataFrame) -> Column:
    """Return a hash of all columns, so that only identical rows share a key."""
    return F.unhex(F.md5(F.to_json(F.struct(*map(quoted, documents.columns)))))


def _add_cumulative_words(df: DataFrame) -> DataFrame:
    """Add ``words_before``, the word count of the source's preceding rows in ``luck`` order.

    A source of n rows is split into about sqrt(n) buckets, so neither the window within a bucket
    nor the window over bucket totals processes more than about sqrt(n) rows. Within a source,
    ``stretch`` (the bucket) and ``place`` (the row number in it) uniquely identify a row.
    """
    df = df.withColumn("stretch", F.floor(F.col("luck") * F.col("n_stretches")))
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    bucket_window = Window.partitionBy("source_no", "stretch").orderBy(
        "luck", "row_key"
    )
    source_window = (
        Window.partitionBy("source_no")
        .orderBy("stretch")
        .rowsBetween(*cumulative_frame)
    )
    bucket_offsets = (
        df.groupBy("source_no", "stretch")
        .agg(F.sum("size").alias("size"))
        .select(
            "source_no",
            "stretch",
            (F.sum("size").over(source_window) - F.col("size")).alias("base"),
        )
    )
    local_offset = F.sum("size").over(
        bucket_window.rowsBetween(*cumulative_frame)
    ) - F.col("size")
    return df.join(bucket_offsets, ["source_no", "stretch"]).withColumns(
        {
            "words_before": F.col("base") + local_offset,
            "place": F.row_number().over(bucket_window),
        }
    )


def _start(epoch: Column) -> Column:
    """Return the word offset of a row's copy within its source's concatenated epochs."""
    return epoch * F.col("source_size") + F.col("words_before")


def _count_copies(df: DataFrame, max_epochs: int) -> DataFrame:
    """Add ``n_copies``: copies within the target, plus the one per source that best fills the gap.

    Both broadcasts are safe: they have one row per source, and the source count is already checked.
    """
    size, target = F.col("size"), F.col("target")
    epochs_within_target = F.filter(
        F.lit(list(range(max_epochs))),
        lambda epoch: (_start(epoch) < target) & (_start(epoch) + size <= target),
    )
    df = df.withColumn("n_copies", F.size(epochs_within_target))
    gaps = df.groupBy("source_no").agg(
        F.expr("max(target) - sum(n_copies * size) AS gap")
    )
    final_documents = (
        df.join(F.broadcast(gaps), "source_no")
        .filter("n_copies * source_size < target AND abs(size - gap) < gap")
        .groupBy("source_no")
        .agg(F.expr("min(struct(abs(size - gap), stretch, place)) AS closing"))
    )
    extra_copy = F.expr("int(closing.stretch <=> stretch AND closing.place <=> place)")
    joined = df.join(F.broadcast(final_documents), "source_no", "left")
    return joined.withColumn("n_copies", F.col("n_copies") + extra_copy).drop("closing")
