"""Flag exact duplicates using radix tries over range-partitioned texts.

Each task first deduplicates its own partition with a trie. Rows that duplicate a smaller id are
shuffled without their text, so even a heavily skewed text is sent only once per task. The remaining
rows are range-partitioned and deduplicated again. Range bounds are prefixes just long enough to
balance the partitions: a single character for diverse texts, longer where many share a prefix.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from math import ceil

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from stepflow.functions.columns import quoted
from stepflow.llm.expressions import unit_hash
from stepflow.llm.radix_trie import NODE_BYTES, RadixTrie, Rows, common_prefix_length
from stepflow.operators.joins import get_shuffle_partitions

_MAX_RANGES = 20_000
_SAMPLES_PER_RANGE = 16
_MIN_SAMPLES = 2_000
# Texts sharing a prefix this long are ordered by hash, so a common prefix cannot cause skew.
_PREFIX_BYTES = 120
# Matches the seed of Spark's xxhash64.
_HASH_SEED = 42
_N_BUCKETS = 4096
_BATCH_BYTES = 4 << 20


def flag_exact_duplicates(
    documents: DataFrame, carry: Sequence[str] = (), max_trie_bytes: int = 48 << 20
) -> DataFrame:
    """Return ``doc_id``, the ``carry`` columns and ``is_copy`` (a smaller id has the same text).

    All input rows are preserved. Full texts are compared byte for byte, with null treated as empty.
    Null ids sort last. Rows with the same id and text get the same flag, so a repeated row is not a
    duplicate of itself. Empty input gives an empty result. ``carry`` lists primitive-typed columns
    to pass through; other columns are ignored. ``max_trie_bytes`` limits memory per task and does
    not affect the result.
    """
    df = documents.select(
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.lit(1).cast("long").alias("times"),
        F.col("doc_id").cast("long"),
        *(
            F.col(quoted(name)).alias(f"carried_{index}")
            for index, name in enumerate(carry)
        ),
    )
    bounds = compute_range_bounds(df, max_trie_bytes)
    n_partitions = max(len(bounds) + 1, get_shuffle_partitions(documents.sparkSession))

    def assign_range(text: bytes) -> tuple[int, bytes]:
        key = text[:_PREFIX_BYTES] + xxhash.xxh64_digest(text, _HASH_SEED)
        return bisect_right(bounds, key), text

    fallback_partition = F.pmod(
        F.xxhash64(*df.columns[2:], F.spark_partition_id()), F.lit(n_partitions)
    )
    partitioned = (
        _deduplicate_partitions(df, max_trie_bytes, assign_range)
        .withColumn("range_no", F.coalesce("range_no", fallback_partition.cast("int")))
        .repartitionById(n_partitions, "range_no")
    )
    deduped = _deduplicate_partitions(
        partitioned.drop("range_no"), max_trie_bytes, lambda text: (None, b"")
    )
    occurrence = F.explode(F.sequence(F.lit(1), "times")).alias("occurrence")
    flagged = deduped.select(*df.columns[2:], F.isnull("text"), occurrence).drop(
        "occurrence"
    )
    return flagged.toDF("doc_id", *carry, "is_copy")


def compute_range_bounds(df: DataFrame, range_bytes: int) -> list[bytes]:
    """Return sorted prefixes that split the distinct binary ``text`` values into equal-size ranges.

    Each bound is the shortest prefix separating two adjacent keys in a sample of a few short keys
    per range. Sampling is hash-based and weighted by text size, so duplicates count once.
    """
    text = F.col("text")
    size = F.length("text").cast("long") + NODE_BYTES
    n_bytes = df.agg(F.sum(size)).first()[0] or 0
    n_ranges = max(ceil(n_bytes / range_bytes), get_shuffle_partitions(df.sparkSession))
    n_ranges = min(n_ranges, _MAX_RANGES)
    stride = n_bytes / max(n_ranges * _SAMPLES_PER_RANGE, _MIN_SAMPLES)
    digest = F.unhex(F.lpad(F.hex(F.xxhash64(text)), 16, "0"))
    sample_df = df.where(unit_hash(F.lit(0), text) * stride < size).select(
        F.concat(text.substr(1, _PREFIX_BYTES), digest), F.greatest(size, F.lit(stride))
    )
    sample = sorted(
        (bytes(key), weight) for key, weight in sample_df.distinct().collect()
    )

    target_weight = sum(weight for _, weight in sample) / n_ranges
    bounds, range_weight = [], 0.0
    for (key, weight), (next_key, _) in pairwise(sample):
        range_weight += weight
        if range_weight >= target_weight:
            bounds.append(next_key[: common_prefix_length(key, next_key) + 1])
            range_weight %= target_weight
    return bounds


def _deduplicate_partitions(
    df: DataFrame, max_trie_bytes: int, route: Callable[[bytes], tuple]
) -> DataFrame:
    """Null out the text of duplicates within each partition and apply ``route`` to the other texts.

    A trie that exceeds its size limit is flushed at the next hash bucket boundary. Identical texts
    share a bucket, so the result is independent of row order and deterministic across task retries.
    """
    schema = df.select(
        F.lit(None).cast("int").alias("range_no"), "*"
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for text, row_counts in _deduplicate_batches(batches, max_trie_bytes):
            range_no, output_text = (None, None) if text is None else route(text)
            for row, count in row_counts.items():
                buffer.append((range_no, output_text, count, *row))
                n_bytes += len(output_text or b"") + NODE_BYTES
                if n_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*buffer)), arrow_schema)
                    buffer, n_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), arrow_schema)

    bucketed = df.select(
        F.pmod(F.xxhash64("text"), F.lit(_N_BUCKETS)).alias("lot"), "*"
    )
    return bucketed.sortWithinPartitions("lot").mapInArrow(process_partition, schema)


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], max_trie_bytes: int
) -> Iterator[tuple[bytes | None, Rows]]:
    """Yield duplicates immediately, without their text, and the other rows on each trie flush."""
    trie, current_bucket = RadixTrie(), None
    for batch in batches:
        other_columns = (
            column.to_pylist() for column in batch.drop_columns("text").columns
        )
        for text_scalar, bucket, count, *row in zip(batch["text"], *other_columns):
            if bucket != current_bucket and trie.n_bytes > max_trie_bytes:
                yield from trie
                trie = RadixTrie()
            current_bucket, text = bucket, text_scalar.as_py()
            if text is None:
                yield None, {tuple(row): count}
            elif duplicates := trie.offer(text, row[0], tuple(row), count):
                yield None, duplicates
    yield from trie
