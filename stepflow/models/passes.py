"""Run repeated passes over training data, aggregating one small partial result per task."""

import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import cached_property
from math import ceil
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Block = dict[str, Any]
Sums = dict[Hashable, np.ndarray]

FAN_IN = 16


class Blocks:
    """Training rows, cached within a ``with`` block and exposed to tasks as NumPy blocks.

    Caching preserves lineage, so Spark can recompute partitions after executor loss.
    """

    def __init__(
        self, df: DataFrame, unpack: Callable[[pa.RecordBatch], Iterable[Block]]
    ):
        self.spark = df.sparkSession
        self.rows = df
        self.unpack = unpack

    def __enter__(self) -> "Blocks":
        self.rows.persist()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.rows.unpersist()

    @cached_property
    def n_tasks(self) -> int:
        return self.rows.select().rdd.getNumPartitions()

    def sum(self, reduce_partition: Callable[[Iterator[Block]], Sums]) -> Sums:
        """Run ``reduce_partition`` on each partition's blocks and sum the results by key.

        Uses tree aggregation, so no process receives more than a few partial results.
        """
        partials = _reduce_partitions(self.rows, self.unpack, reduce_partition)
        n_partials = self.n_tasks
        while n_partials > FAN_IN:
            n_partials = ceil(n_partials / FAN_IN)
            partials = _reduce_partitions(
                partials.repartition(n_partials), _deserialize_partials, add_up
            )
        return add_up(_deserialize_partials(partials.toArrow()))


def add_up(parts: Iterable[Sums]) -> Sums:
    """Sum partial results by key, treating missing keys as 0."""
    totals: Sums = {}
    for part in parts:
        for key, value in part.items():
            totals[key] = totals[key] + value if key in totals else value
    return totals


def _reduce_partitions(
    df: DataFrame, unpack: Callable, reduce_partition: Callable
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = reduce_partition(part for batch in batches for part in unpack(batch))
        yield pa.record_batch({"sums": pa.array([pickle.dumps(sums)], pa.binary())})

    return df.mapInArrow(process_partition, "sums BINARY")


def _deserialize_partials(partials: pa.RecordBatch | pa.Table) -> Iterator[Sums]:
    return (pickle.loads(blob.as_buffer()) for blob in partials["sums"])
