"""Posting list sharding: each shard holds 64 consecutive lists that are shuffled together.

Lists with nearby ids have nearby centroids, so the lists of a vector or query span few shards.
Each row is sent once per shard, with a bitmask of its lists in that shard. The shard id is stored
in the ``shelf`` column.
"""

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stepflow.llm.batches import run_starts
from stepflow.operators.joins import get_shuffle_partitions
from stepflow.sources.scratch import materialize

LISTS_PER_SHARD = 64
SHARDS_SCHEMA = "ARRAY<STRUCT<shelf BIGINT, list_bits BIGINT>>"

_BITS = np.left_shift(1, np.arange(LISTS_PER_SHARD, dtype=np.int64))


def assign_shards(list_ids: list[np.ndarray]) -> pa.Array:
    """Build a ``SHARDS_SCHEMA`` column from each row's posting list ids."""
    row_ids = np.repeat(np.arange(len(list_ids)), list(map(len, list_ids)))
    shards, bit_pos = np.divmod(
        np.concatenate(list(map(np.sort, list_ids))), LISTS_PER_SHARD
    )
    starts = run_starts(row_ids, shards)
    entries = pa.StructArray.from_arrays(
        [shards[starts], np.bitwise_or.reduceat(_BITS[bit_pos], starts)],
        ["shelf", "list_bits"],
    )
    offsets = np.searchsorted(row_ids[starts], np.arange(len(list_ids) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, entries)


def pair_blocks(
    queries: DataFrame, vectors: DataFrame, n_lists: int, block_rows: int
) -> tuple[GroupedData, GroupedData]:
    """Group queries and vectors by shard and block pair, ready for a cogroup.

    Both inputs need ``vec_id``, ``cells`` and ``shelves`` columns. Within a shard, each side is
    split into blocks of about ``block_rows`` rows, and every vector block is paired with every
    query block. Blocks are smaller when there are too few shards to use all shuffle partitions.
    Shards that no query probes are not shuffled.
    """
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    min_blocks = isqrt(n_partitions // -(-n_lists // LISTS_PER_SHARD))
    n_blocks = F.greatest(F.ceil(F.count("*") / block_rows), F.lit(min_blocks))
    sides = {"query_block": queries, "vector_block": vectors}
    sharded = {name: df.select("*", F.inline("shelves")) for name, df in sides.items()}
    query_block_counts, vector_block_counts = (
        df.groupBy("shelf").agg(n_blocks.alias(f"n_{name}s"))
        for name, df in sharded.items()
    )
    # Safe to broadcast: one row per shard, far fewer than the centroids every task already holds.
    block_counts = F.broadcast(
        materialize(query_block_counts.join(vector_block_counts, "shelf"))
    )

    def group_by_block_pair(block_col: str, other_col: str) -> GroupedData:
        return (
            sharded[block_col]
            .join(block_counts, "shelf")
            .withColumn(
                block_col, F.pmod(F.xxhash64("vec_id"), F.col(f"n_{block_col}s"))
            )
            .withColumn(
                other_col, F.explode(F.sequence(F.lit(0), F.col(f"n_{other_col}s") - 1))
            )
            .select("shelf", *sides, "vec_id", "cells", "list_bits")
            .repartition(n_partitions, "shelf", *sides)
            .groupBy("shelf", *sides)
        )

    return group_by_block_pair("query_block", "vector_block"), group_by_block_pair(
        "vector_block", "query_block"
    )


def lists_read(
    queries: pa.Table, vectors: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and vector row indices for each posting list present on both sides."""
    query_masks = queries["list_bits"].to_numpy()
    vector_masks = vectors["list_bits"].to_numpy()
    common_mask = np.bitwise_or.reduce(query_masks) & np.bitwise_or.reduce(vector_masks)
    for bit in _BITS[_BITS & common_mask != 0]:
        yield np.flatnonzero(query_masks & bit), np.flatnonzero(vector_masks & bit)
