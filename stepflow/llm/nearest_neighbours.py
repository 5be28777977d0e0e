"""Approximate maximum inner product search over balanced posting lists (after Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are
replicated to a few more. A query traverses the centroid graph and probes the lists whose distance
is within a ratio of the nearest. The ratio is calibrated against exact search, so recall holds on
both clustered and unclustered data; only the fraction of lists probed differs.

Vectors are augmented with an extra dimension to give them equal norms, so the largest inner product
corresponds to the smallest distance. Scores are always computed from the original vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepflow.functions.arrays import slice_batches
from stepflow.llm.batches import run_starts
from stepflow.llm.centroid_graph import CentroidGraph, normalize_rows
from stepflow.llm.expressions import unit_hash
from stepflow.llm.inner_products import (
    PARTIAL_RESULTS_SCHEMA,
    Vectors,
    top_k_in_block,
    top_k_in_lists,
    merge_partial_results,
    serialize_vectors,
)
from stepflow.llm.shelves import SHARDS_SCHEMA, lists_read, pair_blocks, assign_shards
from stepflow.operators.joins import lookup
from stepflow.sources.scratch import materialize

_SHARDED_VECTORS_SCHEMA = f"vec_id BIGINT, cells BINARY, shelves {SHARDS_SCHEMA}"
_SAMPLE_PER_LIST = 16
_ROWS_PER_STEP = 4096
_QUERIES_PER_STEP = 64


@dataclass(frozen=True)
class IndexOptions:
    """Options for building and searching the index.

    Centroids are fitted on a sample of at most ``max_sample_cells`` vector components, which also
    caps the number of centroids; beyond that, posting lists grow. Every vector is indexed: a shard
    with more than ``block_rows`` vectors is split into blocks, all of which are scanned.
    """

    list_size: int = 64
    max_sample_cells: int = 8_000_000
    max_replicas: int = 8
    closure: float = 1.15
    block_rows: int = 8192
    target_recall: float = 0.96
    calibration_queries: int = 256
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index with posting lists on shared storage and centroids in memory."""

    vectors: DataFrame
    postings: DataFrame
    """One row per vector with its ``lists``, nearest first; replication is deferred to search."""
    graph: CentroidGraph
    own_sizes: np.ndarray
    """The number of primary (nearest-centroid) assignments in each posting list."""
    width: int
    options: IndexOptions

    @classmethod
    def build(
        cls, embeddings: DataFrame, options: IndexOptions = IndexOptions()
    ) -> "VectorIndex":
        """Index the ``vec_id`` and ``embedding`` of rows that pass ``filter_valid_vectors``."""
        valid_vectors = materialize(filter_valid_vectors(embeddings))
        norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
        n_rows, width, max_norm = valid_vectors.agg(
            F.count("*"), F.max(F.size("embedding")), F.max(norm)
        ).first()
        width, max_norm = width or 1, max_norm or 1.0
        vectors = _resize_vectors(valid_vectors, width)

        target_sample_size = ceil(n_rows / options.list_size) * _SAMPLE_PER_LIST
        sample_size = min(target_sample_size, options.max_sample_cells // width)
        sample = _sample_vectors(vectors, n_rows, sample_size, width, options.seed)
        points = _augment_vectors(
            sample.matrix if n_rows else np.zeros((1, width)), max_norm
        )
        graph = CentroidGraph.fit(
            points, ceil(len(points) / _SAMPLE_PER_LIST), options.seed
        )

        def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, _ROWS_PER_STEP):
                augmented = _augment_vectors(Vectors.of(batch, width).matrix, max_norm)
                row_indices, list_ids = graph.lists_of(
                    augmented, options.max_replicas, options.closure
                )
                assignments = np.split(list_ids, run_starts(row_indices)[1:])
                yield _build_sharded_batch(batch, width, assignments).append_column(
                    "lists", pa.array(assignments)
                )

        postings = materialize(
            vectors.mapInArrow(
                assign_lists, f"{_SHARDED_VECTORS_SCHEMA}, lists ARRAY<BIGINT>"
            )
        )
        primary_sizes = _count_primary_list_sizes(postings, len(graph.centroids))
        return cls(vectors, postings, graph, primary_sizes, width, options)

    def search(
        self, queries: DataFrame, k: int, ratio: float | None = None
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for the top ``k`` found.

        ``queries`` has the same columns as the indexed table and is cleaned in the same way. A
        query never matches its own id. Ties go to the smaller id. A query returns fewer than ``k``
        rows only if there are no more candidates. If omitted, ``ratio`` is calibrated.
        """
        queries = self._prepare(queries)
        ratio = self._calibrate(queries, k)[0] if ratio is None else ratio
        graph = self.graph
        primary_sizes = self.own_sizes
        width = self.width

        def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, _QUERIES_PER_STEP):
                points = _augment_queries(Vectors.of(batch, width).matrix)
                list_ids = [
                    graph.search(point, ratio, primary_sizes, k + 1) for point in points
                ]
                yield _build_sharded_batch(batch, width, list_ids)

        def score_block(query_table: pa.Table, block: pa.Table) -> pa.Table:
            if not len(query_table) or not len(block):
                return pa.table({})
            vector_sets = (
                Vectors.unpack(table, width) for table in (query_table, block)
            )
            return pa.table(
                top_k_in_lists(
                    *vector_sets, k, lists_read(query_table, block)
                ).per_query()
            )

        probes = materialize(queries.mapInArrow(build_probes, _SHARDED_VECTORS_SCHEMA))
        candidates = self._contenders(k)
        query_groups, blocks = pair_blocks(
            probes, candidates, len(primary_sizes), self.options.block_rows
        )
        partial_results = query_groups.cogroup(blocks).applyInArrow(
            score_block, PARTIAL_RESULTS_SCHEMA
        )
        return merge_partial_results(partial_results, k)

    def calibrate(self, queries: DataFrame, k: int) -> tuple[float, float]:
        """Return the distance ratio that reaches ``target_recall`` and its measured recall.

        A sample of ``calibration_queries`` is compared with exact search over all vectors.
        """
        return self._calibrate(self._prepare(queries), k)

    def _prepare(self, queries: DataFrame) -> DataFrame:
        return materialize(_resize_vectors(filter_valid_vectors(queries), self.width))

    def _calibrate(self, queries: DataFrame, k: int) -> tuple[float, float]:
        # Use a different seed from the training sample, which lies unusually close to the centroids.
        sample_size = self.options.calibration_queries
        seed = self.options.seed + 1
        sample = _sample_vectors(
            queries, queries.count(), sample_size, self.width, seed
        )
        # At most calibration_queries * k rows, each with at most max_replicas lists.
        exact_neighbours = self.postings.join(
            F.broadcast(self._search_exactly(sample, k)), "vec_id"
        )
        ground_truth = exact_neighbours.select("query_id", "lists").collect()
        if not ground_truth:
            return 1.0, 1.0
        points = dict(zip(sample.ids.tolist(), _augment_queries(sample.matrix)))
        required_ratios = [
            self.graph.ratio_needed(points[query_id], list_ids)
            for query_id, list_ids in ground_truth
        ]
        ratio = (
            max(1.0, float(np.quantile(required_ratios, self.options.target_recall)))
            + 1e-6
        )
        while True:
            probed_lists = {
                query_id: set(
                    self.graph.search(point, ratio, self.own_sizes, k + 1).tolist()
                )
                for query_id, point in points.items()
            }
            recall = np.mean(
                [
                    not probed_lists[query_id].isdisjoint(list_ids)
                    for query_id, list_ids in ground_truth
                ]
            )
            if recall >= self.options.target_recall:
                return ratio, float(recall)
            ratio += 0.1 * (ratio - 1) + 1e-3

    def _search_exactly(self, queries: Vectors, k: int) -> DataFrame:
        width = self.width

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, _ROWS_PER_STEP):
                yield top_k_in_block(queries, Vectors.of(batch, width), k).per_query()

        return merge_partial_results(
            self.vectors.mapInArrow(score_batches, PARTIAL_RESULTS_SCHEMA), k
        )

    def _contenders(self, k: int) -> DataFrame:
        """Return the indexed vectors, keeping the ``k + 1`` smallest ids among exact duplicates.

        Ties go to the smaller id, so further duplicates cannot appear in any query's top ``k``.
        Dropping them makes a heavily duplicated vector no costlier to search than an ordinary list.
        """
        hashed = self.postings.withColumn("content", F.unhex(F.md5("cells")))
        # Spark applies this limit in every task before the shuffle, so no task gets all duplicates.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("content").orderBy("vec_id")
        )
        ranked = hashed.select("content", "vec_id", duplicate_rank).toDF(
            "content", "last_id", "copy_no"
        )
        cutoffs = materialize(ranked.filter(F.col("copy_no") == k + 1).drop("copy_no"))
        with_cutoffs = lookup(
            hashed, cutoffs, ["content"], F.col("vec_id"), 3 * cutoffs.count()
        )
        return with_cutoffs.filter("last_id IS NULL OR vec_id <= last_id")


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the ``vec_id`` and ``embedding`` of valid rows; other columns are ignored.

    Drops null ids and vectors that are null, all zero, or contain a null or non-finite component.
    Rows are deduplicated by id, keeping the first vector in sort order.
    Shorter vectors are zero-padded in a later step.
    """
    is_finite = F.forall(
        "embedding", lambda x: ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return (
        embeddings.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _resize_vectors(vectors: DataFrame, width: int) -> DataFrame:
    zero = F.lit(0).cast(vectors.schema["embedding"].dataType.elementType)
    padded = F.concat("embedding", F.array_repeat(zero, width - F.size("embedding")))
    resized = F.slice(padded, 1, width).alias("embedding")
    return vectors.select(F.col("vec_id").cast("long"), resized)


def _sample_vectors(
    vectors: DataFrame, n_rows: int, sample_size: int, width: int, seed: int
) -> Vectors:
    """Return the ``sample_size`` rows with the smallest hashes, prefiltering to avoid a full sort."""
    random_key = unit_hash(F.lit(seed), F.col("vec_id"))
    candidates = vectors.filter(random_key * n_rows < 1.5 * sample_size + 100)
    return Vectors.of(
        candidates.orderBy(random_key).limit(max(sample_size, 1)).toArrow(), width
    )


def _augment_vectors(matrix: np.ndarray, max_norm: float) -> np.ndarray:
    """Map vectors of norm at most ``max_norm`` onto the unit sphere with one extra dimension."""
    scaled = matrix / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _augment_queries(matrix: np.ndarray) -> np.ndarray:
    """Normalize queries and append a zero; only direction affects the inner product ranking."""
    return np.column_stack([normalize_rows(matrix), np.zeros(len(matrix))])


def _build_sharded_batch(
    batch: pa.RecordBatch, width: int, list_ids: list[np.ndarray]
) -> pa.RecordBatch:
    serialized = serialize_vectors(batch["embedding"], width)
    shards = assign_shards(list_ids)
    return pa.record_batch(
        {"vec_id": batch["vec_id"], "cells": serialized, "shelves": shards}
    )


def _count_primary_list_sizes(postings: DataFrame, n_lists: int) -> np.ndarray:
    sizes = np.zeros(n_lists, np.int64)
    for list_id, size in postings.groupBy(F.col("lists")[0]).count().collect():
        sizes[list_id] = size
    return sizes
