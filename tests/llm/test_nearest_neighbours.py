"""Tests for the approximate nearest neighbour index, using exact search as the reference."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stepflow.llm.centroid_graph import CentroidGraph, normalize_rows
from stepflow.llm.nearest_neighbours import IndexOptions, VectorIndex
from stepflow.llm.queries import nearest_embeddings
from stepflow.llm.shelves import lists_read, assign_shards
from stepflow.sources.tables import literal_table
from tests.llm.corpus import read_stored_rows
from tests.support import assert_same_rows, rows_of


def make_embeddings_df(spark, rows):
    return literal_table(
        spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    ).coalesce(3)


def compute_recall(
    results: list[dict], matrix: np.ndarray, query_ids: range, k: int
) -> float:
    """Validate scores, ordering and ranks, then return recall@k against exact search."""
    assert len(results) == k * len(query_ids)
    n_hits = 0
    for query_id in query_ids:
        neighbours = sorted(
            (row for row in results if row["query_id"] == query_id),
            key=lambda r: r["rank"],
        )
        ids = [row["vec_id"] for row in neighbours]
        scores = (matrix * matrix[query_id]).sum(axis=1)
        assert [row["rank"] for row in neighbours] == list(
            range(1, k + 1)
        ) and query_id not in ids
        assert [row["score"] for row in neighbours] == pytest.approx(
            scores[ids], rel=1e-12
        )
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row["score"], row["vec_id"])
        )
        scores[query_id] = -np.inf
        n_hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k].tolist()))
    return n_hits / len(results)


def make_clustered_vectors(rng: np.random.Generator, n_rows: int) -> np.ndarray:
    centres = rng.normal(size=(40, 16))
    return centres[rng.integers(40, size=n_rows)] + 0.3 * rng.normal(size=(n_rows, 16))


def test_posting_lists_are_balanced_and_graph_search_finds_nearest_centroid():
    points = normalize_rows(np.random.default_rng(0).normal(size=(12_000, 8)))
    graph = CentroidGraph.fit(points[:6000], 300, seed=0)
    row_indices, list_ids = graph.lists_of(points, max_replicas=8, closure=1.15)
    is_primary = np.diff(row_indices, prepend=-1) > 0
    sizes = np.bincount(list_ids[is_primary])
    assert sizes.max() < 2.5 * sizes.mean() and 1.2 * len(points) < len(
        row_indices
    ) < 4 * len(points)
    probed_lists = [graph.search(point, 1.0, sizes, 1) for point in points[-200:]]
    assert (
        np.mean([probed[0] for probed in probed_lists] == list_ids[is_primary][-200:])
        > 0.98
    )
    assert (
        max(map(len, probed_lists)) < 30 < len(graph.search(points[0], 2.5, sizes, 1))
    )


@pytest.mark.parametrize(
    "shape", ["clusters with a flood of copies", "no shape and any length"]
)
def test_recall_is_at_least_90_percent(spark, shape):
    rng = np.random.default_rng(1)
    if shape.startswith("clusters"):
        matrix = make_clustered_vectors(rng, 3000)
        matrix[::3] = matrix[0]
    else:
        matrix = rng.normal(size=(3000, 32)) * rng.lognormal(0, 1, (3000, 1))
    vectors_df = make_embeddings_df(spark, enumerate(matrix))
    index = VectorIndex.build(
        vectors_df, IndexOptions(block_rows=48, calibration_queries=64)
    )
    assert index.own_sizes.sum() == len(matrix)
    actual = rows_of(index.search(vectors_df.filter("vec_id % 10 = 0"), k=10))
    assert compute_recall(actual, matrix, range(0, 3000, 10), 10) >= 0.9


def test_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark, as_if_huge):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
    ]
    rows = [(1, [1.0, 0.0]), (4, [2.0, 5.0]), (3, [2.0]), (3, [2.0]), (2, [-1.0, 1.0])]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = make_embeddings_df(spark, rows).withColumn("list_no", F.lit("junk"))
    actual_df = VectorIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 1 OR vec_id >= 10"), k=20
    )
    expected = [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -1.0)]
    assert_same_rows(
        rows_of(actual_df), [dict(zip(actual_df.columns, row)) for row in expected]
    )


def test_rows_are_assigned_once_per_shard_and_matched_by_posting_list():
    assignments = assign_shards([np.array([130, 0, 63, 2]), np.array([64])]).to_pylist()
    assert [
        [tuple(entry.values()) for entry in row_shards] for row_shards in assignments
    ] == [
        [(0, 0b101 - 2**63), (2, 0b100)],
        [(1, 0b1)],
    ]
    queries = pa.table({"list_bits": [0b011, 0b001 - 2**63]})
    vectors = pa.table({"list_bits": [0b100, 0b101, -(2**63)]})
    matches = [
        (query_idx.tolist(), vector_idx.tolist())
        for query_idx, vector_idx in lists_read(queries, vectors)
    ]
    assert matches == [([0, 1], [1]), ([1], [2])]


def test_scanned_fraction_decreases_as_clustered_table_grows(spark, monkeypatch):
    n_products = spark.sparkContext.accumulator(0)
    scanned_fractions = []

    def lists_read_spy(queries, vectors):
        for query_idx, vector_idx in lists_read(queries, vectors):
            n_products.add(len(query_idx) * len(vector_idx))
            yield query_idx, vector_idx

    monkeypatch.setattr("stepflow.llm.nearest_neighbours.lists_read", lists_read_spy)
    for n_rows in (1000, 8000):
        matrix, n_products.value = (
            make_clustered_vectors(np.random.default_rng(2), n_rows),
            0,
        )
        vectors_df = make_embeddings_df(spark, enumerate(matrix))
        query_ids = range(0, n_rows, 50)
        actual = rows_of(
            VectorIndex.build(vectors_df).search(
                vectors_df.filter("vec_id % 50 = 0"), k=10
            )
        )
        assert compute_recall(actual, matrix, query_ids, 10) >= 0.9
        scanned_fractions.append(n_products.value / n_rows / len(query_ids))
    assert 0 < scanned_fractions[1] < scanned_fractions[0] / 3


def test_search_over_duplicates_returns_smallest_ids_excluding_self(spark, as_if_huge):
    vectors_df = make_embeddings_df(
        spark, [(n, [3.0, 4.0] if n % 2 else [1.0, n / 100]) for n in range(90)]
    )
    actual = (
        VectorIndex.build(vectors_df)
        .search(vectors_df, k=3)
        .orderBy("query_id", "rank")
        .collect()
    )
    expected = [
        [vec_id for vec_id in (1, 3, 5, 7) if vec_id != n][:3] for n in range(90)
    ]
    assert np.reshape([row.vec_id for row in actual], (90, 3)).tolist() == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = make_embeddings_df(spark, rows)
    assert not rows_of(VectorIndex.build(vectors_df).search(vectors_df, k=3))


def test_nearest_embeddings_recall_is_at_least_90_percent(spark, small_tables):
    stored_rows = sorted(
        read_stored_rows(small_tables, "embeddings", "vec_id", "embedding")
    )
    matrix = np.array([vector for _, vector in stored_rows])
    actual = rows_of(nearest_embeddings(spark, small_tables))
    assert compute_recall(actual, matrix, range(0, len(matrix), 20), 20) >= 0.9
