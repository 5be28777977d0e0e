"""Compute exact top-k inner products between blocks of vectors and merge the partial results."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stepflow.functions.arrays import to_matrix
from stepflow.llm.batches import rank_in_runs, run_starts

PARTIAL_RESULTS_SCHEMA = "query_id BIGINT, vec_ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>"

_CELLS_PER_STEP = 32_768
_CELLS_PER_PRODUCT = 1 << 20


class Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dim: int) -> "Vectors":
        embeddings = pa.table(rows)["embedding"].combine_chunks()
        return cls(
            rows["vec_id"].to_numpy(), to_matrix(embeddings, dim).astype(np.float64)
        )

    @classmethod
    def unpack(cls, rows: pa.Table, dim: int) -> "Vectors":
        """Deserialize rows of ``vec_id`` and the ``cells`` produced by ``serialize_vectors``."""
        buffer = b"".join(rows["cells"].to_numpy())
        matrix = np.frombuffer(buffer, f"f{len(buffer) // (len(rows) * dim)}").reshape(
            -1, dim
        )
        return cls(rows["vec_id"].to_numpy(), matrix.astype(np.float64))

    def take(self, selection: np.ndarray) -> "Vectors":
        return Vectors(self.ids[selection], self.matrix[selection])


def serialize_vectors(embeddings: pa.Array, dim: int) -> pa.Array:
    """Serialize each vector to raw float bytes, which Spark transfers much faster than an array."""
    matrix = to_matrix(embeddings, dim)
    floats = matrix.astype(np.promote_types(matrix.dtype, np.float32))
    return pa.array([row.tobytes() for row in floats], pa.binary())


class Matches(NamedTuple):
    query_ids: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def none(cls) -> "Matches":
        return cls(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))

    def take(self, selection: np.ndarray) -> "Matches":
        return Matches(*(column[selection] for column in self))

    def best(self, k: int) -> "Matches":
        """Return the top ``k`` distinct matches per query, sorted, breaking ties by smaller id."""
        ordered = self.take(np.lexsort((self.vec_ids, -self.scores, self.query_ids)))
        distinct = ordered.take(run_starts(ordered.query_ids, ordered.vec_ids))
        return distinct.take(rank_in_runs(distinct.query_ids) < k)

    def per_query(self) -> pa.RecordBatch:
        """Group already sorted matches into one ``PARTIAL_RESULTS_SCHEMA`` row per query."""
        starts = run_starts(self.query_ids)
        offsets = np.append(starts, len(self.query_ids)).astype(np.int32)
        lists = (pa.ListArray.from_arrays(offsets, column) for column in self[1:])
        return pa.record_batch(
            [self.query_ids[starts], *lists], ["query_id", "vec_ids", "scores"]
        )

    def ranked(self) -> pa.RecordBatch:
        ranks = (rank_in_runs(self.query_ids) + 1).astype(np.int32)
        columns = [self.query_ids, ranks, self.vec_ids, self.scores]
        return pa.record_batch(columns, ["query_id", "rank", "vec_id", "score"])


def top_k_in_block(queries: Vectors, block: Vectors, k: int) -> Matches:
    """Return the ``k`` largest inner products per query, excluding vectors with the query's id."""
    all_indices = np.arange(len(queries.ids)), np.arange(len(block.ids))
    return top_k_in_lists(queries, block, k, [all_indices])


def top_k_in_lists(
    queries: Vectors,
    block: Vectors,
    k: int,
    lists: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Matches:
    """Like ``top_k_in_block``, but search only ``lists`` of (query indices, vector indices).

    A matrix product per list selects the candidates that meet a query's score threshold, which
    rises as better matches are found. Candidates are then rescored with a fixed summation order,
    so a pair gets the same score in every list and identical vectors tie exactly.
    """
    dim = block.matrix.shape[1]
    score_bound = np.abs(queries.matrix).sum(axis=1) * np.abs(block.matrix).max(
        initial=0
    )
    tol = 4 * dim * np.finfo(float).eps * score_bound
    thresholds = np.full(len(queries.ids), -np.inf)
    # ``top_k.query_ids`` holds query indices until they are mapped back to ids on return.
    top_k = Matches.none()
    candidates = []
    n_candidates = 0
    for query_idx, vec_idx in _chunk_list_queries(lists):
        approx_scores = queries.matrix[query_idx] @ block.matrix[vec_idx].T
        if len(vec_idx) > k and (is_new := thresholds[query_idx] == -np.inf).any():
            thresholds[query_idx[is_new]] = np.partition(
                approx_scores[is_new], -k - 1, axis=1
            )[:, -k - 1]
        below_threshold = (
            approx_scores < (thresholds[query_idx] - tol[query_idx])[:, None]
        )
        rows, columns = np.divmod(np.flatnonzero(~below_threshold), len(vec_idx))
        candidates.append(np.stack([query_idx[rows], vec_idx[columns]]))
        n_candidates += len(rows)
        if n_candidates > 2 * k * len(thresholds):
            top_k = _update_top_k(top_k, candidates, queries, block, k)
            candidates = []
            n_candidates = 0
            kth_matches = top_k.take(rank_in_runs(top_k.query_ids) == k - 1)
            thresholds[kth_matches.query_ids] = kth_matches.scores
    top_k = _update_top_k(top_k, candidates, queries, block, k)
    return top_k._replace(query_ids=queries.ids[top_k.query_ids])


def _chunk_list_queries(
    lists: Iterable[tuple],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for query_idx, vec_idx in lists:
        if len(vec_idx):
            step = max(1, _CELLS_PER_PRODUCT // len(vec_idx))
            yield from (
                (query_idx[i : i + step], vec_idx)
                for i in range(0, len(query_idx), step)
            )


def _update_top_k(
    top_k: Matches, candidates: list, queries: Vectors, block: Vectors, k: int
) -> Matches:
    pairs = np.hstack([np.empty((2, 0), np.int64), *candidates])
    rows, columns = pairs[:, queries.ids[pairs[0]] != block.ids[pairs[1]]]
    scores = np.empty(len(rows))
    step = max(1, _CELLS_PER_STEP // block.matrix.shape[1])
    for start in range(0, len(rows), step):
        chunk = slice(start, start + step)
        scores[chunk] = (
            queries.matrix[rows[chunk]] * block.matrix[columns[chunk]]
        ).sum(axis=1)
    return Matches(
        *map(np.concatenate, zip(top_k, (rows, block.ids[columns], scores)))
    ).best(k)


def merge_partial_results(partial_results: DataFrame, k: int) -> DataFrame:
    """Merge into ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, one batch at a time."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = Matches.none()
        for batch in batches:
            query_ids = batch["query_id"].take(batch["vec_ids"].value_parent_indices())
            columns = (query_ids, batch["vec_ids"].flatten(), batch["scores"].flatten())
            pairs = zip(pending, (column.to_numpy() for column in columns))
            top_k = Matches(*map(np.concatenate, pairs)).best(k)
            is_last_query = top_k.query_ids == top_k.query_ids[-1]
            pending = top_k.take(is_last_query)
            yield top_k.take(~is_last_query).ranked()
        yield pending.ranked()

    return (
        partial_results.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge, "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE")
    )
