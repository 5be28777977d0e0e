"""PCA whitening of embeddings using the top principal components.

The covariance matrix is never materialized. Vectors are stored once as serialized blocks, and each
pass centres a block X and accumulates X^T X Q for a thin matrix Q, so task memory and result size
are linear rather than quadratic in the dimension. The ``chebyshev`` solver chooses Q.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepflow.functions.arrays import slice_batches, flatten_with_row_indices, to_lists
from stepflow.llm.batches import rank_in_runs
from stepflow.llm.chebyshev import ROUNDOFF_TOLERANCE, compute_top_eigenpairs
from stepflow.models.descent import weights_from_table, weights_to_table
from stepflow.models.passes import Block, Blocks, Sums, add_up
from stepflow.sizing import MAX_MODEL_CELLS, limit, require_model_size, task_count
from stepflow.sources.scratch import materialize

_CELLS_PER_BLOCK = 1 << 18


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite elements."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(is_finite, F.lit(False))


@dataclass(frozen=True)
class Whitening:
    """PCA whitening model: the mean and top eigenpairs of the covariance (divisor ``n_rows``)."""

    n_rows: int
    mean: np.ndarray
    components: np.ndarray
    """Unit eigenvector columns by descending variance, with largest-magnitude entries positive."""
    variances: np.ndarray
    explained: np.ndarray
    """Explained variance ratio per component; 0 if the total variance is zero."""
    residuals: np.ndarray
    """Eigenpair residuals (size of ``covariance @ v - variance * v``), to verify convergence."""
    identity_error: float
    """Maximum absolute difference between the whitened rows' covariance and the identity."""
    n_products: int

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        n_components: int,
        n_spare: int = 28,
        tolerance: float = 1e-12,
        max_passes: int = 500,
        seed: int = 0,
    ) -> "Whitening":
        """Fit the model on the full ``embedding`` column; other columns are ignored.

        Rows that fail ``is_finite_vector`` are excluded. Rows are not deduplicated, and short
        vectors are zero-padded. The number of components is capped at the dimension, so an empty
        table yields none. Repeated eigenvalues get an arbitrary orthogonal basis of their
        eigenspace. Zero-variance components whiten to 0 and do not affect ``identity_error``.

        The subspace is oversampled by ``n_spare`` directions, which saves passes and is cheap
        relative to scanning the data. Fails unless all components converge within ``max_passes``.
        """
        if n_components < 1 or n_spare < 1:
            raise ValueError("n_components and n_spare must be positive")
        blocks, n_rows, dim = _store_blocks(embeddings)
        if not dim:
            return cls(n_rows, np.zeros(0), np.zeros((0, 0)), *np.zeros((3, 0)), 0.0, 0)
        top_k = min(n_components, dim)
        subspace_dim = min(n_components + n_spare, dim)
        require_model_size(blocks.spark, dim * subspace_dim, "the block of directions")

        def average(
            sum_block: Callable[[np.ndarray], Sums], centre: np.ndarray | float
        ) -> Sums:
            def sum_partition(partition: Iterator[Block]) -> Sums:
                return add_up(
                    sum_block(_pad_matrix(b["matrix"], dim) - centre) for b in partition
                )

            return {
                name: total / n_rows
                for name, total in blocks.sum(sum_partition).items()
            }

        def apply_covariance(directions: np.ndarray) -> np.ndarray:
            return average(lambda x: {"product": x.T @ (x @ directions)}, mean)[
                "product"
            ]

        # Shift by one of the input vectors so a large common offset does not reduce precision.
        shift = _pad_matrix(
            next(_unpack(blocks.rows.limit(1).toArrow()))["matrix"], dim
        )[0]
        mean = shift + average(lambda x: {"mean": x.sum(axis=0)}, shift)["mean"]
        initial_basis = np.random.default_rng(seed).normal(size=(dim, subspace_dim))
        max_width = limit(blocks.spark, MAX_MODEL_CELLS) // dim
        pairs, n_products = compute_top_eigenpairs(
            apply_covariance, initial_basis, top_k, tolerance, max_passes, max_width
        )

        values = pairs.values[:top_k]
        vectors = pairs.vectors[:, :top_k]
        variances = np.where(values > ROUNDOFF_TOLERANCE * abs(values[0]), values, 0.0)
        components = vectors * np.sign(
            vectors[np.abs(vectors).argmax(axis=0), range(top_k)]
        )
        projection = _whitening_matrix(components, variances)
        moments = average(lambda x: _compute_moments(x, x @ projection), mean)
        covariance = moments["second"] - np.outer(moments["first"], moments["first"])
        return cls(
            n_rows=n_rows,
            mean=mean,
            components=components,
            variances=variances,
            explained=variances / (moments["trace"] or 1.0),
            residuals=pairs.residuals[:top_k],
            identity_error=float(np.abs(covariance - np.diag(variances > 0)).max()),
            n_products=n_products,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by ``save``, to whiten later batches and streams consistently."""
        arrays = weights_from_table(spark.read.parquet(path))
        counts = {name: int(arrays.pop(name)) for name in ("n_rows", "n_products")}
        return cls(
            identity_error=float(arrays.pop("identity_error")), **counts, **arrays
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its convergence metrics losslessly to a new Parquet directory."""
        arrays = {name: np.asarray(value) for name, value in vars(self).items()}
        weights_to_table(spark, arrays).write.parquet(path)

    def apply(self, embeddings: DataFrame) -> DataFrame:
        """Add or replace the ``whitened`` column, an array with one element per component.

        It is null for rows that fail ``is_finite_vector``. Elements beyond the fitted dimension
        are ignored. Requires no shuffle and supports streaming DataFrames.
        """
        mean = self.mean
        projection = _whitening_matrix(self.components, self.variances)

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            return to_lists(
                (_pad_matrix(_to_matrix(vectors), len(mean)) - mean) @ projection
            )

        is_valid = is_finite_vector(F.col("embedding"))
        whitened = project(F.when(is_valid, F.col("embedding")).otherwise(F.array()))
        return embeddings.withColumn("whitened", F.when(is_valid, whitened))


def _store_blocks(embeddings: DataFrame) -> tuple[Blocks, int, int]:
    """Materialize valid vectors on shared storage; return the blocks, row count and dimension."""
    valid_df = embeddings.select("embedding").filter(
        is_finite_vector(F.col("embedding"))
    )
    blocks_df = materialize(
        valid_df.mapInArrow(
            _serialize_blocks, "n_rows BIGINT, width BIGINT, cells BINARY"
        )
    )
    n_rows, dim = (
        n or 0 for n in blocks_df.agg(F.sum("n_rows"), F.max("width")).first()
    )
    n_tasks = task_count(embeddings.sparkSession, n_rows * max(1, dim // 16))
    return Blocks(blocks_df.coalesce(n_tasks), _unpack), n_rows, dim


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each block as one binary value to avoid per-element Spark-to-Python conversion."""
    for batch in batches:
        max_length = batch["embedding"].value_lengths().to_numpy().max(initial=1)
        for chunk in slice_batches([batch], max(1, _CELLS_PER_BLOCK // max_length)):
            matrix = _to_matrix(chunk["embedding"])
            with np.errstate(over="ignore"):
                matrix_f32 = matrix.astype("<f4")
            data = (
                matrix_f32
                if np.array_equal(matrix_f32, matrix)
                else matrix.astype("<f8")
            ).tobytes()
            n_rows, width = matrix.shape
            yield pa.record_batch(
                {"n_rows": [n_rows], "width": [width], "cells": [data]}
            )


def _unpack(batch: pa.RecordBatch | pa.Table) -> Iterator[Block]:
    shapes = zip(batch["n_rows"].to_pylist(), batch["width"].to_pylist())
    for (n_rows, width), blob in zip(shapes, batch["cells"]):
        buffer = blob.as_buffer()
        dtype = "<f4" if len(buffer) == 4 * n_rows * width else "<f8"
        yield {"matrix": np.frombuffer(buffer, dtype).reshape(n_rows, width)}


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    row_indices, values = flatten_with_row_indices(vectors)
    col_indices = rank_in_runs(row_indices)
    matrix = np.zeros((len(vectors), col_indices.max(initial=-1) + 1))
    matrix[row_indices, col_indices] = values
    return matrix


def _pad_matrix(matrix: np.ndarray, width: int) -> np.ndarray:
    padded = np.zeros((len(matrix), width))
    padded[:, : matrix.shape[1]] = matrix[:, :width]
    return padded


def _whitening_matrix(components: np.ndarray, variances: np.ndarray) -> np.ndarray:
    return components / np.sqrt(np.where(variances > 0, variances, np.inf))


def _compute_moments(centred: np.ndarray, whitened: np.ndarray) -> Sums:
    return {
        "trace": np.vdot(centred, centred),
        "first": whitened.sum(axis=0),
        "second": whitened.T @ whitened,
    }
