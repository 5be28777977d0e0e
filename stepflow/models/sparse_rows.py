"""Sparse design matrices for linear models, and a matrix-free conjugate gradient solver."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stepflow.functions.arrays import slice_batches, flatten_with_row_indices

MAX_PRODUCTS = 500

_MAX_CELLS_PER_CHUNK = 1 << 21


def iter_bounded_chunks(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Split the batch into chunks to bound the size of a dense matrix with ``width`` columns."""
    return slice_batches([batch], max(64, _MAX_CELLS_PER_CHUNK // width))


@dataclass(frozen=True)
class SparseRows:
    """A design matrix of sparse binary flags, followed by dense values and an intercept."""

    rows: np.ndarray
    flags: np.ndarray
    """Column indices of the nonzero flags, paired with the row indices in ``rows``."""
    n_flags: int
    values: np.ndarray

    @classmethod
    def of(cls, flags: pa.Array, n_flags: int, values: np.ndarray) -> "SparseRows":
        """Build the matrix from each row's list of distinct flag indices and its numeric inputs."""
        return cls(
            *flatten_with_row_indices(flags),
            n_flags,
            np.column_stack([values, np.ones(len(flags))])
        )

    def dense(self) -> np.ndarray:
        matrix = np.zeros((len(self.values), self.n_flags))
        matrix[self.rows, self.flags] = 1
        return np.hstack([matrix, self.values])

    def outputs(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the linear predictors ``coefficients @ X.T``, indexed by model and row."""
        outputs = coefficients[:, self.n_flags :] @ self.values.T
        _scatter_add_columns(outputs, self.rows, coefficients, self.flags)
        return outputs

    def weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted column sums ``weights @ X``, indexed by model and term."""
        return np.hstack([self._flag_sums(weights), weights @ self.values])

    def gram_outline(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Return the flag diagonal and dense block of each model's weighted Gram matrix.

        Both are cheap to compute and are the inputs to ``build_preconditioner``.
        """
        corner = [weights @ (self.values * column[:, None]) for column in self.values.T]
        return {
            "diagonal": self._flag_sums(weights),
            "corner": np.stack(corner, axis=1),
        }

    def _flag_sums(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(weights), self.n_flags))
        _scatter_add_columns(sums, self.flags, weights, self.rows)
        return sums


def penalty_weights(n_terms: int) -> np.ndarray:
    """Return the L2 penalty weights: 0 for the intercept and 1 for every other term."""
    return np.append(np.ones(n_terms - 1), 0.0)


def build_preconditioner(
    diagonal: np.ndarray, corner: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a block Jacobi preconditioner for the penalised system, ignoring flag cross terms."""
    n_flags = diagonal.shape[-1]
    inverse = np.linalg.pinv(
        corner + np.diag(penalty_weights(corner.shape[-1])), hermitian=True
    )

    def solve(vectors: np.ndarray) -> np.ndarray:
        dense_solution = (inverse @ vectors[..., n_flags:, None])[..., 0]
        return np.concatenate(
            [vectors[..., :n_flags] / (diagonal + 1), dense_solution], axis=-1
        )

    return solve


def conjugate_gradients(
    matvec: Callable[[np.ndarray, np.ndarray], np.ndarray],
    precondition: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    tolerance: np.ndarray | float,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve positive definite systems along the last axis; return solutions and a convergence mask.

    All systems share each call to ``matvec``, which receives a mask of the unconverged ones. A
    system converges when its relative residual, in the preconditioned norm, is within ``tolerance``.
    """
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = precondition(rhs)
    sq_norm = np.vecdot(residual, direction)
    threshold = sq_norm * tolerance**2
    for _ in range(MAX_PRODUCTS):
        is_unsolved = sq_norm > threshold
        if not is_unsolved.any():
            break
        product = matvec(direction, is_unsolved)
        step_size = _masked_divide(sq_norm, np.vecdot(direction, product), is_unsolved)
        solution += step_size * direction
        residual -= step_size * product
        preconditioned = precondition(residual)
        prev_sq_norm = sq_norm
        sq_norm = np.vecdot(residual, preconditioned)
        direction = (
            preconditioned
            + _masked_divide(sq_norm, prev_sq_norm, is_unsolved) * direction
        )
    return solution, sq_norm <= threshold


def _masked_divide(
    numerator: np.ndarray, denominator: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    return np.divide(numerator, denominator, out=np.zeros_like(numerator), where=mask)[
        ..., None
    ]


def _scatter_add_columns(
    target: np.ndarray,
    target_cols: np.ndarray,
    source: np.ndarray,
    source_cols: np.ndarray,
) -> None:
    """Add ``source[:, source_cols[i]]`` to ``target[:, target_cols[i]]`` in place, for every i."""
    if len(target_cols):
        order = np.argsort(target_cols, kind="stable")
        columns, starts = np.unique(target_cols[order], return_index=True)
        target[:, columns] += np.add.reduceat(
            source.take(source_cols[order], axis=1), starts, axis=1
        )
