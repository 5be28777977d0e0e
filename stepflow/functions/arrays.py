"""Executor-side conversions between Arrow batches and NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_SPARSE_ENTRY = np.dtype([("column", "<i4"), ("value", "<f8")])


def slice_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int = 1024
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``n_rows`` rows to keep intermediate arrays small."""
    return (
        batch.slice(start, n_rows)
        for batch in batches
        for start in range(0, len(batch), n_rows)
    )


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def to_lists(matrix: np.ndarray, element_type: pa.DataType = pa.float64()) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), element_type))


def flatten_with_row_indices(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of non-null lists into ``(row_indices, values)``."""
    row_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return row_indices, lists.flatten().to_numpy()


def to_multi_hot(index_lists: pa.Array, width: int) -> np.ndarray:
    """Convert a column of index lists to a multi-hot matrix."""
    multi_hot = np.zeros((len(index_lists), width))
    multi_hot[flatten_with_row_indices(index_lists)] = 1
    return multi_hot


def to_index_lists(mask: np.ndarray) -> pa.Array:
    """Return the indices of the true entries in each row of a boolean matrix, ascending."""
    offsets = np.append(0, np.cumsum(mask.sum(axis=1))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.nonzero(mask)[1].astype(np.int32))


def serialize_sparse_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row's nonzero entries to binary, plus its last entry to record the width."""
    is_stored = matrix != 0
    is_stored[:, -1:] = True
    flat_indices = np.flatnonzero(is_stored)
    entries = np.empty(len(flat_indices), _SPARSE_ENTRY)
    entries["column"], entries["value"] = flat_indices % max(
        matrix.shape[1], 1
    ), matrix.take(flat_indices)
    offsets = np.append(0, np.cumsum(is_stored.sum(axis=1))) * _SPARSE_ENTRY.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(entries.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def deserialize_sparse_rows(rows: pa.Array) -> np.ndarray:
    """Rebuild a dense matrix from the output of ``serialize_sparse_rows``."""
    _, offsets, data = (rows := rows.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)
    entry_counts = np.diff(offsets) // _SPARSE_ENTRY.itemsize
    entries = np.frombuffer(data or b"", _SPARSE_ENTRY, entry_counts.sum(), offsets[0])
    matrix = np.zeros((len(rows), entries["column"].max(initial=-1) + 1))
    matrix[np.repeat(np.arange(len(rows)), entry_counts), entries["column"]] = entries[
        "value"
    ]
    return matrix


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities. Overflow in ``exp`` is ignored as it correctly yields 0."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


def softplus(logits: np.ndarray) -> np.ndarray:
    """Compute ``ln(1 + e^logit)`` without overflow."""
    return np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits)))


def log_odds(successes: np.ndarray, trials: np.ndarray | float) -> np.ndarray:
    """Compute empirical log odds, adding 0.5 to successes and failures to keep them finite."""
    return np.log((successes + 0.5) / (trials - successes + 0.5))


def serialize_batch(batch: pa.RecordBatch) -> pa.Array:
    """Serialize a batch to one compressed binary value to avoid per-element conversion in Spark."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="lz4")
    options.use_threads = False
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def unpack(cell: bytes) -> pa.RecordBatch:
    """Deserialize a batch written by ``serialize_batch``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(cell, options=options).read_next_batch()


class RowGroups:
    """Vectorized aggregation over small groups of matrix rows.

    ``groups`` and ``members`` are parallel arrays of group ids and row indices, and must be sorted
    by ascending group id. Internally, groups are ordered by size so that one vectorized operation
    handles the nth member of every group that has one. Cost scales with the number of
    (group, member) pairs, not the number of matrix rows.
    """

    def __init__(self, groups: np.ndarray, members: np.ndarray, n_groups: int):
        self.sizes = np.bincount(groups, minlength=n_groups)
        size_order = np.argsort(-self.sizes)
        starts = (np.cumsum(self.sizes) - self.sizes)[size_order]
        groups_per_rank = (n_groups - np.cumsum(np.bincount(self.sizes))[:-1]).tolist()
        self._nth_members = [
            members[starts[:n] + rank] for rank, n in enumerate(groups_per_rank)
        ]
        self._places = np.empty_like(size_order)
        self._places[size_order] = np.arange(n_groups)

    def reduce(self, matrix: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce each group to one row with ``ufunc``, using 0 as the initial value."""
        result = np.zeros((len(self.sizes), *matrix.shape[1:]))
        for members in self._nth_members if result.size else ():
            acc = result[: len(members)]
            ufunc(acc, matrix.take(members, axis=0), out=acc)
        return result.take(self._places, axis=0)
