"""Exponential moving average of a patient's drug history, exact for histories of any length.

Each patient's visits are distributed across tasks in segments of bounded length. For patients with
multiple segments, a first pass summarizes each segment as an affine update of the history. The
updates are composed in order, and a second pass computes each segment from its initial state.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.functions.arrays import (
    slice_batches,
    to_multi_hot,
    to_lists,
    to_matrix,
    serialize_sparse_rows,
)

# Fraction of the history retained at each subsequent visit.
HISTORY_DECAY = 0.5

_SEGMENT_KEY = ["patient_id", "slice_no"]
_SEGMENT_KEY_SCHEMA = "patient_id BIGINT, slice_no INT"


def with_history(pieces: DataFrame, n_drugs: int, n_tasks: int) -> DataFrame:
    """Add ``history``, the moving average of multi-hot ``previous_drugs``, to visit segments.

    The column is encoded with ``serialize_sparse_rows``, since most patients never receive most
    drugs.
    """

    def recurrence_terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        is_start = batch["opens_piece"].to_numpy(zero_copy_only=False)[:, None]
        return HISTORY_DECAY * ~is_start, (1 - HISTORY_DECAY) * to_multi_hot(
            batch["previous_drugs"], n_drugs
        )

    def summarize_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Summarize each segment as the update ``decay * initial_history + state``."""
        decays, states = [0.0], [0.0]
        for batch in slice_batches(batches):
            coeffs, inputs = recurrence_terms(batch)
            decays = solve_linear_recurrence(coeffs, HISTORY_DECAY - coeffs, decays[-1])
            states = solve_linear_recurrence(coeffs, inputs, states[-1])
            is_end = batch["closes_piece"].to_numpy(zero_copy_only=False)
            segment_ends = batch.select(_SEGMENT_KEY).filter(is_end)
            segment_ends = segment_ends.append_column(
                "decay", pa.array(decays[is_end, 0])
            )
            yield segment_ends.append_column("state", to_lists(states[is_end]))

    def compute_history(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = [0.0]
        for batch in slice_batches(batches):
            coeffs, inputs = recurrence_terms(batch)
            has_initial_state = (
                batch["carried"].is_valid().to_numpy(zero_copy_only=False)
            )
            inputs[has_initial_state] += HISTORY_DECAY * to_matrix(
                batch["carried"].drop_null(), n_drugs
            )
            states = solve_linear_recurrence(coeffs, inputs, states[-1])
            yield batch.drop_columns("carried").append_column(
                "history", serialize_sparse_rows(states)
            )

    summaries = _sort_within_segments(
        pieces.where("at_cut").repartition(n_tasks, *_SEGMENT_KEY)
    ).mapInArrow(
        summarize_segments, f"{_SEGMENT_KEY_SCHEMA}, decay DOUBLE, state ARRAY<DOUBLE>"
    )
    # Groups stay small: a patient has at most one summary per slice, and the slice count is bounded.
    initial_states = summaries.groupBy("patient_id").applyInPandas(
        _propagate_segment_state, f"{_SEGMENT_KEY_SCHEMA}, carried ARRAY<DOUBLE>"
    )
    initialized = (
        pieces.repartition(n_tasks, *_SEGMENT_KEY)
        .join(initial_states, _SEGMENT_KEY, "left")
        .select(*pieces.columns, F.expr("if(opens_piece, carried, NULL) AS carried"))
    )
    schema = f"{pieces.schema.toDDL()}, history BINARY"
    return _sort_within_segments(initialized).mapInArrow(compute_history, schema)


def solve_linear_recurrence(
    coeffs: np.ndarray, inputs: np.ndarray, initial_state: np.ndarray | float
) -> np.ndarray:
    """Solve ``state[t] = coeffs[t] * state[t - 1] + inputs[t]`` by recursive doubling."""
    coeffs, states = coeffs.copy(), inputs.copy()
    states[0] += coeffs[0] * initial_state
    stride = 1
    while coeffs[stride:].any():
        states[stride:] += coeffs[stride:] * states[:-stride]
        coeffs[stride:] *= coeffs[:-stride].copy()
        stride *= 2
    return states


def _sort_within_segments(pieces: DataFrame) -> DataFrame:
    return pieces.sortWithinPartitions(*_SEGMENT_KEY, "admitted_at", "visit_id")


def _propagate_segment_state(pieces: pd.DataFrame) -> pd.DataFrame:
    pieces = pieces.sort_values("slice_no")
    initial_states = [np.zeros_like(pieces["state"].iloc[0])]
    for decay, state in zip(pieces["decay"], pieces["state"]):
        initial_states.append(decay * initial_states[-1] + state)
    return pieces[_SEGMENT_KEY].assign(carried=initial_states[:-1])
