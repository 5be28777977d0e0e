"""Run one training step per mini-batch while keeping the model state on the executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain
from math import ceil
from typing import TypeVar

from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stepflow.models.passes import FAN_IN, Sums, add_up
from stepflow.sources.scratch import materialize

State = TypeVar("State")

# Limits a job's lineage, its shuffle files, and the steps recomputed if an executor is lost.
_STEPS_PER_JOB = 64
_STATE_COLUMN = "_state"


class StoredBatches:
    """A scratch table of ``(batch_no, part_no, packed)`` rows, with one file per batch partition.

    Partition pruning limits each step to its own batch, so its cost is independent of batch count.
    """

    def __init__(self, rows: DataFrame):
        self._rows = materialize(rows, partition_by=["batch_no", "part_no"])
        self._scans: dict[int, RDD] = {}

    def fold(
        self,
        state: State,
        batches: Sequence[int],
        measure: Callable[[State, Iterable[bytes]], Sums],
        update: Callable[[State, Sums], State],
    ) -> State:
        """For each batch in order, sum ``measure`` over its partitions and ``update`` the state.

        Steps run as stages of one job and exchange sums and state through shuffles. Only each job's
        final state is collected to the driver. Empty batches are skipped. Both functions are
        broadcast, so they can't be lambdas or local functions.
        """
        sc = self._rows.sparkSession.sparkContext
        scans = [scan for scan in map(self._scan, batches) if scan.getNumPartitions()]
        measure_bc = sc.broadcast(measure)
        update_bc = sc.broadcast(update)
        try:
            for offset in range(0, len(scans), _STEPS_PER_JOB):
                state_rdd = sc.parallelize([{_STATE_COLUMN: state}], 1)
                for scan in scans[offset : offset + _STEPS_PER_JOB]:
                    # Force a shuffle so the state is computed once, however many tasks read it.
                    state_rdd = state_rdd.repartition(1)
                    sums = state_rdd.cartesian(scan).mapPartitions(
                        partial(_evaluate_partition, measure_bc)
                    )
                    state_rdd = state_rdd.union(_tree_reduce_sums(sums)).coalesce(1)
                    state_rdd = state_rdd.mapPartitions(
                        partial(_update_state, update_bc)
                    )
                state = state_rdd.collect()[0][_STATE_COLUMN]
                state_rdd.cleanShuffleDependencies()
        finally:
            measure_bc.destroy()
            update_bc.destroy()
        return state

    def _scan(self, batch_no: int) -> RDD:
        if batch_no not in self._scans:
            self._scans[batch_no] = (
                self._rows.filter(F.col("batch_no") == batch_no).select("packed").rdd
            )
        return self._scans[batch_no]


def _tree_reduce_sums(sums: RDD) -> RDD:
    """Tree-reduce to at most ``FAN_IN`` partial sums, then shuffle them into one partition."""
    while (n_partitions := sums.getNumPartitions()) > FAN_IN:
        sums = sums.repartition(ceil(n_partitions / FAN_IN)).mapPartitions(
            lambda partition: [add_up(partition)]
        )
    return sums.repartition(1)


def _evaluate_partition(
    measure: Broadcast, pairs: Iterable[tuple[dict, Row]]
) -> Iterator[Sums]:
    pairs = iter(pairs)
    if first := next(pairs, None):
        yield measure.value(
            first[0][_STATE_COLUMN], (row.packed for _, row in chain([first], pairs))
        )


def _update_state(update: Broadcast, state_and_sums: Iterable[dict]) -> Iterator[dict]:
    sums = add_up(state_and_sums)
    state = sums.pop(_STATE_COLUMN)
    yield {_STATE_COLUMN: update.value(state, sums)}
