"""Test folding over stored batches with state updates running on the executors."""

from pyspark import TaskContext

from stepflow.models import stored_batches
from stepflow.models.stored_batches import StoredBatches


def weigh(state: list, cells) -> dict:
    return {"total": (len(state) + 1) * sum(map(int, cells))}


def note(state: list, sums: dict) -> list:
    assert TaskContext.get() is not None, "a batch's sums reached the driver"
    return [*state, sums["total"]]


def test_fold_processes_one_batch_per_step_in_order_and_groups_steps_into_jobs(
    spark, monkeypatch
):
    monkeypatch.setattr(stored_batches, "_STEPS_PER_JOB", 3)
    monkeypatch.setattr(stored_batches, "FAN_IN", 2)
    columns = "id % 4 AS batch_no", "id % 3 AS part_no", "binary(string(id)) AS packed"
    batches = StoredBatches(spark.range(0, 40, 1, 1).selectExpr(*columns))
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "steps")
    try:
        actual = batches.fold([], [2, 0, 7, 3, 1], weigh, note)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert actual == [
        step * sum(range(batch, 40, 4)) for step, batch in enumerate([2, 0, 3, 1], 1)
    ]
    assert len(sc.statusTracker().getJobIdsForGroup("steps")) == 2
