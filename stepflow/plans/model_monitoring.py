"""Monitor the stored linear models on new records with backtests and drift checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stepflow.operators.backtest import (
    THRESHOLDS,
    build_backtest_report,
    outcome_columns,
)
from stepflow.operators.drift import input_shifts, unseen_values
from stepflow.plans.linear_models import LINEAR_MODELS, StoredModels
from stepflow.session import run_concurrently
from stepflow.sources.store import Store, Version

BACKTEST = "next_step_backtest"
DRIFT = "export_drift"


def backtest_next_steps(
    records: DataFrame, store: Store, thresholds: Sequence[float] = THRESHOLDS
) -> Version:
    """Publish a backtest ``report`` on the recommendations for every step after a record's first.

    A step's inputs leak nothing from the step itself, so its scores match those of
    ``recommend_next_steps`` on the record truncated before that step. Nothing is refitted.
    """
    models = StoredModels.load(store)
    next_steps = models.encoder.steps(records).filter("step > 0")
    report = build_backtest_report(
        models.score(next_steps, outcome_columns()), thresholds
    )
    with store.replace(BACKTEST) as draft:
        draft.notes[LINEAR_MODELS] = models.version.run_id
        draft.write("report", report)
    return draft


def measure_drift(records: DataFrame, store: Store) -> Version:
    """Publish the ``unseen_values`` and ``input_shifts`` of ``records``. Nothing is refitted."""
    models = StoredModels.load(store)
    encoder = models.encoder
    unseen = unseen_values(records, encoder.cleaner, encoder.drugs)
    shifts = input_shifts(encoder.steps(records), encoder.cleaner, models.inputs.scaler)
    with store.replace(DRIFT) as draft:
        draft.notes[LINEAR_MODELS] = models.version.run_id
        run_concurrently(
            store.spark,
            lambda: draft.write("unseen_values", unseen),
            lambda: draft.write("input_shifts", shifts),
        )
    return draft
