"""Train the visit recommender with multiple configurations and a shared epoch log.

Runs share their prepared inputs and execute concurrently. Each completed epoch is published
immediately, so ``training_log`` reports can monitor a long training job. Mini-batch runs publish
their checkpoint in the same update, so an interrupted run can resume from its last logged epoch.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from fractions import Fraction
from functools import partial
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stepflow.models.descent import Weights, weights_from_table, weights_to_table
from stepflow.models.minibatch import Progress
from stepflow.models.recommender import Recommender, VisitTraining, train_epochs
from stepflow.models.visit_inputs import pack_visits
from stepflow.operators import training_log
from stepflow.operators.evaluation import evaluate_groups
from stepflow.plans.molecule_matrices import MOLECULE_RELEVANCE, resolve_molecule_folder
from stepflow.plans.visit_training import RECOMMENDER, TrainingData
from stepflow.session import run_concurrently
from stepflow.sources.schemas import SCHEMAS
from stepflow.sources.scratch import materialize
from stepflow.sources.store import Draft, Store, Version
from stepflow.sources.tables import fingerprint, literal_table, table_path

TRAINING_RUNS = "training_runs"
# This name lets a completed training output folder be read as an input table folder.
LOG_TABLE = "training_log.parquet"

_TARGETS_SCHEMA = "run_id BIGINT, target_rate DOUBLE, coefficient DOUBLE"
_CHECKPOINT_NAME_TEMPLATE = "checkpoint_{}"


def model_output_name(run_id: int) -> str:
    """Return the store output name for a run's best model."""
    return f"{RECOMMENDER}_run_{run_id}"


def train_runs(
    folder: str,
    store: Store,
    runs: Sequence[VisitTraining],
    use_graphs: bool = False,
    test_share: Fraction = Fraction(0),
    resume: bool = False,
) -> Version:
    """Train each run, publish its best model under ``model_output_name``, and return the log.

    The log contains ``LOG_TABLE`` and a ``goals`` table of drug interaction targets. Runs from
    earlier calls are retained unless their ID is reused.

    With ``resume``, a mini-batch run keeps its logged epochs and trains only the remaining ones,
    giving the same result as an uninterrupted run. ``n_epochs`` may be increased when resuming. A
    run restarts if any other setting or input table has changed, or if it has already completed
    more epochs than requested.
    """
    if len({run.run_id for run in runs}) < len(runs):
        raise ValueError("each run needs a run_id of its own")
    data = TrainingData.prepare(folder, store, use_graphs, test_share)
    log = _RunLog(
        store, runs, _build_provenance(folder, store, use_graphs, test_share), resume
    )

    def pack_and_materialize(visits: DataFrame) -> DataFrame:
        return materialize(pack_visits(visits, data.fixed))

    splits = run_concurrently(
        store.spark,
        lambda: pack_and_materialize(data.training),
        lambda: pack_and_materialize(data.held_out),
    )

    def train_and_publish(settings: VisitTraining) -> None:
        checkpoint = _train_run(
            data, splits, settings, log.resumed.get(settings.run_id), log.add
        )
        with store.replace(model_output_name(settings.run_id)) as draft:
            data.describe(
                Recommender(checkpoint.best_weights, data.fixed), settings
            ).save(draft)
            draft.write_document("best_epoch", checkpoint.best_epoch)

    run_concurrently(
        store.spark, *(partial(train_and_publish, settings) for settings in runs)
    )
    return log.finish()


def compare_runs(version: Version) -> DataFrame:
    """Return each logged epoch with its run's target, mean losses, and best and peak flags."""
    log = version.table(LOG_TABLE)
    epoch_key = training_log.EPOCH_KEY
    best_epochs = training_log.select_best_epochs(log).selectExpr(
        "run_id", "epoch_no AS best_epoch"
    )
    losses = training_log.compute_mean_losses(log)
    metrics = log.drop("batches")
    return (
        metrics.join(losses, epoch_key)
        .join(version.table("goals"), "run_id")
        .join(best_epochs, "run_id")
        .join(training_log.find_jaccard_peaks(log), "run_id")
        .selectExpr(
            *epoch_key,
            "target_rate",
            "coefficient",
            *losses.drop(*epoch_key).columns,
            *metrics.drop(*epoch_key).columns,
            "epoch_no > 0 AND epoch_no = best_epoch AS is_best",
            "epoch_no <=> train_epoch AS is_train_peak",
        )
    )


@dataclass(frozen=True)
class _Checkpoint:
    """Run state after an epoch: the best weights so far, their log row, and the resume state."""

    best_weights: Weights
    best_epoch: dict
    progress: Progress | None

    @classmethod
    def load(cls, version: Version, name: str) -> "_Checkpoint":
        arrays = defaultdict(dict)
        metadata = version.notes[name]
        for key, values in weights_from_table(version.table(name)).items():
            component, layer = key.split("/")
            arrays[component][layer] = values
        return cls(
            arrays.pop("best"),
            metadata["best_epoch"],
            Progress(**arrays, **metadata["counts"]),
        )

    def save(self, draft: Draft, name: str, recipe: dict) -> None:
        state = vars(self.progress) | {"best": self.best_weights}
        counts = {key: state.pop(key) for key in ("n_steps", "n_epochs")}
        arrays = {
            f"{component}/{layer}": state[component][layer]
            for component in state
            for layer in state[component]
        }
        draft.write(name, weights_to_table(draft.spark, arrays))
        draft.notes[name] = {
            "recipe": recipe,
            "counts": counts,
            "best_epoch": self.best_epoch,
        }


class _RunLog:
    """Persists the training log and each run's latest checkpoint, one writer at a time."""

    def __init__(
        self,
        store: Store,
        runs: Sequence[VisitTraining],
        provenance: dict,
        resume: bool,
    ):
        self._store, self._lock = store, Lock()
        self._recipes = {
            run.run_id: provenance | asdict(run) | {"n_epochs": None} for run in runs
        }
        self.resumed: dict[int, _Checkpoint] = {}
        with store.update(TRAINING_RUNS) as draft:
            for run in runs:
                name = _CHECKPOINT_NAME_TEMPLATE.format(run.run_id)
                if resume and self._can_resume(run, draft.notes.get(name)):
                    self.resumed[run.run_id] = _Checkpoint.load(draft, name)
                else:
                    draft.notes.pop(name, None)
            self._start_anew(
                draft, [run for run in runs if run.run_id not in self.resumed]
            )

    def add(self, epoch: dict, checkpoint: _Checkpoint) -> None:
        run_id = epoch["run_id"]
        with self._lock, self._store.update(TRAINING_RUNS) as draft:
            draft.append(LOG_TABLE, self._as_table([epoch]))
            if checkpoint.progress:
                checkpoint.save(
                    draft,
                    _CHECKPOINT_NAME_TEMPLATE.format(run_id),
                    self._recipes[run_id],
                )

    def finish(self) -> Version:
        with self._store.update(TRAINING_RUNS) as draft:
            draft.write(LOG_TABLE, draft.table(LOG_TABLE).hint("rebalance"))
        return draft

    def _can_resume(self, run: VisitTraining, metadata: dict | None) -> bool:
        is_same_run = (
            metadata is not None and metadata["recipe"] == self._recipes[run.run_id]
        )
        return is_same_run and metadata["counts"]["n_epochs"] <= run.n_epochs

    def _start_anew(self, draft: Draft, runs: Sequence[VisitTraining]) -> None:
        targets = [
            (run.run_id, run.target_interaction_rate, run.interaction_coefficient)
            for run in runs
        ]
        is_other_run = ~F.col("run_id").isin([run.run_id for run in runs])
        initial_tables = {
            LOG_TABLE: self._as_table([]),
            "goals": literal_table(draft.spark, targets, _TARGETS_SCHEMA),
        }
        for name, df in initial_tables.items():
            if draft.has_table(name):
                df = df.union(draft.table(name).filter(is_other_run))
            draft.write(name, df)

    def _as_table(self, epochs: list[dict]) -> DataFrame:
        columns = StructType.fromDDL(SCHEMAS["training_log"]).names
        rows = [map(epoch.get, columns) for epoch in epochs]
        return literal_table(self._store.spark, rows, SCHEMAS["training_log"])


def _build_provenance(
    folder: str, store: Store, use_graphs: bool, test_share: Fraction
) -> dict:
    """Return the input fingerprints and test share that, with a run's settings, fix its result."""
    paths = [
        table_path(folder, name)
        for name in ("patient_visits", "code_vocab", "drug_interactions")
    ]
    if use_graphs:
        molecule_path = table_path(
            resolve_molecule_folder(folder, store), MOLECULE_RELEVANCE
        )
        paths += [table_path(folder, "visit_edges"), molecule_path]
    fingerprints = run_concurrently(
        store.spark, *(partial(fingerprint, store.spark, path) for path in paths)
    )
    return {"tables": list(fingerprints), "test_share": str(test_share)}


def _train_run(
    data: TrainingData,
    sides: Sequence[DataFrame],
    settings: VisitTraining,
    checkpoint: _Checkpoint | None,
    record: Callable[[dict, _Checkpoint], None],
) -> _Checkpoint:
    """Train the epochs after ``checkpoint`` and return the final checkpoint.

    The best epoch is chosen as in ``select_best_epochs``, falling back to the last epoch.
    """

    def get_selection_score(epoch: dict) -> float:
        return epoch.get("ja", 0.0) if epoch["epoch_no"] else 0.0

    def evaluate_epoch(epoch_no: int, model: Recommender, epoch_stats: dict) -> None:
        nonlocal checkpoint
        metrics = _measure(model, sides, data.interactions)
        epoch = {"run_id": settings.run_id, "epoch_no": epoch_no, **metrics}
        best, best_score = (model.weights, epoch), (
            get_selection_score(checkpoint.best_epoch) if checkpoint else 0.0
        )
        if best_score and get_selection_score(epoch) <= best_score:
            best = checkpoint.best_weights, checkpoint.best_epoch
        checkpoint = _Checkpoint(*best, epoch_stats.get("progress"))
        record(epoch | {"batches": epoch_stats["batches"]}, checkpoint)

    progress = checkpoint.progress if checkpoint else None
    # Evaluate each epoch in the background while the next one trains.
    with_spark_context, eval_future = (
        inheritable_thread_target(data.inputs.sparkSession),
        None,
    )
    with ThreadPoolExecutor(max_workers=1) as pool:
        epochs = train_epochs(data.training, data.sizes, data.fixed, settings, progress)
        for epoch_no, (model, epoch_stats) in enumerate(
            epochs, progress.n_epochs if progress else 0
        ):
            if eval_future:
                eval_future.result()
            eval_future = pool.submit(
                with_spark_context(evaluate_epoch), epoch_no, model, epoch_stats
            )
    if eval_future:
        eval_future.result()
    return checkpoint


def _measure(
    model: Recommender, sides: Sequence[DataFrame], interactions: DataFrame
) -> dict[str, float]:
    """Compute the training Jaccard score (``train_ja``) and held-out metrics in a single job."""
    training, held_out = (model.measure(split, interactions) for split in sides)
    visits = training.withColumn("trains", F.lit(True))
    visits = visits.union(held_out.withColumn("trains", F.lit(False)))
    reports = evaluate_groups(visits, interactions, ["trains"])
    metrics = {}
    for report in (row.asDict() for row in reports.collect()):
        metrics |= {"train_ja": report["ja"]} if report.pop("trains") else report
    return metrics
