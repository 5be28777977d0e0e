"""The step workflow: preprocessing, relevance, adjusted effects and network training.

Each stage reads upstream outputs from the same store and records their run ids. A stage is skipped
if its inputs and settings are unchanged, so rerunning an interrupted workflow resumes it, and a
new export rebuilds everything downstream.
"""

from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame

from stepflow.domain import NAMED_FEATURES, STEP_KEY
from stepflow.models.adjusted_effects import adjusted_effects
from stepflow.models.descent import weights_from_table, weights_to_table
from stepflow.models.step_network import StepNetwork, StepTraining, train_step_network
from stepflow.operators.alignment import join_aligned
from stepflow.operators.features import Scaler
from stepflow.operators.splits import group_split
from stepflow.operators.step_relevance import compute_feature_relevance
from stepflow.operators.step_validation import build_validation_report
from stepflow.plans.preprocess import PREPROCESSED, StepEncoder, write_preprocessed
from stepflow.session import run_concurrently
from stepflow.sizing import hint_shuffle_join
from stepflow.sources.csv_export import read_export
from stepflow.sources.store import Draft, Store, Version
from stepflow.sources.tables import fingerprint

STEP_RELEVANCE = "step_relevance"
ADJUSTED_EFFECTS = "adjusted_effects"
STEP_MODEL = "step_model"
NETWORK_PREDICTIONS = "network_predictions"
STAGES = (PREPROCESSED, STEP_RELEVANCE, ADJUSTED_EFFECTS, STEP_MODEL)


def _join_on_step_key(*tables: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.join(hint_shuffle_join(right), STEP_KEY), tables
    )


def ensure_preprocessed(export_path: str, store: Store) -> Version:
    """Preprocess a CSV export unless the store already holds the result for these files."""

    def build(draft: Draft) -> None:
        write_preprocessed(
            read_export(store.spark, export_path, with_sequences=True), draft
        )

    return store.read_or_build(
        PREPROCESSED, {"export": fingerprint(store.spark, export_path)}, build
    )


def build_step_relevance(store: Store) -> Version:
    """Publish the ``relevance`` table, partitioned by feature group."""
    preprocessed = store.open(PREPROCESSED)

    def build(draft: Draft) -> None:
        steps = preprocessed.table("steps")
        relevance = compute_feature_relevance(
            steps, preprocessed.document("drug_vocabulary")
        )
        draft.write("relevance", relevance, partition_by=["feature_group"])

    return store.read_or_build(
        STEP_RELEVANCE, {PREPROCESSED: preprocessed.run_id}, build
    )


def build_adjusted_effects(store: Store) -> Version:
    """Publish the ``effects`` table and the ``feature_names`` document."""
    preprocessed = store.open(PREPROCESSED)

    def build(draft: Draft) -> None:
        steps = preprocessed.table("steps")
        scaler = Scaler.fit(
            steps, [name for name in NAMED_FEATURES if name in steps.columns]
        )
        draft.write(
            "effects",
            adjusted_effects(steps, preprocessed.document("drug_vocabulary"), scaler),
        )
        draft.write_document("feature_names", NAMED_FEATURES)

    return store.read_or_build(
        ADJUSTED_EFFECTS, {PREPROCESSED: preprocessed.run_id}, build
    )


def _build_split_dataset(preprocessed: Version, seed: int) -> DataFrame:
    """Join inputs, targets, times and groups and add a ``split`` column. Their keys must match."""
    tables = {
        name: preprocessed.bucketed_table(name) for name in ("x", "y", "time", "groups")
    }
    tables["x"] = tables["x"].drop("step_time", "prev_flags")
    tables["y"] = tables["y"].drop("target_flags")
    return group_split(join_aligned(tables, STEP_KEY), "padmno", seed=seed)


def train_step_model(
    store: Store, config: StepTraining = StepTraining(), use_effect_bias: bool = True
) -> Version:
    """Train the step network with 20% of the patients held out, and publish it.

    The output also includes ``predictions`` for all steps with their ``split``, and the
    ``epoch_losses`` document. If ``use_effect_bias`` is set, the store must contain effects built
    from the same preprocessing run.
    """
    preprocessed = store.open(PREPROCESSED)
    effects = store.open(ADJUSTED_EFFECTS) if use_effect_bias else None
    if effects and effects.notes["inputs"][PREPROCESSED] != preprocessed.run_id:
        raise ValueError(
            "the stored effects come from an earlier preprocessing; build them again"
        )

    def build(draft: Draft) -> None:
        steps = _build_split_dataset(preprocessed, config.seed)
        network, losses = train_step_network(
            steps.filter("split = 'train'"),
            preprocessed.document("column_roles")["clinical"],
            preprocessed.document("drug_vocabulary"),
            effects.table("effects") if effects else None,
            config,
        )
        predictions = network.predict(steps).select(
            *STEP_KEY, "padmno", "split", "probabilities", "time_pred"
        )
        run_concurrently(
            store.spark,
            lambda: draft.write("predictions", predictions),
            lambda: draft.write(
                "weights", weights_to_table(store.spark, network.weights)
            ),
            lambda: StepEncoder.load(preprocessed).save(draft),
        )
        draft.write_document(
            "network",
            {
                "numeric": network.numeric,
                "drugs": network.drugs,
                "scaler": asdict(network.scaler),
            },
        )
        draft.write_document("epoch_losses", losses)

    inputs = {
        PREPROCESSED: preprocessed.run_id,
        ADJUSTED_EFFECTS: effects.run_id if effects else None,
        "settings": asdict(config),
    }
    return store.read_or_build(STEP_MODEL, inputs, build)


def load_step_network(model: Version) -> StepNetwork:
    """Load the network published by ``train_step_model``."""
    metadata = model.document("network")
    weights = weights_from_table(model.table("weights"))
    return StepNetwork(
        metadata["numeric"], metadata["drugs"], Scaler(**metadata["scaler"]), weights
    )


def predict_records(records: DataFrame, store: Store) -> Version:
    """Publish the stored network's ``predictions`` for every step of ``records``."""
    model = store.open(STEP_MODEL)
    predictions = load_step_network(model).predict(
        StepEncoder.load(model).steps(records)
    )
    with store.replace(NETWORK_PREDICTIONS) as draft:
        draft.write(
            "predictions",
            predictions.select(*STEP_KEY, "padmno", "probabilities", "time_pred"),
        )
    return draft


def validate_step_model(store: Store) -> DataFrame:
    """Run ``build_validation_report`` on the stored model's predictions."""
    targets = map(store.open(PREPROCESSED).table, ("y", "time"))
    return build_validation_report(
        _join_on_step_key(store.open(STEP_MODEL).table("predictions"), *targets)
    )


def run_step_workflow(
    export_path: str,
    store: Store,
    config: StepTraining = StepTraining(),
    until: str = STEP_MODEL,
) -> None:
    """Run any unfinished or stale stages, up to and including ``until``."""
    stages = {
        PREPROCESSED: lambda: ensure_preprocessed(export_path, store),
        STEP_RELEVANCE: lambda: build_step_relevance(store),
        ADJUSTED_EFFECTS: lambda: build_adjusted_effects(store),
        STEP_MODEL: lambda: train_step_model(store, config),
    }
    for stage in STAGES[: STAGES.index(until) + 1]:
        stages[stage]()


def workflow_summary(store: Store) -> DataFrame:
    """Summarize a finished workflow as one row of counts, matrix sums and validation ratios."""
    preprocessed = store.open(PREPROCESSED)
    steps = preprocessed.table("steps")
    predictions = store.open(STEP_MODEL).table("predictions")
    relevance = store.open(STEP_RELEVANCE).table("relevance")
    effects = store.open(ADJUSTED_EFFECTS).table("effects")
    metrics = {
        "n_accepted": (steps, "count_if(step = 0)"),
        "n_rejected": (preprocessed.table("rejected"), "count(*)"),
        "n_steps": (steps, "count(*)"),
        "n_groups": (predictions, "count(DISTINCT padmno)"),
        "n_validation_groups": (
            predictions.filter("split = 'validation'"),
            "count(DISTINCT padmno)",
        ),
        "relevance_sum": (relevance, "coalesce(sum(relevance), 0d)"),
        "effect_abs_sum": (effects, "coalesce(sum(abs(effect)), 0d)"),
    }
    scalars = {
        name: table.selectExpr(expr).scalar() for name, (table, expr) in metrics.items()
    }
    report = validate_step_model(store).withColumns(scalars)
    return report.selectExpr(
        "n_accepted + n_rejected AS n_records",
        "n_rejected",
        "n_steps",
        f"{len(preprocessed.document('drug_vocabulary'))}L AS n_drugs",
        "n_groups",
        "n_validation_groups",
        "relevance_sum",
        "effect_abs_sum",
        "log_loss_ratio",
        "time_error_ratio",
    )
