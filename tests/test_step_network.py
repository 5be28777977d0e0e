"""Test the step network's gradients, accuracy on held-out patients and model persistence."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepflow.domain import NAMED_FEATURES, STEP_KEY
from stepflow.models.step_network import StepTraining, backpropagate, train_step_network
from stepflow.plans import step_workflow
from stepflow.plans.preprocess import PREPROCESSED, preprocess_records
from stepflow.queries.inputs import read_records
from stepflow.queries.records_sql import WITH_STEPS
from stepflow.queries.step_models import step_model_train, step_model_validation
from stepflow.sources.store import Store
from tests.support import (
    assert_gradient,
    assert_same_rows,
    conf_for_task_count,
    keyed,
    rows_of,
    run_sql,
    settings,
)


@pytest.fixture(scope="module")
def trained(spark, medium_tables, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("trained")))
    preprocess_records(read_records(spark, medium_tables), store)
    step_workflow.build_adjusted_effects(store)
    step_workflow.train_step_model(store)
    return store


@pytest.mark.parametrize("time_unit", [1.0, 3.0])
def test_backpropagation_matches_joint_loss_gradient(time_unit):
    rng = np.random.default_rng(0)
    shapes = {"hidden": (5, 6), "heads": (6, 4), "direct": (3, 4), "base": (4,)}
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    batch = {
        "inputs": rng.normal(size=(9, 5)),
        "bias": rng.normal(size=(9, 3)),
        "drugs": rng.integers(2, size=(9, 3)),
        "time": rng.normal(size=9),
    }
    sums = backpropagate(weights, batch, time_unit)
    gradient = {name: sums[name][0] for name in weights}
    assert_gradient(
        lambda: backpropagate(weights, batch, time_unit)["loss"], weights, gradient
    )


def test_model_outperforms_constant_baseline_on_validation_set(trained, medium_tables):
    targets = run_sql(
        f"{WITH_STEPS} FROM steps JOIN flags USING (record_id, step)", medium_tables
    )
    model = trained.open(step_workflow.STEP_MODEL)
    steps = (
        model.table("predictions").toPandas().merge(targets.to_pandas(), on=STEP_KEY)
    )
    is_validation = (steps["split"] == "validation").to_numpy()
    labels = np.stack(steps["target_flags"])
    days = steps["step_time"].to_numpy()

    def log_loss(probabilities: np.ndarray) -> float:
        clipped = np.clip(probabilities, 1e-6, 1 - 1e-6)
        return -np.log(np.where(labels, clipped, 1 - clipped))[is_validation].mean()

    def time_mse(predicted: np.ndarray) -> float:
        return ((predicted - days)[is_validation] ** 2).mean()

    log_loss_ratio = log_loss(np.stack(steps["probabilities"])) / log_loss(
        labels[~is_validation].mean(axis=0)
    )
    time_error_ratio = time_mse(steps["time_pred"].to_numpy()) / time_mse(
        days[~is_validation].mean()
    )
    assert log_loss_ratio < 0.85 and time_error_ratio < 0.9

    report = step_workflow.validate_step_model(trained).first()
    assert (report.log_loss_ratio, report.time_error_ratio) == pytest.approx(
        (log_loss_ratio, time_error_ratio)
    )
    losses = model.document("epoch_losses")
    assert len(losses) == StepTraining().n_epochs and losses == sorted(
        losses, reverse=True
    )


def test_retraining_reproduces_validation_metrics(spark, trained, medium_tables):
    expected = step_workflow.validate_step_model(trained)
    assert_same_rows(
        rows_of(step_model_validation(spark, medium_tables)), rows_of(expected), 1e-3
    )


def test_stored_network_reproduces_predictions_from_raw_records(
    spark, trained, medium_tables
):
    output = step_workflow.predict_records(read_records(spark, medium_tables), trained)
    expected = trained.open(step_workflow.STEP_MODEL).table("predictions").drop("split")
    assert_same_rows(rows_of(output.table("predictions")), rows_of(expected), 1e-6)


def test_logits_include_scaled_effect_bias(trained):
    network = step_workflow.load_step_network(trained.open(step_workflow.STEP_MODEL))
    steps = trained.open(PREPROCESSED).table("x").where("step = 1")

    def predict_logits() -> np.ndarray:
        p = np.stack(
            network.predict(steps).toPandas().sort_values("record_id")["probabilities"]
        )
        return np.log(p / (1 - p))

    biased_logits = predict_logits()
    network.weights["effect_bias"][:] = 0
    effects_long = (
        trained.open(step_workflow.ADJUSTED_EFFECTS).table("effects").toPandas()
    )
    effects = effects_long.pivot(index="feature", columns="drug", values="effect")[
        network.drugs
    ]
    expected = (
        0.1 * steps.toPandas().sort_values("record_id")[list(NAMED_FEATURES)] @ effects
    )
    assert biased_logits - predict_logits() == pytest.approx(
        expected.to_numpy(), abs=1e-4
    )


def retrain_and_predict_logits(store: Store, with_effects: bool) -> np.ndarray:
    """Retrain on all steps; return logits sorted by step key, with predicted time as last column."""
    preprocessed = store.open(PREPROCESSED)
    effects = store.open(step_workflow.ADJUSTED_EFFECTS).table("effects")
    network, _ = train_step_network(
        preprocessed.table("steps"),
        preprocessed.document("column_roles")["clinical"],
        preprocessed.document("drug_vocabulary"),
        effects if with_effects else None,
        StepTraining(n_epochs=3),
    )
    predictions = (
        network.predict(preprocessed.table("x")).toPandas().sort_values(STEP_KEY)
    )
    p = np.stack(predictions["probabilities"])
    return np.column_stack([np.log(p / (1 - p)), predictions["time_pred"]])


def test_model_is_invariant_to_task_count(spark, trained):
    n_steps = trained.open(PREPROCESSED).table("steps").count()
    results = []
    for n_tasks in (1, 4, 32):
        with settings(spark, conf_for_task_count(n_steps, n_tasks)):
            results.append(retrain_and_predict_logits(trained, with_effects=True))
    assert max(np.abs(logits - results[0]).max() for logits in results) < 1e-6


def test_training_does_not_cancel_effect_bias(trained):
    network = step_workflow.load_step_network(trained.open(step_workflow.STEP_MODEL))
    steps = trained.open(PREPROCESSED).table("x").toPandas().sort_values(STEP_KEY)
    bias = steps[network.numeric].to_numpy() @ network.weights["effect_bias"]
    logit_shift = (
        retrain_and_predict_logits(trained, True)
        - retrain_and_predict_logits(trained, False)
    )[:, :-1]
    assert np.abs(logit_shift).mean() > 0.05
    assert (
        np.corrcoef((bias - bias.mean(axis=0)).ravel(), logit_shift.ravel())[0, 1] > 0.3
    )


def test_outliers_are_not_clipped(trained):
    network = step_workflow.load_step_network(trained.open(step_workflow.STEP_MODEL))
    outliers = F.explode(
        F.array(*(network.scaler.unscaled("bmi", F.lit(z)) for z in (7, 70)))
    )
    steps = trained.open(PREPROCESSED).table("x").limit(1).withColumn("bmi", outliers)
    assert len({row.time_pred for row in network.predict(steps).collect()}) == 2


def test_every_step_has_valid_prediction(spark, folder):
    expected = keyed(run_sql(f"{WITH_STEPS} FROM flags", folder), *STEP_KEY)
    actual = keyed(step_model_train(spark, folder), *STEP_KEY)
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert len(row["probabilities"]) == len(expected[key]["target_flags"])
        assert all(0 <= p <= 1 for p in row["probabilities"]) and np.isfinite(
            row["time_pred"]
        )


def test_training_validates_inputs(spark, awkward, store):
    preprocess_records(read_records(spark, awkward), store, keep_step_time=True)
    with pytest.raises(FileNotFoundError, match="adjusted_effects"):
        step_workflow.train_step_model(store)

    unscaled_config = StepTraining(n_epochs=1, use_scaled_time=False)
    network = step_workflow.load_step_network(
        step_workflow.train_step_model(store, unscaled_config, use_effect_bias=False)
    )
    assert (
        "step_time" not in network.numeric and not network.weights["effect_bias"].any()
    )

    with store.update(PREPROCESSED) as draft:
        draft.write("y", draft.table("y").where("step != 2"))
    with pytest.raises(ValueError, match="don't line up.*'y'"):
        step_workflow.train_step_model(store, unscaled_config, use_effect_bias=False)
