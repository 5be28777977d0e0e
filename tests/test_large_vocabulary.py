"""Tests for Hessian-free regression over thousands of drugs. All drugs and steps are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from stepflow import sizing
from stepflow.models import regression
from stepflow.models.sparse_rows import (
    SparseRows,
    conjugate_gradients,
    build_preconditioner,
)
from stepflow.plans import linear_models
from stepflow.plans.named_features import NamedFeatureSteps
from stepflow.queries.inputs import read_records
from stepflow.sources.tables import literal_table
from tests.support import assert_same_rows, keyed, rows_of, settings
from tests.test_regressions import get_dense_step_matrices


def test_sparse_products_and_conjugate_gradients_match_dense_reference():
    rng = np.random.default_rng(0)
    active_indices = [rng.permutation(9)[: rng.integers(4)] for _ in range(40)]
    rows = SparseRows.of(pa.array(active_indices), 9, rng.normal(size=(40, 2)))
    x = rows.dense()
    weights = rng.random((3, 40))
    targets = rng.normal(size=(3, 12))
    assert rows.outputs(targets) == pytest.approx(targets @ x.T)
    assert rows.weighted_sums(weights) == pytest.approx(weights @ x)

    targets[2] = 0
    systems = x.T @ (weights[:, :, None] * x) + np.diag([1] * 11 + [0])
    solutions, is_converged = conjugate_gradients(
        lambda directions, _: (systems @ directions[..., None])[..., 0],
        build_preconditioner(**rows.gram_outline(weights)),
        targets,
        tolerance=1e-12,
    )
    assert is_converged.all()
    assert solutions == pytest.approx(
        np.linalg.solve(systems, targets[..., None])[..., 0]
    )


def test_hessian_free_models_match_dense_reference(spark, awkward, store):
    dense = get_dense_step_matrices(awkward)
    records_df = read_records(spark, awkward)
    with settings(spark, {sizing.MAX_MODEL_CELLS: len(dense.terms) ** 2 - 1}):
        output = linear_models.fit_linear_models(records_df, store)
    models = keyed(output.table("drug_models").where("is_converged"), "drug", "term")
    for drug, expected in dense.drug_models.items():
        actual = [models[drug, term]["coef"] for term in dense.terms]
        assert actual == pytest.approx(expected, abs=1e-6)
    time_model = keyed(output.table("time_model").where("is_converged"), "term")
    actual = [time_model[term]["coef"] for term in dense.terms]
    assert actual == pytest.approx(dense.time_model, abs=1e-8)

    unbatched_rows = rows_of(
        linear_models.score_records(records_df, store).table("predictions")
    )
    with settings(spark, {sizing.MAX_MODEL_CELLS: 5 * len(dense.terms)}):
        batched_df = linear_models.score_records(records_df, store).table("predictions")
    assert_same_rows(rows_of(batched_df), unbatched_rows)


def test_hessian_free_adjusted_effects_match_dense_reference(spark, awkward):
    feature_steps = NamedFeatureSteps(read_records(spark, awkward))
    with settings(spark, {sizing.MAX_MODEL_CELLS: 3000}):
        effects_df = feature_steps.effects()
    assert_same_rows(
        rows_of(effects_df), get_dense_step_matrices(awkward).effect_rows(), 1e-7
    )


def test_model_reports_non_convergence_at_iteration_limit(
    spark, awkward, store, monkeypatch
):
    monkeypatch.setattr(regression, "MAX_ITERATIONS", 1)
    output = linear_models.fit_linear_models(
        read_records(spark, awkward), store, ("drug_models",)
    )
    assert {row["is_converged"] for row in rows_of(output.table("drug_models"))} == {
        False
    }


def test_fit_converges_with_five_thousand_drugs(spark, store):
    """Every record has one of 5,000 drugs, followed by one of 40 common ones."""
    pairs = [(f"D{i:04}", f"D{i % 40:04}") for i in range(5000)]
    rows = [(i, "", "-".join(pair), f"{i % 7}+3", None) for i, pair in enumerate(pairs)]
    columns = "padmno STRING, drug_sequence STRING, drug_time STRING, drug_path STRING"
    records_df = literal_table(spark, rows, f"record_id BIGINT, {columns}").coalesce(2)
    models = (
        linear_models.fit_linear_models(records_df, store)
        .table("drug_models")
        .toPandas()
    )
    assert len(models) == 40 * 5004 and models["is_converged"].all()

    # At the optimum, an indicator's coefficient equals the sum of residuals where it is set.
    predictions_df = linear_models.score_records(records_df, store).table("predictions")
    residuals = predictions_df.selectExpr(
        "*", "int(is_true) - probability AS error"
    ).toPandas()
    assert residuals.groupby("drug")["error"].sum().abs().max() < 1e-5
    residual_matrix = residuals.query("step == 1").pivot(
        index="drug", columns="record_id", values="error"
    )
    coefficients = models.pivot(index="drug", columns="term", values="coef").filter(
        like="prev:"
    )
    assert np.abs(coefficients.to_numpy() - residual_matrix.to_numpy()).max() < 1e-6
