"""Test the distributed regressions and their queries against dense single-model reference fits."""

from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from stepflow import sizing
from stepflow.domain import NAMED_FEATURES, STEP_KEY, TIME_CONTEXT
from stepflow.plans.named_features import NamedFeatureSteps
from stepflow.queries import step_models, step_scores
from stepflow.queries.inputs import read_records
from stepflow.queries.records_sql import ALL_FEATURES, DRUG_VOCABULARY, WITH_STEPS
from stepflow.queries.step_scores_sql import STEP_RELEVANCE_BIAS, WITH_ENTRIES
from tests.support import assert_same_rows, rows_of, run_sql, settings


def fit_reference_logistic_regression(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized model by damped Newton steps; return coefficients, intercept last."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    coef = np.zeros(x.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-x @ coef))
        step = np.linalg.solve(
            (x.T * p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ coef
        )
        coef -= step / max(1, 2 * np.abs(step).max())
        if np.abs(step).max() < 1e-10:
            return coef
    raise AssertionError("the dense fit did not converge")


class DenseStepMatrices:
    """Dense step matrices built from the reference SQL, with reference models fitted on them."""

    def __init__(self, folder: str):
        self.drugs = sorted(run_sql(DRUG_VOCABULARY, folder)["drug"].to_pylist())
        steps_sql = f"""{WITH_STEPS}
            FROM steps JOIN cleaned USING (record_id) JOIN flags USING (record_id, step)"""
        self.steps = (
            run_sql(steps_sql, folder).to_pandas().set_index(STEP_KEY, drop=False)
        )
        shape = len(self.steps), len(self.drugs)
        self.previous = np.array(self.steps["prev_flags"].tolist()).reshape(shape)
        self.given = dict(
            zip(
                self.drugs,
                np.array(self.steps["target_flags"].tolist()).reshape(shape).T,
            )
        )
        self.learnable = [
            drug for drug, y in self.given.items() if 2 <= y.sum() < len(y)
        ]
        values = self.steps[[*ALL_FEATURES, *TIME_CONTEXT]].astype(float)
        self.z = (values - values.mean()) / values.std(ddof=0).where(
            values.nunique() > 1, np.inf
        )

        self.effects = pd.DataFrame(0.0, list(NAMED_FEATURES), self.drugs)
        for feature in NAMED_FEATURES:
            for drug in self.learnable:
                inputs = np.column_stack([self.z[feature], self.previous])
                self.effects.loc[feature, drug] = fit_reference_logistic_regression(
                    inputs, self.given[drug]
                )[0]

        inputs = np.column_stack([self.z, self.previous])
        self.terms = [
            *self.z.columns,
            *(f"prev:{drug}" for drug in self.drugs),
            "intercept",
        ]
        self.design = np.column_stack([inputs, np.ones(len(inputs))])
        self.drug_models = {
            drug: fit_reference_logistic_regression(inputs, self.given[drug])
            for drug in self.learnable
        }
        ridge_penalty = np.eye(len(self.terms))[:-1]
        targets = np.append(
            self.steps["step_time_scaled"], np.zeros(len(ridge_penalty))
        )
        self.time_model = np.linalg.lstsq(
            np.vstack([self.design, ridge_penalty]), targets
        )[0]

    def effect_rows(self) -> list[dict]:
        return [
            {
                "feature": feature,
                "drug": drug,
                "n_positive": int(y.sum()),
                "effect": self.effects.at[feature, drug],
            }
            for feature in NAMED_FEATURES
            for drug, y in self.given.items()
        ]

    def biased_entries(self, folder: str) -> pd.DataFrame:
        entries = run_sql(f"{WITH_ENTRIES} FROM entries", folder).to_pandas()
        step_index = pd.MultiIndex.from_frame(entries[STEP_KEY])
        effects = self.effects.T.reindex(entries["drug"], fill_value=0.0).to_numpy()
        for name, values in (("bias", self.steps), ("standardized_bias", self.z)):
            entries[name] = 0.1 * (
                values[list(NAMED_FEATURES)].reindex(step_index).to_numpy() * effects
            ).sum(axis=1)
        return entries


get_dense_step_matrices = cache(DenseStepMatrices)


def test_reference_logistic_regression_matches_mllib(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 2))
    y = (x[:, 0] + rng.normal(size=200) > 0.5).astype(float)
    train_df = spark.createDataFrame(
        [(Vectors.dense(row), float(label)) for row, label in zip(x, y)],
        ["features", "label"],
    )
    model = LogisticRegression(
        regParam=1 / len(y), standardization=False, tol=1e-12
    ).fit(train_df)
    assert fit_reference_logistic_regression(x, y) == pytest.approx(
        [*model.coefficients, model.intercept], abs=1e-5
    )


def test_adjusted_effects(spark, folder):
    actual_df = step_models.adjusted_effects_build(spark, folder)
    assert_same_rows(
        rows_of(actual_df), get_dense_step_matrices(folder).effect_rows(), 1e-7
    )


def test_effects_are_invariant_to_drug_batching_and_task_count(spark, awkward):
    with settings(spark, {sizing.MAX_MODEL_CELLS: 20_000, sizing.MAX_TASK_ROWS: 25}):
        actual_df = NamedFeatureSteps(read_records(spark, awkward)).effects()
    assert_same_rows(
        rows_of(actual_df), get_dense_step_matrices(awkward).effect_rows(), 1e-7
    )


def test_missing_named_feature_has_zero_effect_and_relevance(spark, awkward):
    feature_steps = NamedFeatureSteps(read_records(spark, awkward).drop("severity"))
    expected = [
        row | {"effect": 0.0} if row["feature"] == "severity" else row
        for row in get_dense_step_matrices(awkward).effect_rows()
    ]
    assert_same_rows(rows_of(feature_steps.effects()), expected, 1e-7)
    relevance = rows_of(
        feature_steps.relevance()
        .where("feature = 'severity'")
        .select("n_steps", "relevance")
    )
    assert relevance == [{"n_steps": 0, "relevance": 0.0}] * len(
        get_dense_step_matrices(awkward).drugs
    )


def test_top_effects(spark, folder):
    effects = get_dense_step_matrices(folder).effects
    expected = [
        {
            "drug": drug,
            "rank_no": rank_no,
            "feature": feature,
            "effect": effects.at[feature, drug],
        }
        for drug in effects
        for rank_no, feature in enumerate(
            effects[drug].abs().nlargest(3).index, start=1
        )
        if abs(effects.at[feature, drug]) > 0.01
    ]
    assert_same_rows(
        rows_of(step_models.top_adjusted_effects(spark, folder)), expected, 1e-7
    )


def test_effect_bias(spark, folder):
    entries = get_dense_step_matrices(folder).biased_entries(folder)
    expected = entries.assign(adjusted_logit=entries["logit"] + entries["bias"]).drop(
        columns=["logit", "is_true"]
    )
    assert_same_rows(
        rows_of(step_scores.step_effect_bias(spark, folder)),
        expected.to_dict("records"),
        1e-6,
    )


def test_bias_comparison(spark, folder):
    relevance = run_sql(STEP_RELEVANCE_BIAS, folder).to_pandas()
    entries = (
        get_dense_step_matrices(folder)
        .biased_entries(folder)
        .merge(relevance, on=[*STEP_KEY, "drug"])
    )
    variants = {
        "none": entries["logit"],
        "effect": entries["logit"] + entries["bias"],
        "effect_standardized": entries["logit"] + entries["standardized_bias"],
        "relevance": entries["adjusted_logit"],
    }
    expected = []
    for variant, logits in variants.items():
        indicators = entries.assign(
            both=(logits >= 0) & entries["is_true"],
            either=(logits >= 0) | entries["is_true"],
            predicted=logits >= 0,
        )
        step_counts = indicators.groupby(STEP_KEY)[
            ["both", "either", "predicted"]
        ].sum()
        metrics = {
            "log_loss": (np.logaddexp(0, logits) - entries["is_true"] * logits).mean(),
            "jaccard": (
                step_counts["both"] / step_counts["either"].clip(lower=1)
            ).mean(),
            "avg_predicted": step_counts["predicted"].mean(),
        }
        expected.append(
            {"variant": variant, "n_steps": len(step_counts)}
            | (metrics if len(step_counts) else dict.fromkeys(metrics))
        )
    assert_same_rows(
        rows_of(step_scores.step_bias_comparison(spark, folder)), expected, 1e-6
    )


def test_drug_models(spark, folder):
    dense = get_dense_step_matrices(folder)
    expected = [
        {"drug": drug, "term": term, "coef": coef}
        for drug, model in dense.drug_models.items()
        for term, coef in zip(dense.terms, model)
    ]
    assert_same_rows(
        rows_of(step_models.drug_logistic_fit(spark, folder)), expected, 1e-6
    )


def test_time_model(spark, folder):
    dense = get_dense_step_matrices(folder)
    expected = [
        {"term": term, "coef": coef}
        for term, coef in zip(dense.terms, dense.time_model)
    ]
    assert_same_rows(
        rows_of(step_models.step_time_ridge_fit(spark, folder)), expected, 1e-8
    )


def test_batch_scoring_with_stored_models(spark, folder):
    dense = get_dense_step_matrices(folder)
    predicted_days = (
        dense.design @ dense.time_model * dense.steps["step_time"].std(ddof=0)
        + dense.steps["step_time"].mean()
    )
    expected = [
        dict(
            zip(STEP_KEY, key),
            drug=drug,
            is_true=bool(y),
            probability=1 / (1 + np.exp(-logit)),
            time_pred=time_pred,
        )
        for drug, model in dense.drug_models.items()
        for key, y, logit, time_pred in zip(
            dense.steps.index.tolist(),
            dense.given[drug],
            dense.design @ model,
            predicted_days,
        )
    ]
    assert_same_rows(
        rows_of(step_models.step_batch_scoring(spark, folder)), expected, 1e-6
    )
