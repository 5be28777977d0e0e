"""Tests for backtesting and drift detection with stored models. All records are synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from stepflow.plans.linear_models import (
    LINEAR_MODELS,
    fit_linear_models,
    recommend_next_steps,
)
from stepflow.plans.model_monitoring import backtest_next_steps, measure_drift
from stepflow.queries import step_models
from stepflow.queries.records_sql import WITH_STEPS
from stepflow.sources.store import Store
from stepflow.sources.tables import literal_table
from tests.support import assert_same_rows, keyed, rows_of, run_sql

# The two feature names collide with columns that the jobs generate internally.
RECORD_SCHEMA = """record_id BIGINT, padmno STRING, drug_path STRING,
    drug_sequence STRING, drug_time STRING, outcome STRING, place DOUBLE"""
REFERENCE_ROWS = [
    ("A-A*B-B", "1+2+3", "home", 1.0),
    ("B-B-C", "4+1+2", "home", 3.0),
    ("A-C-C", "2+2+9", "ward", 1.0),
    ("C-A*B-A", "5+3+1", "ward", 3.0),
]
NEW_ROWS = [
    ("A-A*A-B*New-New", "1+4+2+7", "home", 3.0),
    ("B*C-C*B-*-*", "3+3+1+1", "abroad", None),
    ("Once", "5", None, 12.0),
]
METRICS = (
    "jaccard",
    "set_precision",
    "set_recall",
    "exact_share",
    "mean_drugs",
    "days_error",
)


def create_records_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return literal_table(
        spark, [(i, "7", None, *row) for i, row in enumerate(rows)], RECORD_SCHEMA
    )


def measure(predicted: set, prescribed: set, days_error: float) -> list[float]:
    denominator_sets = (predicted | prescribed, predicted, prescribed)
    ratios = [
        len(predicted & prescribed) / max(len(drugs), 1) for drugs in denominator_sets
    ]
    return [*ratios, predicted == prescribed, len(predicted), abs(days_error)]


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("fitted")))
    fit_linear_models(create_records_df(spark, REFERENCE_ROWS), store)
    return store


def test_backtest_matches_recommendations_for_each_record_prefix(
    spark, fitted, as_if_huge
):
    prefixes, transitions = [], []
    for sequence, days, *features in NEW_ROWS:
        combos, times = sequence.split("-"), days.split("+")
        drugs = [set(combo.split("*")) - {""} for combo in combos]
        for step in range(1, len(combos)):
            prefixes.append(
                ("-".join(combos[:step]), "+".join(times[:step]), *features)
            )
            transitions.append(
                (*drugs[step - 1 : step + 1], *map(int, times[step - 1 : step + 1]))
            )
    output = recommend_next_steps(create_records_df(spark, prefixes), fitted)
    recommendations = rows_of(output.table("recommendations"))
    expected = defaultdict(list)
    for record_id, (previous_drugs, prescribed, previous_days, days) in enumerate(
        transitions
    ):
        record_rows = [row for row in recommendations if row["record_id"] == record_id]
        predictions = {("repeat_last", None): (previous_drugs, previous_days)}
        for threshold in (0.0, 0.35, 0.5):
            predicted = {
                row["drug"] for row in record_rows if row["probability"] >= threshold
            }
            predictions["model", threshold] = predicted, record_rows[0]["time_pred"]
        for situation in (
            "all",
            "continued" if previous_drugs == prescribed else "changed",
        ):
            for method_key, (predicted, predicted_days) in predictions.items():
                expected[situation, *method_key].append(
                    measure(predicted, prescribed, predicted_days - days)
                )

    records_df = create_records_df(spark, [*NEW_ROWS, ("A-B", "1", "home", 1.0)])
    report_df = backtest_next_steps(records_df, fitted, [0.5, 0, 0.35, 0.5]).table(
        "report"
    )
    actual = keyed(report_df, "situation", "method", "threshold")
    assert actual.keys() == expected.keys()
    for key, step_metrics in expected.items():
        assert actual[key]["n_steps"] == len(step_metrics)
        assert [actual[key][name] for name in METRICS] == pytest.approx(
            np.mean(step_metrics, axis=0)
        )


def test_backtest_rejects_out_of_range_threshold(spark, fitted):
    with pytest.raises(ValueError, match="between 0 and 1"):
        backtest_next_steps(create_records_df(spark, NEW_ROWS), fitted, [50])


def test_backtest_query_covers_non_initial_steps_of_new_records(
    spark, small_tables, no_patients
):
    report = step_models.next_step_backtest(spark, small_tables).toPandas()
    expected_steps_sql = f"""{WITH_STEPS} FROM steps JOIN parsed USING (record_id)
        WHERE step > 0 AND (discharged_at < '2024-01-01') IS NOT TRUE"""
    overall = report.query("situation == 'all'").sort_values("threshold")
    assert set(overall["n_steps"]) == {len(run_sql(expected_steps_sql, small_tables))}
    assert overall.query("method == 'model'")["set_recall"].is_monotonic_decreasing
    assert step_models.next_step_backtest(spark, no_patients).isEmpty()


def test_drift_reports_unseen_values_and_z_scores_from_training_stats(spark, fitted):
    initial_manifest = fitted.open(LINEAR_MODELS).manifest
    output = measure_drift(
        create_records_df(spark, [*NEW_ROWS, ("New-Lost", "1", "abroad", 99.0)]), fitted
    )
    assert fitted.open(LINEAR_MODELS).manifest == initial_manifest
    assert {tuple(row) for row in output.table("unseen_values").collect()} == {
        ("outcome", "abroad", 2, 1),
        ("outcome", "Unknown", 1, 2),
        ("drug_sequence", "New", 2, 0),
        ("drug_sequence", "Once", 1, 2),
        ("drug_sequence", "Lost", 1, 3),
    }
    shifts = {row.feature: row[1:] for row in output.table("input_shifts").collect()}
    z_scores = [1] * 4 + [0] * 4 + [10]
    assert shifts["place"] == pytest.approx(
        (9, 0, 1, np.mean(z_scores), np.std(z_scores))
    )
    assert shifts["outcome"] == pytest.approx((9, 5, 0, -1, 0))


def test_no_drift_on_training_data_without_categorical_features(spark, store):
    records_df = create_records_df(spark, REFERENCE_ROWS).drop("outcome")
    fit_linear_models(records_df, store, tables=())
    output = measure_drift(records_df, store)
    assert output.table("unseen_values").isEmpty()
    shifts = output.table("input_shifts").select("mean_z", "std_z").collect()
    assert np.array(shifts) == pytest.approx(np.array([[0, 1]] * 4))
