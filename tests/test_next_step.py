"""Tests for next-step recommendations from stored models, using synthetic new records."""

from datetime import datetime

import numpy as np
import pytest

from stepflow.plans import linear_models
from stepflow.queries import step_models
from stepflow.queries.inputs import read_records
from stepflow.queries.records_sql import (
    ALL_FEATURES,
    TEXT_FEATURES,
    WITH_STEPS,
    present,
)
from stepflow.sources.csv_export import write_export
from stepflow.sources.store import Store
from tests.awkward_tables import write_tables
from tests.support import assert_same_rows, keyed, rows_of, run_sql
from tests.test_regressions import DenseStepMatrices

HISTORY_FILTER = "(discharged_at < '2024-01-01') IS TRUE"
FEATURE_SELECT_SQL = ", ".join(f"{present(name)} AS {name}" for name in ALL_FEATURES)


def compute_expected_recommendations(
    history_dir: str, new_records: list[dict]
) -> list[dict]:
    dense = DenseStepMatrices(history_dir)
    train_features = run_sql(
        f"SELECT {FEATURE_SELECT_SQL} FROM treatment_records", history_dir
    ).to_pandas()
    inputs = dense.steps[dense.z.columns].astype(float)
    means = inputs.mean()
    scales = inputs.std(ddof=0).where(inputs.nunique() > 1, 1.0)
    days = dense.steps["step_time"]
    expected = []
    for record in new_records:
        previous_drugs, times, values = set(record["drugs"][-1]), record["times"], []
        n_unseen = len(previous_drugs - set(dense.drugs))
        for name in ALL_FEATURES:
            if name in TEXT_FEATURES:
                categories = sorted(set(train_features[name].fillna("Unknown")))
                category = record[name] or "Unknown"
                values.append(
                    categories.index(category)
                    if category in categories
                    else means[name]
                )
                n_unseen += category not in categories
            else:
                fill_value = (
                    train_features[name].median()
                    if train_features[name].count()
                    else 0.0
                )
                values.append(fill_value if record[name] is None else record[name])
        z = (np.array([*values, len(times), times[-1], sum(times)]) - means) / scales
        x = np.array([*z, *(drug in previous_drugs for drug in dense.drugs), 1])
        base_row = {
            "record_id": record["record_id"],
            "step": len(times),
            "n_unseen": n_unseen,
        }
        base_row["time_pred"] = x @ dense.time_model * days.std(ddof=0) + days.mean()
        for drug, model in dense.drug_models.items():
            p = 1 / (1 + np.exp(-x @ model))
            expected.append(
                base_row | dict(drug=drug, probability=p, recommended=bool(p >= 0.5))
            )
    return expected


@pytest.fixture(scope="module")
def fitted(spark, awkward, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("fitted")))
    linear_models.fit_linear_models(read_records(spark, awkward), store)
    return store


def test_query_matches_models_trained_without_new_records(spark, awkward, tmp_path):
    records = rows_of(run_sql("FROM treatment_records", awkward))
    unseen_features = {"sex": "never seen", "home_district": "nor this", "age": 40.0}
    records += [
        {"record_id": 1, "drug_sequence": "Old-New*A*New*Newer", "drug_time": "400+-3"}
        | unseen_features,
        {"record_id": 2, "drug_sequence": "A-*", "drug_time": "1+2"},
        records[0] | {"record_id": 3, "discharged_at": datetime(2024, 1, 1)},
    ]
    folder = write_tables(tmp_path / "all", {"treatment_records": records})
    historical_records = rows_of(
        run_sql(f"FROM treatment_records WHERE {HISTORY_FILTER}", folder)
    )
    new_records_sql = f"""{WITH_STEPS} SELECT record_id, drugs, times, {FEATURE_SELECT_SQL} FROM parsed
        WHERE reason IS NULL AND NOT ({HISTORY_FILTER})"""
    expected = compute_expected_recommendations(
        write_tables(tmp_path / "earlier", {"treatment_records": historical_records}),
        rows_of(run_sql(new_records_sql, folder)),
    )
    assert {row["n_unseen"] for row in expected if row["record_id"] == 1} == {4}
    assert_same_rows(
        rows_of(step_models.next_step_recommend(spark, folder)), expected, 1e-6
    )


def test_export_is_scored_per_record_without_modifying_stored_models(
    spark, fitted, tmp_path
):
    histories = [("A-a", "2+5"), ("A-a-A", "2+5+9"), ("A-a", "2"), ("Huge", "999999")]
    rows = [
        {
            "record_id": record_id,
            "drug_sequence": drugs,
            "drug_time": days,
            "sex": "007",
        }
        for record_id, (drugs, days) in enumerate(histories)
    ]
    records = read_records(
        spark, write_tables(tmp_path / "new", {"treatment_records": rows})
    )
    write_export(records, str(tmp_path / "export"))
    original_manifest = fitted.open(linear_models.LINEAR_MODELS).manifest

    export_result = linear_models.recommend_for_export(str(tmp_path / "export"), fitted)
    assert fitted.open(linear_models.LINEAR_MODELS).manifest == original_manifest
    assert rows_of(export_result.table("rejected")) == [
        {"record_id": 2, "row_index": 2, "reason": "length mismatch: seq=2, time=1"}
    ]
    # Record 1 extends record 0 by one step, so scoring it alone must give the same predictions.
    actual = keyed(
        export_result.table("recommendations").where("record_id = 0"), "drug"
    )
    single_record_result = linear_models.score_records(
        records.where("record_id = 1"), fitted
    )
    expected = keyed(
        single_record_result.table("predictions").where("step = 2"), "drug"
    )
    assert actual.keys() == expected.keys() and actual["A"]["n_unseen"] == 0
    for column in ("step", "probability", "time_pred"):
        assert [actual[drug][column] for drug in expected] == pytest.approx(
            [row[column] for row in expected.values()]
        )


def test_missing_features_are_listed_in_error(spark, awkward, fitted):
    with pytest.raises(ValueError, match="lack the features age, sex"):
        linear_models.recommend_next_steps(
            read_records(spark, awkward).drop("sex", "age"), fitted
        )


def test_returns_no_recommendations_without_historical_records(spark, tmp_path):
    new_records = [{"record_id": 1, "drug_sequence": "A", "drug_time": "1"}]
    folder = write_tables(tmp_path, {"treatment_records": new_records})
    assert step_models.next_step_recommend(spark, folder).isEmpty()
