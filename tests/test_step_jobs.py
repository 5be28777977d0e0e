"""Test the outputs and the rerun and resume behavior of the treatment record jobs."""

import csv
from dataclasses import replace
from math import ceil
from pathlib import Path

import pytest

from stepflow.domain import STEP_KEY
from stepflow.models.step_network import StepTraining
from stepflow.operators import step_scores
from stepflow.operators.features import UNSEEN_CATEGORY_CODE, Scaler
from stepflow.operators.steps import STEP_COLUMNS
from stepflow.plans import csv_handover, preprocess, step_table, step_workflow
from stepflow.plans.preprocess import PREPROCESSED, StepEncoder
from stepflow.queries import records_sql, step_models_sql
from stepflow.queries.inputs import read_records
from stepflow.sources.csv_export import write_export
from stepflow.sources.tables import literal_table
from tests.support import assert_matches_sql, assert_same_rows, keyed, rows_of, run_sql

FAST_TRAINING_CONFIG = StepTraining(n_epochs=1)


@pytest.fixture
def records(spark, awkward):
    return read_records(spark, awkward)


@pytest.fixture
def export(records, tmp_path) -> str:
    write_export(records, str(tmp_path / "export"))
    return str(tmp_path / "export")


def test_every_record_is_either_accepted_or_rejected(records, store):
    validated = preprocess.screen_records(records, store)
    id_dfs = [
        validated.table(name).select("record_id") for name in ("accepted", "rejected")
    ]
    assert_same_rows(
        rows_of(id_dfs[0].union(id_dfs[1])), rows_of(records.select("record_id"))
    )
    assert validated.table("accepted").exceptAll(records).isEmpty()


def test_preprocessing_writes_all_outputs_and_overwrites_previous_run(
    records, export, awkward, store
):
    preprocess.preprocess_records(records.filter("drug_sequence = 'A*A*a'"), store)
    preprocess.preprocess_export(export, store)
    output = store.open(PREPROCESSED)

    steps = output.table("steps")
    assert_matches_sql(
        steps.select(*STEP_COLUMNS, "step_time_scaled"),
        records_sql.STORED_STEPS,
        awkward,
    )
    assert_matches_sql(output.table("rejected"), records_sql.RECORD_QUARANTINE, awkward)
    assert_matches_sql(
        output.table("category_mappings"), records_sql.CATEGORY_MAPPINGS, awkward
    )
    flags = (
        output.table("y")
        .join(output.table("x"), STEP_KEY)
        .select(*STEP_KEY, "target_flags", "prev_flags")
    )
    assert_matches_sql(flags, records_sql.STEP_MULTIHOT, awkward)
    for name, column in (
        ("time", "step_time"),
        ("time_scaled", "step_time_scaled"),
        ("groups", "padmno"),
    ):
        assert_same_rows(
            rows_of(output.table(name)), rows_of(steps.select(*STEP_KEY, column))
        )

    roles = output.document("column_roles")
    cleaned_sql = f"{records_sql.WITH_STEPS} SELECT step, cleaned.* FROM steps JOIN cleaned USING (record_id)"
    assert_matches_sql(
        output.table("x").select("step", "record_id", *roles["clinical"]),
        cleaned_sql,
        awkward,
    )
    assert not {"step_time", roles["id"], roles["reserved_path"]} & set(
        output.table("x").columns
    )
    drugs = sorted(run_sql(records_sql.DRUG_VOCABULARY, awkward)["drug"].to_pylist())
    assert output.document("drug_vocabulary") == roles["targets"]["elements"] == drugs
    days = Scaler(**output.document("time_scaler")).unscaled(
        "step_time", steps["step_time_scaled"]
    )
    assert all(
        a == pytest.approx(b, abs=1e-9)
        for a, b in steps.select(days, "step_time").collect()
    )


def test_csv_outputs_are_readable_without_spark(export, awkward, store):
    output = preprocess.preprocess_export_to_csv(export, store)
    labels = preprocess.flag_labels("target_flags", output.document("drug_vocabulary"))
    actual = {}
    for part_path in Path(output.path, "y").glob("*.csv"):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            for csv_row in csv.DictReader(csv_file):
                actual[int(csv_row["record_id"]), int(csv_row["step"])] = [
                    int(csv_row[label]) for label in labels
                ]
    expected = keyed(run_sql(records_sql.STEP_MULTIHOT, awkward), *STEP_KEY)
    assert actual == {key: row["target_flags"] for key, row in expected.items()}
    assert {
        output.table(name).count() for name in ("steps", "x", "time", "groups")
    } == {len(expected)}
    assert output.table("x").filter("gene_score IS NOT NULL").isEmpty()


def test_stored_encoder_handles_unseen_categories_and_drugs(records, store):
    encoder = StepEncoder.load(preprocess.preprocess_records(records, store))
    unseen_df = records.filter("drug_sequence = 'A*A*a'").selectExpr(
        "* EXCEPT (sex, drug_sequence)",
        "'never seen' AS sex",
        "'A*Brand new' AS drug_sequence",
    )
    step = encoder.steps(unseen_df).first()
    assert (step.sex, step.drug_nos) == (
        UNSEEN_CATEGORY_CODE,
        [encoder.drugs.index("A")],
    )


def test_workflow_resumes_and_rebuilds_only_stale_stages(export, awkward, store):
    def get_run_ids() -> list[str | None]:
        return [
            version and version.run_id
            for version in map(store.latest, step_workflow.STAGES)
        ]

    step_workflow.run_step_workflow(
        export, store, FAST_TRAINING_CONFIG, until=step_workflow.STEP_RELEVANCE
    )
    partial_run_ids = get_run_ids()
    assert partial_run_ids[2:] == [None, None]
    with pytest.raises(KeyboardInterrupt), store.replace(
        step_workflow.ADJUSTED_EFFECTS
    ) as draft:
        draft.write("effects", store.spark.range(1))
        raise KeyboardInterrupt

    step_workflow.run_step_workflow(export, store, FAST_TRAINING_CONFIG)
    completed_run_ids = get_run_ids()
    assert completed_run_ids[:2] == partial_run_ids[:2] and all(completed_run_ids)

    summary = step_workflow.workflow_summary(store).first()
    steps = run_sql(records_sql.STORED_STEPS, awkward)
    n_groups = len(steps["padmno"].unique())
    assert summary.n_records == len(run_sql("FROM treatment_records", awkward))
    assert (summary.n_steps, summary.n_groups, summary.n_validation_groups) == (
        len(steps),
        n_groups,
        ceil(n_groups / 5),
    )
    relevance = run_sql(step_models_sql.STEP_RELEVANCE_BUILD, awkward)[
        "relevance"
    ].to_numpy()
    assert summary.relevance_sum == pytest.approx(relevance.sum())

    step_workflow.run_step_workflow(
        export, store, replace(FAST_TRAINING_CONFIG, n_hidden=4)
    )
    assert (
        get_run_ids()[:3] == completed_run_ids[:3]
        and get_run_ids()[3] != completed_run_ids[3]
    )

    next(Path(export).glob("*.csv")).touch()
    step_workflow.run_step_workflow(
        export, store, FAST_TRAINING_CONFIG, until=PREPROCESSED
    )
    with pytest.raises(ValueError, match="earlier preprocessing"):
        step_workflow.train_step_model(store, FAST_TRAINING_CONFIG)


def test_overlapping_exports_are_upserted_idempotently(records, awkward, store):
    def collect_steps(version) -> list:
        return rows_of(step_table.read_steps(version))

    first_df = records.filter("NOT severity <=> 1")
    second_df = records.filter("NOT severity <=> 2")
    step_table.load_export(first_df, 1, store)
    loaded = step_table.load_export(second_df, 2, store)
    reloaded = step_table.load_export(second_df, 2, store)

    steps = step_table.read_steps(reloaded)
    assert_matches_sql(
        steps.select(*STEP_COLUMNS, "step_time_scaled"),
        records_sql.STORED_STEPS,
        awkward,
    )
    assert_matches_sql(
        reloaded.table("vocabulary"), records_sql.DRUG_VOCABULARY, awkward
    )
    assert_matches_sql(
        step_table.read_quarantine(reloaded),
        f"SELECT record_id, reason FROM ({records_sql.RECORD_QUARANTINE})",
        awkward,
    )
    assert {
        (row["first_export"], row["last_export"]) for row in collect_steps(loaded)
    } == {(1, 1), (1, 2), (2, 2)}
    assert_same_rows(collect_steps(reloaded), collect_steps(loaded))


def load_synthetic_export(
    store, folder: Path, export_no: int, csv_body: str, has_ids: bool = True
) -> tuple:
    """Load synthetic CSV rows as an export and return the steps and quarantined record IDs."""
    path = folder / f"export-{export_no}.csv"
    path.write_text(
        "record_id," * has_ids + "PADMNO,drug.sequence,drug.time,drug.path\n" + csv_body
    )
    loaded = step_table.load_csv_export(str(path), export_no, store)
    columns = ("padmno", "step", "drug_list", "first_export", "last_export")
    steps = sorted(map(tuple, step_table.read_steps(loaded).select(*columns).collect()))
    return steps, [
        row.record_id for row in step_table.read_quarantine(loaded).collect()
    ]


def test_exports_without_ids_never_overwrite_each_other(store, tmp_path):
    load_synthetic_export(store, tmp_path, 1, "P1,A-B,1+2,\nP2,C,3,\n", has_ids=False)
    for _ in range(2):
        steps, _ = load_synthetic_export(store, tmp_path, 2, "P3,D,4,\n", has_ids=False)
        assert [step[:3] for step in steps] == [
            ("P1", 0, "A"),
            ("P1", 1, "B"),
            ("P2", 0, "C"),
            ("P3", 0, "D"),
        ]


def test_correction_replaces_entire_record_in_steps_and_quarantine(store, tmp_path):
    original = "1,P1,A-B-C,1+2+3,\n2,P2,A-B,1,\n3,P3,C,1,\n4,P4,A,1,\n"
    corrected = "1,P1,A,1,\n2,P2,B,1,\n3,P3,C,,\n4,P4,A-D,1+1,\n"
    steps = [
        ("P1", 0, "A", 1, 2),
        ("P2", 0, "B", 2, 2),
        ("P4", 0, "A", 1, 2),
        ("P4", 1, "D", 2, 2),
    ]
    assert load_synthetic_export(store, tmp_path, 1, original)[1] == [2]
    assert load_synthetic_export(store, tmp_path, 2, corrected) == (steps, [3])
    assert load_synthetic_export(store, tmp_path, 1, original) == (steps, [3])


def test_csv_headers_preserve_drug_names_differing_only_by_case(
    records, store, tmp_path
):
    drugs = preprocess.preprocess_records(records, store).document("drug_vocabulary")
    csv_handover.export_preprocessed(store, str(tmp_path / "sheets"))
    steps_dir = tmp_path / "sheets" / csv_handover.CSV_TABLES["steps"]
    with next(steps_dir.glob("*.csv")).open(encoding="utf-8-sig") as csv_file:
        headers = next(csv.reader(csv_file))
    assert len({drug.lower() for drug in drugs}) < len(drugs)
    expected = {"record_id", "step_time_scaled", "drug_path_value"}
    assert expected | {f"target_{drug}" for drug in drugs} <= set(headers)


def test_bias_is_zero_without_effects(spark):
    entries = literal_table(spark, [("A", 2.0)], "drug STRING, severity DOUBLE")
    row = step_scores.with_effect_bias(
        entries, None, Scaler.fit(entries, ["severity"])
    ).first()
    assert (row.bias, row.standardized_bias) == (0, 0)


def test_clinical_matrix_requires_exactly_one_weight_per_feature_and_drug(spark):
    entries = literal_table(
        spark,
        [("A", 2.0, 3.0), ("Z", 2.0, 3.0)],
        "drug STRING, age DOUBLE, `b.m.i` DOUBLE",
    )
    weights = [
        ("age", "A", 1.0),
        ("b.m.i", "A", 10.0),
        ("age", "B", 0.0),
        ("b.m.i", "B", 0.0),
    ]

    def compute_biases(weights: list) -> dict:
        matrix = literal_table(
            spark, weights, "feature STRING, drug STRING, weight DOUBLE"
        )
        biased_df = step_scores.with_clinical_bias(
            entries, matrix, ["age", "b.m.i"], ["A", "B"]
        )
        return dict(biased_df.select("drug", "bias").collect())

    assert compute_biases(weights) == pytest.approx({"A": 3.2, "Z": 0})
    for invalid_weights in (
        weights[1:],
        [*weights, ("sex", "A", 1.0)],
        [*weights[1:], weights[1]],
    ):
        with pytest.raises(ValueError, match="2 clinical features by 2 drugs"):
            compute_biases(invalid_weights)
