"""Tests for exporting preprocessed data as CSV to paths that stay stable across reruns."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stepflow.plans.csv_handover import (
    CSV_TABLES,
    export_preprocessed,
    read_exported_steps,
)
from stepflow.plans.preprocess import preprocess_records
from stepflow.queries import records_sql
from stepflow.queries.inputs import read_records
from stepflow.sizing import MAX_FILE_CELLS, MAX_TASK_ROWS
from stepflow.sources import files
from stepflow.sources.csv_folder import read_csv_table, replace_outputs
from tests.support import assert_matches_sql, rows_of, run_sql, settings


def list_relative_paths(folder: Path) -> set[str]:
    return {str(path.relative_to(folder)) for path in folder.rglob("[!.]*")}


def read_header_and_rows(table_dir: Path) -> tuple[list[str], list[list[str]]]:
    """Return the header and data rows, checking that all part files have a BOM and equal headers."""
    headers, rows = set(), []
    for part_file in table_dir.glob("*.csv"):
        assert part_file.read_bytes().startswith("".encode("utf-8-sig"))
        with part_file.open(encoding="utf-8-sig", newline="") as csv_file:
            header, *part_rows = csv.reader(csv_file)
        headers.add(tuple(header))
        rows += part_rows
    (header,) = headers
    return list(header), rows


def test_rerun_overwrites_same_paths_without_duplicating_steps(
    spark, awkward, store, tmp_path
):
    records_df = read_records(spark, awkward)
    folder = tmp_path / "my sheets"
    preprocess_records(records_df.filter("drug_sequence = 'A*A*a'"), store)
    export_preprocessed(store, str(folder))
    initial_paths = list_relative_paths(folder)
    preprocess_records(records_df, store)
    export_preprocessed(store, str(folder))

    json_files = ("drug_vocabulary.json", "category_mappings.json", "column_roles.json")
    assert (
        list_relative_paths(folder)
        == initial_paths
        >= {*CSV_TABLES.values(), *json_files}
    )
    assert_matches_sql(
        read_exported_steps(spark, str(folder)), records_sql.EXPORTED_STEPS, awkward
    )

    drugs, mappings, roles = (
        json.loads((folder / name).read_bytes()) for name in json_files
    )
    assert drugs == sorted(
        run_sql(records_sql.DRUG_VOCABULARY, awkward)["drug"].to_pylist()
    )
    for row in rows_of(run_sql(records_sql.CATEGORY_MAPPINGS, awkward)):
        assert mappings[row["feature"]][row["category"]] == row["code"]
    tables = {
        name: read_header_and_rows(folder / subdir)
        for name, subdir in CSV_TABLES.items()
    }
    assert len({drug.lower() for drug in drugs}) < len(drugs)
    assert (
        tables["y"][0][2:] == roles["targets"] == [f"target_{drug}" for drug in drugs]
    )
    assert tables["x"][0][-len(drugs) :] == roles["previous_drugs"]
    assert (
        tables["steps"][0][-2 * len(drugs) :]
        == roles["targets"] + roles["previous_drugs"]
    )
    assert {"step_time_scaled", "drug_path_value", *roles["clinical"]} <= set(
        tables["steps"][0]
    )
    assert tables["groups"][0] == ["record_id", "step", roles["id"]]
    assert len(tables.pop("rejected")[1]) == len(
        run_sql(records_sql.RECORD_QUARANTINE, awkward)
    )
    n_steps = len(run_sql(records_sql.STORED_STEPS, awkward))
    assert {len(rows) for _, rows in tables.values()} == {n_steps}


def test_smaller_rerun_leaves_only_new_header_in_unused_part_files(spark, tmp_path):
    replace_outputs(spark, str(tmp_path), {"t": spark.range(9, numPartitions=3)}, {})
    initial_paths = list_relative_paths(tmp_path)
    for n_rows in (2, 0):
        smaller_df = spark.range(n_rows, numPartitions=1).select(
            "id", F.lit("x").alias('a,"b"')
        )
        replace_outputs(spark, str(tmp_path), {"t": smaller_df}, {})
        assert list_relative_paths(tmp_path) == initial_paths
        assert read_header_and_rows(tmp_path / "t") == (
            smaller_df.columns,
            [["0", "x"], ["1", "x"]][:n_rows],
        )
        headers, actual_df = read_csv_table(spark, str(tmp_path), "t")
        assert (headers, actual_df.count()) == (smaller_df.columns, n_rows)


def test_failed_run_preserves_previous_output_or_marks_it_incomplete(
    spark, tmp_path, monkeypatch
):
    folder = str(tmp_path)
    valid_df = spark.range(2, numPartitions=1)
    replace_outputs(spark, folder, {"t": valid_df}, {"note": 1})
    initial_paths = list_relative_paths(tmp_path)
    with pytest.raises(PySparkException):
        replace_outputs(
            spark, folder, {"t": valid_df.selectExpr("1 / id")}, {"note": 2}
        )
    assert (
        list_relative_paths(tmp_path) == initial_paths
        and (tmp_path / "note.json").read_text() == "1"
    )
    assert read_csv_table(spark, folder, "t")[1].count() == 2

    monkeypatch.delattr(files, "put_in_place")
    with pytest.raises(AttributeError):
        replace_outputs(spark, folder, {"t": valid_df}, {})
    with pytest.raises(ValueError, match="did not finish"):
        read_csv_table(spark, folder, "t")


def test_unmanaged_files_are_not_overwritten(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "mine.csv").write_text("precious")
    with pytest.raises(FileExistsError, match="mine.csv"):
        replace_outputs(spark, str(tmp_path), {"t": spark.range(1)}, {})
    assert list_relative_paths(tmp_path) == {"t", "t/mine.csv"}


def test_part_files_and_join_tasks_respect_size_limits(spark, awkward, store, tmp_path):
    preprocess_records(read_records(spark, awkward), store)
    with settings(spark, {MAX_FILE_CELLS: 1000, MAX_TASK_ROWS: 100}):
        export_preprocessed(store, str(tmp_path / "sheets"))
        steps_df = read_exported_steps(spark, str(tmp_path / "sheets"))
    assert_matches_sql(steps_df, records_sql.EXPORTED_STEPS, awkward)
    assert len(steps_df.inputFiles()) > 1

    header, rows = read_header_and_rows(tmp_path / "sheets" / CSV_TABLES["steps"])
    assert len(header) * len(rows) > 1000
    for part_file in (tmp_path / "sheets").glob("*/*.csv"):
        with part_file.open(encoding="utf-8-sig", newline="") as csv_file:
            _, *part_rows = csv.reader(csv_file)
        assert sum(map(len, part_rows)) <= 1000
