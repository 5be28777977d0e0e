"""Tests for type inference and cleaning of exports without a schema. All records are synthetic."""

import pytest

from stepflow.plans.feature_inference import clean_undeclared_export
from stepflow.sources.csv_export import read_export
from tests.support import keyed, rows_of
from tests.test_csv_export import HEADER, write_export_files

# Column name -> (three raw values, expected cleaned values).
NUMERIC_CASES = {
    "body.mass": (["+1.5e1", "NA", "-.5"], [15, 7.25, -0.5]),
    "sex": (["1", "002", "7."], [1, 2, 7]),
    "Age": (["1e999", "-Infinity", "3E-1"], [0.3, 0.3, 0.3]),
    "value": (["", "nan", "#N/A"], [0, 0, 0]),
}
CATEGORICAL_CASES = {
    "ward": (["10F", "10D", "7d"], [1, 0, 2]),
    "severity": (["10", "9", "x"], [0, 1, 2]),
    "pad`ded": ([" 1", "1", ""], [0, 1, 2]),
    "category": (["٣", "0x10", "Unknown"], [2, 0, 1]),
    "reason": (["1_000", "None", "1e"], [0, 2, 1]),
}


def write_export_with_columns(folder, columns: dict) -> str:
    header = ",".join([HEADER, *columns])
    lines = list(
        map(",".join, zip(["007,A,,"] * 3, *(raw for raw, _ in columns.values())))
    )
    return write_export_files(
        folder, "\n".join([header, *lines[:2]]), "\n".join([header, lines[2]])
    )


@pytest.mark.parametrize("is_huge", [False, True])
def test_infers_types_imputes_nulls_and_encodes_values(
    request, store, tmp_path_factory, is_huge
):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    path = write_export_with_columns(
        tmp_path_factory.mktemp("export"), NUMERIC_CASES | CATEGORICAL_CASES
    )
    output = clean_undeclared_export(path, store)

    actual = keyed(output.table("cells"), "feature", "record_id")
    assert len(actual) == 3 * len(NUMERIC_CASES | CATEGORICAL_CASES)
    for feature, (raw_values, expected_values) in (
        NUMERIC_CASES | CATEGORICAL_CASES
    ).items():
        for record_id, (raw, expected) in enumerate(zip(raw_values, expected_values)):
            category = (
                None
                if feature in NUMERIC_CASES
                else "Unknown" if raw in ("", "None") else raw
            )
            row = actual[feature, record_id]
            assert (row["is_numeric"], row["category"]) == (
                feature in NUMERIC_CASES,
                category,
            )
            assert row["value"] == expected
    mappings = {
        tuple(row.values()) for row in rows_of(output.table("category_mappings"))
    }
    categorical_rows = (
        row for row in actual.values() if row["feature"] in CATEGORICAL_CASES
    )
    assert mappings == {
        (row["feature"], row["category"], row["value"]) for row in categorical_rows
    }
    feature_metadata = output.document("features")
    assert feature_metadata["body.mass"] == {"type": "number", "fill": 7.25}
    assert feature_metadata["ward"] == {"type": "text", "n_categories": 3}


def test_read_export_does_not_parse_suffixed_values_as_numbers(spark, tmp_path):
    df = read_export(
        spark, write_export_with_columns(tmp_path, {"age": CATEGORICAL_CASES["ward"]})
    )
    assert sorted(row.age for row in df.collect()) == ["10D", "10F", "7d"]


def test_export_without_features_produces_empty_cells_table(store, tmp_path_factory):
    path = write_export_with_columns(tmp_path_factory.mktemp("export"), {})
    assert clean_undeclared_export(path, store).table("cells").isEmpty()


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("drug.time,drug.path,age\n1,,2\n", "PADMNO, drug.sequence$"),
        (
            f"{HEADER},age\n1,A,1,,2\n1,A,1,,2,3\n",
            "1 malformed lines, such as '1,A,1,,2,3",
        ),
    ],
)
def test_missing_columns_and_extra_fields_are_reported(
    store, tmp_path, text, complaint
):
    with pytest.raises(ValueError, match=complaint):
        clean_undeclared_export(write_export_files(tmp_path, text), store)
