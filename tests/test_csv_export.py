"""Tests for reading the CSV export. All records are synthetic."""

from pathlib import Path

import pytest

from stepflow.operators.features import FeatureCleaner
from stepflow.operators.steps import parse_sequences
from stepflow.queries.records_sql import ALL_FEATURES, present
from stepflow.sources.csv_export import MULTI_LINE_CELLS, read_export, write_export
from stepflow.sources.tables import read_table
from tests.support import assert_matches_sql, keyed, rows_of, settings

HEADER = "PADMNO,drug.sequence,drug.time,drug.path"


def write_export_files(folder: Path, *contents: str, encoding: str = "utf-8") -> str:
    for i, text in enumerate(contents):
        (folder / f"part-{i}.csv").write_bytes(text.encode(encoding))
    return str(folder)


def test_round_trip_preserves_all_values(spark, folder, tmp_path):
    path = str(tmp_path / "export")
    write_export(read_table(spark, folder, "treatment_records").repartition(3), path)
    columns = ("padmno", "drug_sequence", "drug_time", "drug_path", *ALL_FEATURES)
    null_normalized_columns = ", ".join(
        f"{present(name)} AS {name}" for name in columns
    )
    expected_sql = (
        f"SELECT * REPLACE ({null_normalized_columns}) FROM treatment_records"
    )
    assert_matches_sql(read_export(spark, path), expected_sql, folder)


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("first_header", ["PADMNO", '"PADMNO"'])
def test_accepts_bom_and_crlf_line_endings(spark, tmp_path, first_header, multi_line):
    text = HEADER.replace("PADMNO", first_header) + "\r\n007,1-2,3,岚\r\n"
    path = write_export_files(tmp_path, text, text, encoding="utf-8-sig")
    expected = {
        "padmno": "007",
        "drug_sequence": "1-2",
        "drug_time": "3",
        "drug_path": "岚",
    }
    with settings(spark, {MULTI_LINE_CELLS: multi_line}):
        assert rows_of(read_export(spark, path).drop("record_id")) == [expected] * 2


def test_error_lists_all_missing_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="PADMNO, drug.time, drug.path$"):
        read_export(spark, write_export_files(tmp_path, "age,drug.sequence\n40,A\n"))


def test_header_mismatch_raises_instead_of_misaligning_columns(spark, tmp_path):
    reordered_csv = "PADMNO,drug.time,drug.sequence,drug.path\n2,5,B,\n"
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_export(
            spark, write_export_files(tmp_path, f"{HEADER}\n1,A,3,\n", reordered_csv)
        ).collect()


def test_generates_sequential_record_ids_across_files(spark, tmp_path, as_if_huge):
    contents = [
        HEADER + "".join(f'\n{i},A,1,"x\ny"' for i in part)
        for part in (range(5), range(5, 40))
    ]
    records = keyed(
        read_export(spark, write_export_files(tmp_path, *contents)), "record_id"
    )
    assert {i: row["padmno"] for i, row in records.items()} == {
        i: str(i) for i in range(40)
    }


def test_infers_feature_types_from_values(spark, tmp_path):
    text = f"{HEADER},surgery_NO,lab.value,ward,unused\n1,A,3,,2,1.5,7,NA\n2,A,3,,many,inf,B 2,\n"
    records_df = read_export(spark, write_export_files(tmp_path, text)).orderBy(
        "record_id"
    )
    assert records_df.dtypes[5:] == [
        ("surgery_no", "string"),
        ("lab.value", "double"),
        ("ward", "string"),
        ("unused", "double"),
    ]
    feature_values = [tuple(row)[5:] for row in records_df.collect()]
    assert feature_values == [("2", 1.5, "7", None), ("many", None, "B 2", None)]


def test_text_in_named_feature_is_encoded_or_raises_with_column_name(spark, tmp_path):
    header = f"{HEADER},severity"
    write_export_files(
        tmp_path, f"{header}\n1,A,3,,mild\n2,A,3,,2\n", f"{header}\n3,A,3,,2\n"
    )
    text_path, numeric_path = (str(tmp_path / f"part-{i}.csv") for i in (0, 1))
    cleaner = FeatureCleaner.fit(read_export(spark, text_path))
    encoded_df = cleaner.clean(read_export(spark, text_path)).select(
        "padmno", "severity"
    )
    assert dict(encoded_df.collect()) == {"1": 1, "2": 0}
    assert (
        cleaner.clean(read_export(spark, numeric_path, cleaner.categories))
        .first()
        .severity
        == 0
    )
    with pytest.raises(ValueError, match="hold text here: severity"):
        FeatureCleaner.fit(read_export(spark, numeric_path)).clean(
            read_export(spark, text_path)
        )


@pytest.mark.parametrize("multi_line", [True, False])
def test_malformed_lines_and_ids_are_reported(spark, tmp_path, multi_line):
    text = f"{HEADER},record_id\n1,A,3,x,1\n2,A,3,x,2,extra\n3,A\n4,A,3,x,four\n"
    message = "1 unreadable record_id, such as 'four'; 2 malformed lines, such as '2,A,3,x,2,extra'"
    with settings(spark, {MULTI_LINE_CELLS: multi_line}), pytest.raises(
        ValueError, match=message
    ):
        read_export(spark, write_export_files(tmp_path, text))


def test_ascii_separator_characters_are_stripped_as_whitespace(spark, tmp_path):
    text = f"{HEADER}\n1,A\x1c-\x1dB\x1fb\x1e*\x1f C,3\x1e+\x1c4+\x1d,\n"
    parsed = parse_sequences(
        read_export(spark, write_export_files(tmp_path, text))
    ).first()
    assert (parsed.drugs, parsed.times, parsed.reason) == (
        [["A"], ["B\x1fb", "C"]],
        [3, 4],
        None,
    )
