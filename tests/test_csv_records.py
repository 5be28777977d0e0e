"""Tests for reading large CSV files in parallel splits. All records are synthetic."""

import csv
import io
from random import Random

import pytest

from stepflow.sizing import MAX_WHOLE_FILE_BYTES
from stepflow.sources.csv_export import read_export, write_export
from stepflow.sources.csv_records import split_records
from stepflow.sources.tables import read_table
from tests.support import assert_same_rows, rows_of, settings
from tests.test_csv_export import HEADER, write_export_files

SPLIT_READ_CONF = {
    MAX_WHOLE_FILE_BYTES: 0,
    "spark.sql.files.maxPartitionBytes": 1500,
    "spark.sql.files.openCostInBytes": 0,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
}


def parse_csv(text: str) -> list[list[str]]:
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def test_record_boundaries_match_sequential_reader(spark, tmp_path):
    rng = Random(0)
    tokens = ['"', '""', ",", ',"', "\n", "\r\n", "a", "岚 "]
    contents = ["".join(rng.choices(tokens, k=n)) + "z" for n in (4000, 30, 30, 900)]
    contents += ['a\n"' + "no quote in whole splits\n" * 200 + '",b\nc\n', "\n\n", ""]
    with settings(spark, SPLIT_READ_CONF):
        records = sorted(
            split_records(spark, write_export_files(tmp_path, *contents)).collect()
        )
    for i, text in enumerate(contents):
        file_rows = [row for row in records if row.file.endswith(f"part-{i}.csv")]
        assert [row.record_no for row in file_rows] == list(range(len(file_rows)))
        if text.partition("\n")[0].endswith("\r"):
            text = text.replace("\r\n", "\n")
        assert [parse_csv(row.text) for row in file_rows] == [
            [fields] for fields in parse_csv(text)
        ]


def test_split_read_matches_whole_file_read(spark, awkward, tmp_path):
    path = str(tmp_path / "export")
    write_export(read_table(spark, awkward, "treatment_records").coalesce(1), path)
    whole_file_df = read_export(spark, path)
    with settings(spark, SPLIT_READ_CONF):
        split_df = read_export(spark, path)
    assert split_df.dtypes == whole_file_df.dtypes
    assert len(split_df.inputFiles()) > len(whole_file_df.inputFiles()) == 1
    assert_same_rows(rows_of(split_df), rows_of(whole_file_df))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_split_read_preserves_values_and_row_order(spark, tmp_path, line_end):
    fields = [
        '"x\ny"',
        '"x\r\n\r\ny"',
        '"say ""A,\n""B"""',
        '5" tall',
        " # ",
        '""',
        '"\n"',
    ]
    lines = [f"{i},A,1,{field}" for i, field in enumerate(fields * 20)]
    contents = [
        line_end.join([HEADER, *part, "", ""]) for part in (lines[:130], lines[130:])
    ]
    path = write_export_files(tmp_path, *contents, encoding="utf-8-sig")
    with settings(spark, SPLIT_READ_CONF):
        split_df = read_export(spark, path)
    actual = rows_of(split_df.orderBy("record_id"))
    assert [row["padmno"] for row in actual] == [str(i) for i in range(len(lines))]
    assert actual == rows_of(read_export(spark, path).orderBy("record_id"))


def test_split_read_reports_malformed_lines_and_header_mismatch(spark, tmp_path):
    malformed_csv = f"{HEADER},record_id\n1,A,3,x,1\n2,A,3,x,2,extra\n3,A\n"
    reordered_csv = "PADMNO,drug.time,drug.sequence,drug.path,record_id\n2,5,B,,7\n"
    path = write_export_files(tmp_path, malformed_csv, reordered_csv)
    with settings(spark, {MAX_WHOLE_FILE_BYTES: 0}):
        with pytest.raises(
            ValueError, match="2 malformed lines, such as '2,A,3,x,2,extra'"
        ):
            read_export(spark, f"{path}/part-0.csv")
        with pytest.raises(Exception, match="another header: .*part-"):
            read_export(spark, path)


def test_unclosed_quote_reports_location_instead_of_buffering_file(spark, tmp_path):
    path = write_export_files(tmp_path, 'a\nb\n"c\n' + "more\n" * 100)
    with settings(spark, SPLIT_READ_CONF), pytest.raises(
        ValueError, match="record 2 of .*part-0.csv"
    ):
        split_records(spark, path, max_record_bytes=200)
