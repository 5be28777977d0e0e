"""Tests for merging and retracting moments, and for the step table that relies on them."""

from pathlib import Path
from statistics import fmean, pstdev

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stepflow.operators.features import Scaler
from stepflow.operators.moments import Moments
from stepflow.plans import step_table
from stepflow.sources.tables import literal_table

DAY_LISTS = st.lists(st.integers(-(10**9), 10**9), min_size=1)


def compute_moments(values: list[int]) -> Moments:
    return Moments(len(values), sum(values), sum(value**2 for value in values))


def assert_scaler_matches(scaler: Scaler, values: list[int]) -> None:
    assert scaler.n_rows == len(values)
    assert scaler.means["step_time"] == pytest.approx(fmean(values), rel=1e-15)
    assert scaler.scales["step_time"] == pytest.approx(pstdev(values) or 1, rel=1e-15)


@given(DAY_LISTS, DAY_LISTS)
def test_retracted_values_do_not_affect_scaler(retained, retracted):
    moments = (
        compute_moments(retracted)
        + compute_moments(retained)
        - compute_moments(retracted)
    )
    assert_scaler_matches(moments.scaler("step_time"), retained)


def test_sums_beyond_64_bits_are_exact(spark):
    values = [10**17, -(10**17), 3]
    df = literal_table(spark, zip([*values, None]), "days BIGINT")
    assert Moments.of(df, "days") == compute_moments(values)
    assert Moments.of(df.limit(0), "days").scaler("days") == Scaler.fit(
        df.limit(0), ["days"]
    )


def test_incremental_load_does_not_read_unaffected_records(spark, store):
    def load(export_number: int, times_by_id: dict[int, str]):
        rows = [
            (record_id, "", "A-B", times, None)
            for record_id, times in times_by_id.items()
        ]
        columns = (
            "padmno STRING, drug_sequence STRING, drug_time STRING, drug_path STRING"
        )
        records = literal_table(spark, rows, f"record_id BIGINT, {columns}")
        return step_table.load_export(records, export_number, store)

    first_version = load(1, {1: "1+2", 2: "3+4"})
    # Deliberately corrupt the row data. Keep the Parquet footers, which hold each file's ID range.
    for part in Path(first_version.path, "records").glob("*.parquet"):
        content = part.read_bytes()
        footer_size = pq.read_metadata(part).serialized_size + 8
        part.write_bytes(
            content[:4] + bytes(len(content) - footer_size - 4) + content[-footer_size:]
        )
        part.with_name(f".{part.name}.crc").unlink()
    load(2, {11: "999999999+5", 12: "6+7", 13: "8+9"})
    latest_version = load(3, {11: "10+11", 12: "rejected now", 14: "12+13"})

    assert_scaler_matches(
        Scaler(**latest_version.document("time_scaler")),
        [1, 2, 3, 4, 8, 9, 10, 11, 12, 13],
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        step_table.read_steps(latest_version).collect()
