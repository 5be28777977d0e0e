"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stepflow import sizing
from stepflow.sources.schemas import SCHEMAS

# Spark config that forces a few hundred rows through the code paths meant for large tables.
LARGE_SCALE_CONF = {
    sizing.MIN_TASK_ROWS: 3,
    sizing.MAX_BROADCAST_CELLS: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


def conf_for_task_count(n_rows: int, n_tasks: int) -> dict[str, int]:
    """Return Spark config that splits ``n_rows`` rows across about ``n_tasks`` tasks."""
    return {
        sizing.MIN_TASK_ROWS: 10**12,
        sizing.MAX_TASK_ROWS: math.ceil(n_rows / n_tasks),
    }


@contextmanager
def settings(spark: SparkSession, values: dict[str, Any]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(query).to_arrow_table()


def rows_of(table: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as a list of dictionaries."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def keyed(table: DataFrame | pa.Table, *key_cols: str) -> dict[Any, dict]:
    """Collect rows into a dictionary indexed by ``key_cols``, asserting that keys are unique."""
    rows = rows_of(table)
    by_key = {
        (
            row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols)
        ): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key_cols} repeats"
    return by_key


def assert_same_rows(
    actual: Sequence[dict], expected: Sequence[dict], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order. Rows must be distinguishable by non-float values."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, value types and rows match the result of a DuckDB query."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert list(map(_leaf_type, actual.schema.types)) == list(
        map(_leaf_type, expected.schema.types)
    )
    assert_same_rows(rows_of(actual), rows_of(expected))


def assert_gradient(loss: Callable[[], float], weights: dict, gradient: dict) -> None:
    """Check each gradient against a central difference of ``loss`` along a random direction."""
    assert gradient.keys() == weights.keys()
    rng, step = np.random.default_rng(1), 1e-6
    for name, original in weights.items():
        direction = rng.normal(size=original.shape)
        losses = []
        for shift in (step, -step, 0):
            weights[name] = original + shift * direction
            losses.append(loss())
        numerical = (losses[0] - losses[1]) / (2 * step)
        analytical = (gradient[name] * direction).sum()
        assert (numerical or not original.size) and math.isclose(
            numerical, analytical, rel_tol=1e-4
        ), name


def _leaf_type(data_type: pa.DataType) -> pa.DataType:
    return (
        _leaf_type(data_type.value_type) if pa.types.is_list(data_type) else data_type
    )


def _non_float_sort_key(value: Any) -> str:
    if isinstance(value, dict):
        value = [value[name] for name in sorted(value)]
    if isinstance(value, list):
        return f"[{','.join(map(_non_float_sort_key, value))}]"
    return "" if isinstance(value, float) else repr(value)


def _is_close(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[k], expected[k], tolerance) for k in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
