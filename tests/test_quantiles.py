"""Tests for exact order statistics and the rank error of approximate quantiles."""

import sys

import numpy as np
import pyarrow as pa
import pytest

from stepflow.operators.quantiles import (
    compute_exact_quantiles,
    compute_order_statistics,
)
from stepflow.queries import effects, effects_sql, records
from tests.support import keyed, run_sql

QUANTILES = (0.0, 0.25, 0.5, 0.97, 1.0)


def test_quantiles_are_exact_for_edge_case_distributions(spark):
    rng, n = np.random.default_rng(0), 20_000
    columns = {
        "spread": rng.lognormal(0, 30, n) * rng.choice([-1, 1], n),
        "neighbouring doubles": 1 + rng.integers(0, 9000, n) * np.finfo(float).eps,
        "nested clusters": 1 + 0.01 * rng.random(n) ** 40,
        "mostly one value": np.where(rng.random(n) < 0.9, 5.0, rng.normal(5, 0.01, n)),
        "zeros of both signs": rng.choice([0.0, -0.0, 5e-324, -5e-324], n),
        "a.b`c": rng.normal(size=n),
    }
    stats = compute_exact_quantiles(spark.createDataFrame(pa.table(columns)), QUANTILES)
    for name, values in columns.items():
        assert stats[name].at_rank == {
            rank: np.sort(values)[rank] for rank in stats[name].at_rank
        }
        quantiles = [stats[name].quantile(q) for q in QUANTILES]
        assert quantiles == pytest.approx(np.quantile(values, QUANTILES), rel=1e-12)


def test_quantiles_interpolate_and_ignore_nulls(spark):
    max_float = sys.float_info.max
    table = pa.table(
        {
            "few": [1.0, 2.0, None, 3.0, 10.0],
            "none": pa.array([None] * 5, pa.float64()),
            "extreme": [max_float, -max_float, None, None, None],
        }
    )
    stats = compute_exact_quantiles(spark.createDataFrame(table), [0.5, 0.97])
    assert stats["few"].quantile(0.5) == 2.5
    assert stats["few"].quantile(0.97) == pytest.approx(9.37)
    assert stats["none"].quantile(0.5) is None
    assert stats["extreme"].quantile(0.5) == 0


def test_integers_beyond_double_precision_stay_exact(spark):
    values = sorted(
        [-(2**63), 2**63 - 1, *range(2**62, 2**62 + 5000), *range(-(2**62), 50 - 2**62)]
    )
    ranks = (0, 17, 2500, 5051)
    stats = compute_order_statistics(
        spark.createDataFrame(pa.table({"id": values})), lambda n: ranks
    )
    assert stats["id"].at_rank == {rank: values[rank] for rank in ranks}


def test_search_stops_early_within_rank_error(spark):
    stats = compute_order_statistics(
        spark.range(10**6), lambda n: [123_456, n // 2], rank_error=0.001
    )["id"]
    rank_errors = [abs(value - rank) for rank, value in stats.at_rank.items()]
    assert len(rank_errors) == 2 and 0 < max(rank_errors) <= 1000


def test_approximate_medians_are_observed_values_within_rank_error(spark, folder):
    table = run_sql("FROM treatment_records", folder)
    medians = keyed(records.feature_medians_approx(spark, folder), "feature")
    assert len(medians) == 16
    for feature, row in medians.items():
        values = table[feature].to_numpy()
        values = values[np.isfinite(values)]
        assert (row["n_values"], row["n_missing"]) == (
            len(values),
            len(table) - len(values),
        )
        assert row["fill_value"] in (values if len(values) else [0.0])
        assert (values < row["fill_value"]).sum() <= 0.501 * len(values)
        assert (values > row["fill_value"]).sum() <= 0.501 * len(values)


def test_approximate_thresholds_are_within_rank_error(spark, folder):
    effects_pdf = run_sql(effects_sql.VISIT_EFFECTS_BUILD, folder).to_pandas()
    thresholds = keyed(effects.effect_thresholds_approx(spark, folder), "kind")
    assert thresholds.keys() == {"Diag", "Proc"}
    for kind, values in effects_pdf.groupby("kind")["effect"]:
        assert thresholds[kind]["n_cells"] == len(values)
        for q, threshold in (
            (0.90, thresholds[kind]["low_limit"]),
            (0.97, thresholds[kind]["high_limit"]),
        ):
            assert (values < threshold - 1e-12).sum() <= (q + 0.001) * len(values)
            assert (values > threshold + 1e-12).sum() <= (1.001 - q) * len(values)
