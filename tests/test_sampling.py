"""Test the patient-level train/validation split and bootstrap resampling."""

from collections import Counter
from math import ceil

import numpy as np
import pytest

from stepflow.operators.evaluation import bootstrap, summarize_patients
from stepflow.operators.predictions import join_scores_to_visits
from stepflow.operators.splits import group_split
from stepflow.queries import records, records_sql, visit_scores, visit_scores_sql
from stepflow.sources.tables import read_table
from tests.support import assert_same_rows, keyed, rows_of, run_sql


def held_out(df, seed: int = 42) -> set[str]:
    return {
        row.padmno
        for row in group_split(df, "padmno", seed=seed)
        .where("split = 'validation'")
        .collect()
    }


def test_split_holds_out_one_fifth_of_patients_with_all_their_steps(spark, folder):
    split_df = records.patient_group_split(spark, folder)
    steps = run_sql(
        f"{records_sql.WITH_STEPS} SELECT record_id, step, padmno FROM steps", folder
    )
    assert_same_rows(rows_of(split_df.drop("split")), rows_of(steps))
    splits = keyed(split_df.select("padmno", "split").distinct(), "padmno")
    assert sum(row["split"] == "validation" for row in splits.values()) == ceil(
        len(splits) / 5
    )


def test_split_depends_only_on_group_keys_and_seed(spark):
    unique_df = spark.range(200).selectExpr("string(id) AS padmno")
    skewed_df = (
        spark.range(3000).selectExpr("string(least(id, 199)) AS padmno").repartition(5)
    )
    assert held_out(unique_df) == held_out(skewed_df) != held_out(unique_df, seed=1)
    assert held_out(unique_df.limit(1)) == {"0"}


def test_split_samples_uniformly_across_key_range(spark):
    validation_ids = held_out(
        spark.range(5000).selectExpr("lpad(id, 4, '0') AS padmno")
    )
    bucket_counts = Counter(padmno[0] for padmno in validation_ids)
    assert len(bucket_counts) == 5 and all(
        150 < count < 250 for count in bucket_counts.values()
    )


def test_bootstrap_reports_full_sample_metrics_and_resample_size(spark, folder):
    (report,) = rows_of(run_sql(visit_scores_sql.EVALUATION_REPORT, folder))
    actual = keyed(visit_scores.bootstrap_report(spark, folder), "metric")
    assert list(actual) == [
        "ja",
        "ddi_rate",
        "avg_f1",
        "prauc",
        "med",
        "avg_fp",
        "avg_fn",
    ]
    for metric, row in actual.items():
        assert row["n_draws"] == round(0.8 * report["n_patients"])
        assert row["full_value"] == pytest.approx(
            report["avg_med" if metric == "med" else metric]
        )


def test_bootstrap_distribution_matches_resampling_patients_with_replacement(
    spark, medium_tables
):
    scores, visits, interactions = (
        read_table(spark, medium_tables, name)
        for name in ("visit_scores", "patient_visits", "drug_interactions")
    )
    actual = keyed(
        bootstrap(join_scores_to_visits(scores, visits), interactions, n_resamples=400),
        "metric",
    )

    patients = summarize_patients(
        join_scores_to_visits(scores, visits), interactions
    ).toPandas()
    indices = np.random.default_rng(0).integers(
        len(patients), size=(4000, actual["ja"]["n_draws"])
    )
    means = {
        name: values.to_numpy()[indices].mean(axis=1)
        for name, values in patients.items()
    }
    simulated = {
        "ja": means["ja"],
        "med": means["n_drugs"] / means["n_visits"],
        "ddi_rate": means["n_interacting"] / means["n_pairs"],
    }
    for metric, values in simulated.items():
        assert actual[metric]["round_mean"] == pytest.approx(
            values.mean(), abs=0.25 * values.std()
        )
        assert actual[metric]["round_std"] == pytest.approx(values.std(), rel=0.2)

    repartitioned_df = join_scores_to_visits(
        scores.repartition(7), visits.repartition(3)
    )
    assert_same_rows(
        rows_of(bootstrap(repartitioned_df, interactions, n_resamples=400)),
        list(actual.values()),
    )
