"""Tests for incremental recommendation updates as deliveries arrive. All visits are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from stepflow.models.recommender import VisitTraining, recommendations
from stepflow.plans import live_recommendations as live
from stepflow.plans.visit_training import (
    RECOMMENDER,
    StoredRecommender,
    train_recommender,
)
from stepflow.queries.visits_sql import WITH_DELIVERIES
from stepflow.sources.schemas import SCHEMAS
from stepflow.sources.store import Store
from stepflow.sources.tables import literal_table
from tests.support import assert_same_rows, keyed, rows_of, run_sql, settings


@pytest.fixture(scope="module")
def trained(spark, awkward) -> StoredRecommender:
    run = train_recommender(awkward, Store.scratch(spark), VisitTraining(n_epochs=1))
    return StoredRecommender.load(run.version)


@pytest.fixture
def model(trained, store) -> StoredRecommender:
    with store.replace(RECOMMENDER) as draft:
        trained.save(draft)
    return trained


def test_stream_matches_batch_scoring_of_merged_table(
    spark, feed, awkward, store, model
):
    feed("recommendations")
    merged = run_sql(
        f"""{WITH_DELIVERIES} SELECT *, row_number() OVER (
            PARTITION BY patient_id ORDER BY admitted_at, visit_id) - 1 AS n_earlier FROM merged""",
        awkward,
    )
    visits_df = literal_table(
        spark, map(dict.values, rows_of(merged)), SCHEMAS["patient_visits"]
    )
    batch_df = recommendations(model.score(visits_df, awkward)).drop(
        "scores", "med_codes"
    )
    visit_metadata = keyed(
        merged.select(["visit_id", "delivery_id", "n_earlier"]), "visit_id"
    )
    output = store.open(live.LIVE_RECOMMENDATIONS)
    assert_same_rows(
        rows_of(output.table("recommendations")),
        [row | visit_metadata[row["visit_id"]] for row in rows_of(batch_df)],
    )
    assert keyed(output.table("rejected"), "delivery_id", "entry_no")


def test_reassigning_visit_rescores_only_it_and_later_visits_of_both_patients(
    store, model, tmp_path
):
    spark = store.spark
    rows = [
        (
            10 * patient_id + day,
            patient_id,
            datetime(2024, 1, 2 * day),
            [day],
            [],
            [day],
        )
        for patient_id in (1, 2, 3)
        for day in (1, 2, 3)
    ]
    live.start_recommendations(
        literal_table(spark, rows, SCHEMAS["patient_visits"]), store
    )
    reassigned_visit = (12, datetime(2024, 1, 5), [2], [], [2])
    delivery_rows = [(1, 2, datetime(2024, 2, 1), [reassigned_visit])]
    deliveries_df = literal_table(spark, delivery_rows, SCHEMAS["record_deliveries"])

    versions = []
    checkpoint_dir = tmp_path / "scratch"
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {"spark.checkpoint.dir": str(checkpoint_dir)}):
            for _ in range(2):
                with store.update(live.LIVE_RECOMMENDATIONS) as draft:
                    live.refresh_recommendations(draft, deliveries_df, model)
                versions.append(draft)
    rescored_df = versions[0].last_change("recommendations")
    actual = rescored_df.select("visit_id", "patient_id", "n_earlier").collect()
    assert sorted(map(tuple, actual)) == [(12, 2, 2), (13, 1, 1), (23, 2, 3)]
    assert not Path(versions[1].path, "recommendations").exists() and not any(
        checkpoint_dir.iterdir()
    )
