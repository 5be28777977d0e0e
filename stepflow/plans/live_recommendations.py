"""Incrementally maintain recommendations for all visits as visits are delivered and corrected.

A single output holds the model, the merged ``visits`` with their ``rejected`` versions, and the
``recommendations``, so they are updated atomically. It also holds ``timeline``, a copy of the
visits sorted by patient, from which each batch reads the affected patient histories.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.domain import VISIT_ORDER
from stepflow.models.visit_inputs import build_visit_inputs
from stepflow.operators.deliveries import VISIT_COLUMNS, to_baseline_versions
from stepflow.operators.joins import lookup
from stepflow.plans.visit_table import apply_deliveries
from stepflow.plans.visit_training import RECOMMENDER, StoredRecommender
from stepflow.session import run_concurrently
from stepflow.sources.pruning import build_range_predicate
from stepflow.sources.scratch import materialize, scratch_scope
from stepflow.sources.store import Draft, Store, Version

LIVE_RECOMMENDATIONS = "live_recommendations"

_TIMELINE_KEY = ["patient_id", "visit_id"]


def start_recommendations(
    visits: DataFrame, store: Store, model_name: str = RECOMMENDER
) -> Version:
    """Score ``visits`` with the stored model ``model_name`` and snapshot it for later refreshes.

    The snapshot keeps retraining from mixing two models' scores. Call this again to switch models.
    """
    recommender = StoredRecommender.load(store.open(model_name))
    if recommender.setup["use_graphs"]:
        raise ValueError(
            "deliveries bring no causal edges; use a model trained without graphs"
        )
    baseline = to_baseline_versions(visits)
    timeline = _to_timeline_rows(baseline).repartitionByRange(*_TIMELINE_KEY)
    with store.replace(LIVE_RECOMMENDATIONS) as draft, scratch_scope(store.spark):
        run_concurrently(
            store.spark,
            lambda: recommender.save(draft),
            lambda: draft.upsert("visits", baseline, ["visit_id"]),
            lambda: draft.upsert("timeline", timeline, _TIMELINE_KEY),
            lambda: _upsert_recommendations(
                draft, recommender, _inputs(baseline, recommender)
            ),
        )
    return draft


def refresh_recommendations(
    draft: Draft, deliveries: DataFrame, recommender: StoredRecommender
) -> None:
    """Merge deliveries and rescore each visit at or after a change in its patient's history.

    A correction can move a visit to another time or patient, so it affects the history at both
    its old and new positions. No other visits are rescored.
    """
    with scratch_scope(draft.spark):
        old_visits = draft.table("visits")
        changes = materialize(
            apply_deliveries(draft, deliveries, recommender.setup["sizes"])
        )
        if changes.isEmpty():
            return
        new_patient_ids = changes.selectExpr("visit_id", "patient_id AS new_patient_id")
        replaced = old_visits.filter(build_range_predicate(changes, "visit_id")).join(
            new_patient_ids, "visit_id"
        )
        replaced = materialize(replaced)
        tombstones = _to_timeline_rows(
            replaced.filter("patient_id != new_patient_id"), stands=False
        )
        draft.upsert(
            "timeline", _to_timeline_rows(changes).union(tombstones), _TIMELINE_KEY
        )

        sort_key = F.struct("admitted_at", "visit_id")
        affected = changes.select(*VISIT_ORDER).union(replaced.select(*VISIT_ORDER))
        earliest = materialize(
            affected.groupBy("patient_id").agg(F.min(sort_key).alias("earliest"))
        )
        n_cells = 3 * earliest.count()

        def with_earliest_change(df: DataFrame) -> DataFrame:
            return lookup(df, earliest, ["patient_id"], F.col("visit_id"), n_cells)

        candidates = draft.table("timeline").filter(
            build_range_predicate(earliest, "patient_id")
        )
        histories = materialize(
            with_earliest_change(candidates).filter("stands AND earliest IS NOT NULL")
        )
        stale = with_earliest_change(_inputs(histories, recommender)).filter(
            sort_key >= F.col("earliest")
        )
        _upsert_recommendations(draft, recommender, stale)


def _to_timeline_rows(visits: DataFrame, stands: bool = True) -> DataFrame:
    return visits.select(*VISIT_COLUMNS, "delivery_id", F.lit(stands).alias("stands"))


def _inputs(visits: DataFrame, recommender: StoredRecommender) -> DataFrame:
    return build_visit_inputs(visits, recommender.setup["sizes"], carry=["delivery_id"])


def _upsert_recommendations(
    draft: Draft, recommender: StoredRecommender, inputs: DataFrame
) -> None:
    recommendations = recommender.model.recommend(
        inputs, carry=["delivery_id", "n_earlier"]
    )
    draft.upsert("recommendations", recommendations, ["visit_id"])
