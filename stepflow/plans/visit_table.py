"""Maintain a visit table by upserting deliveries, optionally updating relevance incrementally.

Visits, rejected versions and relevance share one output, so they are updated atomically.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stepflow.domain import CODE_LISTS
from stepflow.operators import deliveries as versions
from stepflow.operators.cooccurrence import (
    compute_code_drug_relevance,
    update_relevance,
)
from stepflow.session import run_concurrently
from stepflow.sources.pruning import build_range_predicate
from stepflow.sources.store import Draft, Store, Version

VISIT_TABLE = "visit_table"


def create_visit_table(
    visits: DataFrame, store: Store, relevance_for: Mapping[str, int] | None = None
) -> Version:
    """Publish the ``visits`` table, plus its ``relevance`` table if vocabulary sizes are given."""
    with store.replace(VISIT_TABLE) as draft:
        sorted_visits = versions.to_baseline_versions(visits).sortWithinPartitions(
            "visit_id"
        )
        writes = [lambda: draft.write("visits", sorted_visits)]
        if relevance_for:
            writes.append(
                lambda: draft.write(
                    "relevance", compute_code_drug_relevance(visits, relevance_for)
                )
            )
        run_concurrently(store.spark, *writes)
    return draft


def merge_deliveries(
    deliveries: DataFrame, vocab_sizes: Mapping[str, int], store: Store
) -> Version:
    """Run ``apply_deliveries`` on the visit table and publish the new version."""
    with store.update(VISIT_TABLE) as draft:
        apply_deliveries(draft, deliveries, vocab_sizes)
    return draft


def apply_deliveries(
    draft: Draft, deliveries: DataFrame, vocab_sizes: Mapping[str, int]
) -> DataFrame:
    """Upsert each delivered visit's latest valid version and add invalid versions to ``rejected``.

    Reads are pruned to the ID ranges in the deliveries. Only changed visits are written and used
    to update the relevance counts. Returns the new versions of those visits.
    """
    validated = versions.validate_versions(deliveries, vocab_sizes)
    existing = None
    if draft.has_table("visits"):
        existing = draft.table("visits").filter(
            build_range_predicate(validated, "visit_id")
        )
    changes = versions.filter_newer_versions(
        existing, versions.get_latest_versions(validated)
    )
    writes = [
        lambda: draft.upsert("visits", changes, ["visit_id"]),
        lambda: draft.upsert(
            "rejected",
            versions.get_rejected_versions(validated),
            ["delivery_id", "entry_no"],
        ),
    ]
    try:
        if draft.has_table("relevance"):
            changes.persist()
            code_columns = list(CODE_LISTS.values())
            superseded = existing.join(changes, "visit_id", "left_semi").select(
                *code_columns
            )
            relevance = update_relevance(
                draft.table("relevance"),
                superseded,
                changes.select(*code_columns),
                vocab_sizes,
            )
            writes.append(lambda: draft.write("relevance", relevance))
        run_concurrently(draft.spark, *writes)
    finally:
        changes.unpersist()
    return changes
