"""Streaming jobs that process visits and visit deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stepflow.domain import VISIT_ORDER
from stepflow.operators.cooccurrence import count_cooccurrences, relevance_from_counts
from stepflow.operators.joins import lookup
from stepflow.operators.visits import get_vocabulary_sizes, with_previous_visit
from stepflow.plans import live_recommendations as live
from stepflow.plans.visit_table import VISIT_TABLE, apply_deliveries
from stepflow.plans.visit_training import StoredRecommender
from stepflow.sources.pruning import build_range_predicate
from stepflow.sources.store import Draft, Store
from stepflow.streaming.runner import update_output

LIVE_RELEVANCE = "live_relevance"
PREVIOUS_DRUGS = "previous_drugs"


def upsert_visits(
    deliveries: DataFrame, vocab: DataFrame, store: Store, interval: str | None = None
) -> list[StreamingQuery]:
    """Merge each micro-batch of deliveries into the visit table, using the batch job's logic."""
    vocab_sizes = get_vocabulary_sizes(vocab)

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        apply_deliveries(draft, batch_df, vocab_sizes)

    return [
        update_output(deliveries, store, VISIT_TABLE, merge_batch, "append", interval)
    ]


def track_recommendations(
    deliveries: DataFrame, visits: DataFrame, store: Store, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain ``recommendations`` for ``visits`` and all deliveries, using the stored model.

    ``visits`` is read and scored only on the first run. This job never trains a model.
    """
    output = live.LIVE_RECOMMENDATIONS
    version = store.latest(output) or live.start_recommendations(visits, store)
    model = StoredRecommender.load(version)

    def refresh(draft: Draft, batch_df: DataFrame) -> None:
        live.refresh_recommendations(draft, batch_df, model)

    return [update_output(deliveries, store, output, refresh, "append", interval)]


def track_relevance(
    visits: DataFrame, store: Store, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain the ``relevance`` table for co-occurring code-drug pairs.

    The streaming state is one count per pair, so its size is bounded by the vocabulary.
    """

    def write_relevance(draft: Draft, all_counts: DataFrame) -> None:
        draft.write("relevance", relevance_from_counts(all_counts))

    return [
        update_output(
            count_cooccurrences(visits),
            store,
            LIVE_RELEVANCE,
            write_relevance,
            "complete",
            interval,
        )
    ]


def track_previous_drugs(
    visits: DataFrame, store: Store, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain each visit's predecessor in the ``visits`` table, handling out-of-order data.

    The stored table serves as the state. Spark's keyed state would hold a patient's entire history
    in a single value, which grows too large for a heavily skewed patient key.
    """
    stream_df = visits.select(*VISIT_ORDER, "med_codes")
    return [
        update_output(
            stream_df, store, PREVIOUS_DRUGS, _upsert_visit_links, "append", interval
        )
    ]


def _upsert_visit_links(draft: Draft, arrived: DataFrame) -> None:
    """Upsert the incoming visits and any stored visits whose predecessor changed."""
    visits = arrived.withColumn("is_new", F.lit(True))
    if draft.has_table("visits"):
        pruned_visits = draft.table("visits").filter(
            build_range_predicate(arrived, "patient_id")
        )
        stored = pruned_visits.select(*arrived.columns).join(
            arrived, "visit_id", "left_anti"
        )
        visits = visits.unionByName(
            _find_adjacent_visits(stored, arrived).withColumn("is_new", F.lit(False))
        )
    visits = visits.persist()
    try:
        linked = with_previous_visit(visits, also=["is_new"]).filter(
            "is_new OR prev_is_new"
        )
        draft.upsert(
            "visits", linked.drop("is_new", "prev_is_new"), ["patient_id", "visit_id"]
        )
    finally:
        visits.unpersist()


def _find_adjacent_visits(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return the stored visits after each patient's earliest incoming visit, plus its predecessor.

    When visits arrive roughly in order, this is about one row per patient, regardless of the
    length of the patient's history.
    """
    sort_key = F.struct("admitted_at", "visit_id")
    earliest = arrived.groupBy("patient_id").agg(F.min(sort_key).alias("earliest"))
    # A patient's earlier visits share one group; each later visit gets its own group.
    group_key = F.struct(
        "patient_id", F.when(sort_key > F.col("earliest"), F.col("visit_id"))
    )
    return (
        lookup(stored, earliest, ["patient_id"], F.col("visit_id"), 3 * arrived.count())
        .filter(F.isnotnull("earliest"))
        .groupBy(group_key)
        .agg(F.max_by(F.struct(*stored.columns), sort_key).alias("visit"))
        .select("visit.*")
    )
