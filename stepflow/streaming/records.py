"""Streaming jobs that process treatment records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stepflow.operators.ordering import add_row_index
from stepflow.operators.steps import (
    STEP_COLUMNS,
    extract_drug_mentions,
    get_rejected_records,
    unfold_steps,
)
from stepflow.sources.store import Draft, Store
from stepflow.streaming.runner import append_to_table, update_output

INGESTED_STEPS = "ingested_steps"
INGEST_QUARANTINE = "ingest_quarantine"
LIVE_VOCABULARY = "live_vocabulary"


def ingest_steps(
    records: DataFrame, store: Store, interval: str | None = None
) -> list[StreamingQuery]:
    """Append the steps of valid records and quarantine invalid records with a rejection reason."""
    return [
        append_to_table(
            unfold_steps(records).select(*STEP_COLUMNS), store, INGESTED_STEPS, interval
        ),
        append_to_table(
            get_rejected_records(records), store, INGEST_QUARANTINE, interval
        ),
    ]


def track_vocabulary(
    records: DataFrame, store: Store, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain the ``vocabulary`` table: ``(drug, drug_no, n_positive)``.

    The streaming state is one count per drug. Indices are ordered by drug name, so they are
    reassigned after every batch.
    """
    counts = (
        extract_drug_mentions(records)
        .groupBy("drug")
        .agg(F.count_if("is_positive").alias("n_positive"))
    )

    def write_vocabulary(draft: Draft, all_counts: DataFrame) -> None:
        indexed = add_row_index(all_counts, ["drug"], "drug_no")
        draft.write(
            "vocabulary", indexed.selectExpr("drug", "int(drug_no)", "n_positive")
        )

    return [
        update_output(
            counts, store, LIVE_VOCABULARY, write_vocabulary, "complete", interval
        )
    ]
