"""Registry of streaming jobs that can be started by name."""

from pyspark.sql.streaming import StreamingQuery

from stepflow.sources.store import Store
from stepflow.sources.tables import read_table
from stepflow.streaming import records, scores, visits
from stepflow.streaming.runner import read_input_stream

# Job name -> (job function, streaming source table, static input tables).
STREAMS = {
    "steps": (records.ingest_steps, "treatment_records", ()),
    "vocabulary": (records.track_vocabulary, "treatment_records", ()),
    "visits": (visits.upsert_visits, "record_deliveries", ("code_vocab",)),
    "recommendations": (
        visits.track_recommendations,
        "record_deliveries",
        ("patient_visits",),
    ),
    "relevance": (visits.track_relevance, "patient_visits", ()),
    "previous-drugs": (visits.track_previous_drugs, "patient_visits", ()),
    "alerts": (scores.raise_interaction_alerts, "visit_scores", ("drug_interactions",)),
    "monthly-quality": (
        scores.monitor_monthly_quality,
        "visit_scores",
        ("patient_visits",),
    ),
}


def start_stream(
    name: str,
    source_dir: str,
    tables_dir: str,
    store: Store,
    interval: str | None = None,
    max_files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Start a job that streams from ``source_dir`` and reads static tables from ``tables_dir``."""
    job, source_table, static_tables = STREAMS[name]
    stream_df = read_input_stream(
        store.spark, source_dir, source_table, max_files_per_batch
    )
    static_dfs = [read_table(store.spark, tables_dir, table) for table in static_tables]
    return job(stream_df, *static_dfs, store, interval)
