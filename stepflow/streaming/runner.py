"""Helpers for reading file streams and writing them to a store with exactly-once semantics.

None of the streams uses a watermark, so late data is never dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stepflow.sources.schemas import SCHEMAS
from stepflow.sources.store import Draft, Store


def read_input_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``source_dir`` using an input table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(source_dir)


def start(
    writer: DataStreamWriter, store: Store, output: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint for ``output``.

    The query triggers every ``interval``, such as '1 minute'. Without an interval, it processes
    all available files and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{store.root}/{output}/position")
        .trigger(**trigger)
        .start()
    )


def append_to_table(
    stream_df: DataFrame, store: Store, output: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet table; Spark's file sink log ensures exactly-once output."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", f"{store.root}/{output}/rows"
    )
    return start(writer, store, output, interval)


def read_appended(store: Store, output: str) -> DataFrame:
    """Read the rows committed by ``append_to_table``."""
    return store.spark.read.parquet(f"{store.root}/{output}/rows")


def update_output(
    stream_df: DataFrame,
    store: Store,
    output: str,
    apply_batch: Callable[[Draft, DataFrame], None],
    output_mode: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``apply_batch`` on each micro-batch and publish a new version of the output.

    Writes are idempotent: each version records its query and batch IDs, so a batch that Spark
    replays after a restart is skipped.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        target = Store(batch_df.sparkSession, store.root)
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        idempotency_key = [query_id, batch_id]
        current = target.latest(output)
        if current and current.notes.get("batch") == idempotency_key:
            # Spark commits a batch's state only when its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        batch_df.persist()
        try:
            with target.update(output) as draft:
                apply_batch(draft, batch_df)
                draft.notes["batch"] = idempotency_key
        finally:
            batch_df.unpersist()

    return start(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(publish_batch),
        store,
        output,
        interval,
    )
