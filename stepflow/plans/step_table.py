"""A step table loaded incrementally from exports that may overlap.

Each record is stored as one row holding its steps or its rejection reason. A correction therefore
replaces the whole record, and a record never appears in both the steps and the quarantine.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.operators.features import Scaler
from stepflow.operators.moments import Moments
from stepflow.operators.ordering import index_distinct_values
from stepflow.operators.steps import (
    STEP_COLUMNS,
    named_drugs,
    get_rejected_records,
    unfold_steps,
)
from stepflow.session import run_concurrently
from stepflow.sizing import hint_shuffle_join
from stepflow.sources.csv_export import read_export
from stepflow.sources.pruning import build_range_predicate
from stepflow.sources.scratch import materialize
from stepflow.sources.store import Draft, Store, Version

STEP_TABLE = "step_table"

# Lines without an id get negative surrogate ids, from a separate range for each export.
_BASE_RECORD_ID = -(1 << 62)
_MAX_LINES_PER_EXPORT = 1 << 36


def load_csv_export(path: str, export_no: int, store: Store) -> Version:
    """Run ``load_export`` on a CSV. Without ``record_id``, key lines by export and position."""
    if not 0 <= export_no < -_BASE_RECORD_ID // _MAX_LINES_PER_EXPORT:
        raise ValueError(f"the export number {export_no} is out of range")
    first_id = _BASE_RECORD_ID + export_no * _MAX_LINES_PER_EXPORT
    return load_export(
        read_export(store.spark, path, first_id=first_id), export_no, store
    )


def load_export(records: DataFrame, export_no: int, store: Store) -> Version:
    """Upsert an export's records and ``vocabulary`` into the stored tables.

    Each record keeps the version with the highest export number, regardless of load order. Only
    the export's records are written, and only their id ranges are read from the store: the time
    scaler is derived from the stored moments by subtracting those of the replaced versions and
    adding those of the new ones. Loading an export is idempotent.
    """
    with store.update(STEP_TABLE) as draft:
        run_concurrently(
            store.spark,
            lambda: _merge_records(draft, records, export_no),
            lambda: _upsert_vocabulary(draft, records),
        )
    return draft


def read_steps(version: Version) -> DataFrame:
    """Read the stored steps with ``first_export``, ``last_export`` and ``step_time_scaled``.

    The stored scaler is applied on read, so a new export doesn't have to rewrite older steps.
    """
    scaler = Scaler(**version.document("time_scaler"))
    return _read_unscaled_steps(version).withColumn(
        "step_time_scaled", scaler.scaled("step_time")
    )


def read_quarantine(version: Version) -> DataFrame:
    """Return ``(record_id, reason)`` for records whose current version was rejected."""
    return (
        version.table("records")
        .filter("reason IS NOT NULL")
        .select("record_id", "reason")
    )


def _read_unscaled_steps(version: Version) -> DataFrame:
    steps = version.table("records").select("*", F.inline("steps"))
    return steps.selectExpr(
        *STEP_COLUMNS, "first_exports[step] AS first_export", "last_export"
    )


def _merge_records(draft: Draft, records: DataFrame, export_no: int) -> None:
    steps = unfold_steps(records).select(
        "record_id", F.struct(*STEP_COLUMNS[1:]).alias("step")
    )
    merged = (
        steps.unionByName(get_rejected_records(records), allowMissingColumns=True)
        .groupBy("record_id")
        .agg(
            F.sort_array(F.collect_set("step")).alias("steps"),
            F.min("reason").alias("reason"),
        )
        .withColumn("first_exports", F.array_repeat(F.lit(export_no), F.size("steps")))
        .withColumn("last_export", F.lit(export_no))
    )
    moments = Moments()
    if draft.has_table("records"):
        existing = draft.table("records").filter(
            build_range_predicate(records, "record_id")
        )
        merged = materialize(_resolve_current_versions(merged, existing))
        moments = Moments(**draft.document("time_moments")) - _compute_time_moments(
            merged, "replaced_times"
        )
    else:
        merged = materialize(merged)
    moments += _compute_time_moments(merged, "steps.step_time")
    draft.upsert("records", merged.drop("replaced_times"), ["record_id"])
    draft.write_document("time_moments", asdict(moments))
    draft.write_document("time_scaler", asdict(moments.scaler("step_time")))


def _compute_time_moments(records: DataFrame, times_column: str) -> Moments:
    return Moments.of(records.select(F.explode(times_column).alias("days")), "days")


def _resolve_current_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest version of each incoming record, with its previously stored step times."""
    joined = incoming.selectExpr("record_id", "struct(*) AS arrived").join(
        hint_shuffle_join(existing.selectExpr("record_id", "struct(*) AS held")),
        "record_id",
        "left",
    )
    latest_version = F.expr("if(held.last_export > arrived.last_export, held, arrived)")
    earliest_exports = F.expr(
        """zip_with(
        arrived.first_exports, coalesce(held.first_exports, array()), (a, b) -> least(a, b))"""
    )
    first_exports = F.slice(earliest_exports, 1, F.size(latest_version["steps"]))
    record = latest_version.withField("first_exports", first_exports)
    return joined.withColumn("record", record).selectExpr(
        "record.*", "held.steps.step_time AS replaced_times"
    )


def _upsert_vocabulary(draft: Draft, records: DataFrame) -> None:
    drugs = named_drugs(records)
    if draft.has_table("vocabulary"):
        drugs = drugs.union(draft.table("vocabulary").select("drug"))
    draft.write("vocabulary", index_distinct_values(drugs, "drug", "drug_no"))
