"""Flatten and validate nested patient records from the wards, and select the latest versions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.domain import CODE_LISTS
from stepflow.functions.codes import code_list

VISIT_COLUMNS = ("visit_id", "patient_id", "admitted_at", *CODE_LISTS.values())
# Sort key for the versions of a visit; the greatest is the latest.
VERSION_COLUMNS = ("sent_at", "delivery_id", "entry_no")


def _explode_entries(deliveries: DataFrame) -> DataFrame:
    entry = F.posexplode("visits").alias("entry_no", "visit")
    return deliveries.select("delivery_id", "patient_id", "sent_at", entry)


def flatten_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return one row per delivery and visit, with the visit's array index in ``entry_no``."""
    entries = _explode_entries(deliveries.dropDuplicates(["delivery_id"])).filter(
        "visit IS NOT NULL"
    )
    return entries.select(
        "delivery_id",
        "entry_no",
        "patient_id",
        "visit.visit_id",
        "visit.admitted_at",
        *[
            code_list(f"visit.{codes_col}").alias(codes_col)
            for codes_col in CODE_LISTS.values()
        ],
    )


def validate_versions(deliveries: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """Return every delivered visit version with a rejection ``reason``, which is null if valid."""
    reason = (
        F.when(F.isnull("visit"), "null entry")
        .when(F.isnull("visit.visit_id"), "missing visit_id")
        .when(F.isnull("visit.admitted_at"), "missing admitted_at")
    )
    for kind, codes_col in CODE_LISTS.items():
        has_unknown_code = F.expr(
            f"array_min(visit.{codes_col}) < 0 OR array_max(visit.{codes_col}) >= {sizes[kind]}"
        )
        reason = reason.when(has_unknown_code, f"unknown {kind} code")
    return _explode_entries(deliveries).select(
        "patient_id", *VERSION_COLUMNS, "visit.*", reason.alias("reason")
    )


def get_rejected_versions(versions: DataFrame) -> DataFrame:
    """Return the rejected versions, deduplicated across repeated deliveries."""
    rejected = versions.filter("reason IS NOT NULL")
    return rejected.select(
        "delivery_id", "entry_no", "patient_id", "visit_id", "reason"
    ).distinct()


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest valid version of each visit, using map-side partial aggregation."""
    version = F.struct(*VISIT_COLUMNS[1:], *VERSION_COLUMNS)
    return (
        versions.filter("reason IS NULL")
        .groupBy("visit_id")
        .agg(F.max_by(version, _version_sort_key()).alias("winner"))
        .select("visit_id", "winner.*")
    )


def to_baseline_versions(visits: DataFrame) -> DataFrame:
    """Convert visits to the merged table's schema; any delivered version supersedes these rows."""
    return visits.selectExpr(
        *VISIT_COLUMNS,
        "cast(NULL AS timestamp_ntz) AS sent_at",
        "bigint(NULL) AS delivery_id",
        "int(NULL) AS entry_no",
        "'kept' AS origin",
    )


def filter_newer_versions(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows to upsert into the merged table, tagged with their ``origin``.

    A row qualifies if its visit is missing from ``existing`` or stored there in an older version.
    Comparing versions makes the merge idempotent and independent of delivery order.
    """
    if existing is None:
        return incoming.withColumn("origin", F.lit("inserted"))
    existing_versions = existing.join(incoming, "visit_id", "left_semi").select(
        "visit_id",
        _version_sort_key().alias("held_version"),
        F.col("origin").alias("held_origin"),
    )
    origin = F.expr(
        "if(held_origin IN ('kept', 'updated'), 'updated', 'inserted') AS origin"
    )
    return (
        incoming.join(existing_versions, "visit_id", "left")
        .filter(
            F.isnull("held_version.sent_at")
            | (_version_sort_key() > F.col("held_version"))
        )
        .select(*VISIT_COLUMNS, *VERSION_COLUMNS, origin)
    )


def _version_sort_key() -> Column:
    return F.struct(*VERSION_COLUMNS)
