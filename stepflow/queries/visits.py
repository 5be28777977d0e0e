"""Visit queries: ordering, patient history, and deliveries of new and corrected visits."""

from pyspark.sql import DataFrame, SparkSession

from stepflow.operators import visits
from stepflow.operators.deliveries import VISIT_COLUMNS, flatten_deliveries
from stepflow.operators.splits import split_by_patient_order
from stepflow.plans.visit_artifacts import VisitArtifacts
from stepflow.plans.visit_table import create_visit_table, merge_deliveries
from stepflow.queries.inputs import read_vocab_sizes
from stepflow.sources.store import Store
from stepflow.sources.tables import read_table


def visit_records_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten nested deliveries to one row per visit, with its position in the delivery."""
    return flatten_deliveries(read_table(spark, folder, "record_deliveries"))


def visit_code_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each visit's diagnosis, procedure and drug codes into rows with their names."""
    return visits.explode_codes_with_names(
        read_table(spark, folder, "patient_visits", spread=True),
        read_table(spark, folder, "code_vocab"),
    )


def visit_numbering(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each visit a per-patient index and a global index."""
    indexed_df = visits.add_visit_indices(read_table(spark, folder, "patient_visits"))
    return indexed_df.select("visit_id", "patient_id", "visit_seq", "visit_no")


def visit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the patient's history up to and including each visit."""
    return visits.summarize_history(read_table(spark, folder, "patient_visits"))


def previous_visit_meds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit with the drugs from the patient's previous visit."""
    lagged_df = visits.with_previous_visit(read_table(spark, folder, "patient_visits"))
    return lagged_df.select("visit_id", "patient_id", "prev_visit_id", "prev_med_codes")


def patient_head_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return all patients, with the first two thirds assigned to the training split."""
    return split_by_patient_order(read_table(spark, folder, "patient_visits"))


def visit_matrix_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store a sparse binary matrix with a row per training visit and column per code."""
    return VisitArtifacts(folder, Store.scratch(spark)).matrix().table("rows")


def visit_matrix_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Expand the training matrix to a named binary column per code, for causal discovery tools."""
    return visits.expand_one_hot(
        visit_matrix_build(spark, folder), read_vocab_sizes(spark, folder)
    )


def visit_deliveries_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the deliveries into a stored copy of the visits and return the merged table."""
    store = Store.scratch(spark)
    create_visit_table(read_table(spark, folder, "patient_visits"), store)
    merged = merge_deliveries(
        read_table(spark, folder, "record_deliveries"),
        read_vocab_sizes(spark, folder),
        store,
    )
    return merged.table("visits").select(*VISIT_COLUMNS, "origin", "delivery_id")
