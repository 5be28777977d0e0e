"""Queries on code co-occurrence within visits: relevance, effects and dependencies."""

from pyspark.sql import Column, DataFrame, SparkSession

from stepflow.domain import SOURCE_KINDS
from stepflow.operators import cooccurrence, dependency
from stepflow.operators.cooccurrence import CELL_KEY
from stepflow.operators.splits import is_training_patient
from stepflow.plans.visit_artifacts import (
    VisitArtifacts,
    build_relevance,
    export_wide_relevance,
    load_sizes_and_train_filter,
)
from stepflow.plans.visit_table import create_visit_table, merge_deliveries
from stepflow.queries.inputs import fit_effect_review, read_vocab_sizes
from stepflow.sources.store import Store
from stepflow.sources.tables import literal_table, read_table


def _read_visits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "patient_visits", spread=True)


def _training_filter(spark: SparkSession, folder: str) -> Column:
    return is_training_patient(read_table(spark, folder, "patient_visits"))


def visit_relevance_build(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and store each drug's co-occurrence rate with each diagnosis and procedure."""
    vocab = read_table(spark, folder, "code_vocab")
    return build_relevance(
        _read_visits(spark, folder), vocab, Store.scratch(spark)
    ).table("relevance")


def visit_relevance_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store relevance, update it incrementally from deliveries, and return old and new values."""
    store = Store.scratch(spark)
    vocab_sizes = read_vocab_sizes(spark, folder)
    before = create_visit_table(
        _read_visits(spark, folder), store, relevance_for=vocab_sizes
    )
    after = merge_deliveries(
        read_table(spark, folder, "record_deliveries"), vocab_sizes, store
    )
    old_relevance = before.table("relevance").selectExpr(
        *CELL_KEY, "relevance AS old_relevance"
    )
    return old_relevance.join(after.table("relevance"), CELL_KEY)


def relevance_wide_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export relevance in wide format, with one column per drug, and return the written rows."""
    vocab = read_table(spark, folder, "code_vocab")
    exported = export_wide_relevance(
        _read_visits(spark, folder), vocab, Store.scratch(spark)
    )
    matrices = exported.table("matrices")
    drug_columns = ", ".join(matrices.drop("kind", "row_label").columns)
    return matrices.selectExpr(
        "row_label", f"cast(array({drug_columns}) AS array<double>) AS cells"
    )


def visit_effects_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store every code's effect on every drug, as a risk difference."""
    artifacts = VisitArtifacts(folder, Store.scratch(spark))
    diagnoses, procedures = (
        artifacts.effects(kind).table("effects") for kind in SOURCE_KINDS
    )
    return diagnoses.union(procedures)


def visit_effects_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return effects as labelled matrices with one row per code and one column per drug."""
    vocab_sizes, is_training = load_sizes_and_train_filter(spark, folder)
    effects = cooccurrence.compute_risk_differences(
        _read_visits(spark, folder).filter(is_training), vocab_sizes
    )
    return cooccurrence.to_wide_matrix(effects, "effect", vocab_sizes["Med"])


def effect_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact thresholds below which an effect is weak and above which it is strong."""
    review, _ = fit_effect_review(spark, folder)
    return literal_table(
        spark,
        [(kind, *thresholds) for kind, thresholds in review.limits.items()],
        "kind STRING, n_cells BIGINT, low_limit DOUBLE, high_limit DOUBLE",
    )


def effect_thresholds_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the effect thresholds in a single pass, for very large matrices."""
    vocab_sizes, is_training = load_sizes_and_train_filter(spark, folder)
    effects = cooccurrence.compute_risk_differences(
        _read_visits(spark, folder).filter(is_training), vocab_sizes
    )
    return cooccurrence.approximate_effect_thresholds(effects)


def visit_effect_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each diagnosis and procedure's effect on each drug prescribed in the same visit."""
    visits = _read_visits(spark, folder)
    vocab_sizes, is_training = load_sizes_and_train_filter(spark, folder)
    effects = cooccurrence.compute_risk_differences(
        visits.filter(is_training), vocab_sizes
    )
    return cooccurrence.look_up_effects(visits, effects, vocab_sizes)


def code_pair_dependency(spark: SparkSession, folder: str) -> DataFrame:
    """Find statistically dependent code pairs in the training visits."""
    return dependency.find_dependent_pairs(
        _read_visits(spark, folder), _training_filter(spark, folder)
    )


def visit_dependent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the undirected dependency graph over each visit's codes."""
    return dependency.find_dependent_pairs_per_visit(
        _read_visits(spark, folder), _training_filter(spark, folder)
    )
