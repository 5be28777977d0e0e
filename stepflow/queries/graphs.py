"""Queries on per-visit causal graphs."""

from pyspark.sql import DataFrame, SparkSession

from stepflow.operators import graphs
from stepflow.plans.visit_artifacts import VisitArtifacts
from stepflow.sources.store import Store
from stepflow.sources.tables import read_table


def _read_edges_and_visits(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "visit_edges"), read_table(
        spark, folder, "patient_visits"
    )


def visit_edge_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Keep proposed edges that link two codes of their visit in a medically allowed direction."""
    return graphs.filter_allowed_edges(*_read_edges_and_visits(spark, folder))


def visit_cycle_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allowed edges that remain after iteratively removing each visit's cycles."""
    proposed_graphs = graphs.build_proposed_graphs(
        *_read_edges_and_visits(spark, folder)
    )
    return graphs.explode_edges(graphs.remove_cycles(proposed_graphs))


def visit_cycle_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the allowed edges that are part of a cycle in each visit."""
    return graphs.audit_cycles(
        graphs.build_proposed_graphs(*_read_edges_and_visits(spark, folder))
    )


def visit_graphs_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store three acyclic graphs per visit from the proposed edges."""
    return VisitArtifacts(folder, Store.scratch(spark)).graphs().table("graphs")


def visit_structure_search(spark: SparkSession, folder: str) -> DataFrame:
    """Learn and store three acyclic graphs per visit by selecting each code's best parent."""
    return VisitArtifacts(folder, Store.scratch(spark)).learned_graphs().table("graphs")


def visit_node_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each visit code as cause, isolated, middle or effect in the graph for its kind."""
    return graphs.classify_node_roles(
        graphs.build_acyclic_graphs(*_read_edges_and_visits(spark, folder))
    )
