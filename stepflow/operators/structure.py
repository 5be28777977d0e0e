"""Learn each visit's causal graph from the training visits using joins and aggregations.

Codes are ranked by kind (diagnoses, procedures, drugs), then by descending frequency. Each code
in a visit is greedily assigned as its parent the higher-ranked code in that visit whose edge most
improves the Gaussian BIC, if any does. The result is acyclic and has the best score among graphs
that respect the ranking and have at most one parent per node.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.domain import KINDS
from stepflow.functions.codes import node_code, node_kind
from stepflow.operators.dependency import find_dependent_key_pairs, join_pairs_to_visits
from stepflow.operators.graphs import assemble_graphs, split_by_kind, get_visit_nodes
from stepflow.sizing import hint_shuffle_join


def search_graphs(
    visits: DataFrame, is_training: Column, vocab_sizes: Mapping[str, int]
) -> DataFrame:
    """Learn each visit's mixed graph (see ``graphs``), breaking ties by the smaller node key.

    Codes that are out of vocabulary, or occur in none or all of the training visits, stay isolated.
    """
    is_reversed = (node_kind("a") == node_kind("b")) & (F.col("n_b") > F.col("n_a"))
    candidate_edges = (
        find_dependent_key_pairs(visits, is_training)
        .filter(
            _is_in_vocabulary("a", vocab_sizes) & _is_in_vocabulary("b", vocab_sizes)
        )
        .select("a", "b", "r", is_reversed.alias("is_reversed"))
    )
    edges = (
        join_pairs_to_visits(visits, candidate_edges)
        .groupBy("visit_id", F.expr("if(is_reversed, a, b)").alias("dst"))
        .agg(F.expr("min(struct(-abs(r), if(is_reversed, b, a) AS src)).src AS src"))
    )
    return assemble_graphs(
        edges.join(hint_shuffle_join(get_visit_nodes(visits)), "visit_id"), visits
    )


def learn_acyclic_graphs(
    visits: DataFrame, is_training: Column, vocab_sizes: Mapping[str, int]
) -> DataFrame:
    """Run ``search_graphs`` and split each result into one graph per code kind."""
    return split_by_kind(search_graphs(visits, is_training, vocab_sizes))


def _is_in_vocabulary(key_col: str, vocab_sizes: Mapping[str, int]) -> Column:
    size_by_kind = F.create_map(
        *[F.lit(item) for kind in KINDS for item in (kind, vocab_sizes[kind])]
    )
    return node_code(key_col).between(0, size_by_kind[node_kind(key_col)] - 1)
