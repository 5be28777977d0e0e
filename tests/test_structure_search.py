"""Test the structure search against brute-force scoring of parent nodes on the training matrix."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepflow.domain import CODE_LISTS, KINDS
from stepflow.functions.cycles import count_edges_on_cycles
from stepflow.operators.structure import learn_acyclic_graphs, search_graphs
from stepflow.queries.graphs import visit_structure_search
from stepflow.sources.schemas import SCHEMAS
from stepflow.sources.tables import literal_table, read_table
from tests.awkward_tables import VOCAB_SIZES
from tests.support import keyed, rows_of


def get_visit_nodes(visit: dict) -> list[tuple[str, int]]:
    nodes = ((kind, code) for kind in KINDS for code in visit[CODE_LISTS[kind]] or [])
    return [node for node in dict.fromkeys(nodes) if node[1] is not None]


def test_search_selects_parent_with_highest_bic_gain(spark, awkward, as_if_huge):
    visits = read_table(spark, awkward, "patient_visits")
    nodes_by_visit = {row["visit_id"]: get_visit_nodes(row) for row in rows_of(visits)}
    max_train_id = sorted(nodes_by_visit)[-10]
    train_visits = [
        nodes for visit_id, nodes in nodes_by_visit.items() if visit_id <= max_train_id
    ]

    def bic_gain(parent: tuple, child: tuple) -> float:
        columns = [
            np.array([node in nodes for nodes in train_visits])
            for node in (parent, child)
        ]
        ranks = [
            (KINDS.index(k), -x.sum(), code)
            for (k, code), x in zip((parent, child), columns)
        ]
        in_vocab = all(0 <= code < VOCAB_SIZES[kind] for kind, code in (parent, child))
        if ranks[0] >= ranks[1] or not in_vocab or not all(x.std() for x in columns):
            return 0
        unexplained_var = max(1 - np.corrcoef(columns)[0, 1] ** 2, 1e-12)
        return max(
            -len(train_visits) * np.log(unexplained_var) - np.log(len(train_visits)), 0
        )

    graphs = rows_of(
        search_graphs(visits, F.col("visit_id") <= max_train_id, VOCAB_SIZES)
    )
    assert len(graphs) == len(nodes_by_visit) and any(
        graph["edges"] for graph in graphs
    )
    for graph in graphs:
        nodes = nodes_by_visit[graph["visit_id"]]
        for index, child in enumerate(nodes):
            best_gain = max(bic_gain(parent, child) for parent in nodes)
            actual = [
                bic_gain(nodes[e["src"]], child)
                for e in graph["edges"]
                if e["dst"] == index
            ]
            assert actual == pytest.approx([best_gain] if best_gain else [])


def test_recovers_diagnosis_chain_without_transitive_edge(spark):
    # Chain 0 -> 1 -> 2: each diagnosis occurs in half of the visits that contain its parent.
    rows = [
        (i, i, None, [2, 1, 0][(0, 1, 2, 2, 3, 3)[i % 6] :], [], []) for i in range(600)
    ]
    visits = literal_table(spark, rows, SCHEMAS["patient_visits"])
    graph = keyed(
        learn_acyclic_graphs(visits, F.lit(True), VOCAB_SIZES), "visit_id", "kind"
    )[0, "Diag"]
    assert (graph["nodes"], graph["edge_src"], graph["edge_dst"]) == (
        [2, 1, 0],
        [1, 2],
        [0, 1],
    )


def test_stores_three_acyclic_graphs_per_visit(spark, folder):
    graphs = keyed(visit_structure_search(spark, folder), "visit_id", "kind")
    visit_ids = [
        visit["visit_id"]
        for visit in rows_of(read_table(spark, folder, "patient_visits"))
    ]
    assert Counter(visit_id for visit_id, _ in graphs) == dict.fromkeys(visit_ids, 3)
    for graph in graphs.values():
        assert count_edges_on_cycles(graph["edge_src"], graph["edge_dst"]) == 0
        assert all(
            0 <= idx < len(graph["nodes"])
            for idx in graph["edge_src"] + graph["edge_dst"]
        )
