"""Test cycle removal and graph queries against a reference DFS that restarts after each cycle."""

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from stepflow.domain import CODE_LISTS
from stepflow.functions.cycles import count_edges_on_cycles, find_retained_edge_indices
from stepflow.queries import graphs, graphs_sql
from tests.support import assert_same_rows, rows_of, run_sql

EDGE_SETS = st.sets(st.tuples(st.integers(0, 7), st.integers(0, 7)), max_size=40).map(
    sorted
)


def find_first_cycle(edges: list[tuple], path: list) -> list | None:
    for source, target in edges:
        if not path:
            cycle = find_first_cycle(edges, [source])
        elif source != path[-1]:
            continue
        elif target in path:
            cycle_nodes = [*path[path.index(target) :], target]
            return list(zip(cycle_nodes, cycle_nodes[1:]))
        else:
            cycle = find_first_cycle(edges, [*path, target])
        if cycle:
            return cycle
    return None


def reference_remove_cycles(edges: list[tuple]) -> list[tuple]:
    while cycle := find_first_cycle(edges, []):
        edges = [edge for edge in edges if edge not in cycle]
    return edges


def split_edge_endpoints(edges: list[tuple]) -> tuple[list, list]:
    return [source for source, _ in edges], [target for _, target in edges]


def test_removes_both_edges_of_two_node_cycle():
    assert find_retained_edge_indices([1, 2, 2], [2, 1, 3]) == [2]


def test_retains_path_leading_into_cycle():
    assert find_retained_edge_indices([0, 1, 2, 3, 3], [1, 2, 3, 1, 3]) == [0]


@settings(max_examples=400, deadline=None, database=None)
@given(EDGE_SETS)
def test_cycle_removal_matches_reference(edges):
    retained_indices = find_retained_edge_indices(*split_edge_endpoints(edges))
    assert [edges[i] for i in retained_indices] == reference_remove_cycles(edges)


@settings(max_examples=200, deadline=None, database=None)
@given(EDGE_SETS)
def test_cyclic_edge_count_matches_transitive_closure(edges):
    closure = set(edges)
    for _ in range(3):
        closure |= {(a, d) for a, b in closure for c, d in closure if b == c}
    assert count_edges_on_cycles(*split_edge_endpoints(edges)) == sum(
        (b, a) in closure for a, b in edges
    )


def test_graph_queries_match_reference(spark, folder):
    candidate_edges = defaultdict(list)
    for edge in rows_of(run_sql(graphs_sql.VISIT_EDGE_FILTER, folder)):
        candidate_edges[edge["visit_id"]].append(edge)

    expected_edges = []
    expected_graphs = []
    expected_roles = []
    for visit in rows_of(run_sql("FROM patient_visits", folder)):
        codes_by_kind = {
            kind: [
                code for code in dict.fromkeys(visit[column] or []) if code is not None
            ]
            for kind, column in CODE_LISTS.items()
        }
        nodes = [(kind, code) for kind in codes_by_kind for code in codes_by_kind[kind]]
        edge_lookup = {
            tuple(
                nodes.index((edge[f"{end}_kind"], edge[f"{end}_code"]))
                for end in ("src", "dst")
            ): edge
            for edge in candidate_edges[visit["visit_id"]]
        }
        retained_edges = [
            edge_lookup[key] for key in reference_remove_cycles(sorted(edge_lookup))
        ]
        expected_edges += retained_edges
        for kind, codes in codes_by_kind.items():
            kind_edges = [
                edge
                for edge in retained_edges
                if edge["src_kind"] == edge["dst_kind"] == kind
            ]
            sources = [codes.index(edge["src_code"]) for edge in kind_edges]
            targets = [codes.index(edge["dst_code"]) for edge in kind_edges]
            graph_key = {"visit_id": visit["visit_id"], "kind": kind}
            expected_graphs.append(
                graph_key | {"nodes": codes, "edge_src": sources, "edge_dst": targets}
            )
            for i, code in enumerate(codes):
                degrees = {
                    "in_degree": targets.count(i),
                    "out_degree": sources.count(i),
                }
                role = [[1, 0], [3, 2]][i in targets][i in sources]
                expected_roles.append(
                    graph_key
                    | degrees
                    | {"code": code, "node_no": i, "node_role": role}
                )

    assert_same_rows(rows_of(graphs.visit_cycle_removal(spark, folder)), expected_edges)
    assert_same_rows(rows_of(graphs.visit_graphs_build(spark, folder)), expected_graphs)
    assert_same_rows(rows_of(graphs.visit_node_roles(spark, folder)), expected_roles)
