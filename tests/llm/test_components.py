"""Test connected components against a set-merging reference implementation."""

from random import Random

import pytest

from stepflow.llm.components import connected_components
from stepflow.sources.tables import literal_table

EDGE_ENDPOINTS = Random(0).choices(range(-200, 200), k=520)
GRAPHS = {
    "sparse": list(zip(EDGE_ENDPOINTS[::2], EDGE_ENDPOINTS[1::2])) * 2,
    "ascending path": [(n, n + 1) for n in range(300)],
}


def reference_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_maps_nodes_to_min_id_in_component(spark, edges):
    actual = connected_components(literal_table(spark, edges, "a BIGINT, b BIGINT"))
    expected = [
        (node, root)
        for node, root in reference_components(edges).items()
        if node != root
    ]
    assert sorted(map(tuple, actual.collect())) == sorted(expected)
