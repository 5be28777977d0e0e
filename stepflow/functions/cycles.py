"""Cycle detection and removal for per-visit graphs.

Each row holds one graph as an array of edges between node indices, sorted by source, then target.
Graph traversal is sequential, so it runs in Python over Arrow batches.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise, starmap

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

EDGE_LIST = "ARRAY<STRUCT<src INT, dst INT>>"


def find_retained_edge_indices(
    sources: Sequence[int], targets: Sequence[int]
) -> list[int]:
    """Remove all edges of each cycle found by DFS and return the remaining edge indices.

    After a removal, the search resumes at the cycle's first node. This is equivalent to restarting
    the search, because fully explored nodes cannot reach a cycle.
    """
    pending_edges = defaultdict(list)
    for edge_index in reversed(range(len(sources))):
        pending_edges[sources[edge_index]].append(edge_index)
    retained_indices = []
    for start in sorted(pending_edges):
        path = {start: None}
        while path:
            node = next(reversed(path))
            if not pending_edges[node]:
                path.popitem()
                continue
            successor = targets[pending_edges[node][-1]]
            if successor in path:
                while successor in path:
                    pending_edges[path.popitem()[0]].pop()
                path[successor] = None
            elif pending_edges[successor]:
                path[successor] = None
            else:
                retained_indices.append(pending_edges[node].pop())
    return sorted(retained_indices)


def count_edges_on_cycles(sources: Sequence[int], targets: Sequence[int]) -> int:
    """Count edges whose source is reachable from their target, via a bitset transitive closure."""
    reachable = defaultdict(int)
    for source, target in zip(sources, targets):
        reachable[source] |= 1 << target
    internal_nodes = reachable.keys() & set(targets)
    for via in internal_nodes:
        for node in internal_nodes:
            if reachable[node] >> via & 1:
                reachable[node] |= reachable[via]
    return sum(
        reachable[target] >> source & 1 for source, target in zip(sources, targets)
    )


def _iter_edge_endpoints(graphs: pa.Array) -> Iterator[tuple[list[int], list[int]]]:
    sources, targets = (
        endpoints.to_numpy().tolist() for endpoints in graphs.flatten().flatten()
    )
    for start, stop in pairwise(
        accumulate(graphs.value_lengths().to_numpy().tolist(), initial=0)
    ):
        yield sources[start:stop], targets[start:stop]


def without_cycles(edges: Column | str) -> Column:
    """Remove cycles from a sorted array of ``(src, dst)`` edges."""

    @F.arrow_udf(EDGE_LIST)
    def remove(graphs: pa.Array) -> pa.Array:
        retained_indices, offsets, edge_offset = [], [0], 0
        for sources, targets in _iter_edge_endpoints(graphs):
            retained_indices += [
                edge_offset + i for i in find_retained_edge_indices(sources, targets)
            ]
            offsets.append(len(retained_indices))
            edge_offset += len(sources)
        return pa.ListArray.from_arrays(
            offsets, graphs.flatten().take(pa.array(retained_indices, pa.int64()))
        )

    return remove(edges)


def cyclic_edge_count(edges: Column | str) -> Column:
    """Count the ``(src, dst)`` edges in an array that lie on a directed cycle."""

    @F.arrow_udf("int")
    def count(graphs: pa.Array) -> pa.Array:
        return pa.array(
            starmap(count_edges_on_cycles, _iter_edge_endpoints(graphs)), pa.int32()
        )

    return count(edges)
