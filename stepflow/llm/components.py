"""Connected components by hooking and pointer jumping (based on Shiloach and Vishkin, 1982).

In each phase, every node with a smaller neighbour hooks onto the smallest one. The resulting trees
are flattened and each is contracted to a single node. Every two phases at least halve the number of
non-isolated nodes, so later phases run on progressively smaller graphs.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.operators.joins import lookup
from stepflow.sizing import can_broadcast
from stepflow.sources.scratch import materialize

# A broadcast table can be reused for multiple lookups with no extra data transfer.
_HOPS_PER_BROADCAST = 6


@dataclass(frozen=True)
class _Forest:
    """Materialized parent pointers from each ``node`` to a smaller node, ``root``."""

    pointers: DataFrame
    n_cells: int

    @classmethod
    def flattened(cls, pointers: DataFrame) -> "_Forest":
        """Compress paths so that every node points directly to the root of its tree."""
        materialized = materialize(pointers)
        forest = cls(materialized, 2 * materialized.count())
        while True:
            compressed = forest.pointers
            for _ in range(_HOPS_PER_BROADCAST if forest.is_small else 1):
                ancestors = forest.follow(compressed, "root", "above")
                compressed = ancestors.selectExpr(
                    "node", "above AS root", "above != root AS has_moved"
                )
            compressed = materialize(compressed)
            forest = cls(compressed.drop("has_moved"), forest.n_cells)
            if not compressed.filter("has_moved").count():
                return forest

    @property
    def is_small(self) -> bool:
        return can_broadcast(self.pointers.sparkSession, self.n_cells)

    def follow(
        self,
        edges: DataFrame,
        node_col: str,
        output_col: str,
        askers: DataFrame | None = None,
    ) -> DataFrame:
        """Add the parent of each edge's ``node_col`` as ``output_col``. Roots map to themselves."""
        parents = self.pointers.toDF(node_col, output_col)
        salt_source = F.struct("node", "root")
        joined = lookup(edges, parents, [node_col], salt_source, self.n_cells, askers)
        return joined.withColumn(output_col, F.coalesce(output_col, node_col))

    def contract(self, edges: DataFrame) -> DataFrame:
        """Replace each endpoint with its root and drop edges within a single tree."""
        # Duplicate edges would all land in the same partition of a shuffle join.
        edges = edges if self.is_small else materialize(edges.distinct())
        root_edges = self.follow(
            self.follow(edges, "node", "a"), "root", "b", askers=edges
        )
        return _orient_edges(root_edges.select("a", "b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` must have two columns. Self-loops, duplicates and edges with a null endpoint are
    ignored. The edge count never grows, and every step is materialized to shared storage.
    """
    remaining_edges = materialize(_orient_edges(edges))
    phase_pointers = []
    while remaining_edges.count():
        forest = _Forest.flattened(
            remaining_edges.groupBy("node").agg(F.min("root").alias("root"))
        )
        phase_pointers.append(forest.pointers)
        remaining_edges = materialize(forest.contract(remaining_edges))
    if len(phase_pointers) > 1:
        return _Forest.flattened(reduce(DataFrame.unionByName, phase_pointers)).pointers
    return phase_pointers[0] if phase_pointers else remaining_edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("a", "b").filter("a != b")
    return valid_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
