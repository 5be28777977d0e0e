"""Causal graphs over the codes of a visit.

A visit's mixed graph is one row ``(visit_id, nodes, edges)``. ``nodes`` holds the node keys of its
codes, ordered by kind and first occurrence, and ``edges`` holds sorted ``(src, dst)`` indices into
``nodes``. Edges are deduplicated and validated against the visit's codes before aggregation, so
row size is bounded by the visit's codes regardless of how many edges were proposed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.domain import KINDS
from stepflow.functions.codes import (
    is_of_kind,
    node_code,
    node_key,
    node_keys,
    node_kind,
)
from stepflow.functions.cycles import cyclic_edge_count, without_cycles
from stepflow.sizing import hint_shuffle_join

EDGE_COLUMNS = ("visit_id", "src_kind", "src_code", "dst_kind", "dst_code")
# Node roles, in order: only outgoing edges, no edges, both directions, only incoming edges.
CAUSE, ISOLATED, MIDDLE, EFFECT = range(4)


def has_allowed_direction(src: Column, dst: Column) -> Column:
    """Check that an edge between node keys does not go from a drug to a diagnosis or procedure."""
    return ~is_of_kind(src, "Med") | is_of_kind(dst, "Med")


def get_visit_nodes(visits: DataFrame) -> DataFrame:
    """Return ``(visit_id, nodes)`` with the node keys of each visit's codes."""
    return visits.select("visit_id", node_keys().alias("nodes"))


def _filter_allowed_edge_keys(edges: DataFrame, visits: DataFrame) -> DataFrame:
    """Filter edges with an inner join, which Spark can split if one visit's edges cause skew."""
    proposed = (
        edges.select(
            "visit_id",
            node_key("src_kind", "src_code").alias("src"),
            node_key("dst_kind", "dst_code").alias("dst"),
        )
        .filter(has_allowed_direction(F.col("src"), F.col("dst")))
        .distinct()
    )
    return proposed.join(hint_shuffle_join(get_visit_nodes(visits)), "visit_id").filter(
        "array_contains(nodes, src) AND array_contains(nodes, dst)"
    )


def _decode_endpoints(edges: DataFrame) -> DataFrame:
    columns = [
        decode(endpoint)
        for endpoint in ("src", "dst")
        for decode in (node_kind, node_code)
    ]
    return edges.select("visit_id", *columns).toDF(*EDGE_COLUMNS)


def filter_allowed_edges(edges: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the distinct edges that connect two codes of their visit in an allowed direction."""
    return _decode_endpoints(_filter_allowed_edge_keys(edges, visits))


def build_proposed_graphs(edges: DataFrame, visits: DataFrame) -> DataFrame:
    """Build each visit's mixed graph from the edges that pass ``filter_allowed_edges``."""
    return assemble_graphs(_filter_allowed_edge_keys(edges, visits), visits)


def assemble_graphs(edges: DataFrame, visits: DataFrame) -> DataFrame:
    """Build each visit's mixed graph from distinct ``(visit_id, nodes, src, dst)`` rows."""
    indexed_edge = F.expr(
        """named_struct(
        'src', int(array_position(nodes, src)) - 1, 'dst', int(array_position(nodes, dst)) - 1)"""
    )
    return (
        edges.select("visit_id", indexed_edge.alias("edge"))
        .unionByName(get_visit_nodes(visits), allowMissingColumns=True)
        .groupBy("visit_id")
        .agg(
            F.first("nodes", ignorenulls=True).alias("nodes"),
            F.sort_array(F.collect_list("edge")).alias("edges"),
        )
    )


def remove_cycles(graphs: DataFrame) -> DataFrame:
    """Make each mixed graph acyclic by removing whole cycles in depth-first order."""
    return graphs.withColumn("edges", without_cycles("edges"))


def audit_cycles(graphs: DataFrame) -> DataFrame:
    """Return ``(visit_id, n_edges, n_cyclic_edges, is_acyclic)`` for each mixed graph."""
    return graphs.select(
        "visit_id",
        F.size("edges").alias("n_edges"),
        cyclic_edge_count("edges").alias("n_cyclic_edges"),
    ).withColumn("is_acyclic", F.col("n_cyclic_edges") == 0)


def explode_edges(graphs: DataFrame) -> DataFrame:
    """Explode mixed graphs into one row per edge, with ``EDGE_COLUMNS``."""
    endpoints = F.expr("""inline(transform(edges, edge ->
        named_struct('src', nodes[edge.src], 'dst', nodes[edge.dst])))""")
    return _decode_endpoints(graphs.select("visit_id", endpoints))


def split_by_kind(graphs: DataFrame) -> DataFrame:
    """Split each mixed graph into three subgraphs ``(visit_id, kind, nodes, edge_src, edge_dst)``.

    ``nodes`` holds the kind's codes, including isolated ones. Edges are indices into ``nodes``.
    """

    def build_kind_struct(kind: str) -> Column:
        kind_keys = F.filter("nodes", lambda key: is_of_kind(key, kind))
        return F.struct(F.lit(kind).alias("kind"), kind_keys.alias("keys"))

    subgraph_edges = F.expr("""filter(edges, edge ->
        least(edge.src, edge.dst) >= first
        AND greatest(edge.src, edge.dst) < first + size(keys))""")
    return (
        graphs.select("*", F.inline(F.array(*map(build_kind_struct, KINDS))))
        .withColumn("first", F.expr("int(array_position(nodes, get(keys, 0))) - 1"))
        .withColumn("edges", subgraph_edges)
        .select(
            "visit_id",
            "kind",
            F.transform("keys", node_code).alias("nodes"),
            F.expr("transform(edges, edge -> edge.src - first) AS edge_src"),
            F.expr("transform(edges, edge -> edge.dst - first) AS edge_dst"),
        )
    )


def build_acyclic_graphs(edges: DataFrame, visits: DataFrame) -> DataFrame:
    """Build an acyclic graph for each visit and kind from the proposed edges."""
    return split_by_kind(remove_cycles(build_proposed_graphs(edges, visits)))


def annotate_nodes() -> Column:
    """Annotate the nodes of a ``split_by_kind`` row with their degrees and causal role."""
    degrees = """transform(nodes, (code, node_no) -> named_struct(
        'code', code,
        'node_no', node_no,
        'in_degree', size(edge_dst) - size(array_remove(edge_dst, node_no)),
        'out_degree', size(edge_src) - size(array_remove(edge_src, node_no))))"""

    def with_role(node: Column) -> Column:
        has_in = node["in_degree"] > 0
        has_out = node["out_degree"] > 0
        role = (
            F.when(has_in & has_out, MIDDLE).when(has_in, EFFECT).when(has_out, CAUSE)
        )
        return node.withField("node_role", role.otherwise(ISOLATED))

    return F.transform(F.expr(degrees), with_role)


def classify_node_roles(kind_graphs: DataFrame) -> DataFrame:
    """Return one row per node with its role in its graph: cause, isolated, middle or effect."""
    return kind_graphs.select("visit_id", "kind", F.inline(annotate_nodes()))
