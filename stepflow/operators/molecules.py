"""Build molecule graphs for codes and drugs, and pool molecule embeddings.

Per-code and per-drug groups are bounded by the size of the molecule vocabulary.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepflow.domain import SOURCE_KINDS
from stepflow.functions.codes import explode_by_kind, code_set
from stepflow.operators.ordering import add_row_index
from stepflow.operators.visits import with_previous_visit
from stepflow.sources.scratch import materialize

# Number of relevance levels used as edge types for molecule-to-code edges.
EDGE_LEVELS = 5


def edge_level() -> Column:
    """Bucket a weight in (i/6, (i+1)/6] into level i, from 1 to 5; lower weights map to null."""
    n_buckets = EDGE_LEVELS + 1
    when_clauses = [
        f"WHEN weight > {level}d / {n_buckets} THEN {level}"
        for level in range(EDGE_LEVELS, 0, -1)
    ]
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def build_molecule_links(relevance: DataFrame, n_molecules: int) -> DataFrame:
    """Return ``(kind, code, links)`` per diagnosis and procedure with a non-zero molecule weight.

    ``links`` holds ``(edge_level, mole_code)`` for each weight above the edge threshold.
    """
    nonzero_weights = relevance.filter(F.col("kind").isin(*SOURCE_KINDS)).filter(
        f"weight != 0 AND mole_code >= 0 AND mole_code < {n_molecules}"
    )
    link = F.when(F.isnotnull("edge_level"), F.struct("edge_level", "mole_code"))
    return (
        nonzero_weights.withColumn("edge_level", edge_level())
        .groupBy("kind", "code")
        .agg(F.collect_list(link).alias("links"))
    )


def _blocks(visits: DataFrame, relevance: DataFrame, n_molecules: int) -> DataFrame:
    """Return ``n_entities`` and an unsorted ``edges`` array for each visit and kind with codes.

    If a group has no non-zero weights, every molecule is linked to every code at level 0 so that
    its codes are not disconnected from the molecules.
    """
    entities = (
        visits.repartition("visit_id")
        .select("visit_id", explode_by_kind(code_set, SOURCE_KINDS))
        .select("visit_id", "kind", F.posexplode("codes").alias("node_no", "code"))
        .join(build_molecule_links(relevance, n_molecules), ["kind", "code"], "left")
        .groupBy("visit_id", "kind")
        .agg(
            F.collect_list(F.struct("node_no", "code", "links")).alias("entities"),
            F.expr("count(links) = 0 AS is_blank"),
        )
    )
    fallback_links_expr = f"""transform(array_repeat(0, {n_molecules}), (level, mole_code) ->
        named_struct('edge_level', level, 'mole_code', mole_code))"""
    return entities.selectExpr(
        "visit_id",
        "kind",
        "size(entities) AS n_entities",
        f"""flatten(transform(entities, entity -> transform(
            if(is_blank, {fallback_links_expr}, coalesce(entity.links, array())),
            link -> named_struct('edge_level', link.edge_level, 'node_no', entity.node_no,
                                 'mole_code', link.mole_code, 'code', entity.code)))) AS edges""",
    )


def molecule_edges(
    visits: DataFrame, relevance: DataFrame, n_molecules: int
) -> DataFrame:
    """Return molecule-to-code edges as ``(visit_id, kind, code, mole_code, edge_level)``."""
    # With plain ``inline``, Spark would evaluate the edges again just to filter out empty arrays.
    return (
        _blocks(visits, relevance, n_molecules)
        .select("visit_id", "kind", F.inline_outer("edges"))
        .filter("code IS NOT NULL")
        .select("visit_id", "kind", "code", "mole_code", "edge_level")
    )


def build_molecule_graphs(
    visits: DataFrame, relevance: DataFrame, n_molecules: int
) -> DataFrame:
    """Return ``molecule_edges`` as a graph per visit and kind, indexing codes before molecules."""
    graphs = _blocks(visits, relevance, n_molecules).withColumn(
        "edges", F.sort_array("edges")
    )
    return graphs.selectExpr(
        "visit_id",
        "kind",
        "n_entities",
        "transform(edges.mole_code, mole_code -> n_entities + mole_code) AS edge_src",
        "edges.node_no AS edge_dst",
        "edges.edge_level AS edge_type",
    )


def build_molecule_projection(drug_molecules: DataFrame) -> DataFrame:
    """Return the non-zero entries of the matrix that averages each drug's valid molecules."""
    indexed = add_row_index(
        drug_molecules.filter("is_valid"), ["med_code", "list_no"], "column_no"
    )
    weight = 1.0 / F.count("*").over(Window.partitionBy("med_code"))
    return indexed.select(
        F.col("column_no").cast("int"), "med_code", "smiles", weight.alias("weight")
    )


def _select_drug_weights(relevance: DataFrame) -> DataFrame:
    drug_weights = relevance.filter("kind = 'Med' AND weight != 0")
    return drug_weights.selectExpr("code AS med_code", "mole_code", "weight")


def compute_molecule_shares(relevance: DataFrame) -> DataFrame:
    """Return the softmax of each drug's non-zero weights as ``(med_code, mole_code, share)``."""
    softmax = F.exp("weight") / F.sum(F.exp("weight")).over(
        Window.partitionBy("med_code")
    )
    return _select_drug_weights(relevance).select(
        "med_code", "mole_code", softmax.alias("share")
    )


def build_molecule_cliques(relevance: DataFrame) -> DataFrame:
    """Build the edge list of the complete directed graph over each drug's molecules.

    Intended for graph tools that need explicit edges. The built-in model does not: in a complete
    graph every node aggregates the same sum, which ``pool_drug_embeddings`` computes directly.
    """
    molecules_by_drug = (
        _select_drug_weights(relevance)
        .groupBy("med_code")
        .agg(F.sort_array(F.collect_set("mole_code")).alias("molecules"))
    )
    return (
        molecules_by_drug.selectExpr("*", "posexplode(molecules) AS (src_no, src_mole)")
        .selectExpr("*", "posexplode(molecules) AS (dst_no, dst_mole)")
        .filter("src_no != dst_no")
        .select("med_code", "src_no", "dst_no", "src_mole", "dst_mole")
    )


def get_embedding_dim(vocab: DataFrame) -> int:
    """Return the dimension of the vocabulary's embeddings."""
    return vocab.agg(F.max(F.size("embedding"))).first()[0] or 0


def vector_sum(vector_expr: str, n_dims: int, factor: str = "1") -> Column:
    """Sum an array expression element-wise, scaled by ``factor``; empty input yields zeros."""
    sums = [
        f"coalesce(sum({vector_expr}[{dim}] * {factor}), 0d)" for dim in range(n_dims)
    ]
    return F.expr(f"cast(array({', '.join(sums)}) AS array<double>)")


def get_molecule_embeddings(vocab: DataFrame) -> DataFrame:
    """Return ``(mole_code, embedding)`` for each molecule in the vocabulary."""
    return vocab.filter("kind = 'Mole'").selectExpr("code AS mole_code", "embedding")


def pool_drug_embeddings(
    relevance: DataFrame, vocab: DataFrame, embedding_dim: int
) -> DataFrame:
    """Sum molecule embeddings per drug into ``plain_sum`` and ``weighted_sum`` (by ``share``)."""
    return (
        vocab.filter("kind = 'Med'")
        .selectExpr("code AS med_code")
        .join(compute_molecule_shares(relevance), "med_code", "left")
        .join(get_molecule_embeddings(vocab), "mole_code", "left")
        .groupBy("med_code")
        .agg(
            vector_sum("embedding", embedding_dim).alias("plain_sum"),
            vector_sum("embedding", embedding_dim, factor="share").alias(
                "weighted_sum"
            ),
        )
    )


def pool_visit_embeddings(
    visits: DataFrame, relevance: DataFrame, vocab: DataFrame, embedding_dim: int
) -> DataFrame:
    """Sum embeddings per visit into ``diag_sum``, ``proc_sum`` and ``prev_med_sum``.

    Drugs are taken from the patient's previous visit to prevent target leakage.
    """
    drug_embeddings = pool_drug_embeddings(relevance, vocab, embedding_dim)
    embeddings = materialize(
        vocab.filter(F.col("kind").isin(*SOURCE_KINDS))
        .select("kind", "code", "embedding")
        .union(drug_embeddings.select(F.lit("Med"), "med_code", "weighted_sum"))
    )
    sums_by_kind = (
        with_previous_visit(visits)
        .withColumn("med_codes", F.col("prev_med_codes"))
        .repartition("visit_id")
        .select("visit_id", explode_by_kind(F.col))
        .select("visit_id", "kind", F.explode_outer("codes").alias("code"))
        .join(embeddings, ["kind", "code"], "left")
        .groupBy("visit_id", "kind")
        .agg(vector_sum("embedding", embedding_dim).alias("total"))
    )
    output_cols = {"Diag": "diag_sum", "Proc": "proc_sum", "Med": "prev_med_sum"}
    return sums_by_kind.groupBy("visit_id").agg(
        *[
            F.expr(f"first(total) FILTER (WHERE kind = '{kind}') AS {name}")
            for kind, name in output_cols.items()
        ]
    )


def explode_dimensions(vectors: DataFrame, key_col: str) -> DataFrame:
    """Explode vector columns into one row per ``key_col`` and ``dim``."""
    elements = F.arrays_zip(*[name for name in vectors.columns if name != key_col])
    exploded = vectors.select(key_col, F.posexplode(elements).alias("dim", "element"))
    return exploded.select(key_col, "dim", "element.*")
