"""Pairwise dependence statistics between codes, used to derive causal edges.

Code pairs are generated within each visit's row and aggregated map-side, so shuffle and storage
size are bounded by the vocabulary rather than by the number of visits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.functions.codes import node_code, node_keys, node_kind
from stepflow.operators.joins import lookup
from stepflow.sources.scratch import materialize


def explode_code_pairs(visits: DataFrame) -> DataFrame:
    """Return one row per visit and pair of its distinct codes, with node keys ``a < b``."""
    return (
        visits.withColumn("_keys", F.sort_array(node_keys()))
        .selectExpr("*", "posexplode_outer(_keys) AS (_place, a)")
        .selectExpr("*", "explode(slice(_keys, _place + 2, size(_keys))) AS b")
        .drop("_keys", "_place")
    )


def count_visits_per_code(visits: DataFrame) -> DataFrame:
    """Count the visits containing each code, as ``(node, n)``."""
    nodes = visits.select(F.explode(node_keys()).alias("node"))
    return nodes.groupBy("node").agg(F.count("*").alias("n"))


def pair_counts(visits: DataFrame, is_training: Column) -> DataFrame:
    """Count the training visits containing each pair seen in any visit, as ``(a, b, n_both)``."""
    pairs = explode_code_pairs(visits.withColumn("is_training", is_training))
    return pairs.groupBy("a", "b").agg(F.count_if("is_training").alias("n_both"))


def compute_pair_correlations(
    visits: DataFrame, is_training: Column
) -> tuple[DataFrame, int]:
    """Return ``(a, b, n_a, n_b, n_both, r)`` for observed pairs, and the training visit count.

    ``r`` is the correlation between the two codes' presence indicators. Codes present in none or
    all of the training visits are excluded, since their correlation is undefined.
    """
    training_visits = visits.filter(is_training)
    n = training_visits.count()
    nonconstant_codes = count_visits_per_code(training_visits).filter(F.col("n") < n)
    counts = (
        pair_counts(visits, is_training)
        .join(nonconstant_codes.toDF("a", "n_a"), "a")
        .join(nonconstant_codes.toDF("b", "n_b"), "b")
    )
    correlations = counts.selectExpr(
        "*",
        f"""CASE WHEN n_both = n_a AND n_both = n_b THEN 1d
                 WHEN n_both = 0 AND n_a + n_b = {n} THEN -1d
                 ELSE ({n}d * n_both - double(n_a) * n_b)
                      / sqrt(double(n_a) * ({n} - n_a) * n_b * ({n} - n_b))
            END AS r""",
    )
    return correlations, n


def find_dependent_key_pairs(visits: DataFrame, is_training: Column) -> DataFrame:
    """Return the ``compute_pair_correlations`` rows with a positive or null (unbounded) ``gain``."""
    correlations, n = compute_pair_correlations(visits, is_training)
    gain = F.expr(f"-{n}d / 2 * log1p(-r * r) - ln({n}) / 2")
    return correlations.withColumn("gain", gain).filter("gain > 0 OR gain IS NULL")


def _endpoint_columns() -> list[Column]:
    return [
        extract(endpoint).alias(f"{name}_{endpoint}")
        for endpoint in ("a", "b")
        for name, extract in (("kind", node_kind), ("code", node_code))
    ]


def find_dependent_pairs(visits: DataFrame, is_training: Column) -> DataFrame:
    """Find the code pairs whose edge would improve the Gaussian BIC on the training visits.

    ``gain`` is the improvement over having no edge; it is unbounded, and reported as null, when
    ``r`` is 1 or -1. Candidates come from all visits, but only training visits are counted.
    """
    return find_dependent_key_pairs(visits, is_training).select(
        *_endpoint_columns(), "n_a", "n_b", "n_both", "r", "gain"
    )


def find_dependent_pairs_per_visit(visits: DataFrame, is_training: Column) -> DataFrame:
    """Return each visit's undirected graph: the ``find_dependent_pairs`` edges among its codes."""
    dependent_pairs = find_dependent_key_pairs(visits, is_training).select(
        "a", "b", "r", "gain"
    )
    return join_pairs_to_visits(visits, dependent_pairs).select(
        "visit_id", *_endpoint_columns(), "r", "gain"
    )


def join_pairs_to_visits(visits: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each correlated pair to the ``visit_id`` of every visit containing both its codes."""
    pairs = materialize(pairs)
    visit_pairs = explode_code_pairs(visits).select("visit_id", "a", "b")
    joined = lookup(
        visit_pairs,
        pairs,
        ["a", "b"],
        F.col("visit_id"),
        pairs.count() * len(pairs.columns),
    )
    return joined.filter(F.isnotnull("r"))
