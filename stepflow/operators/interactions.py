"""Drug-drug interactions within recommended or prescribed sets.

The pairs in a set are never enumerated. Each drug is joined to its array of interaction partners,
which is intersected with the set. The total pair count is derived from the set's size.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.functions.numeric import safe_divide, sigmoid, total
from stepflow.operators.joins import salted_lookup
from stepflow.sizing import can_broadcast

# The weight of the interaction penalty.
PENALTY_SCALE = 0.0005


def deduplicate_interactions(interactions: DataFrame) -> DataFrame:
    """Normalize pairs to ``med_a < med_b``, dropping self-pairs and duplicates."""
    return (
        interactions.filter("med_a != med_b")
        .selectExpr("least(med_a, med_b) AS med_a", "greatest(med_a, med_b) AS med_b")
        .distinct()
    )


def find_interaction_partners(
    drug_sets: DataFrame, drugs_col: str, interactions: DataFrame
) -> DataFrame:
    """Return a row per set and drug ``med_a`` with its higher-coded ``partners`` in that set.

    An empty set keeps one row. ``is_first`` marks one row of every set.
    """
    partners_by_drug = (
        deduplicate_interactions(interactions)
        .groupBy("med_a")
        .agg(F.collect_list("med_b").alias("partners"))
    )
    return (
        drug_sets.select("*", F.posexplode_outer(drugs_col).alias("is_first", "med_a"))
        .join(partners_by_drug, "med_a", "left")
        .withColumns(
            {
                "is_first": F.expr("coalesce(is_first, 0) = 0"),
                "partners": F.expr(
                    f"coalesce(array_intersect({drugs_col}, partners), array())"
                ),
            }
        )
    )


def count_interactions(
    drug_sets: DataFrame, drugs_col: str, interactions: DataFrame
) -> DataFrame:
    """Replace an array of distinct drugs with ``n_drugs``, ``n_pairs`` and ``n_interacting``.

    The remaining columns must uniquely identify a set. No shuffle is needed if they include the
    partitioning keys of ``drug_sets``.
    """
    group_cols = [name for name in drug_sets.columns if name != drugs_col]
    return (
        find_interaction_partners(drug_sets, drugs_col, interactions)
        .groupBy(*group_cols)
        .agg(
            F.count("med_a").alias("n_drugs"),
            F.sum(F.size("partners")).alias("n_interacting"),
        )
        .withColumn("n_pairs", F.expr("n_drugs * (n_drugs - 1) div 2"))
    )


def count_flagged_interactions(
    drug_mask: np.ndarray, interactions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute ``count_interactions`` within a task from multi-hot rows and an adjacency matrix."""
    adjacency = (interactions > 0) | (interactions > 0).T
    np.fill_diagonal(adjacency, False)
    # float32 is precise enough to count one drug's partners exactly.
    multi_hot = drug_mask.astype(np.float32)
    n_drugs = drug_mask.sum(axis=1)
    degree_sum = (multi_hot @ adjacency.astype(np.float32) * multi_hot).sum(
        axis=1, dtype=np.int64
    )
    return n_drugs, n_drugs * (n_drugs - 1) // 2, degree_sum // 2


def compute_pooled_interaction_rate(
    drug_sets: DataFrame, drugs_col: str, interactions: DataFrame
) -> DataFrame:
    """Return one row: ``n_visits``, ``avg_med``, ``n_pairs``, ``n_interacting``, ``ddi_rate``."""
    pair_count = F.expr(
        f"if(is_first, size({drugs_col}) * (size({drugs_col}) - 1L) div 2, 0)"
    )
    totals = find_interaction_partners(
        drug_sets.select(drugs_col), drugs_col, interactions
    ).agg(
        F.count_if("is_first").alias("n_visits"),
        F.try_divide(F.count("med_a"), F.count_if("is_first")).alias("avg_med"),
        total(pair_count).alias("n_pairs"),
        total(F.size("partners")).alias("n_interacting"),
    )
    return totals.withColumn("ddi_rate", safe_divide("n_interacting", "n_pairs"))


def compute_interaction_penalty(
    scored: DataFrame, interactions: DataFrame, scale: float = PENALTY_SCALE
) -> DataFrame:
    """Replace the ``scores`` array with ``penalty``; the other columns must include ``visit_id``.

    The penalty is ``scale`` times the sum, over all stored pairs, of the product of the two drugs'
    probabilities.
    """
    group_cols = [name for name in scored.columns if name != "scores"]
    use_broadcast = can_broadcast(
        scored.sparkSession, interactions.count() * len(interactions.columns)
    )
    join_pairs = _broadcast_join_pairs if use_broadcast else _shuffle_join_pairs
    sorted_scores = F.sort_array(
        F.arrays_zip(
            "scores.med_code", F.transform("scores.logit", sigmoid).alias("probability")
        )
    )
    pairs = join_pairs(
        scored.select(*group_cols, sorted_scores.alias("scored")), interactions
    )
    return pairs.groupBy(*group_cols).agg(
        (scale * total(F.expr("p_a * p_b"))).alias("penalty")
    )


def _broadcast_join_pairs(visits: DataFrame, interactions: DataFrame) -> DataFrame:
    """Broadcast-join the pairs and read each partner's probability from the visit's own row.

    The partner's array index usually equals its drug code.
    """
    return (
        visits.selectExpr(
            "*", "scored.med_code AS meds", "scored.probability AS probabilities"
        )
        .selectExpr("*", "inline_outer(scored) AS (med_a, p_a)")
        .join(F.broadcast(interactions), "med_a", "left")
        .withColumn(
            "slot",
            F.expr(
                "if(get(meds, med_b) = med_b, med_b, array_position(meds, med_b) - 1)"
            ),
        )
        .withColumn("p_b", F.expr("get(probabilities, int(slot))"))
    )


def _shuffle_join_pairs(visits: DataFrame, interactions: DataFrame) -> DataFrame:
    partners = visits.selectExpr("visit_id", "inline_outer(scored) AS (med_b, p_b)")
    drugs = visits.selectExpr("*", "inline_outer(scored) AS (med_a, p_a)")
    pairs = salted_lookup(drugs, interactions, ["med_a"], F.col("visit_id"))
    return pairs.join(partners, ["visit_id", "med_b"], "left")
