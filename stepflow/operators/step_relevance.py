"""Step-level co-occurrence between named clinical features and drugs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepflow.domain import DIAGNOSTIC_FEATURES, NAMED_FEATURES
from stepflow.functions.numeric import safe_divide, total
from stepflow.sources.tables import literal_table


def compute_feature_relevance(steps: DataFrame, drugs: Sequence[str]) -> DataFrame:
    """Compute each drug's relative frequency among the steps where each named feature is positive.

    ``steps`` must contain cleaned features and ``drug_nos``. Category code 0 is treated as absent,
    like any other 0. Features that are missing from ``steps`` or never positive get zeros.
    """
    exprs = [
        f"if({name} > 0, '{name}', NULL)"
        for name in NAMED_FEATURES
        if name in steps.columns
    ]
    # Append a null sentinel to each step's drugs; its count is the feature's total step count.
    counts = (
        steps.selectExpr(
            f"explode(cast(array({', '.join(exprs)}) AS array<string>)) AS feature",
            "drug_nos",
        )
        .filter("feature IS NOT NULL")
        .selectExpr("feature", "explode(array_append(drug_nos, int(NULL))) AS drug_no")
        .groupBy("feature", "drug_no")
        .count()
    )
    feature_drug_pairs = literal_table(
        steps.sparkSession,
        [
            (feature, *drug)
            for feature in NAMED_FEATURES
            for drug in [*enumerate(drugs), (None, None)]
        ],
        "feature STRING, drug_no INT, drug STRING",
    )
    n_steps = F.max(F.expr("if(drug IS NULL, n_with_drug, 0)")).over(
        Window.partitionBy("feature")
    )
    group = F.when(F.col("feature").isin(*DIAGNOSTIC_FEATURES), "Diag").otherwise(
        "Proc"
    )
    return (
        feature_drug_pairs.unionByName(counts, allowMissingColumns=True)
        .groupBy("feature", "drug_no")
        .agg(F.max("drug").alias("drug"), total("count").alias("n_with_drug"))
        .select(
            "feature",
            "drug",
            group.alias("feature_group"),
            n_steps.alias("n_steps"),
            "n_with_drug",
        )
        .filter("drug IS NOT NULL")
        .withColumn("relevance", safe_divide("n_with_drug", "n_steps"))
    )


def get_top_effects(
    effects: DataFrame, k: int = 3, threshold: float = 0.01
) -> DataFrame:
    """Return each drug's top ``k`` effects by magnitude, where that exceeds ``threshold``."""
    rank_window = Window.partitionBy("drug").orderBy(F.abs("effect").desc(), "feature")
    return effects.select(
        "drug", F.row_number().over(rank_window).alias("rank_no"), "feature", "effect"
    ).filter((F.col("rank_no") <= k) & (F.abs("effect") > threshold))
