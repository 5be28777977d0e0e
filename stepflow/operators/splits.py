"""Split patients into training and held-out sets of an exact size.

Both splits compute a single cutoff over the distinct patients and label rows by comparing against
it. There is no join on the patient key, so the splits are unaffected by patient skew.
"""

from fractions import Fraction
from itertools import count
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.operators.ordering import add_row_index
from stepflow.operators.quantiles import compute_order_statistics
from stepflow.sources.scratch import materialize

# Fraction of training patients for visit data; validation fraction and seed for step data.
TRAIN_SHARE = Fraction(2, 3)
VALIDATION_SHARE = Fraction(1, 5)
SPLIT_SEED = 42


def group_split(
    df: DataFrame,
    group_col: str,
    fraction: Fraction = VALIDATION_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add ``split``: 'validation' for a random ``fraction`` of groups, rounded up, else 'train'.

    The assignment is deterministic for a given set of groups and seed.
    """
    groups = materialize(df.select(group_col).distinct())
    for attempt in count():
        group_hash = F.xxhash64(F.lit(seed), F.lit(attempt), group_col)
        stats = compute_order_statistics(
            groups.select(group_hash.alias("lot")),
            lambda n: (ceil(fraction * n) - 1, ceil(fraction * n)),
        )["lot"]
        n_held_out = ceil(fraction * stats.n_values)
        cutoff = stats.at_rank.get(n_held_out - 1)
        next_hash = stats.at_rank.get(n_held_out)
        # Rehash in the rare case of a hash collision at the cutoff.
        if cutoff is None or cutoff != next_hash:
            return df.withColumn(
                "split",
                F.when(group_hash <= F.lit(cutoff), "validation").otherwise("train"),
            )


def is_training_patient(visits: DataFrame, fraction: Fraction = TRAIN_SHARE) -> Column:
    """Return a predicate matching the first ``fraction`` of patients by ID, rounded down.

    It is a simple comparison on ``patient_id``, so Spark can push it down to the file scan.
    """
    patients = materialize(visits.select("patient_id").distinct())
    stats = compute_order_statistics(patients, lambda n: [floor(fraction * n) - 1])[
        "patient_id"
    ]
    cutoff = stats.at_rank.get(floor(fraction * stats.n_values) - 1)
    return F.lit(False) if cutoff is None else F.col("patient_id") <= cutoff


def split_by_patient_order(
    visits: DataFrame, fraction: Fraction = TRAIN_SHARE
) -> DataFrame:
    """Return the ``is_training_patient`` split as ``(patient_id, patient_no, n_visits, split)``."""
    patients = materialize(
        visits.groupBy("patient_id").agg(F.count("*").alias("n_visits"))
    )
    split = F.when(F.col("patient_no") < floor(fraction * patients.count()), "train")
    return add_row_index(patients, ["patient_id"], "patient_no").select(
        "patient_id",
        "patient_no",
        "n_visits",
        split.otherwise("held_out").alias("split"),
    )
