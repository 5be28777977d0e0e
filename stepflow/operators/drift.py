"""Data drift metrics that compare new records with the training data to signal when to retrain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.domain import TIME_CONTEXT
from stepflow.functions.columns import string_array_literal
from stepflow.operators.features import FeatureCleaner, Scaler, category_entries
from stepflow.operators.steps import parse_sequences
from stepflow.sources.tables import literal_table

# Drugs are reported under the name of their source column.
DRUG_FEATURE = "drug_sequence"
# A linear model extrapolates for inputs this many standard deviations from the training mean.
OUTLIER_Z_THRESHOLD = 4.5


def unseen_values(
    records: DataFrame, cleaner: FeatureCleaner, drugs: Sequence[str]
) -> DataFrame:
    """Return each out-of-vocabulary category and drug as ``feature`` and ``value``.

    ``n_records`` counts the records containing the value, including rejected ones, and
    ``first_record_id`` is their minimum id. Values are aggregated before the join to the
    dictionaries, so a frequent value does not cause skew.
    """
    drug_entries = parse_sequences(records).select(
        "record_id",
        F.lit(DRUG_FEATURE),
        F.explode(F.array_distinct(F.flatten("drugs"))),
    )
    value_counts = (
        records.select("record_id", F.inline(category_entries(cleaner.categories)))
        .union(drug_entries)
        .groupBy("feature", "category")
        .agg(
            F.count("*").alias("n_records"), F.min("record_id").alias("first_record_id")
        )
    )
    vocabulary = literal_table(
        records.sparkSession, ([drug] for drug in drugs), "drug STRING"
    )
    known = cleaner.mappings.select("feature", "category")
    known = known.union(vocabulary.select(F.lit(DRUG_FEATURE), "drug"))
    return value_counts.join(known, known.columns, "left_anti").withColumnRenamed(
        "category", "value"
    )


def input_shifts(
    steps: DataFrame, cleaner: FeatureCleaner, scaler: Scaler
) -> DataFrame:
    """Summarize z-scores under ``scaler`` for each ``feature`` and time input of encoded steps.

    On the training steps ``mean_z`` is 0 and ``std_z`` is 1, or 0 for a constant input. Out of
    ``n_steps``, ``n_unseen`` have an unseen category and therefore no z-score, and ``n_outlying``
    have an absolute z-score above ``OUTLIER_Z_THRESHOLD``. Empty input returns no rows.
    """
    names = [*cleaner.features, *TIME_CONTEXT]
    unseen = cleaner.unseen()
    z_scores = (
        F.when(~unseen.get(name, F.lit(False)), scaler.scaled(name)) for name in names
    )
    aggregations = {
        "n_steps": F.count("*"),
        "n_unseen": F.count_if(F.isnull("z")),
        "n_outlying": F.count_if(F.abs("z") > OUTLIER_Z_THRESHOLD),
        "mean_z": F.avg("z"),
        "std_z": F.stddev_pop("z"),
    }
    return (
        steps.select(F.posexplode(F.array(*z_scores)).alias("place", "z"))
        .groupBy("place")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select(
            F.get(string_array_literal(names), "place").alias("feature"), *aggregations
        )
    )
