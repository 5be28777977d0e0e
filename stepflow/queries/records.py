"""Queries on treatment records: parsing, cleaning and the step table."""

from pyspark.sql import DataFrame, SparkSession

from stepflow.domain import NAMED_FEATURES, RECORD_COLUMNS, STEP_KEY
from stepflow.operators import features, steps
from stepflow.operators.alignment import build_alignment_report
from stepflow.operators.features import FeatureCleaner, Scaler
from stepflow.operators.splits import group_split
from stepflow.plans.preprocess import preprocess_records, screen_records
from stepflow.queries.inputs import read_records
from stepflow.sources.store import Store
from stepflow.sources.tables import read_table


def sequence_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each record's delimited drug sequence and step times into arrays."""
    parsed = steps.parse_sequences(read_records(spark, folder))
    return parsed.select("record_id", "combos", "drugs", "times")


def record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted and rejected records separately; return rejects with row index and reason."""
    return screen_records(read_records(spark, folder), Store.scratch(spark)).table(
        "rejected"
    )


def record_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records whose steps and times can be paired, unchanged."""
    return steps.get_accepted_records(read_records(spark, folder))


def drug_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct drugs in the sequences, indexed in code point order."""
    return steps.drug_vocabulary(read_records(spark, folder))


def record_features_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing feature values and label-encode categorical features for each record."""
    records = read_table(spark, folder, "treatment_records")
    cleaner = FeatureCleaner.fit(records)
    return cleaner.clean(records).select("record_id", "padmno", *cleaner.features)


def category_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category-to-code mapping for each categorical feature."""
    return features.category_mappings(read_table(spark, folder, "treatment_records"))


def feature_medians_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate medians for imputing numeric features in very large exports."""
    return features.approximate_medians(read_table(spark, folder, "treatment_records"))


def feature_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize each step's named features to z-scores computed over all steps."""
    records = read_records(spark, folder).select(*RECORD_COLUMNS, *NAMED_FEATURES)
    step_features = steps.unfold_steps(
        FeatureCleaner.fit(records).clean(records), NAMED_FEATURES
    )
    step_features = step_features.select(*STEP_KEY, *NAMED_FEATURES)
    return Scaler.fit(step_features, NAMED_FEATURES).standardize(step_features)


def step_drug_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per step and distinct drug, with the drug's vocabulary index."""
    records = read_records(spark, folder)
    return steps.build_drug_targets(
        steps.unfold_steps(records), steps.drug_vocabulary(records)
    )


def step_multihot(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the current and previous step's drugs as multi-hot vectors over the vocabulary."""
    records = read_records(spark, folder)
    drugs = steps.collect_drug_names(records)
    indexed_steps = steps.unfold_steps(records, vocabulary=drugs)
    return steps.with_drug_flags(indexed_steps, len(drugs)).select(
        *STEP_KEY, "target_flags", "prev_flags"
    )


def patient_group_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each step to 'train' or 'validation', keeping each patient in a single split."""
    steps_df = steps.unfold_steps(read_records(spark, folder))
    return group_split(steps_df.select(*STEP_KEY, "padmno"), "padmno")


def step_model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Preprocess records and return the saved model inputs, which exclude the current step time."""
    version = preprocess_records(read_records(spark, folder), Store.scratch(spark))
    return version.table("x").drop("prev_drug_nos")


def step_alignment_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the saved inputs, targets and times and a model's scores match the step keys."""
    version = preprocess_records(read_records(spark, folder), Store.scratch(spark))
    artifacts = {name: version.bucketed_table(name) for name in ("x", "y", "time")}
    artifacts["scores"] = read_table(spark, folder, "step_scores")
    unbucketed = {"scores": version.buckets("steps")}
    return build_alignment_report(
        version.bucketed_table("steps"), artifacts, STEP_KEY, unbucketed
    )
