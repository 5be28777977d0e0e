"""Parse treatment records and explode them into one row per treatment step.

All steps of a record are stored in a single row, so parsing, validation and exploding need no
shuffle and are unaffected by skew in the patient number.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.domain import STEP_KEY
from stepflow.functions.columns import quoted
from stepflow.functions.missing import null_if_missing
from stepflow.functions.sequences import (
    DRUG_SEPARATOR,
    STEP_SEPARATOR,
    TIME_SEPARATOR,
    encode_drug_indices,
    multi_hot,
    pieces,
    exclusive_prefix_sums,
    whole_days,
)
from stepflow.operators.ordering import add_row_index_to_subset, index_distinct_values
from stepflow.sizing import collect_model_part
from stepflow.sources.scratch import materialize

# The columns of the step table that describe the step itself.
STEP_COLUMNS = (
    "record_id",
    "step",
    "padmno",
    "drug_combo_raw",
    "drug_list",
    "step_time",
    "prev_combo_raw",
    "prev_drug_list",
    "prev_step_time",
    "cumulative_time_before_step",
    "drug_path_value",
)

# Struct column in which ``ensure_parsed`` stores the parsed fields.
PARSED_COLUMN = "_parsed"
_PARSED_FIELDS = ("combos", "times", "drugs", "reason")

_REJECTION_REASON_EXPR = """CASE
    WHEN exists(times, days -> days IS NULL) THEN 'bad time token'
    WHEN size(combos) = 0 OR size(times) = 0 THEN 'empty sequence/time'
    WHEN size(combos) != size(times)
        THEN concat('length mismatch: seq=', size(combos), ', time=', size(times))
END"""


def patient_number() -> Column:
    """Return ``padmno`` with missing values replaced by 'nan'."""
    return F.coalesce(null_if_missing("padmno"), F.lit("nan"))


def parse_sequences(records: DataFrame) -> DataFrame:
    """Add ``combos``, ``drugs`` (a list per combo), ``times`` and ``reason``.

    ``reason`` explains why the combos and times can't be paired and is null for valid records.
    """
    if PARSED_COLUMN in records.columns:
        return records.withColumns(
            {name: F.col(PARSED_COLUMN)[name] for name in _PARSED_FIELDS}
        )
    return (
        records.withColumns(
            {
                "combos": pieces(null_if_missing("drug_sequence"), STEP_SEPARATOR),
                "times": F.transform(
                    pieces(null_if_missing("drug_time"), TIME_SEPARATOR), whole_days
                ),
            }
        )
        .withColumn(
            "drugs", F.transform("combos", lambda combo: pieces(combo, DRUG_SEPARATOR))
        )
        .withColumn("reason", F.expr(_REJECTION_REASON_EXPR))
    )


def with_parsed(records: DataFrame) -> DataFrame:
    """Add the output of ``parse_sequences`` as a struct column for reuse throughout this module."""
    parsed = parse_sequences(records.withColumn("_record", F.struct("*")))
    return parsed.select("_record.*", F.struct(*_PARSED_FIELDS).alias(PARSED_COLUMN))


def ensure_parsed(records: DataFrame) -> DataFrame:
    """Apply ``with_parsed`` and materialize the result, unless the records are already parsed."""
    return (
        records
        if PARSED_COLUMN in records.columns
        else materialize(with_parsed(records))
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return ``(record_id, reason)`` for records that fail sequence validation."""
    # Use explode instead of a filter: predicate pushdown would repeat the parsing per condition.
    reason_if_rejected = F.expr(
        "explode(if(reason IS NULL, NULL, array(reason))) AS reason"
    )
    return parse_sequences(records).select("record_id", reason_if_rejected)


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Return the records that pass sequence validation, unchanged."""
    accepted_marker = F.expr(
        "explode(if(reason IS NULL, array(true), NULL)) AS _accepted"
    )
    parsed = parse_sequences(records.withColumn("_record", F.struct("*")))
    return parsed.select("_record", accepted_marker).select("_record.*")


def quarantine(records: DataFrame) -> DataFrame:
    """Return rejected records with ``row_index``, their zero-based index among all records."""
    indexed = add_row_index_to_subset(
        get_rejected_records(records), records, "record_id", "row_index"
    )
    return indexed.select("record_id", "row_index", "reason")


def unfold_steps(
    records: DataFrame, carry: Sequence[str] = (), vocabulary: Sequence[str] = ()
) -> DataFrame:
    """Explode accepted records into one row per step, with the previous step and elapsed time.

    The output contains ``STEP_COLUMNS``, the arrays ``drugs`` and ``prev_drugs``, their distinct
    ``vocabulary`` indices in ``drug_nos`` and ``prev_drug_nos``, and the passthrough columns in
    ``carry``. Step history resets for each record, even if the patient has earlier records.
    """
    # Alias passthrough columns so parsing can't overwrite a feature named ``reason`` or ``times``.
    passthrough_cols = {
        f"_carried_{index}": quoted(name) for index, name in enumerate(carry)
    }
    exploded = (
        parse_sequences(
            records.withColumns(
                {alias: F.col(name) for alias, name in passthrough_cols.items()}
            )
        )
        .withColumns(
            {
                "padmno": patient_number(),
                "drug_path": null_if_missing("drug_path"),
                "elapsed": exclusive_prefix_sums("times"),
                "numbers": F.transform(
                    "drugs", lambda drugs: encode_drug_indices(drugs, vocabulary)
                ),
            }
        )
        .selectExpr(
            "*", "posexplode(if(reason IS NULL, times, NULL)) AS (step, step_time)"
        )
    )
    return exploded.selectExpr(
        *STEP_KEY,
        "padmno",
        "combos[step] AS drug_combo_raw",
        "array_join(drugs[step], '|') AS drug_list",
        "step_time",
        "if(step = 0, 'START', combos[step - 1]) AS prev_combo_raw",
        "if(step = 0, '', array_join(drugs[step - 1], '|')) AS prev_drug_list",
        "if(step = 0, 0, times[step - 1]) AS prev_step_time",
        "elapsed[step] AS cumulative_time_before_step",
        "drug_path AS drug_path_value",
        "drugs[step] AS drugs",
        "if(step = 0, array(), drugs[step - 1]) AS prev_drugs",
        "numbers[step] AS drug_nos",
        "if(step = 0, array(), numbers[step - 1]) AS prev_drug_nos",
        *[f"{alias} AS {name}" for alias, name in passthrough_cols.items()],
    )


def build_next_steps(
    records: DataFrame, carry: Sequence[str] = (), vocabulary: Sequence[str] = ()
) -> DataFrame:
    """Build the input features for the step that would follow each accepted record's last step.

    Returns the key, time features, previous drugs and ``carry`` columns, as in ``unfold_steps``.
    """
    next_step_if_accepted = F.expr(
        "explode(if(reason IS NULL, array(size(times)), NULL)) AS step"
    )
    parsed = parse_sequences(records.withColumn("_record", F.struct("*"))).select(
        "*", next_step_if_accepted
    )
    return parsed.select(
        *STEP_KEY,
        F.expr("times[step - 1] AS prev_step_time"),
        F.expr(
            "aggregate(times, 0L, (sum, days) -> sum + days) AS cumulative_time_before_step"
        ),
        F.expr("drugs[step - 1] AS prev_drugs"),
        encode_drug_indices(F.expr("drugs[step - 1]"), vocabulary).alias(
            "prev_drug_nos"
        ),
        *(F.col("_record")[name].alias(name) for name in carry),
    )


def named_drugs(records: DataFrame) -> DataFrame:
    """Return one ``drug`` row per drug occurrence in a sequence, including in rejected records."""
    if PARSED_COLUMN in records.columns:
        names = F.flatten(F.col(PARSED_COLUMN)["drugs"])
    else:
        names = pieces(
            null_if_missing("drug_sequence"), STEP_SEPARATOR + DRUG_SEPARATOR
        )
    return records.select(F.explode(names).alias("drug"))


def drug_vocabulary(records: DataFrame) -> DataFrame:
    """Build ``(drug, drug_no)`` in code point order from all records, including rejected ones."""
    return index_distinct_values(named_drugs(records), "drug", "drug_no")


def collect_drug_names(records: DataFrame) -> list[str]:
    """Collect the vocabulary as a sorted list, for outputs and models indexed by drug."""
    distinct_drugs = named_drugs(records).distinct()
    return sorted(
        row.drug for row in collect_model_part(distinct_drugs, "the drug vocabulary")
    )


def extract_drug_mentions(records: DataFrame) -> DataFrame:
    """Return a row per combo and distinct ``drug``; ``is_positive`` marks accepted records."""
    exploded_drugs = F.explode(
        F.flatten(F.transform("drugs", lambda drugs: F.array_distinct(drugs)))
    )
    return parse_sequences(records).select(
        exploded_drugs.alias("drug"), F.isnull("reason").alias("is_positive")
    )


def build_drug_targets(steps: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build long-format targets: one row per step and distinct drug, with its vocabulary index."""
    step_drugs = steps.select(
        *STEP_KEY, F.explode(F.array_distinct("drugs")).alias("drug")
    )
    return step_drugs.join(vocabulary, "drug", "left").select(
        *STEP_KEY, "drug", "drug_no"
    )


def with_drug_flags(steps: DataFrame, n_drugs: int) -> DataFrame:
    """Add ``target_flags`` and ``prev_flags``, the multi-hot encodings of the drug indices."""
    return steps.withColumns(
        {
            "target_flags": multi_hot("drug_nos", n_drugs),
            "prev_flags": multi_hot("prev_drug_nos", n_drugs),
        }
    )
