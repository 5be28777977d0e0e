"""Preprocess treatment records into the stored step table, model tables and encoder state."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.domain import STEP_KEY, TIME_CONTEXT
from stepflow.functions.columns import quoted
from stepflow.operators.features import FeatureCleaner, Scaler
from stepflow.operators.steps import (
    get_accepted_records,
    collect_drug_names,
    ensure_parsed,
    quarantine,
    unfold_steps,
    with_drug_flags,
)
from stepflow.session import run_concurrently
from stepflow.sources.buckets import Buckets
from stepflow.sources.csv_export import read_export
from stepflow.sources.scratch import materialize
from stepflow.sources.store import Draft, Store, Version

PREPROCESSED = "preprocessed"
PREPROCESSED_CSV = "preprocessed_csv"
SCREENED = "screened"

FLAG_PREFIXES = {"target_flags": "target", "prev_flags": "prev"}

# Exploding and writing a step costs about as much as sorting this many rows.
_STEP_COST = 2
# Stored steps omit these arrays: ``drug_list`` and ``prev_drug_list`` already hold the names.
_DRUG_NAME_COLUMNS = ("drugs", "prev_drugs")


@dataclass(frozen=True)
class StepEncoder:
    """Encodes records as model-ready steps using a fitted feature cleaner and drug vocabulary."""

    cleaner: FeatureCleaner
    drugs: list[str]

    @classmethod
    def fit(cls, records: DataFrame, empty_fill: float | None = 0.0) -> "StepEncoder":
        """Fit the encoder on all records, including rejected ones."""
        return cls(
            *run_concurrently(
                records.sparkSession,
                lambda: FeatureCleaner.fit(records, empty_fill),
                lambda: collect_drug_names(records),
            )
        )

    @classmethod
    def load(cls, version: Version) -> "StepEncoder":
        cleaner = FeatureCleaner(
            **version.document("feature_fills"),
            mappings=version.table("category_mappings"),
        )
        return cls(cleaner, version.document("drug_vocabulary"))

    def save(self, draft: Draft) -> None:
        """Write the drug vocabulary, fill values and category mappings to ``draft`` as JSON."""
        draft.write_document("drug_vocabulary", self.drugs)
        draft.write_document(
            "feature_fills", {"features": self.features, "fills": self.cleaner.fills}
        )
        draft.write("category_mappings", self.cleaner.mappings, "json")

    @property
    def features(self) -> list[str]:
        return self.cleaner.features

    def steps(self, records: DataFrame) -> DataFrame:
        """Explode records into steps with cleaned features, ``drug_nos`` and ``prev_drug_nos``."""
        return unfold_steps(self.cleaner.clean(records), self.features, self.drugs)


def screen_records(records: DataFrame, store: Store) -> Version:
    """Publish the ``accepted`` records, and the ``rejected`` ones with positions and reasons."""
    with store.replace(SCREENED) as draft:
        run_concurrently(
            store.spark,
            lambda: draft.write("rejected", quarantine(records)),
            lambda: draft.write("accepted", get_accepted_records(records)),
        )
    return draft


def write_preprocessed(
    records: DataFrame, draft: Draft, keep_step_time: bool = False
) -> None:
    """Preprocess ``records`` and write everything downstream jobs need to ``draft``.

    Tables: ``rejected``, ``steps`` and, sharing its key, ``x``, ``y``, ``time``, ``time_scaled``
    and ``groups``. Documents: the ``StepEncoder``, ``time_scaler`` and ``column_roles``. The step
    time is a prediction target, so ``x`` includes it only if ``keep_step_time`` is set. ``x`` and
    ``y`` store drugs both as 0/1 flags and as much shorter index lists.

    Records are bucketed before being exploded into steps. All step tables preserve that bucketing,
    so downstream validation and joins need no shuffle.
    """

    def process_sequences() -> tuple:
        parsed = ensure_parsed(records)
        return parsed, *run_concurrently(
            draft.spark,
            lambda: collect_drug_names(parsed),
            lambda: Scaler.fit(unfold_steps(parsed), ["step_time"]),
            lambda: draft.write("rejected", quarantine(parsed)),
        )

    cleaner, (parsed, drugs, time_scaler, _) = run_concurrently(
        draft.spark, lambda: FeatureCleaner.fit(records), process_sequences
    )
    encoder = StepEncoder(cleaner, drugs)
    buckets = Buckets.for_rows(draft.spark, "record_id", time_scaler.n_rows, _STEP_COST)
    write = partial(draft.write_buckets, buckets=buckets)
    bucketed = buckets.deal(cleaner.clean(parsed))
    steps = unfold_steps(bucketed, encoder.features, drugs).drop(*_DRUG_NAME_COLUMNS)
    steps = steps.withColumn("step_time_scaled", time_scaler.scaled("step_time"))
    run_concurrently(
        draft.spark, lambda: write("steps", steps), lambda: encoder.save(draft)
    )

    projections = _model_table_columns(encoder, keep_step_time) | {
        "time_scaled": ["step_time_scaled"]
    }
    projections["x"].append("prev_drug_nos")
    projections["y"].append("drug_nos")
    steps_with_flags = with_drug_flags(draft.table("steps"), len(encoder.drugs))
    _write_projections(steps_with_flags, projections, write)
    draft.write_document("time_scaler", asdict(time_scaler))
    draft.write_document(
        "column_roles",
        {
            "key": STEP_KEY,
            "id": "padmno",
            "time_context": TIME_CONTEXT,
            "previous_drugs": {"column": "prev_flags", "elements": encoder.drugs},
            "targets": {"column": "target_flags", "elements": encoder.drugs},
            "clinical": encoder.features,
            "encoded_categories": encoder.cleaner.categories,
            "reserved_path": "drug_path_value",
        },
    )


def preprocess_records(
    records: DataFrame, store: Store, keep_step_time: bool = False
) -> Version:
    """Run ``write_preprocessed`` and publish the result, replacing any previous output."""
    with store.replace(PREPROCESSED) as draft:
        write_preprocessed(records, draft, keep_step_time)
    return draft


def preprocess_export(
    export_path: str, store: Store, keep_step_time: bool = False
) -> Version:
    """Run ``preprocess_records`` on a CSV export, parsing it only once."""
    records = read_export(store.spark, export_path, with_sequences=True)
    return preprocess_records(records, store, keep_step_time)


def preprocess_export_to_csv(export_path: str, store: Store) -> Version:
    """Preprocess an export into a reduced set of flat CSV tables for tools outside Spark.

    The output omits the path column, scaled time and column roles, keeps the step time in ``x``,
    and does not impute features whose values are all missing.
    """
    records = read_export(store.spark, export_path, with_sequences=True)
    with store.replace(PREPROCESSED_CSV) as draft:
        encoder, _ = run_concurrently(
            store.spark,
            lambda: StepEncoder.fit(records, empty_fill=None),
            lambda: draft.write("rejected", quarantine(records), "csv"),
        )
        steps, _ = run_concurrently(
            store.spark,
            lambda: materialize(
                encoder.steps(records).drop("drug_path_value", *_DRUG_NAME_COLUMNS)
            ),
            lambda: encoder.save(draft),
        )
        steps = with_drug_flags(steps, len(encoder.drugs)).drop(
            "drug_nos", "prev_drug_nos"
        )
        projections = _model_table_columns(encoder, keep_step_time=True)
        projections["steps"] = steps.drop(*STEP_KEY).columns
        _write_projections(
            steps,
            projections,
            lambda name, df: draft.write(name, expand_flags(df, encoder.drugs), "csv"),
        )
    return draft


def flag_labels(flags_column: str, drugs: Sequence[str]) -> list[str]:
    """Return column names like 'prev_3_Aspirin'; the index avoids case-insensitive collisions."""
    return [
        f"{FLAG_PREFIXES[flags_column]}_{drug_no}_{drug}"
        for drug_no, drug in enumerate(drugs)
    ]


def expand_flags(df: DataFrame, drugs: Sequence[str]) -> DataFrame:
    """Replace ``target_flags`` and ``prev_flags`` with one 0/1 column per drug."""
    columns = {}
    for name in df.columns:
        if name in FLAG_PREFIXES:
            columns |= {
                label: f"{name}[{i}]"
                for i, label in enumerate(flag_labels(name, drugs))
            }
        else:
            columns[name] = quoted(name)
    return df.selectExpr(*columns.values()).toDF(*columns)


def assemble_flags(df: DataFrame, flags_column: str, drugs: Sequence[str]) -> DataFrame:
    """Rebuild one flag array from its per-drug columns, reversing ``expand_flags``."""
    labels = flag_labels(flags_column, drugs)
    flags_array = F.array(*map(quoted, labels)).cast("array<int>")
    return df.withColumn(flags_column, flags_array).drop(*labels)


def _model_table_columns(
    encoder: StepEncoder, keep_step_time: bool
) -> dict[str, list[str]]:
    step_time_columns = ["step_time"] if keep_step_time else []
    context_columns = [name for name in TIME_CONTEXT if name not in STEP_KEY]
    return {
        "x": [*step_time_columns, *context_columns, *encoder.features, "prev_flags"],
        "y": ["target_flags"],
        "time": ["step_time"],
        "groups": ["padmno"],
    }


def _write_projections(
    steps: DataFrame,
    projections: dict[str, list[str]],
    write: Callable[[str, DataFrame], None],
) -> None:
    write_tasks = [
        partial(write, name, steps.selectExpr(*STEP_KEY, *map(quoted, columns)))
        for name, columns in projections.items()
    ]
    run_concurrently(steps.sparkSession, *write_tasks)
