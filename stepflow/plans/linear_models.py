"""Fit and store the linear step models, and use the stored models to score new records."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.domain import STEP_KEY, TIME_CONTEXT
from stepflow.functions.columns import quoted, unique_column_name
from stepflow.models.step_linear import (
    StepInputs,
    fit_drug_models,
    fit_time_model,
    score_steps,
)
from stepflow.operators.features import Scaler
from stepflow.operators.steps import ensure_parsed, quarantine, build_next_steps
from stepflow.plans.preprocess import StepEncoder
from stepflow.session import run_concurrently
from stepflow.sources.csv_export import read_export
from stepflow.sources.scratch import materialize
from stepflow.sources.store import Store, Version

LINEAR_MODELS = "linear_models"
LINEAR_PREDICTIONS = "linear_predictions"
NEXT_STEPS = "next_steps"

_FIT_FUNCTIONS = {"drug_models": fit_drug_models, "time_model": fit_time_model}


def fit_linear_models(
    records: DataFrame, store: Store, tables: tuple[str, ...] = tuple(_FIT_FUNCTIONS)
) -> Version:
    """Fit the models and publish their coefficient ``tables`` with the encoder and scaler."""
    encoder = StepEncoder.fit(records)
    columns = [
        *map(quoted, encoder.features),
        *TIME_CONTEXT,
        "step_time",
        "drug_nos",
        "prev_drug_nos",
    ]
    steps = materialize(encoder.steps(records).select(*columns))
    inputs = StepInputs.fit(steps, encoder.features, encoder.drugs)
    with inputs.blocks(steps) as blocks:
        coefficients = {name: _FIT_FUNCTIONS[name](blocks, inputs) for name in tables}
    with store.replace(LINEAR_MODELS) as draft:
        write_tasks = [
            partial(draft.write, name, table) for name, table in coefficients.items()
        ]
        run_concurrently(store.spark, lambda: encoder.save(draft), *write_tasks)
        draft.write_document(
            "inputs", {"numeric": inputs.numeric, "scaler": asdict(inputs.scaler)}
        )
    return draft


@dataclass(frozen=True)
class StoredModels:
    """The models published by ``fit_linear_models``. Scoring never refits on new records."""

    version: Version
    encoder: StepEncoder
    inputs: StepInputs

    @classmethod
    def load(cls, store: Store) -> "StoredModels":
        version = store.open(LINEAR_MODELS)
        encoder = StepEncoder.load(version)
        metadata = version.document("inputs")
        inputs = StepInputs(
            metadata["numeric"], encoder.drugs, Scaler(**metadata["scaler"])
        )
        return cls(version, encoder, inputs)

    def n_unseen(self) -> Column:
        """Count an encoded step's categories and distinct previous drugs not seen in training."""
        unseen_flags = (
            is_unseen.cast("int")
            for is_unseen in self.encoder.cleaner.unseen().values()
        )
        return sum(
            unseen_flags,
            F.size(F.array_distinct("prev_drugs")) - F.size("prev_drug_nos"),
        )

    def score(
        self, steps: DataFrame, passthrough_columns: Sequence[Column | str]
    ) -> DataFrame:
        """Run ``score_steps``, mean-imputing unseen categories so that they contribute nothing."""
        means = self.inputs.scaler.means
        imputed = {
            name: F.when(is_unseen, means[name]).otherwise(F.col(quoted(name)))
            for name, is_unseen in self.encoder.cleaner.unseen().items()
        }
        coefficients = map(self.version.table, _FIT_FUNCTIONS)
        return score_steps(
            steps.withColumns(imputed), self.inputs, *coefficients, passthrough_columns
        )


def score_records(records: DataFrame, store: Store) -> Version:
    """Publish ``predictions`` for every step of ``records`` from the stored linear models.

    The records may differ from the training data; unseen drugs and categories are ignored.
    """
    models = StoredModels.load(store)
    predictions = models.score(models.encoder.steps(records), ["drugs"]).selectExpr(
        *STEP_KEY,
        "drug",
        "array_contains(drugs, drug) AS is_true",
        "probability",
        "time_pred"
    )
    with store.replace(LINEAR_PREDICTIONS) as draft:
        draft.write("predictions", predictions)
    return draft


def recommend_next_steps(
    records: DataFrame, store: Store, threshold: float = 0.5
) -> Version:
    """Publish the stored models' predictions for each record's next step.

    ``recommendations`` has one row per accepted record and modelled drug: the next ``step``, its
    predicted days as ``time_pred``, the drug's ``probability``, and whether that reaches
    ``threshold``. Unseen categories and previous drugs are ignored; ``n_unseen`` counts them so
    that consumers can identify less reliable rows. Records with an unparseable history are written
    to ``rejected`` with the reason. Each record is scored independently.
    """
    models, records = StoredModels.load(store), ensure_parsed(records)
    encoder = models.encoder
    steps = build_next_steps(
        encoder.cleaner.clean(records), encoder.features, encoder.drugs
    )
    n_unseen_column = unique_column_name(steps, "n_unseen")
    steps = steps.withColumn(n_unseen_column, models.n_unseen())
    recommendations = models.score(
        steps, [F.col(n_unseen_column).alias("n_unseen")]
    ).select(
        "record_id",
        "drug",
        "step",
        "n_unseen",
        "probability",
        (F.col("probability") >= threshold).alias("recommended"),
        "time_pred",
    )
    with store.replace(NEXT_STEPS) as draft:
        draft.notes[LINEAR_MODELS] = models.version.run_id
        run_concurrently(
            store.spark,
            lambda: draft.write("recommendations", recommendations),
            lambda: draft.write("rejected", quarantine(records)),
        )
    return draft


def recommend_for_export(
    export_path: str, store: Store, threshold: float = 0.5
) -> Version:
    """Run ``recommend_next_steps`` on a CSV export, reading the models' categoricals as strings."""
    categorical_columns = StoredModels.load(store).encoder.cleaner.categories
    records = read_export(
        store.spark, export_path, categorical_columns, with_sequences=True
    )
    return recommend_next_steps(records, store, threshold)
