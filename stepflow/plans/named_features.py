"""Compute relevance and adjusted effects directly from records, without publishing them."""

from functools import cached_property

from pyspark.sql import DataFrame

from stepflow.domain import NAMED_FEATURES, RECORD_COLUMNS, STEP_KEY
from stepflow.models.adjusted_effects import adjusted_effects
from stepflow.operators.features import Scaler
from stepflow.operators.step_relevance import compute_feature_relevance
from stepflow.plans.preprocess import StepEncoder
from stepflow.sources.scratch import materialize


class NamedFeatureSteps:
    """Encoded steps projected to their drugs and named features, materialized once for reuse."""

    def __init__(self, records: DataFrame):
        records = records.select(
            *[
                name
                for name in records.columns
                if name in RECORD_COLUMNS + NAMED_FEATURES
            ]
        )
        self._encoder = StepEncoder.fit(records)
        columns = [
            *STEP_KEY,
            "drugs",
            "drug_nos",
            "prev_drug_nos",
            *self._encoder.features,
        ]
        self.steps = materialize(self._encoder.steps(records).select(*columns))

    @cached_property
    def scaler(self) -> Scaler:
        return Scaler.fit(self.steps, self._encoder.features)

    def relevance(self) -> DataFrame:
        return compute_feature_relevance(self.steps, self._encoder.drugs)

    def effects(self) -> DataFrame:
        return adjusted_effects(self.steps, self._encoder.drugs, self.scaler).drop(
            "is_converged"
        )
