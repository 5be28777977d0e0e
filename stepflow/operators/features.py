"""Imputation, encoding and scaling of the clinical features in treatment records."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stepflow.domain import RECORD_COLUMNS
from stepflow.functions.columns import quoted
from stepflow.functions.missing import finite, null_if_missing
from stepflow.operators.joins import lookup
from stepflow.operators.ordering import index_distinct_values
from stepflow.operators.quantiles import (
    compute_exact_quantiles,
    compute_order_statistics,
)
from stepflow.operators.steps import PARSED_COLUMN, patient_number
from stepflow.session import run_concurrently
from stepflow.sources.scratch import materialize
from stepflow.sources.tables import literal_table

# The category for missing values, and the code for categories that are not in the dictionary.
UNKNOWN_CATEGORY = "Unknown"
UNSEEN_CATEGORY_CODE = -1


def feature_names(records: DataFrame) -> list[str]:
    """Return all column names except record identifiers and labels."""
    return [
        name for name in records.columns if name not in (*RECORD_COLUMNS, PARSED_COLUMN)
    ]


def numeric_features(records: DataFrame) -> list[str]:
    """Return the names of the numeric features."""
    schema = records.schema
    return [
        n for n in feature_names(records) if isinstance(schema[n].dataType, NumericType)
    ]


def text_features(records: DataFrame) -> list[str]:
    """Return the names of the categorical (non-numeric) features."""
    numeric = numeric_features(records)
    return [name for name in feature_names(records) if name not in numeric]


def _fill_missing_category(feature: str) -> Column:
    return F.coalesce(null_if_missing(feature), F.lit(UNKNOWN_CATEGORY))


def category_entries(features: Sequence[str]) -> Column:
    """Build an array with a ``(feature, category)`` struct for each given categorical feature."""
    entries = F.array(
        *(F.struct(F.lit(name), _fill_missing_category(name)) for name in features)
    )
    return entries.cast("array<struct<feature string, category string>>")


def category_mappings(records: DataFrame) -> DataFrame:
    """Return ``(feature, category, code)``, indexing categories per feature in code point order."""
    features = text_features(records)
    if not features:
        return literal_table(
            records.sparkSession, [], "feature STRING, category STRING, code INT"
        )
    entries = records.select(F.inline(category_entries(features)))
    return index_distinct_values(entries, "category", "code", per="feature")


def _select_finite_values(records: DataFrame) -> DataFrame:
    return records.select(
        *[finite(name).alias(name) for name in numeric_features(records)]
    )


def compute_exact_medians(records: DataFrame) -> dict[str, float | None]:
    """Return the median of each numeric feature's non-missing values, or None if it has none."""
    column_stats = compute_exact_quantiles(_select_finite_values(records), [0.5])
    return {name: stats.quantile(0.5) for name, stats in column_stats.items()}


def approximate_medians(records: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute ``(feature, n_values, n_missing, fill_value)`` in fewer passes than exact medians.

    ``fill_value`` is a column value whose rank is within ``rank_error`` of the median, or 0 if the
    column has no values. Spark's quantile sketches need only one pass, but the sketches of all
    partitions are merged in a single task.
    """
    n_records = records.count()
    column_stats = compute_order_statistics(
        _select_finite_values(records), lambda n: [n // 2], rank_error
    )
    rows = [
        (
            name,
            stats.n_values,
            n_records - stats.n_values,
            stats.at_rank.get(stats.n_values // 2, 0.0),
        )
        for name, stats in column_stats.items()
    ]
    schema = "feature STRING, n_values BIGINT, n_missing BIGINT, fill_value DOUBLE"
    return literal_table(records.sparkSession, rows, schema)


class DictionarySize(NamedTuple):
    """The entry count of one feature's dictionary and its estimated size in 8-byte cells."""

    n_categories: int = 0
    n_cells: int = 0


@dataclass(frozen=True)
class FeatureCleaner:
    """Imputation values and category codes, fitted on one dataset and reusable on others."""

    features: list[str]
    fills: dict[str, float | None]
    mappings: DataFrame

    @classmethod
    def fit(
        cls, records: DataFrame, empty_fill: float | None = 0.0
    ) -> "FeatureCleaner":
        """Fit on all ``records``, using ``empty_fill`` for numeric features with no values."""
        medians, mappings = run_concurrently(
            records.sparkSession,
            lambda: compute_exact_medians(records),
            lambda: materialize(category_mappings(records)),
        )
        fills = {
            name: empty_fill if value is None else value
            for name, value in medians.items()
        }
        return cls(feature_names(records), fills, mappings)

    @property
    def categories(self) -> list[str]:
        return [name for name in self.features if name not in self.fills]

    @cached_property
    def dictionary_sizes(self) -> dict[str, DictionarySize]:
        size_stats = self.mappings.groupBy("feature").agg(
            F.count("*"), F.expr("sum(3 + octet_length(category) div 8)")
        )
        sizes = {name: DictionarySize(*size) for name, *size in size_stats.collect()}
        return {name: sizes.get(name, DictionarySize()) for name in self.categories}

    def unseen(self) -> dict[str, Column]:
        """Return a predicate per categorical feature flagging unseen values in cleaned records."""
        return {
            name: F.col(quoted(name)) == UNSEEN_CATEGORY_CODE
            for name in self.categories
        }

    def clean(self, records: DataFrame) -> DataFrame:
        """Impute missing numbers and encode categories, preserving column names and order."""
        joined, values = self._encode(records)
        cleaned = joined.withColumns(values | {"padmno": patient_number()})
        return cleaned.select(*map(quoted, records.columns))

    def cells(self, records: DataFrame) -> DataFrame:
        """Unpivot cleaned values to a row per record and ``feature``, including ``category``."""
        joined, values = self._encode(records)
        entries = [
            F.struct(
                F.lit(name),
                F.lit(name in self.fills),
                value.cast("double"),
                (
                    F.lit(None).cast("string")
                    if name in self.fills
                    else _fill_missing_category(name)
                ),
            )
            for name, value in values.items()
        ]
        schema = "array<struct<feature string, is_numeric boolean, value double, category string>>"
        return joined.select("record_id", F.inline(F.array(*entries).cast(schema)))

    def _encode(self, records: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return the records joined to the dictionaries and each feature's cleaned expression.

        Each dictionary is broadcast if it is small enough and otherwise uses a salted join, so
        records are never shuffled by category alone, which may be a heavily skewed key.
        """
        if missing := [name for name in self.features if name not in records.columns]:
            raise ValueError(f"these records lack the features {', '.join(missing)}")
        if mismatched := [
            name for name in text_features(records) if name in self.fills
        ]:
            raise ValueError(
                f"features learned as numbers hold text here: {', '.join(mismatched)}"
            )
        join_keys = {
            name: f"_category_{index}" for index, name in enumerate(self.categories)
        }
        joined = keyed = records.withColumns(
            {key: _fill_missing_category(name) for name, key in join_keys.items()}
        )
        values = {
            name: F.coalesce(finite(name), F.lit(fill))
            for name, fill in self.fills.items()
        }
        for name, key in join_keys.items():
            mapping = self.mappings.filter(F.col("feature") == name).select(
                "category", "code"
            )
            codes = mapping.toDF(key, f"{key}_code")
            n_cells = self.dictionary_sizes[name].n_cells
            joined = lookup(
                joined, codes, [key], F.col("record_id"), n_cells, askers=keyed
            )
            values[name] = F.coalesce(f"{key}_code", F.lit(UNSEEN_CATEGORY_CODE))
        return joined, {name: values[name] for name in self.features}


@dataclass(frozen=True)
class Scaler:
    """Means and population standard deviations. A constant column gets scale 1 and becomes 0."""

    n_rows: int
    means: dict[str, float]
    scales: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit on the non-null numeric ``columns`` in one pass."""
        values = ", ".join(f"double({quoted(name)})" for name in columns)
        moments = (
            df.selectExpr(
                f"posexplode(cast(array({values}) AS array<double>)) AS (place, value)"
            )
            .groupBy("place")
            .agg(
                F.count("*"),
                F.expr("if(min(value) = max(value), min(value), avg(value))"),
                F.expr("if(min(value) = max(value), 1d, stddev_pop(value))"),
            )
        )
        n_rows = 0
        means = dict.fromkeys(columns, 0.0)
        scales = dict.fromkeys(columns, 1.0)
        for index, n_rows, mean, scale in moments.collect():
            means[columns[index]], scales[columns[index]] = mean, scale
        return cls(n_rows, means, scales)

    def scaled_sql(self, name: str) -> str:
        """Return the SQL for a column's z-score, for use inside a larger expression."""
        return f"({quoted(name)} - double('{self.means[name]!r}')) / double('{self.scales[name]!r}')"

    def scaled(self, name: str) -> Column:
        """Return the z-score of a column."""
        return F.expr(self.scaled_sql(name))

    def unscaled(self, name: str, z_score: Column) -> Column:
        """Convert a z-score back to the original units of column ``name``."""
        return z_score * self.scales[name] + self.means[name]

    def standardize(self, df: DataFrame) -> DataFrame:
        """Replace every fitted column with its z-score."""
        return df.withColumns({name: self.scaled(name) for name in self.means})
