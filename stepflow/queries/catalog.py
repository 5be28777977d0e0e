"""Registry of all queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from stepflow.queries import (
    effects,
    graphs,
    molecules,
    recommender,
    records,
    step_models,
    step_scores,
    training_runs,
    visit_scores,
    visits,
)

_MODULES = (
    records,
    step_models,
    step_scores,
    visits,
    effects,
    graphs,
    molecules,
    visit_scores,
    recommender,
    training_runs,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
