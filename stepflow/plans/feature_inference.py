"""Infer and clean the features of an export whose schema declares only ID and label columns."""

from stepflow.operators.features import FeatureCleaner
from stepflow.session import run_concurrently
from stepflow.sources.csv_export import BASE_RECORD_SCHEMA, read_export
from stepflow.sources.store import Store, Version

INFERRED_FEATURES = "inferred_features"


def clean_undeclared_export(export_path: str, store: Store) -> Version:
    """Infer feature names and types from the files, then impute and encode the features.

    Publishes ``cells`` (one row per record and feature), ``category_mappings`` and the
    ``features`` document, which lists each feature's type and its fill value or category count.
    """
    records = read_export(store.spark, export_path, declared=BASE_RECORD_SCHEMA)
    cleaner = FeatureCleaner.fit(records)

    def describe_feature(name: str) -> dict:
        if name in cleaner.fills:
            return {"type": "number", "fill": cleaner.fills[name]}
        return {
            "type": "text",
            "n_categories": cleaner.dictionary_sizes[name].n_categories,
        }

    with store.replace(INFERRED_FEATURES) as draft:
        run_concurrently(
            store.spark,
            lambda: draft.write("cells", cleaner.cells(records)),
            lambda: draft.write("category_mappings", cleaner.mappings, "json"),
        )
        draft.write_document(
            "features", {name: describe_feature(name) for name in cleaner.features}
        )
    return draft
