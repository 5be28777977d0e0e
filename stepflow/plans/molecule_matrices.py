"""Derive ``molecule_relevance`` for a site with only prescriptions and drug-molecule mappings."""

from pyspark.sql import DataFrame

from stepflow.operators.molecule_relevance import (
    match_structures,
    build_molecule_matrices,
)
from stepflow.operators.visits import get_vocabulary_sizes
from stepflow.session import run_concurrently
from stepflow.sources.files import exists
from stepflow.sources.scratch import materialize
from stepflow.sources.store import Store, Version
from stepflow.sources.tables import read_table, table_path

MOLECULE_RELEVANCE = "molecule_relevance"
# This name lets the output folder be read as a folder of input tables.
MATRICES_TABLE = "molecule_relevance.parquet"


def build_molecule_relevance(folder: str, store: Store) -> Version:
    """Publish the three matrices and an ``unmatched`` table of valid structures with no match."""
    spark = store.spark
    vocab = read_table(spark, folder, "code_vocab")
    visits = read_table(spark, folder, "patient_visits", spread=True)
    structures = materialize(
        match_structures(read_table(spark, folder, "drug_molecules"), vocab)
    )
    matrices = build_molecule_matrices(visits, structures, get_vocabulary_sizes(vocab))
    unmatched = structures.filter("reason IS NOT NULL").drop("mole_code").distinct()
    with store.replace(MOLECULE_RELEVANCE) as draft:
        run_concurrently(
            spark,
            lambda: draft.write(MATRICES_TABLE, matrices),
            lambda: draft.write("unmatched", unmatched),
        )
    return draft


def resolve_molecule_folder(folder: str, store: Store) -> str:
    """Return ``folder`` if it has the table, else the ``build_molecule_relevance`` output path."""
    has_table = exists(store.spark, table_path(folder, MOLECULE_RELEVANCE))
    return folder if has_table else store.open(MOLECULE_RELEVANCE).path


def read_molecule_relevance(folder: str, store: Store) -> DataFrame:
    """Read ``molecule_relevance`` from the folder returned by ``resolve_molecule_folder``."""
    return read_table(
        store.spark, resolve_molecule_folder(folder, store), MOLECULE_RELEVANCE
    )
