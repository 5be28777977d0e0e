"""Tests for the derived molecule matrices. All structures and visits are synthetic."""

from pathlib import Path

import pytest

from stepflow.plans import molecule_matrices
from stepflow.queries import molecules
from stepflow.queries.molecules_sql import MOLECULE_RELEVANCE_BUILD
from tests.awkward_tables import write_tables
from tests.support import assert_matches_sql
from tests.test_worked_queries import table

VOCABULARIES = {
    "Diag": "ab",
    "Proc": "p",
    "Med": "xyz",
    "Mole": ["CC", "cc", "CO", "CO"],
}
TABLES = {
    "code_vocab": [
        {"kind": kind, "code": code, "word": word}
        for kind, words in VOCABULARIES.items()
        for code, word in enumerate(words)
    ],
    "drug_molecules": table(
        "med_code list_no smiles is_valid",
        (0, 0, "CC", True),
        (0, 1, "CC", True),
        (0, 2, "cc", None),
        (1, 0, "CC", True),
        (1, 1, "cc", True),
        (1, 2, "CC ", True),
        (1, 3, None, True),
        (2, 0, "CO", True),
        (2, 1, "N", False),
        (3, 0, "CO", True),
    ),
    "patient_visits": table(
        "visit_id diag_codes proc_codes med_codes",
        (1, [0, 0, 9], [0], [0, 1, 1]),
        (2, [0, None], None, [0, 3, None, -1]),
        (3, [0, 1], [], None),
        (4, [0], [-1], []),
    ),
}


@pytest.mark.parametrize("is_huge", [False, True])
def test_weights_match_hand_computed_values(request, spark, store, tmp_path, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    folder = write_tables(tmp_path / "tables", TABLES)
    output = molecule_matrices.build_molecule_relevance(folder, store)
    matrices_df = output.table(molecule_matrices.MATRICES_TABLE)
    drug_molecule_pairs = [(0, 0), (1, 0), (1, 1), (2, 2), (2, 3)]
    assert sorted(map(tuple, matrices_df.collect())) == [
        ("Diag", 0, 0, 4, 2, 0.5),
        ("Diag", 0, 1, 4, 1, 0.25),
        *[("Med", *pair, None, None, 1.0) for pair in drug_molecule_pairs],
        ("Proc", 0, 0, 1, 1, 1.0),
        ("Proc", 0, 1, 1, 1, 1.0),
    ]
    assert_matches_sql(matrices_df, MOLECULE_RELEVANCE_BUILD, folder)
    assert sorted(map(tuple, output.table("unmatched").collect())) == [
        (1, 2, "CC ", "unknown structure"),
        (1, 3, None, "unknown structure"),
        (3, 0, "CO", "unknown drug"),
    ]


def test_downstream_jobs_read_matrices_without_conversion(spark, store, tmp_path):
    folder = write_tables(tmp_path / "tables", TABLES)
    output = molecule_matrices.build_molecule_relevance(folder, store)
    assert molecules.drug_molecule_softmax(spark, output.path).count() == 5
    assert molecule_matrices.read_molecule_relevance(folder, store).isEmpty()
    Path(folder, "molecule_relevance.parquet").unlink()
    assert molecule_matrices.read_molecule_relevance(folder, store).count() == 9
