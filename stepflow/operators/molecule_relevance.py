"""Relevance of each molecule to each diagnosis, procedure and drug.

Drugs are mapped to molecules within each visit's row, and co-occurrences with the visit's codes are
counted before the shuffle, so shuffle size is bounded by the vocabulary.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.domain import CODE_LISTS, SOURCE_KINDS
from stepflow.functions.codes import known_codes
from stepflow.operators.cooccurrence import count_cooccurrences, relevance_from_counts
from stepflow.operators.joins import salted_lookup
from stepflow.sizing import can_broadcast, hint_shuffle_join


def match_structures(drug_molecules: DataFrame, vocab: DataFrame) -> DataFrame:
    """Match valid structures to every ``mole_code`` with an identical SMILES string.

    ``reason`` is set when the drug or structure is not in the vocabulary.
    """
    molecules = vocab.filter("kind = 'Mole'").selectExpr(
        "word AS smiles", "code AS mole_code"
    )
    drugs = vocab.filter("kind = 'Med'").selectExpr(
        "code AS med_code", "true AS is_known"
    )
    reason = F.when(F.isnull("is_known"), "unknown drug")
    reason = reason.when(F.isnull("mole_code"), "unknown structure")
    return (
        drug_molecules.filter("is_valid")
        .join(molecules, "smiles", "left")
        .join(drugs, "med_code", "left")
        .select("med_code", "list_no", "smiles", "mole_code", reason.alias("reason"))
    )


def build_molecule_matrices(
    visits: DataFrame, structures: DataFrame, vocab_sizes: Mapping[str, int]
) -> DataFrame:
    """Return ``(kind, code, mole_code, n_code, n_both, weight)`` for all nonzero matrix entries.

    For a diagnosis or procedure, the weight is the fraction of its ``n_code`` visits that receive
    the molecule through any drug. For a drug, it is 1 for each molecule from ``match_structures``,
    and the counts are null. Duplicates count once, and unknown codes are ignored.
    """
    drug_molecules = (
        structures.filter("reason IS NULL").select("med_code", "mole_code").distinct()
    )
    visit_codes = visits.select(
        "visit_id",
        *(
            known_codes(kind, vocab_sizes[kind]).alias(c)
            for kind, c in CODE_LISTS.items()
        )
    )
    counts = count_cooccurrences(
        _with_molecules_as_drugs(visit_codes, drug_molecules, vocab_sizes["Med"])
    )
    drug_weights = drug_molecules.selectExpr(
        "'Med' AS kind",
        "med_code AS code",
        "mole_code",
        "bigint(NULL) AS n_code",
        "bigint(NULL) AS n_both",
        "1d AS weight",
    )
    return drug_weights.union(relevance_from_counts(counts))


def _with_molecules_as_drugs(
    visits: DataFrame, drug_molecules: DataFrame, n_drugs: int
) -> DataFrame:
    """Map ``med_codes`` to distinct molecules, joining if the mapping is too large to broadcast."""
    if not can_broadcast(visits.sparkSession, n_drugs + 2 * drug_molecules.count()):
        visit_drugs = visits.select(
            "visit_id", F.explode("med_codes").alias("med_code")
        )
        visit_molecules = (
            salted_lookup(visit_drugs, drug_molecules, ["med_code"], F.col("visit_id"))
            .groupBy("visit_id")
            .agg(F.collect_set("mole_code").alias("med_codes"))
        )
        codes = visits.select("visit_id", *(CODE_LISTS[kind] for kind in SOURCE_KINDS))
        return codes.join(hint_shuffle_join(visit_molecules), "visit_id", "left")
    molecules_by_drug = [[] for _ in range(n_drugs)]
    for med_code, mole_code in drug_molecules.collect():
        molecules_by_drug[med_code].append(mole_code)
    lookup_array = F.from_json(
        F.lit(json.dumps(molecules_by_drug)), "array<array<int>>"
    )
    molecules = F.flatten(
        F.transform("med_codes", lambda med_code: F.get(lookup_array, med_code))
    )
    return visits.withColumn("med_codes", F.array_distinct(molecules))
