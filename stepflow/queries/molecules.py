"""Queries on molecules and pooled molecule embeddings."""

from pyspark.sql import DataFrame, SparkSession

from stepflow.operators import molecules
from stepflow.plans.molecule_matrices import MATRICES_TABLE, build_molecule_relevance
from stepflow.queries.inputs import read_vocab_sizes
from stepflow.sources.store import Store
from stepflow.sources.tables import read_table


def _read_molecule_relevance(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "molecule_relevance")


def molecule_relevance_build(spark: SparkSession, folder: str) -> DataFrame:
    """Derive and store each code's molecule weights from prescriptions and drug compositions."""
    return build_molecule_relevance(folder, Store.scratch(spark)).table(MATRICES_TABLE)


def visit_molecule_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Build edges from molecules to each visit's diagnoses and procedures, typed by relevance."""
    visits = read_table(spark, folder, "patient_visits")
    vocab_sizes = read_vocab_sizes(spark, folder)
    return molecules.molecule_edges(
        visits, _read_molecule_relevance(spark, folder), vocab_sizes["Mole"]
    )


def visit_molecule_graphs(spark: SparkSession, folder: str) -> DataFrame:
    """Group each visit's molecule edges into one graph per code kind."""
    visits = read_table(spark, folder, "patient_visits")
    vocab_sizes = read_vocab_sizes(spark, folder)
    return molecules.build_molecule_graphs(
        visits, _read_molecule_relevance(spark, folder), vocab_sizes["Mole"]
    )


def drug_molecule_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Build the projection matrix that averages over each drug's valid molecules."""
    return molecules.build_molecule_projection(
        read_table(spark, folder, "drug_molecules")
    )


def drug_molecule_softmax(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each drug's molecule relevance weights with softmax so they sum to one."""
    return molecules.compute_molecule_shares(_read_molecule_relevance(spark, folder))


def drug_molecule_cliques(spark: SparkSession, folder: str) -> DataFrame:
    """Build the complete directed graph over each drug's molecules."""
    return molecules.build_molecule_cliques(_read_molecule_relevance(spark, folder))


def drug_embedding_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Pool each drug's molecule embeddings into unweighted and relevance-weighted sums."""
    vocab = read_table(spark, folder, "code_vocab")
    pooled = molecules.pool_drug_embeddings(
        _read_molecule_relevance(spark, folder),
        vocab,
        molecules.get_embedding_dim(vocab),
    )
    return molecules.explode_dimensions(pooled, "med_code")


def visit_input_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Pool each visit's diagnosis, procedure and previous drug embeddings into three vectors."""
    visits = read_table(spark, folder, "patient_visits")
    vocab = read_table(spark, folder, "code_vocab")
    embedding_dim = molecules.get_embedding_dim(vocab)
    pooled = molecules.pool_visit_embeddings(
        visits, _read_molecule_relevance(spark, folder), vocab, embedding_dim
    )
    return molecules.explode_dimensions(pooled, "visit_id")
