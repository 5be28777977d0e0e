"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. Every stage
except the last preserves the input columns, including extra columns with any name. All stages
process texts without truncation and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepflow.llm.jaccard_join import JaccardJoin
from stepflow.llm.mixing import Mixture, cyclic_weights
from stepflow.llm.packing import assemble_sequences, tokenize_and_split, pack
from stepflow.llm.quality import QualityRules
from stepflow.llm.secret_scan import redact_secrets
from stepflow.llm.tables import read_corpus_table, tokenizer_file
from stepflow.llm.tokenizer import TextEncoder
from stepflow.sources.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or atypical of prose in their language.

    Rare or null languages fall back to corpus-wide statistics. Duplicate rows are either all kept
    or all dropped.
    """
    return QualityRules().fit(docs).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on five-word shingles.

    Keeps the smallest id in each connected component, with null ids sorted last. Duplicate rows
    collapse to one, and texts without words never match other documents.
    """
    return JaccardJoin(width=5, min_percent=80).deduplicate(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. No documents are dropped.

    Rows are processed independently, so null ids and duplicates need no special handling.
    """
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 5, 2 and 1, emitting each document up to three times.

    A null source sorts last, a null text counts as zero words, and duplicate rows are treated as
    separate documents.
    """
    return Mixture(cyclic_weights(5, 2, 1)).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, into sequences of at most 2,048 tokens.

    A null or empty text yields only the end token. Long texts span multiple sequences.
    """
    encoder = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    return assemble_sequences(pack(tokenize_and_split(docs, encoder)))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scan", redact),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents", spread=True)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
