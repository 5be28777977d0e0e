"""Read corpus tables stored at ``<folder>/<name>.parquet``, as a single file or a directory."""

import os

from pyspark.sql import DataFrame, SparkSession

from stepflow.sources.tables import read_parquet, table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    # Vectors may be single or double precision, so the schema is inferred from the files.
    "embeddings": None,
}


def read_corpus_table(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a corpus table; ``spread`` repartitions a table of a few small files over all cores."""
    return read_parquet(spark, table_path(folder, name), SCHEMAS[name], spread)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FileNotFoundError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)
