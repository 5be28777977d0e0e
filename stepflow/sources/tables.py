"""Readers for input tables, stored at ``<folder>/<name>.parquet`` as a file or a directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stepflow.sources.files import count_files_and_bytes
from stepflow.sources.schemas import SCHEMAS

_REPARTITION_MIN_BYTES = 256 << 10
_REPARTITION_MAX_BYTES_PER_CORE = 32 << 20


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema. See ``read_parquet`` for ``spread``."""
    return read_parquet(spark, table_path(folder, name), SCHEMAS[name], spread)


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None, spread: bool = False
) -> DataFrame:
    """Read a Parquet file or directory, inferring the schema unless one is given.

    Set ``spread`` when per-row processing is expensive, such as parsing or pairing codes. A table
    with a few small files, which would leave most cores idle, is then repartitioned across all
    cores. Large tables are never repartitioned.
    """
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if spread:
        n_cores = spark.sparkContext.defaultParallelism
        n_files, n_bytes = count_files_and_bytes(spark, path)
        if (
            n_files < n_cores
            and _REPARTITION_MIN_BYTES
            < n_bytes
            < n_cores * _REPARTITION_MAX_BYTES_PER_CORE
        ):
            return df.repartition(n_cores)
    return df


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash that changes when a file at or under ``path`` is added, removed or rewritten.

    Only file metadata is read, never the contents.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return str(
        files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local values, such as coefficients, without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
