"""Parquet tables bucketed by key, so they can be joined without a shuffle.

Spark reads bucketing metadata only from its catalog. The files are registered as an external table
only while writing them or planning a read, so no persistent metastore is needed and the files can
also be read as plain Parquet.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stepflow.functions.columns import quoted
from stepflow.sizing import task_count
from stepflow.sources.files import qualify_path


class Buckets(NamedTuple):
    """Bucketing spec that assigns rows to one of ``n_buckets`` by the hash of ``column``."""

    column: str
    n_buckets: int

    @classmethod
    def for_rows(
        cls, spark: SparkSession, column: str, n_rows: int, row_cost: int
    ) -> "Buckets":
        """Create a spec with ``task_count`` buckets, capped at Spark's bucket limit."""
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return cls(column, min(task_count(spark, n_rows, row_cost), max_buckets))

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by bucket, to write one file per bucket or join with a bucketed table."""
        return df.repartition(self.n_buckets, self.column)

    def write(self, df: DataFrame, path: str) -> None:
        """Write to a new folder. Each task writes one file per bucket it has rows for."""
        spark = df.sparkSession
        with _temporary_catalog_table(spark) as table_name:
            writer = df.write.bucketBy(self.n_buckets, self.column)
            writer.saveAsTable(table_name, "parquet", path=qualify_path(spark, path))

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the output of ``write`` as a bucketed table."""
        bucket_clause = (
            f"CLUSTERED BY ({quoted(self.column)}) INTO {self.n_buckets} BUCKETS"
        )
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()})"
                f" USING parquet {bucket_clause} LOCATION :path",
                args={"path": qualify_path(spark, path)},
            )
            # A union preserves bucketing only if the bucket column has no table qualifier.
            return spark.table(table_name).withMetadata(
                self.column, {"n_buckets": self.n_buckets}
            )


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.stepflow_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
