"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stepflow.sources.files import unique_path, make_session_folder, temporary_folder

_SCOPE_PROPERTY = "stepflow.scratchScope"


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stepflow-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return make_session_folder(spark, _checkpoint_root(spark), "stepflow")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this context on exit, as long-running streams require."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with temporary_folder(spark, _checkpoint_root(spark), "stepflow") as folder:
        sc.setLocalProperty(_SCOPE_PROPERTY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    The table survives executor loss, later scans can be pruned, and the optimizer sees its actual
    size when choosing between a broadcast and a shuffle join. The ``partition_by`` columns become
    partition folders and appear last in the returned schema.
    """
    spark = df.sparkSession
    scope_folder = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    path = (
        unique_path(scope_folder, "rows")
        if scope_folder
        else f"{scratch_folder(spark)}/rows"
    )
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)
