"""Lookup joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepflow.functions.columns import unique_column_name
from stepflow.sizing import can_broadcast


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column,
    askers: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` to a ``lookup_df`` with few rows per key, salting the keys to avoid skew.

    Each key's rows are distributed across all partitions by the hash of ``salt_by``. Lookup rows
    are replicated only for the salts that occur, so a rare key costs one copy. This requires a
    second scan of the keys in ``df``; pass ``askers`` if it is a cheaper source of the same rows.
    """
    salt_col = unique_column_name(df, "_salt")
    n_salts = 4 * get_shuffle_partitions(df.sparkSession)
    salt = F.pmod(F.xxhash64(salt_by), F.lit(n_salts))
    salted_keys = (
        (df if askers is None else askers)
        .select(*join_keys, salt.alias(salt_col))
        .distinct()
    )
    replicated = salted_keys.join(lookup_df, list(join_keys))
    return (
        df.withColumn(salt_col, salt)
        .join(replicated, [*join_keys, salt_col], "left")
        .drop(salt_col)
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column,
    n_cells: int,
    askers: DataFrame | None = None,
) -> DataFrame:
    """Broadcast-join ``lookup_df`` if its size ``n_cells`` allows, else use ``salted_lookup``."""
    if can_broadcast(df.sparkSession, n_cells):
        return df.join(F.broadcast(lookup_df), list(join_keys), "left")
    return salted_lookup(df, lookup_df, join_keys, salt_by, askers)
