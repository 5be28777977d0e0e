"""Helpers for configuring a Spark session and running independent jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def session_builder(app_name: str = "stepflow") -> SparkSession.Builder:
    """Return a session builder with recommended settings; none is required for correctness."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB_STATE_STORE_PROVIDER,
        )
        .config(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> tuple:
    """Run independent actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return tuple(future.result() for future in futures)
