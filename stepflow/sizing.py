"""Size checks that determine task counts and what can be held in memory.

The limits are session settings, so each deployment can tune them with ``--conf``.
"""

from math import ceil

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

MIN_TASK_ROWS = "spark.stepflow.minRowsPerTask"
MAX_TASK_ROWS = "spark.stepflow.maxRowsPerTask"
MAX_BROADCAST_CELLS = "spark.stepflow.maxBroadcastCells"
MAX_MODEL_CELLS = "spark.stepflow.maxModelCells"
MAX_WHOLE_FILE_BYTES = "spark.stepflow.maxWholeFileBytes"
MAX_FILE_CELLS = "spark.stepflow.maxCellsPerFile"

_DEFAULTS = {
    MIN_TASK_ROWS: 25_000,
    MAX_TASK_ROWS: 1_000_000,
    MAX_BROADCAST_CELLS: 8_000_000,
    MAX_MODEL_CELLS: 4_000_000,
    MAX_WHOLE_FILE_BYTES: 128 << 20,
    MAX_FILE_CELLS: 16_000_000,
}


def limit(spark: SparkSession, config_key: str) -> int:
    """Return a size limit from the session config, falling back to its default."""
    return int(spark.conf.get(config_key, str(_DEFAULTS[config_key])))


def task_count(spark: SparkSession, n_rows: int, row_cost: int = 1) -> int:
    """Choose a task count for ``n_rows`` rows that balances parallelism against task size.

    ``row_cost`` is the cost of processing a row relative to sorting one, so expensive work reaches
    full parallelism with fewer rows.
    """
    tasks_by_cost = ceil(n_rows * row_cost / limit(spark, MIN_TASK_ROWS))
    min_tasks = ceil(n_rows / limit(spark, MAX_TASK_ROWS))
    return max(1, min_tasks, min(tasks_by_cost, spark.sparkContext.defaultParallelism))


def can_broadcast(spark: SparkSession, n_cells: int) -> bool:
    """Return whether a table of ``n_cells`` fixed-width values is within the broadcast limit."""
    return n_cells <= limit(spark, MAX_BROADCAST_CELLS)


def broadcast_if_small(df: DataFrame, n_cells: int) -> DataFrame:
    """Add a broadcast hint if ``n_cells`` is within the limit; otherwise return ``df`` as is."""
    return F.broadcast(df) if can_broadcast(df.sparkSession, n_cells) else df


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint, for joins where both sides grow with the data.

    Spark estimates each side from its file sizes, which greatly underestimates exploded rows.
    """
    return df.hint("merge")


def require_model_size(spark: SparkSession, n_cells: int, description: str) -> None:
    """Raise ``ValueError`` if a model component is too large for every task to hold in memory."""
    max_cells = limit(spark, MAX_MODEL_CELLS)
    if n_cells > max_cells:
        raise ValueError(
            f"{description} has more than {max_cells} cells; see {MAX_MODEL_CELLS}"
        )


def collect_model_part(df: DataFrame, description: str) -> list[Row]:
    """Collect a vocabulary or coefficient table to the driver, or raise if it is too large."""
    spark = df.sparkSession
    n_columns = len(df.columns)
    rows = df.take(limit(spark, MAX_MODEL_CELLS) // n_columns + 1)
    require_model_size(spark, len(rows) * n_columns, description)
    return rows
