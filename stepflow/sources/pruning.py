"""Data skipping: read only the parts of a stored table that a batch of changes can affect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_N_BINS = 4096
_MAX_RANGES = 64


def build_range_predicate(batch_df: DataFrame, key: str) -> Column:
    """Build a predicate of a few ranges covering all values of integer ``key`` in ``batch_df``.

    Spark pushes the predicate down to Parquet, which skips files, row groups and pages whose keys
    fall outside the ranges. The ranges exclude the largest gaps between the batch's keys.
    """
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bin_width = (max_key - min_key) // _N_BINS + 1
    by_bin = batch_df.filter(F.isnotnull(key)).groupBy(F.expr(f"{key} div {bin_width}"))
    starts, ends = zip(
        *sorted(row[1:] for row in by_bin.agg(F.min(key), F.max(key)).collect())
    )
    indices_by_gap = sorted(
        range(1, len(starts)), key=lambda i: ends[i - 1] - starts[i]
    )
    boundaries = sorted(indices_by_gap[: _MAX_RANGES - 1])
    ranges = [
        (starts[i], ends[j - 1])
        for i, j in zip([0, *boundaries], [*boundaries, len(starts)])
    ]
    return F.expr(
        " OR ".join(f"{key} >= {lower} AND {key} <= {upper}" for lower, upper in ranges)
    )
