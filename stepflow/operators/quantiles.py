"""Exact medians, quantiles and order statistics, without sorting or collecting a column.

Spark's exact ``percentile`` merges all distinct values of a column in one task. Here each pass
instead builds a histogram with a bounded number of bins, and the next pass refines only the bin
containing the target rank. Flag and count columns resolve in one pass and continuous columns in
two to four. Only the histograms are shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stepflow.functions.columns import quoted

_NUM_BINS = 4096
# Log-scale bins, 16 per power of two; the offset keeps positive and negative bins disjoint.
_MAGNITUDE_BIN_EXPR = (
    "if(value = 0, 0, signum(value) * (floor(16 * log2(abs(double(value)))) + 20000))"
)


@dataclass
class OrderStatistics:
    """A column's non-null count and its values at selected zero-based ranks."""

    n_values: int
    slack: int
    """Maximum absolute rank error; 0 if the values are exact."""
    at_rank: dict[int, float] = field(default_factory=dict)

    def quantile(self, q: float) -> float | None:
        """Linearly interpolate quantile ``q`` between adjacent ranks; return None if empty."""
        if not self.n_values:
            return None
        rank = q * (self.n_values - 1)
        lower = self.at_rank[floor(rank)]
        upper = self.at_rank[ceil(rank)]
        fraction = rank - floor(rank)
        return lower if lower == upper else (1 - fraction) * lower + fraction * upper


class _ValueRange(NamedTuple):
    """A range of one column's values and the count of values below it."""

    column: str
    low: float
    high: float
    n_below: int


def compute_order_statistics(
    df: DataFrame, get_ranks: Callable[[int], Iterable[int]], rank_error: float = 0.0
) -> dict[str, OrderStatistics]:
    """Compute each column's values at the ranks returned by ``get_ranks(n_values)``.

    Columns must be all finite doubles or all integers; nulls are ignored. The search stops at the
    first value within ``rank_error`` (a fraction of the non-null count) of the target rank.
    """
    if not df.columns:
        return {}
    histograms = _compute_histograms(
        df, [quoted(column) for column in df.columns], _MAGNITUDE_BIN_EXPR
    )
    results, pending = {}, {}
    for column, bins in zip(df.columns, histograms):
        n_values = sum(bin_row.n for bin_row in bins)
        results[column] = stats = OrderStatistics(
            n_values, slack=floor(rank_error * n_values)
        )
        target_ranks = {rank for rank in get_ranks(n_values) if 0 <= rank < n_values}
        pending |= _resolve_ranks(stats, column, target_ranks, bins, n_below=0)
    while pending:
        batch, pending = pending, {}
        for (bounds, target_ranks), bins in zip(
            batch.items(), _refine_histograms(df, list(batch))
        ):
            pending |= _resolve_ranks(
                results[bounds.column],
                bounds.column,
                target_ranks,
                bins,
                bounds.n_below,
            )
    return results


def compute_exact_quantiles(
    df: DataFrame, quantiles: Sequence[float]
) -> dict[str, OrderStatistics]:
    """Compute the per-column values that ``OrderStatistics.quantile`` needs for ``quantiles``."""
    return compute_order_statistics(
        df,
        lambda n: [
            round_fn(q * (n - 1)) for q in quantiles for round_fn in (floor, ceil)
        ],
    )


def _resolve_ranks(
    stats: OrderStatistics,
    column: str,
    target_ranks: set[int],
    bins: list[Row],
    n_below: int,
) -> dict[_ValueRange, set[int]]:
    """Record ranks resolved by a bin's min or max in ``stats``; return the rest by bin range."""
    pending = defaultdict(set)
    for bin_row in bins:
        last_rank = n_below + bin_row.n - 1
        for rank in (rank for rank in target_ranks if n_below <= rank <= last_rank):
            if last_rank - rank <= stats.slack or bin_row.low == bin_row.high:
                stats.at_rank[rank] = bin_row.high
            elif rank - n_below <= stats.slack:
                stats.at_rank[rank] = bin_row.low
            else:
                pending[_ValueRange(column, bin_row.low, bin_row.high, n_below)].add(
                    rank
                )
        n_below += bin_row.n
    return pending


def _refine_histograms(df: DataFrame, ranges: list[_ValueRange]) -> list[list[Row]]:
    """Build an equal-width histogram per range; its min and max always fall in different bins."""
    value_exprs, cases = [], []
    for index, bounds in enumerate(ranges):
        column = quoted(bounds.column)
        low = _to_sql_literal(bounds.low)
        high = _to_sql_literal(bounds.high)
        value_exprs.append(f"if({column} BETWEEN {low} AND {high}, {column}, NULL)")
        cases.append(
            f"WHEN {index} THEN floor((value - {low}) / ({high} - {low}) * {_NUM_BINS})"
        )
    return _compute_histograms(df, value_exprs, f"CASE search {' '.join(cases)} END")


def _to_sql_literal(value: float) -> str:
    return f"double('{value!r}')" if isinstance(value, float) else f"bigint('{value}')"


def _compute_histograms(
    df: DataFrame, value_exprs: list[str], bin_expr: str
) -> list[list[Row]]:
    """Compute one histogram per value expression in a single scan, with bins sorted ascending."""
    bins = (
        df.selectExpr(f"posexplode(array({', '.join(value_exprs)})) AS (search, value)")
        .filter("value IS NOT NULL")
        .groupBy("search", F.expr(bin_expr).alias("bin"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
    )
    histograms = [[] for _ in value_exprs]
    for bin_row in sorted(bins.collect(), key=lambda bin_row: bin_row.bin):
        histograms[bin_row.search].append(bin_row)
    return histograms
