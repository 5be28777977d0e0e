"""Skew-tolerant row numbers, running totals and lag values.

A regular window sends a whole group to one task, which fails for skewed keys (such as a patient
with a third of all visits) and for global row numbering. This module range-partitions rows into
slices of similar size using sampled boundaries. Windows run within each slice, and groups that
span a boundary get their prefix state from a small table of per-slice aggregates.

Boundaries are computed up front, so a task retried after executor loss sees the same rows. They
affect only load balancing, never the result.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stepflow.sizing import task_count
from stepflow.sources.scratch import materialize

SEGMENT_COLUMNS = ("slice_no", "opens_piece", "closes_piece", "at_cut")

_MAX_SLICES = 20_000
# Slices are hash-partitioned across tasks, which balances well only with several slices per task.
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 25
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Scan:
    """A prefix scan over a group's ordered rows, decomposed so that it can run per slice."""

    within: Callable[[WindowSpec], Column]
    """Computes the local value from the rows of the current slice."""
    summary: Column
    """Aggregates one slice into the state that later slices need."""
    carried: Callable[[Column, WindowSpec], Column]
    """Merges the summaries of preceding slices into a prefix."""
    combine: Callable[[Column, Column], Column]
    """Combines ``within`` and ``carried`` into the result; the latter is null in a first slice."""


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _additive_scan(within: Callable[[WindowSpec], Column], summary: Column) -> Scan:
    return Scan(
        within,
        summary,
        carried=lambda summaries, window: F.sum(summaries).over(
            _preceding_rows(window)
        ),
        combine=lambda local, prefix: local + F.coalesce(prefix, F.lit(0)),
    )


def position() -> Scan:
    """Return a scan for the zero-based row index."""
    return _additive_scan(
        lambda window: F.row_number().over(window).cast("long") - 1, F.count("*")
    )


def running_sum(column: Column | str) -> Scan:
    """Return a scan for the running sum of a non-null column, including the current row."""
    return _additive_scan(
        lambda window: F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        F.sum(column),
    )


def running_set(column: Column | str) -> Scan:
    """Return a scan for the sorted distinct values so far, including rows tied on the sort key."""
    return Scan(
        within=lambda window: F.collect_set(column).over(window),
        summary=F.collect_set(column),
        carried=lambda summaries, window: F.array_distinct(
            F.flatten(
                F.collect_set(F.sort_array(summaries)).over(_preceding_rows(window))
            )
        ),
        combine=lambda local, prefix: F.sort_array(
            F.coalesce(F.array_union(local, prefix), local)
        ),
    )


def first_value(column: Column | str) -> Scan:
    """Return a scan for the value of a non-null column in the group's first row."""
    return Scan(
        within=lambda window: F.first(column).over(window),
        summary=F.min_by(column, "_key"),
        carried=lambda summaries, window: F.first(summaries).over(window),
        combine=lambda local, prefix: F.coalesce(prefix, local),
    )


def previous_value(column: Column | str) -> Scan:
    """Return a scan that lags a non-null column by one row; the group's first row gets null."""
    return Scan(
        within=lambda window: F.lag(column).over(window),
        summary=F.max_by(column, "_key"),
        carried=lambda summaries, window: F.lag(summaries).over(window),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows range-partitioned into slices by sort key. All scans over them share one shuffle."""

    n_tasks: int
    _order: Sequence[str]
    _is_cut: bool
    _large_groups: list
    _source: DataFrame
    _scanned: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[str], row_cost: int = 1
    ) -> "OrderedRows":
        """Order ``df`` ascending by non-null columns, the first of which is the group key.

        The sort columns are read several times, so materialize ``df`` first if they are expensive
        to compute. ``row_cost`` is passed to ``task_count``.
        """
        keyed = df.withColumn("_key", F.struct(*order_by))
        n_rows = keyed.count()
        n_tasks = task_count(df.sparkSession, n_rows, row_cost)
        bounds = _sample_range_bounds(keyed, n_rows, n_tasks)
        # Only split groups that span a whole slice. Move other boundaries to their group's end.
        group_col = order_by[0]
        n_bounds = Counter(b[order_by[0]] for b in bounds)
        bounds = [
            b if n_bounds[b[group_col]] > 1 else {group_col: b[group_col]}
            for b in bounds
        ]
        large_groups = [key for key, count in n_bounds.items() if count > 1]
        sliced = _with_slice_number(keyed, bounds)
        partitioned = (
            sliced.repartition(min(n_tasks, _MAX_SLICES), "_slice")
            if bounds
            else sliced
        )
        return cls(n_tasks, order_by, bool(bounds), large_groups, sliced, partitioned)

    def scan(self, **scans: Scan) -> "OrderedRows":
        """Add one column per scan, computed over all rows."""
        return self._scan([], scans, crossing=self._source if self._is_cut else None)

    def scan_groups(self, **scans: Scan) -> "OrderedRows":
        """Add one column per scan, computed separately for each group."""
        crossing = self._source.filter(self._at_cut()) if self._large_groups else None
        return self._scan(self._order[:1], scans, crossing)

    def expand(self, generator: Column) -> "OrderedRows":
        """Add the columns of a generator such as ``explode``, preserving slice assignments."""
        return replace(
            self,
            _source=self._source.select("*", generator),
            _scanned=self._scanned.select("*", generator),
        )

    @property
    def rows(self) -> DataFrame:
        return self._scanned.drop("_key", "_slice")

    def pieces(self) -> DataFrame:
        """Return the rows with segment markers; a segment is the part of a group in one slice.

        Use this for scans too complex for a window function. The group key and ``slice_no``
        identify a segment, and ``opens_piece`` and ``closes_piece`` flag its first and last rows.
        Only groups with ``at_cut`` set can have multiple segments.
        """
        window = self._window(self._order[:1])
        segment_cols = {
            "slice_no": F.col("_slice"),
            "opens_piece": F.isnull(F.lag("_slice").over(window)),
            "closes_piece": F.isnull(F.lead("_slice").over(window)),
            "at_cut": self._at_cut(),
        }
        return self._scanned.withColumns(segment_cols).drop("_key", "_slice")

    def _scan(
        self, per: Sequence[str], scans: dict[str, Scan], crossing: DataFrame | None
    ) -> "OrderedRows":
        window = self._window(per)
        df = self._scanned.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )
        if crossing is not None:
            # A slice overlaps at most two large groups, so at most 2 * _MAX_SLICES rows are
            # broadcast.
            df = df.join(
                F.broadcast(_compute_slice_prefixes(crossing, per, scans)),
                ["_slice", *per],
                "left",
            )
            prefixes = {name: F.col(f"_carried.{name}") for name in scans}
        else:
            prefixes = {
                name: F.lit(None).cast(df.schema[name].dataType) for name in scans
            }
        combined = {
            name: scan.combine(F.col(name), prefixes[name])
            for name, scan in scans.items()
        }
        return replace(self, _scanned=df.withColumns(combined).drop("_carried"))

    def _window(self, per: Sequence[str]) -> WindowSpec:
        return Window.partitionBy("_slice", *per).orderBy(*self._order[len(per) :])

    def _at_cut(self) -> Column:
        return F.col(self._order[0]).isin(self._large_groups)


def _compute_slice_prefixes(
    df: DataFrame, per: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    """Compute each slice's prefix from preceding slices, windowing over one row per slice."""
    summaries = [scan.summary.alias(name) for name, scan in scans.items()]
    slice_window = Window.partitionBy(*per).orderBy("_slice")
    prefixes = [
        scan.carried(F.col(name), slice_window).alias(name)
        for name, scan in scans.items()
    ]
    return (
        df.groupBy("_slice", *per)
        .agg(*summaries)
        .select("_slice", *per, F.struct(*prefixes).alias("_carried"))
    )


def _sample_range_bounds(keyed: DataFrame, n_rows: int, n_tasks: int) -> list[dict]:
    """Return evenly spaced sort keys, as JSON values, from a sample of a few keys per slice."""
    if n_tasks == 1:
        return []
    n_slices = min(n_tasks * _SLICES_PER_TASK, _MAX_SLICES)
    sampled = keyed.select("_key").sample(
        min(1.0, n_slices * _SAMPLES_PER_SLICE / n_rows), seed=0
    )
    bounds = F.expr(
        f"""array_compact(transform(
        sequence(1L, {n_slices - 1}L), i -> get(keys, int(i * size(keys) div {n_slices}))))"""
    )
    keys = sampled.agg(F.sort_array(F.collect_list("_key")).alias("keys"))
    return json.loads(
        keys.select(F.to_json(bounds, _JSON_TIMESTAMP_OPTIONS)).first()[0]
    )


def _with_slice_number(keyed: DataFrame, bounds: list[dict]) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before the row's key, by binary search.

    A field missing from a boundary compares greater than any value.
    """
    bounds_type = ArrayType(keyed.schema["_key"].dataType)
    keys = F.sort_array(
        F.from_json(F.lit(json.dumps(bounds)), bounds_type, _JSON_TIMESTAMP_OPTIONS)
    )

    def search_step(index: Column, stride: Column) -> Column:
        next_index = index + stride
        should_advance = F.lit(True)
        # Inside a lambda, comparing field by field is several times faster than comparing structs.
        for name in reversed(bounds_type.elementType.names):
            bound = F.try_element_at(keys[name], next_index)
            value = F.col(name)
            should_advance = F.when(bound == value, should_advance).otherwise(
                bound < value
            )
        return F.when(should_advance, next_index).otherwise(index)

    strides = [1 << bit for bit in reversed(range((len(bounds) or 1).bit_length()))]
    return keyed.withColumn(
        "_slice", F.aggregate(F.lit(strides), F.lit(0), search_step)
    )


def add_row_index(df: DataFrame, order_by: Sequence[str], index_col: str) -> DataFrame:
    """Add a contiguous zero-based row index, ascending by ``order_by``."""
    return OrderedRows.of(df, order_by).scan(**{index_col: position()}).rows


def add_row_index_to_subset(
    subset: DataFrame, df: DataFrame, key_col: str, index_col: str
) -> DataFrame:
    """Add each ``subset`` row's zero-based index in ``df``, by a unique integer ``key_col``.

    Rows outside the subset are not shuffled. Each task aggregates their keys into a count and a
    bitmask per range of 64 keys. The counts give a range's starting index, and the mask gives a
    key's rank within the range.
    """
    key_range = F.shiftright(F.col(key_col).cast("long"), 6)
    offset = f"int({key_col} & 63)"
    ranges = materialize(
        df.groupBy(key_range.alias("_range")).agg(
            F.count("*").alias("_n"),
            F.expr(f"bit_or(shiftleft(1L, {offset})) AS _mask"),
        )
    )
    running_totals = (
        OrderedRows.of(ranges, ["_range"]).scan(_so_far=running_sum("_n")).rows
    )
    row_index = F.expr(f"_so_far - _n + bit_count(_mask & ~shiftleft(-1L, {offset}))")
    joined = subset.withColumn("_range", key_range).join(running_totals, "_range")
    return joined.withColumn(index_col, row_index).drop(*running_totals.columns)


def index_distinct_values(
    df: DataFrame, value_col: str, index_col: str, per: str | None = None
) -> DataFrame:
    """Map distinct values to ascending zero-based indices, optionally ``per`` group."""
    order_by = [per, value_col] if per else [value_col]
    ordered = OrderedRows.of(materialize(df.select(*order_by).distinct()), order_by)
    scan = ordered.scan_groups if per else ordered.scan
    return scan(**{index_col: position()}).rows.select(
        *order_by, F.col(index_col).cast("int")
    )
