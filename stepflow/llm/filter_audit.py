"""Measure what each filter in a cleaning pipeline removes, for every possible filter order.

Each filter is evaluated once per document to produce a failure bitmask. The masks are counted per
``part``, and the metrics for all orders are derived from that small histogram.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations
from json import dumps
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.llm.exact_copies import flag_exact_duplicates
from stepflow.sizing import hint_shuffle_join

# The report has one row per order and step: 35,280 rows per part for seven filters.
MAX_FILTERS = 7

_FILTER_CONTEXTS_SCHEMA = "ARRAY<STRUCT<earlier INT, own INT, places ARRAY<STRUCT<filter_order STRING, step INT>>>>"


def text_counts(text: Column) -> Column:
    """Return a struct of ``n_words``, ``n_distinct_words`` and ``n_capitals`` (A-Z) for ``text``.

    Words are delimited by ASCII whitespace and are case-sensitive. Null text is treated as empty.
    """
    non_null_text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(non_null_text, r"[\x20\x09-\x0D]"), "")
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.size(F.array_distinct(words)).cast("long").alias("n_distinct_words"),
        F.regexp_count(non_null_text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
    )


@dataclass(frozen=True)
class FilterAudit:
    """An audit of named filters, each defined by a predicate that is true when a document fails.

    ``copy_filter`` names an additional deduplication filter. A document fails it if any document
    with a smaller id has the same text, even one removed by another filter. A filter order is
    formatted as the filter names joined by ``separator``.
    """

    failures: Mapping[str, Column]
    copy_filter: str
    separator: str = ""

    def __post_init__(self) -> None:
        if self.copy_filter in self.failures or len(self.names) > MAX_FILTERS:
            raise ValueError(
                f"an audit takes up to {MAX_FILTERS} filters of different names"
            )

    @property
    def names(self) -> list[str]:
        return [*self.failures, self.copy_filter]

    def masks(self, documents: DataFrame, part: Column) -> DataFrame:
        """Return each row's ``doc_id``, ``part`` and failure ``mask`` (bits in ``names`` order).

        A null predicate counts as a pass, and a null part becomes the empty string. See
        ``flag_exact_duplicates`` for the handling of null texts, null ids and repeated rows.
        """
        bits = (
            F.when(f, 1 << bit).otherwise(0)
            for bit, f in enumerate(self.failures.values())
        )
        evaluated = documents.select(
            "doc_id",
            "text",
            F.coalesce(part.cast("string"), F.lit("")).alias("part"),
            sum(bits, F.lit(0)).alias("mask"),
        )
        duplicate_bit = F.col("is_copy").cast("int") * (1 << len(self.failures))
        flagged = flag_exact_duplicates(evaluated, carry=["part", "mask"])
        return flagged.select(
            "doc_id", "part", (F.col("mask") + duplicate_bit).alias("mask")
        )

    def report(
        self, documents: DataFrame, labels: DataFrame, part: Column
    ) -> DataFrame:
        """Return document counts for each ``part``, ``filter_order`` and 1-based ``step``.

        - ``kept``, ``removed``: rows remaining after this step, and rows it removes.
        - ``redundant``: rows that fail this filter but were removed by an earlier one.
        - ``unique_fails``: rows that fail only this filter.
        - ``good_lost``, ``toxic_lost``: removed rows whose ``quality`` or ``toxic`` label is 1.
        - ``shapley``: this filter's ``removed`` count, summed over all orders.

        Zero counts are included, but empty input has no parts and returns no rows. Every occurrence
        of a repeated document is counted. A label applies if any of the document's rows in
        ``labels`` sets it; null ids are unlabelled. Other columns in either table are ignored.
        """
        doc_labels = labels.groupBy("doc_id").agg(
            F.max(F.col("quality") == 1).alias("is_good"),
            F.max(F.col("toxic") == 1).alias("is_toxic"),
        )
        # Pre-aggregate so that a hot key, such as a null id, does not skew the join.
        mask_counts = (
            self.masks(documents, part).groupBy("doc_id", "part", "mask").count()
        )
        histogram = (
            mask_counts.join(hint_shuffle_join(doc_labels), "doc_id", "left")
            .groupBy("part", "mask")
            .agg(
                F.sum("count").alias("n"),
                _sum_if(F.col("is_good"), F.col("count")).alias("n_good"),
                _sum_if(F.col("is_toxic"), F.col("count")).alias("n_toxic"),
            )
        )
        return _aggregate_by_filter_order(histogram, self.names, self.separator)


def _aggregate_by_filter_order(
    histogram: DataFrame, names: Sequence[str], separator: str
) -> DataFrame:
    """Compute each filter's metrics once per set of preceding filters, whose order is irrelevant."""
    mask = F.col("mask")
    filter_bit = F.col("own")
    n = F.col("n")
    fails = mask.bitwiseAND(filter_bit) != 0
    reaches_step = mask.bitwiseAND(F.col("earlier")) == 0
    # Among the filters that a document fails, each comes first in the same number of orders.
    n_orders_first = F.expr(f"{factorial(len(names))} div greatest(bit_count(mask), 1)")
    metrics = {
        "kept": _sum_if(reaches_step & ~fails, n),
        "removed": _sum_if(reaches_step & fails, n),
        "redundant": _sum_if(~reaches_step & fails, n),
        "unique_fails": _sum_if(mask == filter_bit, n),
        "good_lost": _sum_if(reaches_step & fails, F.col("n_good")),
        "toxic_lost": _sum_if(reaches_step & fails, F.col("n_toxic")),
        "shapley": _sum_if(fails, n * n_orders_first),
    }
    contexts = _build_filter_contexts(names, separator)
    totals = (
        histogram.select("*", F.posexplode(contexts["own"]).alias("situation", "own"))
        .withColumn("earlier", F.get(contexts["earlier"], "situation"))
        .groupBy("part", "situation")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return totals.select(
        "part", F.inline(F.get(contexts["places"], "situation")), *metrics
    )


def _build_filter_contexts(names: Sequence[str], separator: str) -> Column:
    """List each (preceding filter set, filter) pair with the orders and steps where it occurs."""
    positions = defaultdict(list)
    for order in permutations(range(len(names))):
        order_label = separator.join(names[bit] for bit in order)
        for step, bit in enumerate(order):
            preceding_mask = sum(1 << preceding_bit for preceding_bit in order[:step])
            positions[preceding_mask, 1 << bit].append(
                {"filter_order": order_label, "step": step + 1}
            )
    contexts = [
        {"earlier": mask, "own": filter_bit, "places": steps}
        for (mask, filter_bit), steps in positions.items()
    ]
    return F.from_json(F.lit(dumps(contexts)), _FILTER_CONTEXTS_SCHEMA)


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))
