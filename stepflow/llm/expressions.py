"""Column expressions shared by the operators. All are evaluated in the JVM."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK = 256


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding recomputation in nested lambdas."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the n + 1 running totals of an array of n integers, starting from 0.

    ``combine`` must be associative with identity 0. Appending copies the array, so long arrays are
    scanned in blocks to avoid quadratic cost.
    """

    def scan(block: Column, initial: Column) -> Column:
        return F.aggregate(
            block,
            F.array(initial).cast("array<long>"),
            lambda totals, value: F.array_append(
                totals, combine(F.element_at(totals, -1), value)
            ),
        )

    def scan_blocks(blocks: Column) -> Column:
        zero = F.lit(0).cast("long")
        offsets = scan(
            F.transform(blocks, lambda block: F.aggregate(block, zero, combine)), zero
        )
        scanned = F.zip_with(
            blocks,
            F.slice(offsets, 1, F.size(blocks)),
            lambda block, offset: F.slice(scan(block, offset), 1, _SCAN_BLOCK),
        )
        return F.flatten(scanned)

    def split_into_blocks(array: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_SCAN_BLOCK))
        return F.transform(
            block_starts, lambda start: F.slice(array, start, _SCAN_BLOCK)
        )

    return let(let(values, split_into_blocks), scan_blocks)


def unit_hash(*values: Column) -> Column:
    """Hash ``values`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)


def create_literal_df(
    spark: SparkSession, rows: Iterable[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using a literal so that no Python worker starts."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"ARRAY<STRUCT<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
