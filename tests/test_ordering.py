"""Tests that sliced scans match a window over each full group and keep tasks balanced."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from stepflow import sizing
from stepflow.operators import ordering
from stepflow.operators.ordering import OrderedRows
from stepflow.sources.tables import literal_table
from tests.support import assert_same_rows, rows_of, settings


@pytest.mark.parametrize("rows_per_slice", [1, 7, 1000])
def test_scans_match_a_sequential_pass(spark, rows_per_slice):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", 'q"\\', "𠮷", "ﾒ", str(row)]),
            row,
            rng.choice([None, *range(9)]),
        )
        for row in rng.sample(range(-100, 100), 150)
    ]
    expected = []
    for group, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        times, values = zip(*[group_row[1:] for group_row in group_rows])
        for index, time in enumerate(times):
            expected.append(
                {
                    "group": group,
                    "time": time,
                    "value": values[index],
                    "overall": len(expected),
                    "place": index,
                    "total": sum(times[: index + 1]),
                    "first": times[0],
                    "previous": times[index - 1] if index else None,
                    "seen": sorted(set(values[: index + 1]) - {None}),
                }
            )

    with settings(spark, {sizing.MAX_TASK_ROWS: rows_per_slice}):
        df = literal_table(spark, rows, "group STRING, time INT, value INT")
        ordered = OrderedRows.of(df, ["group", "time"]).scan(
            overall=ordering.position()
        )
    scanned = ordered.scan_groups(
        place=ordering.position(),
        total=ordering.running_sum("time"),
        first=ordering.first_value("time"),
        previous=ordering.previous_value("time"),
        seen=ordering.running_set("value"),
    )
    assert_same_rows(rows_of(scanned.rows), expected)


def test_skewed_group_is_split_into_balanced_slices(spark):
    df = spark.range(60_000).selectExpr(
        "if(id < 40000, 7, id) AS patient", "xxhash64(id) AS time"
    )
    with settings(spark, {sizing.MAX_TASK_ROWS: 3000}):
        sliced_df = OrderedRows.of(df, ["patient", "time"]).pieces()
    sizes = [row["count"] for row in sliced_df.groupBy("slice_no").count().collect()]
    assert len(sizes) >= 20
    assert max(sizes) < 2 * 60_000 / len(sizes)
    slice_counts = sliced_df.groupBy("patient").agg(
        F.count_if("opens_piece").alias("n"), F.every("at_cut")
    )
    assert [tuple(row)[::2] for row in slice_counts.filter("n > 1").collect()] == [
        (7, True)
    ]


def test_timestamps_are_sliced_at_microsecond_precision(spark, as_if_huge):
    times = [(datetime(2024, 1, 1) + timedelta(microseconds=i),) for i in range(80)]
    df = literal_table(spark, times, "at TIMESTAMP_NTZ").withColumn("patient", F.lit(1))
    sliced_df = OrderedRows.of(df, ["patient", "at"]).pieces()
    assert (
        sliced_df.select("slice_no").distinct().count()
        >= spark.sparkContext.defaultParallelism
    )


def test_distinct_values_are_indexed_in_code_point_order(spark):
    words = literal_table(
        spark, [[word] for word in ["b", "𠮷", "B", "ﾒ", "b"]], "word STRING"
    )
    indexed_df = ordering.index_distinct_values(words, "word", "code")
    assert dict(indexed_df.collect()) == {"B": 0, "b": 1, "ﾒ": 2, "𠮷": 3}


def test_subset_rows_get_global_row_index(spark, as_if_huge):
    keys = sorted({-(2**63), 2**63 - 1, *range(-130, 130), *range(0, 10**5, 997)})
    df = spark.createDataFrame(zip(keys), "key BIGINT").repartition(3)
    indexed_df = ordering.add_row_index_to_subset(
        df.filter("key % 5 != 1"), df, "key", "place"
    )
    expected = {key: index for index, key in enumerate(keys) if key < 0 or key % 5 != 1}
    assert dict(indexed_df.collect()) == expected
