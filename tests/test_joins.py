"""Test that a salted join matches a plain left join and spreads a hot key across partitions."""

from pyspark.sql import functions as F

from stepflow.operators.joins import salted_lookup
from stepflow.sources.tables import literal_table
from tests.support import assert_same_rows, rows_of


def test_salted_join_reduces_skew_and_preserves_rows(spark, as_if_huge):
    skewed_df = spark.range(4000).selectExpr(
        "id", "if(id < 3600, 0, nullif(id % 5, 4)) AS key"
    )
    lookup_df = literal_table(
        spark, [(0, "hot"), (1, "a"), (1, "b"), (9, "c")], "key LONG, v STRING"
    )
    joined_df = salted_lookup(skewed_df, lookup_df, ["key"], F.col("id"))
    assert_same_rows(
        rows_of(joined_df), rows_of(skewed_df.join(lookup_df, "key", "left"))
    )
    max_partition_rows = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 3600 / 3
