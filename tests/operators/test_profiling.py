"""Tests for column profiling and frequent-value detection on arbitrary tables."""

from pyspark.sql import functions as F

from starloom.operators.profiling import column_profile, frequent_values
from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_df


def test_profile_compares_values_in_their_native_type(spark):
    rows = [(1, 1, ["a, b"]), (1, 2, ["a", "b"]), (None, 3, None)]
    assert collect_sorted_rows(
        column_profile(make_df(spark, "a int, b int, c array<string>", rows))
    ) == [
        ("a", 3, 1, 1, 2),
        ("b", 3, 0, 3, 1),
        ("c", 3, 1, 2, 1),
    ]


def test_frequency_threshold_is_inclusive(spark):
    row_id = F.col("id")
    value = F.when(row_id < 70, -1).when(row_id < 139, -2).otherwise(row_id)
    df = spark.range(1000, numPartitions=4).select(value.alias("n"))
    assert collect_sorted_rows(frequent_values(df, ["n"], 0.07)) == [
        ("n", -1, 70, 1000)
    ]
