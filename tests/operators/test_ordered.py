"""Tests for row numbering, running aggregates and quantiles across slices against pure Python."""

import math
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from starloom.operators.ordered import (
    with_preceding_value,
    number_rows,
    with_preceding_sum,
)
from starloom.operators.quantiles import summarize_distribution
from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_df

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "team string, turn int, points int"


def scores(seed):
    """Generate rows skewed toward one team. Most points are null, so some slices have only nulls."""
    rng = random.Random(seed)
    teams = ["large"] * 12 + ["a", "b", "z", None]
    return [
        (rng.choice(teams), turn, rng.randrange(-5, 9) if rng.random() < 0.04 else None)
        for turn in range(300)
    ]


def get_preceding_points(rows, team, turn):
    return [
        row[2]
        for row in rows
        if row[0] == team and row[1] < turn and row[2] is not None
    ]


def max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark, partitions):
    rows = scores(1)
    numbered_df = number_rows(
        make_df(spark, SCHEMA, rows).repartition(partitions), "n", ["team"], 10
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or "", row[1]))
    assert collect_sorted_rows(numbered_df) == [
        (number, *row) for number, row in enumerate(sorted_rows, 10)
    ]


def test_row_numbers_can_exceed_int32_range(spark):
    numbered_df = number_rows(spark.range(40), "n", ["id"], first=2**31 - 20)
    assert collect_sorted_rows(numbered_df) == [
        (2**31 - 20 + number, number) for number in range(40)
    ]


def test_numbering_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(8000, numPartitions=8).select(
        (F.col("id") * 0).alias("value")
    )
    numbered_df = number_rows(duplicates_df, "n", ["value"])
    assert collect_sorted_rows(numbered_df) == [
        (number, 0) for number in range(1, 8001)
    ]
    assert max_partition_size(numbered_df) <= 2000


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_running_totals_carry_across_slices(spark, seed):
    rows = scores(seed)
    result_df = with_preceding_sum(
        make_df(spark, SCHEMA, rows), ["team"], ["turn"], {"sum": F.col("points")}
    )
    assert set(collect_sorted_rows(result_df)) == {
        (*row, sum(get_preceding_points(rows, *row[:2]))) for row in rows
    }


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_last_non_null_value_carries_across_slices(spark, seed):
    rows = scores(seed)
    result_df = with_preceding_value(
        make_df(spark, SCHEMA, rows), ["team"], ["turn"], {"last": F.col("points")}
    )
    expected = {
        (*row, [None, *get_preceding_points(rows, *row[:2])][-1]) for row in rows
    }
    assert set(collect_sorted_rows(result_df)) == expected


def test_percentiles_are_exact(spark):
    rng = random.Random(4)
    rows = sorted((min(rng.randrange(20), 3), rng.randrange(90)) for _ in range(500))
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    df = make_df(spark, "team int, points int", [*rows, (9, None)])

    expected = []
    for team, team_rows in groupby(rows, key=lambda row: row[0]):
        points = [row[1] for row in team_rows]
        size = len(points)
        quantiles = (
            points[math.ceil(size * percent / 100) - 1]
            for percent in percentiles.values()
        )
        expected.append(
            (team, size, size, pytest.approx(sum(points) / size), *quantiles)
        )
    expected.append((9, 1, 0, *[None] * 5))
    assert (
        collect_sorted_rows(summarize_distribution(df, ["team"], "points", percentiles))
        == expected
    )
