"""Tests for surrogate keys, lookups and grain changes."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starloom.operators.calendars import build_date_dimension, fill_missing_days
from starloom.operators.grain import (
    deduplicate_rows,
    keep_first,
    keep_last,
    repeat_rows,
)
from starloom.operators.joins import join_bridge, join_with_suffixes, lookup
from starloom.operators.keys import lookup_key, with_serial_key, with_surrogate_key
from starloom.operators.skew import is_lopsided
from tests.support.compare import assert_tables_equal, collect_sorted_rows
from tests.support.frames import make_df


def test_surrogate_keys_are_dense_with_nulls_last_and_replace_existing_keys(spark):
    df = make_df(
        spark, "value string, key int", [("b", 7), ("a", 8), ("b", 9), (None, 1)]
    )
    assert collect_sorted_rows(with_surrogate_key(df, "key")) == [
        (1, "a"),
        (2, "b"),
        (3, None),
    ]


def test_serial_keys_preserve_duplicates_and_continue_from_max_existing_key(spark):
    df = make_df(spark, "value string", [("b",), ("a",), ("a",)])
    existing_df = make_df(spark, "key bigint", [(1,), (40,)])
    keyed_df = with_serial_key(df, "key", ["value"], existing_df)
    assert collect_sorted_rows(keyed_df) == [(41, "a"), (42, "a"), (43, "b")]


def test_key_lookup_selects_lowest_key_and_preserves_all_facts(spark):
    dim_df = make_df(
        spark, "key int, id int, cost int", [(2, 5, 20), (1, 5, None), (3, None, 9)]
    )
    fact_df = make_df(spark, "code int", [(5,), (5,), (6,), (None,)])
    result_df = lookup_key(fact_df, dim_df, "key", {"code": "id"}, carry=["cost"])
    assert collect_sorted_rows(result_df) == [
        (5, 1, None),
        (5, 1, None),
        (6, None, None),
        (None, None, None),
    ]


def test_null_keys_match_only_in_null_safe_lookup(spark):
    df = make_df(spark, "id int", [(None,)])
    lookup_df = make_df(spark, "id int, x int", [(None, 1)])
    assert collect_sorted_rows(lookup(df, lookup_df, ["id"])) == [(None, None)]
    assert collect_sorted_rows(lookup(df, lookup_df, ["id"], null_safe=True)) == [
        (None, 1)
    ]


def test_bridge_join_matches_left_join(spark):
    df = make_df(
        spark, "id int, name string", [(1, "a"), (1, "a"), (2, "b"), (None, "c")]
    )
    bridge_df = make_df(
        spark, "id int, tag int", [(1, 5), (1, 5), (1, None), (3, 6), (None, 7)]
    )
    assert_tables_equal(
        join_bridge(df, bridge_df, ["id"]), df.join(bridge_df, "id", "left")
    )


@pytest.mark.parametrize(
    ("lines", "lopsided"),
    [
        (
            [(line, line // 3, None) for line in [*range(3000), *range(0, 3000, 7), 0]],
            False,
        ),
        ([(line, min(line, 400), "x") for line in [*range(600), 599]], True),
        ([(line, line // 3, "") for line in [*range(400), *[5] * 200]], True),
        ([], False),
    ],
    ids=["even", "huge parent", "mass of copies", "empty"],
)
def test_removes_duplicates_regardless_of_skew(spark, lines, lopsided):
    df = make_df(spark, "line int, parent int, note string", lines)
    assert is_lopsided(df, "parent") is lopsided
    assert collect_sorted_rows(deduplicate_rows(df, "line", "parent")) == sorted(
        set(lines)
    )


def test_join_suffixes_only_conflicting_columns(spark):
    left_df = make_df(spark, "id int, a int, at int", [])
    right_df = make_df(spark, "at int, id int", [])
    assert join_with_suffixes(left_df, right_df, ["id"]).columns == [
        "id",
        "a",
        "at_x",
        "at_y",
    ]


def test_keep_first_and_keep_last_return_whole_rows_and_sort_nulls_last(spark):
    df = make_df(
        spark,
        "note string, id int, at int",
        [("x", 1, None), (None, 1, 2), ("y", 1, 3)],
    )
    assert collect_sorted_rows(keep_first(df, ["id"], ["at"])) == [(None, 1, 2)]
    assert collect_sorted_rows(keep_last(df, ["id"], ["at"])) == [("y", 1, 3)]


def test_rows_are_repeated_across_chunk_boundaries(spark):
    counts = (1, 4096, 4097, 9000)
    df = make_df(spark, "times bigint", [(count,) for count in counts])
    expected = [(count, copy) for count in counts for copy in range(1, count + 1)]
    assert collect_sorted_rows(repeat_rows(df, F.col("times"), "copy")) == expected


def test_repeat_rows_distributes_copies_across_partitions(spark, as_if_large):
    repeated_df = repeat_rows(spark.range(1), F.lit(400_000), "copy", spread_by=["id"])
    partition_sizes = [
        row["count"]
        for row in repeated_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400_000
    assert max(partition_sizes) < 100_000


def test_date_dimension_merges_same_day_timestamps_only_at_day_grain(spark):
    midnight = datetime(2024, 1, 6)
    morning = datetime(2024, 1, 6, 10)
    df = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(midnight, morning), (morning, None)],
    )
    fields = (20240106, 2024, 1, 6, 1, 1)
    assert collect_sorted_rows(build_date_dimension(df, ["a", "b"])) == [
        (midnight, *fields),
        (morning, *fields),
    ]
    assert collect_sorted_rows(build_date_dimension(df, ["a", "b"], "day")) == [
        (midnight, *fields)
    ]


def test_missing_days_are_filled_with_zero(spark):
    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    rows = [(None, days[1], 4), (1, date(2020, 1, 1), 9)]
    daily_df = make_df(spark, "shop int, day date, n int", rows)
    filled_df = fill_missing_days(daily_df, ["shop"], "day", days[0], days[-1])
    assert [row[2] for row in collect_sorted_rows(filled_df)] == [0, 0, 0, 0, 4, 0]
