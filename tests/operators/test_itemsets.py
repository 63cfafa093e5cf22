"""Tests for frequent pairs and itemsets against brute-force subset counts."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starloom.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_df


def make_basket_items(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return make_df(spark, "basket bigint, item bigint", rows)


def count_subsets(baskets, size):
    return Counter(
        subset for basket in baskets for subset in combinations(sorted(basket), size)
    )


@pytest.mark.parametrize(
    ("min_baskets", "tile_size"), [(1, 4), (2, 4), (3, 4), (5, 9), (3, 99)]
)
def test_pair_counts_are_exact_for_any_tile_size(spark, min_baskets, tile_size):
    rng = random.Random(min_baskets)
    sizes = [1, 2, 3, 4] * 8 + [5, 8, 12, 12, 20, 20, 33, 40]
    baskets = [rng.sample(range(-5, 35), size) for size in sizes]
    item_counts = count_subsets(baskets, 1)
    expected = [
        (a, b, count, item_counts[a,], item_counts[b,])
        for (a, b), count in sorted(count_subsets(baskets, 2).items())
        if count >= min_baskets
    ]
    assert expected
    assert (
        collect_sorted_rows(
            find_frequent_pairs(
                make_basket_items(spark, baskets), min_baskets, tile_size
            )
        )
        == expected
    )


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark):
    items_df = spark.range(100_000).select(F.col("id").alias("item"))
    pair_id = F.floor(F.col("item") / 2)
    # Enumerating all pairs in the two baskets that contain every item would produce ten billion rows.
    df = items_df.select(
        F.explode(F.array(pair_id, F.lit(-1), F.lit(-2))).alias("basket"), "item"
    )
    expected = [(item, item + 1, 3, 3, 3) for item in range(0, 100_000, 2)]
    assert collect_sorted_rows(find_frequent_pairs(df, 3)) == expected


def test_itemset_counts_are_exact_up_to_max_size(spark, as_if_large):
    rng = random.Random(1)
    baskets = [rng.sample(range(12), rng.randrange(1, 8)) for _ in range(60)] + [
        [0, 1, 99]
    ] * 2
    counts = sum((count_subsets(baskets, size) for size in range(1, 5)), Counter())
    expected = sorted(
        (list(items), count) for items, count in counts.items() if count >= 3
    )
    assert (
        sorted(
            map(
                tuple,
                find_frequent_itemsets(
                    make_basket_items(spark, baskets), 3, 4
                ).collect(),
            )
        )
        == expected
    )
