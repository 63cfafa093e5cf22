"""Exact frequent itemset mining. Inputs must contain distinct (`basket`, `item`) rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import lookup, lookup_skewed, union_all
from starloom.runtime import checkpoint

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return each `item` in at least `min_baskets` baskets, with its support count as `baskets`."""
    counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    return counts.filter(F.col("baskets") >= min_baskets)


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile_size: int = 128
) -> DataFrame:
    """Return pairs `item_a` < `item_b` that occur in at least `min_baskets` baskets of any size.

    Also returns the support count of the pair (`baskets`) and of each item (`baskets_a`,
    `baskets_b`). Infrequent items are pruned first. Baskets that still have more than `tile_size`
    items are neither collected into one row nor expanded into all their pairs.
    """
    frequent_items = checkpoint(find_frequent_items(basket_items, min_baskets))
    pruned = checkpoint(_filter_by_items(basket_items, frequent_items))
    basket_sizes = pruned.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = checkpoint(basket_sizes.filter(F.col("size") > tile_size))

    small_basket_items = lookup(pruned, large_baskets, ["basket"], "left_anti")
    small_basket_pairs = _generate_pairs(
        small_basket_items.groupBy("basket").agg(_collect_sorted_items())
    )
    if large_baskets.isEmpty():
        pairs = _count_pairs(small_basket_pairs)
    else:
        large_basket_items = checkpoint(
            lookup(pruned, large_baskets, ["basket"], "inner")
        )
        pairs = _count_pairs_with_prefix_filter(
            small_basket_pairs, large_basket_items, min_baskets, tile_size
        )

    pairs = pairs.filter(F.col("baskets") >= min_baskets)
    for side in ("a", "b"):
        item_col = f"item_{side}"
        count_col = f"baskets_{side}"
        pairs = lookup_skewed(
            checkpoint(pairs),
            frequent_items.toDF(item_col, count_col),
            [item_col],
            count_col,
        )
    return pairs


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return itemsets (`items`, sorted) of up to `max_size` items with `baskets` >= `min_baskets`.

    Only frequent itemsets are extended, one item at a time, so cost scales with the result size
    rather than the number of subsets of a basket. Identical baskets are counted together.
    """
    frequent_items = checkpoint(find_frequent_items(basket_items, min_baskets))
    baskets = (
        _filter_by_items(basket_items, frequent_items)
        .groupBy("basket")
        .agg(_collect_sorted_items())
    )
    weighted_baskets = checkpoint(
        baskets.groupBy("items").agg(F.count("*").alias("baskets"))
    )

    levels = [frequent_items.select(F.array("item").alias("items"), "baskets")]
    empty_itemsets = weighted_baskets.withColumns(
        {"rest": F.col("items"), "items": F.slice("items", 1, 0)}
    )
    prefixes = _extend_itemsets(empty_itemsets)
    while len(levels) < max_size:
        candidates = _extend_itemsets(prefixes)
        counts = candidates.groupBy("items").agg(F.sum("baskets").alias("baskets"))
        levels.append(checkpoint(counts.filter(F.col("baskets") >= min_baskets)))
        prefixes = lookup(candidates, levels[-1], ["items"], "left_semi")
    return union_all(levels)


def _filter_by_items(basket_items: DataFrame, items: DataFrame) -> DataFrame:
    return lookup_skewed(
        basket_items, items, ["item"], frequency="baskets", how="left_semi"
    )


def _collect_sorted_items() -> Column:
    return F.sort_array(F.collect_list("item")).alias("items")


def _slice_after(array_col: str, index_col: str) -> Column:
    return F.slice(array_col, F.col(index_col) + 2, F.size(array_col))


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each basket's itemset `items` with each of the higher-sorting items in `rest`."""
    return itemsets.select("*", F.posexplode("rest").alias("index", "item")).select(
        F.array_append("items", F.col("item")).alias("items"),
        _slice_after("rest", "index").alias("rest"),
        "baskets",
    )


def _generate_pairs(tiles: DataFrame) -> DataFrame:
    exploded = tiles.select("items", F.posexplode("items").alias("index", "item_a"))
    return exploded.select(
        "item_a", F.explode(_slice_after("items", "index")).alias("item_b")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("baskets"))


def _count_pairs_with_prefix_filter(
    small_basket_pairs: DataFrame,
    large_basket_items: DataFrame,
    min_baskets: int,
    tile_size: int,
) -> DataFrame:
    """Count pairs across small and large baskets, using set-similarity-join prefix filtering.

    Each item's `min_baskets - 1` largest baskets are deferred during candidate generation. A
    frequent pair is still generated from its smallest shared basket, so none is missed. The
    deferred baskets are then probed only for the candidate pairs.
    """
    largest_first = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    # Spark pushes the rank limit down to each task, before the shuffle.
    ranked = large_basket_items.select(
        "basket", "item", F.row_number().over(largest_first).alias("rank")
    )
    deferred = checkpoint(ranked.filter(F.col("rank") < min_baskets))
    prefix_items = large_basket_items.join(deferred, ["basket", "item"], "left_anti")
    candidates = checkpoint(
        _count_pairs(
            small_basket_pairs.unionByName(
                _generate_tiled_pairs(prefix_items, tile_size)
            )
        )
    )

    deferred_by_item = deferred.groupBy("item").agg(F.collect_list("basket"))
    probes = candidates
    for item in _PAIR_COLUMNS:
        probes = lookup(probes, deferred_by_item.toDF(item, f"held_{item}"), [item])
    deferred_baskets = F.array_union(
        *(F.coalesce(f"held_{item}", F.array()) for item in _PAIR_COLUMNS)
    )
    probes = probes.select(*_PAIR_COLUMNS, F.explode(deferred_baskets).alias("basket"))
    for item in _PAIR_COLUMNS:
        probes = lookup(
            probes, large_basket_items, {"basket": "basket", item: "item"}, "left_semi"
        )

    counts = candidates.unionByName(
        probes.select(*_PAIR_COLUMNS, F.lit(1).alias("baskets"))
    )
    return counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("baskets").alias("baskets"))


def _generate_tiled_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate item pairs for large baskets tile by tile, to distribute the work across tasks."""
    tiles = (
        basket_items.withColumn("tiles", F.ceil(F.col("size") / tile_size))
        .groupBy(
            "basket", "tiles", F.pmod(F.xxhash64("item"), F.col("tiles")).alias("tile")
        )
        .agg(_collect_sorted_items())
    )
    preceding_tiles = F.explode(F.sequence(F.lit(0), F.col("tile") - 1))
    replicated_tiles = tiles.filter(F.col("tile") > 0).select(
        "basket", F.col("items").alias("visitors"), preceding_tiles.alias("tile")
    )
    cross_tile_pairs = (
        replicated_tiles.join(tiles, ["basket", "tile"])
        .select("items", F.explode("visitors").alias("one"))
        .select("one", F.explode("items").alias("other"))
        .select(
            F.least("one", "other").alias("item_a"),
            F.greatest("one", "other").alias("item_b"),
        )
    )
    return _generate_pairs(tiles).unionByName(cross_tile_pairs)
