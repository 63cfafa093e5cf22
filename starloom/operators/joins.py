"""Joins and unions that warehouse loads need beyond a plain `DataFrame.join`."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.runtime import checkpoint

JoinKeys = Sequence[str] | Mapping[str, str]

# Maximum row count at which a narrow table is small enough for Spark to broadcast.
FEW_KEYS = 65_536


def normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    """Return the join keys as a mapping from left column names to right column names."""
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a lookup table with one row per key.

    The result has the columns of `rows` followed by the non-key columns of `table`. With
    `null_safe`, null keys match each other. No join hint is set: Spark broadcasts the table if it
    is small at runtime, and otherwise splits skewed partitions across tasks.
    """
    join_keys = normalize_join_keys(on)
    key_aliases = {left: f"_lookup_{right}" for left, right in join_keys.items()}
    # Spark splits a skewed join only if both sides come directly from a shuffle, which a table
    # just grouped by the join key does not. greatest(k, k) equals k, but forces a new shuffle.
    aliased_table = table.select(
        *(
            F.greatest(right, right).alias(key_aliases[left])
            for left, right in join_keys.items()
        ),
        *(name for name in table.columns if name not in join_keys.values()),
    )
    join_conditions = [
        (
            F.col(left).eqNullSafe(F.col(right))
            if null_safe
            else F.col(left) == F.col(right)
        )
        for left, right in key_aliases.items()
    ]
    return rows.join(aliased_table, join_conditions, how).drop(*key_aliases.values())


def lookup_unsorted(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    sized_like: DataFrame,
    how: str = "left",
) -> DataFrame:
    """Run a `lookup` with a narrow `table` as the build side, streaming `rows` without sorting.

    A sort-merge join would sort all rows of a hot key in one task, so a table too large to
    broadcast gets a shuffle hash join. `sized_like` is a cheap-to-count proxy for its row count.
    """
    build_side = table.hint("shuffle_hash") if sized_like.count() > FEW_KEYS else table
    return lookup(rows, build_side, on, how)


def lookup_skewed(
    rows: DataFrame, table: DataFrame, on: JoinKeys, frequency: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or semi `lookup`, using the table's `frequency` column to identify hot keys.

    The top N keys, for N shuffle partitions, are broadcast, so their rows are never shuffled. No
    remaining key can exceed the average partition size. `rows` is read twice.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = F.broadcast(
        checkpoint(table.orderBy(F.desc(frequency)).limit(num_partitions))
    )
    remaining_rows = lookup(rows, hot_keys, on, "left_anti")
    return lookup(rows, hot_keys, on, how).unionByName(
        lookup(remaining_rows, table, on, how)
    )


def join_bridge(rows: DataFrame, bridge: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join to a bridge table that may have any number of rows per key.

    Spark can split a skewed key on either side of an inner join, but not on the nullable side
    of an outer join. Unmatched rows are therefore found with a separate anti join.
    """
    unmatched = lookup(rows, bridge.select(*on).distinct(), on, "left_anti")
    return rows.join(bridge, list(on)).unionByName(unmatched, allowMissingColumns=True)


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join two tables, disambiguating overlapping non-key columns with a suffix for each side."""
    overlapping_cols = (set(left.columns) & set(right.columns)) - set(on)
    left, right = (
        side.withColumnsRenamed({name: name + suffix for name in overlapping_cols})
        for side, suffix in zip((left, right), suffixes, strict=True)
    )
    return left.join(right, list(on), how)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)
