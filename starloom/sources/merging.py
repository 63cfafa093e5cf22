"""Incremental appends and upserts that merge new rows into existing tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.amounts import integer_divide
from starloom.operators.joins import lookup
from starloom.operators.keys import with_serial_key
from starloom.sources.stores import ParquetStore, TableStore, get_partition_values

BLOCK = "id_block"

_MAX_BLOCKS = 1024


def key_range_filter(batch_df: DataFrame, key: str) -> Column:
    """Return a predicate for the batch's integer key range. An empty batch matches nothing.

    When keys increase over time, this lets scans of a large table skip files from other periods.
    """
    return F.col(key).between(*batch_df.agg(F.min(key), F.max(key)).first())


def id_block(key: str, block_size: int) -> Column:
    """Return a partition column that groups consecutive IDs into blocks of `block_size`.

    A batch of nearby IDs touches few partitions. Block numbers wrap around, which caps the number
    of partition directories even when IDs are sparse.
    """
    return (
        F.pmod(integer_divide(F.col(key), block_size), F.lit(_MAX_BLOCKS))
        .cast("int")
        .alias(BLOCK)
    )


def filter_new_rows(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose integer `key` is not in `existing_df`. Evaluates `df` twice.

    The target table itself tracks what has been loaded, so appending the result completes a
    retried or partial append without duplicates, no matter how much later it runs.
    """
    return df.join(
        existing_df.filter(key_range_filter(df, key)), key, "left_anti"
    ).select(*df.columns)


def append_new(
    store: TableStore, table: str, df: DataFrame, key: str, partition: str | None = None
) -> None:
    """Idempotently append one row for each integer `key` that is not already in the table.

    Pass `partition` to read only the partitions present in `df`. This requires that a key always
    maps to the same partition.
    """
    new_df = df.dropDuplicates([key])
    if store.exists(table) and partition:
        existing_df = store.read_partitions(
            table, partition, get_partition_values(df, partition)
        )
        new_df = filter_new_rows(new_df, existing_df, key)
    elif store.exists(table):
        new_df = filter_new_rows(new_df, store.read(table), key)
    store.write(table, new_df, "append", partition)


def append_with_serial_key(
    store: TableStore, table: str, df: DataFrame, key: str, order_by: Sequence[str]
) -> None:
    """Append all rows with sequential surrogate keys, starting after the table's maximum key."""
    existing_df = store.read(table) if store.exists(table) else None
    store.write(table, with_serial_key(df, key, order_by, existing_df), "append")


def upsert(
    store: ParquetStore,
    table: str,
    df: DataFrame,
    key_cols: Sequence[str],
    partition: str,
    changes_df: DataFrame | None = None,
) -> None:
    """Insert the rows of `df`, replacing existing rows with the same key.

    `df` must be unique on `key_cols`, and a key must always map to the same `partition`. Only
    affected partitions are rewritten. If given, `changes_df` holds the keys and partitions of `df`
    plus those of any rows to delete. Both DataFrames are evaluated multiple times.
    """
    store.recover(table)
    if not store.exists(table):
        store.write(table, df, partition_by=partition)
        return
    changes_df = df if changes_df is None else changes_df
    if affected := get_partition_values(changes_df, partition):
        existing_df = store.read_partitions(table, partition, affected)
        unchanged_df = lookup(
            existing_df,
            changes_df.select(*key_cols),
            key_cols,
            "left_anti",
            null_safe=True,
        )
        store.replace_partitions(
            table, unchanged_df.unionByName(df), partition, emptied=affected
        )
