"""Backfill null foreign keys in sales facts for late-arriving customers, stores and products."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import lookup, lookup_unsorted
from starloom.plans.incremental_facts import extend_dimensions
from starloom.runtime import checkpoint, run_concurrently
from starloom.sales.dimensions import CUSTOMER, PRODUCT, RESELLER
from starloom.sales.facts import FACTS, SalesFact
from starloom.sales.orders import LINE_ID, ORDER_ID, ORDER_MONTH
from starloom.sources.declared import Source, Tables
from starloom.sources.merging import key_range_filter
from starloom.sources.sales import open_sales_sources
from starloom.sources.stores import (
    ParquetStore,
    Target,
    open_parquet_target,
    get_partition_values,
)

LATE_DIMENSIONS = (PRODUCT, CUSTOMER, RESELLER)


def backfill_late_keys(
    spark: SparkSession, source: Source, target: Target
) -> DataFrame:
    """Append new products, customers and stores to their dimensions, then backfill null keys.

    Existing keys and all other values are unchanged. The facts must be partitioned by month, and
    only partitions with a backfilled key are rewritten, so the job is idempotent.
    Returns the three keys of every stored line, how many of them this run backfilled, and
    whether the line's partition was rewritten.
    """
    sales = open_sales_sources(spark, source)
    store = open_parquet_target(spark, target)
    for fact in FACTS:
        store.recover(fact.table)
        store.require_partitioning(fact.table, ORDER_MONTH)
    extend_dimensions(spark, sales, store, LATE_DIMENSIONS)
    dimensions = store.read_all(dimension.table for dimension in LATE_DIMENSIONS)
    tasks = {
        fact.table: partial(_fill, store, fact, sales, dimensions) for fact in FACTS
    }
    internet_df, reseller_df = run_concurrently(spark, tasks).values()
    keys = (dimension.key for dimension in LATE_DIMENSIONS)
    return internet_df.unionByName(reseller_df, allowMissingColumns=True).select(
        "table_name", LINE_ID, *keys, "orderdatekey", "keys_filled", "rewritten"
    )


def _fill(
    store: ParquetStore, fact: SalesFact, sales: Tables, dimensions: Tables
) -> DataFrame:
    resolved_df = checkpoint(
        _resolve_late_keys(store.read(fact.table), fact, sales, dimensions)
    )
    if months := get_partition_values(resolved_df, ORDER_MONTH):
        existing_df = store.read_partitions(fact.table, ORDER_MONTH, months)
        keys = resolved_df.select("found.*").columns
        joined_df = lookup_unsorted(
            existing_df, resolved_df.select(LINE_ID, "found"), [LINE_ID], resolved_df
        )
        backfilled_df = joined_df.withColumns(
            {key: F.coalesce(key, f"found.{key}") for key in keys}
        )
        store.replace_partitions(fact.table, backfilled_df.drop("found"), ORDER_MONTH)
    backfill_counts = resolved_df.select(LINE_ID, "keys_filled")
    report_df = lookup_unsorted(
        store.read(fact.table), backfill_counts, [LINE_ID], resolved_df
    )
    return report_df.fillna({"keys_filled": 0}).withColumns(
        {"table_name": F.lit(fact.table), "rewritten": F.col(ORDER_MONTH).isin(months)}
    )


def _resolve_late_keys(
    fact_df: DataFrame, fact: SalesFact, sales: Tables, dimensions: Tables
) -> DataFrame:
    """Return the lines with a null key that now resolves, with all looked-up keys in `found`."""
    late_dimensions = [
        dimension for dimension in fact.dimensions if dimension in LATE_DIMENSIONS
    ]
    keys = [dimension.key for dimension in late_dimensions]
    unresolved_df = checkpoint(
        fact_df.filter(" OR ".join(f"{key} IS NULL" for key in keys)).select(
            LINE_ID, ORDER_ID, ORDER_MONTH, F.struct(*keys).alias("stored")
        )
    )
    order_range_filter = key_range_filter(unresolved_df, ORDER_ID)
    lines = sales["salesorderdetail"].filter(order_range_filter)
    matched_lines = lookup_unsorted(
        lines, unresolved_df.select(LINE_ID), [LINE_ID], unresolved_df, "left_semi"
    )
    df = lookup(
        unresolved_df, matched_lines.select(LINE_ID, "productid").distinct(), [LINE_ID]
    )
    df = lookup(df, fact.orders(sales).filter(order_range_filter), [ORDER_ID])
    for dimension in late_dimensions:
        df = dimension.add_key(df, dimensions)
    resolved_count = sum(
        (F.isnull(f"stored.{key}") & F.isnotnull(key)).cast("int") for key in keys
    )
    return df.filter(resolved_count > 0).select(
        LINE_ID,
        ORDER_MONTH,
        F.struct(*keys).alias("found"),
        resolved_count.alias("keys_filled"),
    )
