"""Daily sales summary, partitioned by order month so that months can be reloaded individually."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_ntz_literal, month_key
from starloom.sales.orders import (
    ORDER_ID,
    ORDER_MONTH,
    channel_orders,
    sold_orders,
    filter_by_months,
)
from starloom.sources.declared import Source, Tables
from starloom.sources.sales import open_sales_sources
from starloom.sources.stores import (
    ParquetStore,
    Target,
    open_parquet_target,
    get_partition_values,
)

TABLE = "daily_sales"

_SUMMARY_SCHEMA = "order_day date, channel string, lines bigint, revenue decimal(38,6), reloaded boolean"


def load_summary(spark: SparkSession, source: Source, target: Target) -> None:
    """Overwrite the summary with line counts and revenue per order day and channel."""
    summary = _build_summary(open_sales_sources(spark, source), reloaded=False)
    open_parquet_target(spark, target).write(TABLE, summary, partition_by=ORDER_MONTH)


def reload_months(
    spark: SparkSession, source: Source, target: Target, since: datetime
) -> list[int]:
    """Overwrite each month partition that has a sold line modified at or after `since`.

    Rewritten rows are flagged as `reloaded`, and other partitions are left untouched.
    Returns the reloaded months.
    """
    sales = open_sales_sources(spark, source)
    store = open_parquet_target(spark, target)
    store.recover(TABLE)
    changed_lines = sales["salesorderdetail"].filter(
        F.col("modifieddate") >= timestamp_ntz_literal(since)
    )
    affected_orders = channel_orders(sales).join(
        changed_lines.select(ORDER_ID).distinct(), ORDER_ID
    )
    months = get_partition_values(affected_orders, month_key("orderdate"))
    if months:
        summary = _build_summary(filter_by_months(sales, months), reloaded=True)
        store.replace_partitions(TABLE, summary, ORDER_MONTH)
    return months


def read_summary(store: ParquetStore) -> DataFrame:
    """Read the stored summary without its partition column."""
    return store.read(TABLE, _SUMMARY_SCHEMA).drop(ORDER_MONTH)


def _build_summary(sales: Tables, reloaded: bool) -> DataFrame:
    return (
        sold_orders(sales)
        .groupBy(F.to_date("orderdate").alias("order_day"), "channel")
        .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
        .withColumns({"reloaded": F.lit(reloaded), ORDER_MONTH: month_key("order_day")})
    )
