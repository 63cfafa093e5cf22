"""Streaming updates to the day dimension and daily order totals from order headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.amounts import money_total
from starloom.operators.calendars import build_date_dimension
from starloom.runtime import checkpoint
from starloom.sales.dimensions import DATE_ROLES
from starloom.sales.facts import ORDER_AMOUNTS
from starloom.sources.merging import append_new
from starloom.sources.stores import TableStore
from starloom.sources.versioned import VersionedTable
from starloom.streaming.feeds import Schedule

DAY_DIMENSION = "dimday"
DAILY_ORDERS = "daily_orders"

_DAILY_KEY = ("order_day", "territoryid", "onlineorderflag")


def stream_day_dimension(
    headers: DataFrame, store: TableStore, schedule: Schedule
) -> StreamingQuery:
    """Append new order, due and ship dates to dimday, keeping datekey unique."""

    def write_batch(batch_df: DataFrame) -> None:
        days_df = checkpoint(
            build_date_dimension(batch_df, list(DATE_ROLES.values()), grain="day")
        )
        append_new(store, DAY_DIMENSION, days_df, "datekey")

    return schedule.start(headers.select(*DATE_ROLES.values()), write_batch)


def open_order_totals(store: TableStore) -> VersionedTable:
    """Return the daily totals table. It is small, so every update rewrites it in full."""
    return VersionedTable(store, DAILY_ORDERS, _DAILY_KEY, version="orders")


def stream_order_totals(
    headers: DataFrame, store: TableStore, schedule: Schedule
) -> StreamingQuery:
    """Aggregate order counts and amounts by day, territory and channel flag into daily_orders.

    There is no watermark, so late-arriving orders always count toward their order date. The state
    has one row per group and grows with the number of days, not the number of orders.
    """
    totals_df = (
        headers.withColumn("order_day", F.to_date("orderdate"))
        .groupBy(*_DAILY_KEY)
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.isnull("shipdate")).alias("unshipped"),
            *map(money_total, ORDER_AMOUNTS),
        )
    )
    return schedule.start(totals_df, open_order_totals(store).update, "update")
