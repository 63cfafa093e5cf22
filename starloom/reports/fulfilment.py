"""Shipping performance and order backlog reports. Dates are compared at day granularity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.amounts import MONEY_TOTAL_TYPE
from starloom.functions.dates import day_count_percentile
from starloom.operators.calendars import fill_missing_days
from starloom.sources.declared import Source
from starloom.sources.sales import open_sales_sources


def shipping_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute shipping lead times in days and `late` order counts per territory and quarter.

    Lead times exclude `unshipped` orders and `misdated` orders (shipped before the order date).
    """
    lead_time = F.datediff("shipdate", "orderdate")
    return (
        open_sales_sources(spark, source)["salesorderheader"]
        .withColumn("days", F.when(lead_time >= 0, lead_time))
        .groupBy(
            "territoryid",
            F.year("orderdate").alias("year"),
            F.quarter("orderdate").alias("quarter"),
        )
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.isnull("shipdate")).alias("unshipped"),
            F.count_if(lead_time < 0).alias("misdated"),
            F.count_if(
                (lead_time >= 0) & (F.datediff("shipdate", "duedate") > 0)
            ).alias("late"),
            F.avg("days").alias("mean_days"),
            day_count_percentile("days", 95).alias("p95_days"),
        )
    )


def open_order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Build a daily snapshot of open order count, open value and overdue count per territory.

    Each order emits at most four delta events, which are summed per day into running totals, so
    the cost is independent of how long orders stay open.
    """
    orders = open_sales_sources(spark, source)["salesorderheader"]
    order_date = F.to_date("orderdate")
    ship_date = F.to_date("shipdate")
    overdue_date = F.greatest(order_date, F.date_add("duedate", 1))
    min_date, max_date = orders.agg(F.min(order_date), F.max(order_date)).first()

    def build_deltas(start_date: Column, is_open: int, is_overdue: int) -> list[Column]:
        is_valid_interval = ship_date.isNull() | (start_date < ship_date)
        return [
            F.struct(
                F.when(is_valid_interval, day).alias("snapshot_day"),
                F.lit(sign * is_open).alias("open_orders"),
                (F.col("totaldue") * (sign * is_open))
                .cast(MONEY_TOTAL_TYPE)
                .alias("open_value"),
                F.lit(sign * is_overdue).alias("overdue_orders"),
            )
            for day, sign in ((start_date, 1), (ship_date, -1))
        ]

    deltas = F.array(*build_deltas(order_date, 1, 0), *build_deltas(overdue_date, 0, 1))
    events = orders.select("territoryid", F.inline(deltas))
    daily_deltas = fill_missing_days(
        events, ["territoryid"], "snapshot_day", min_date, max_date
    )
    window = Window.partitionBy("territoryid").orderBy("snapshot_day")
    return daily_deltas.withColumns(
        {
            name: F.sum(name).over(window)
            for name in ("open_orders", "open_value", "overdue_orders")
        }
    )
