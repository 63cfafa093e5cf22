"""Business rules for sales order selection, channel assignment and line revenue."""

from collections import ChainMap
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.amounts import REVENUE_TYPE
from starloom.functions.dates import timestamp_ntz_literal, month_key
from starloom.operators.grain import deduplicate_rows
from starloom.sources.declared import Tables
from starloom.sources.merging import key_range_filter

ORDER_ID = "salesorderid"
LINE_ID = "salesorderdetailid"
ORDER_MONTH = "order_month"

INTERNET = "internet"
RESELLER = "reseller"
CHANNELS = (INTERNET, RESELLER)


def line_revenue() -> Column:
    """Return quantity times discounted price, rounded half away from zero to six decimals."""
    return (
        F.col("orderqty") * F.col("unitprice") * (1 - F.col("unitpricediscount"))
    ).cast(REVENUE_TYPE)


def distinct_lines(
    sales: Tables, widen: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Deduplicate order lines. Rows with the same line ID are duplicates, so any one is kept."""
    return deduplicate_rows(sales["salesorderdetail"], LINE_ID, ORDER_ID, widen)


def internet_orders(sales: Tables) -> DataFrame:
    """Return online orders, regardless of customer type."""
    return sales["salesorderheader"].filter("onlineorderflag")


def reseller_orders(sales: Tables) -> DataFrame:
    """Return offline orders from store customers, with their `storeid`."""
    accounts = (
        sales["customer"].filter(F.isnotnull("storeid")).select("customerid", "storeid")
    )
    return (
        sales["salesorderheader"]
        .filter(~F.col("onlineorderflag"))
        .join(accounts, "customerid")
    )


def channel_orders(sales: Tables) -> DataFrame:
    """Union internet and reseller orders, adding `channel`. The facts exclude all other orders."""
    online = internet_orders(sales).withColumn("channel", F.lit(INTERNET))
    offline = (
        reseller_orders(sales).drop("storeid").withColumn("channel", F.lit(RESELLER))
    )
    return online.unionByName(offline)


def sold_lines(
    sales: Tables, widen: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return deduplicated lines from both channels with `revenue` and order header columns.

    `widen` adds columns to the lines before they are partitioned by order ID.
    """
    orders = channel_orders(sales).drop("modifieddate")
    return (
        distinct_lines(sales, widen)
        .withColumn("revenue", line_revenue())
        .join(orders, ORDER_ID)
    )


def line_totals(sales: Tables) -> DataFrame:
    """Aggregate deduplicated lines into `lines`, `units` and `revenue` totals per order ID."""
    return (
        distinct_lines(sales)
        .groupBy(ORDER_ID)
        .agg(
            F.count("*").alias("lines"),
            F.sum("orderqty").alias("units"),
            F.sum(line_revenue()).alias("revenue"),
        )
    )


def sold_orders(sales: Tables) -> DataFrame:
    """Return orders from both channels with their line totals, excluding orders without lines.

    Lines are aggregated before the join, so even a very large order is one row on each side.
    """
    return channel_orders(sales).join(line_totals(sales), ORDER_ID)


def with_headers(sales: Tables, headers: DataFrame) -> Tables:
    """Return the source tables with the order headers replaced by `headers`."""
    return ChainMap({"salesorderheader": headers}, sales)


def filter_by_months(sales: Tables, months: Sequence[int]) -> Tables:
    """Filter order headers to the given yyyyMM months, and lines to their order ID range."""
    # The range predicates are redundant, but are pushed down to the scans to skip older files.
    date_filter = F.col("orderdate") >= timestamp_ntz_literal(
        date(*divmod(min(months), 100), 1)
    )
    headers = sales["salesorderheader"].filter(
        date_filter & month_key("orderdate").isin(*months)
    )
    lines = sales["salesorderdetail"].filter(key_range_filter(headers, ORDER_ID))
    return ChainMap({"salesorderheader": headers, "salesorderdetail": lines}, sales)
