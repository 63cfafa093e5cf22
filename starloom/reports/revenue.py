"""Revenue and order charges over time, by channel, territory, salesperson and currency.

Windows in this module run over aggregates whose size is bounded by the date range or by the small
lookup tables, never over orders or lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.amounts import money_total, safe_divide
from starloom.functions.dates import month_key
from starloom.operators.allocation import allocate
from starloom.operators.calendars import fill_missing_days
from starloom.operators.grain import keep_last
from starloom.runtime import checkpoint
from starloom.sales.dimensions import EMPLOYEE
from starloom.sales.facts import ORDER_AMOUNTS, credited_orders
from starloom.sales.orders import (
    CHANNELS,
    LINE_ID,
    channel_orders,
    line_revenue,
    line_totals,
    sold_orders,
)
from starloom.sources.declared import Source, Tables
from starloom.sources.sales import open_sales_sources


def channel_sales_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot monthly sales by channel, with year-to-date revenue and year-over-year growth."""

    def build_measures(channel: str) -> list[Column]:
        in_channel = F.col("channel") == channel
        return [
            F.count_if(in_channel).alias(f"{channel}_orders"),
            F.sum(F.when(in_channel, F.col("revenue")).otherwise(0)).alias(
                f"{channel}_revenue"
            ),
        ]

    monthly_sales = (
        sold_orders(open_sales_sources(spark, source))
        .groupBy(F.year("orderdate").alias("year"), F.month("orderdate").alias("month"))
        .agg(*(measure for channel in CHANNELS for measure in build_measures(channel)))
    )
    revenue = F.col("internet_revenue") + F.col("reseller_revenue")
    ytd_window = Window.partitionBy("year").orderBy("month")
    prior_year_window = Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    return monthly_sales.withColumns(
        {
            "ytd_revenue": F.sum(revenue).over(ytd_window),
            "growth": safe_divide(revenue, F.sum(revenue).over(prior_year_window)) - 1,
        }
    )


def daily_sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute gap-filled daily revenue, 28-day mean and running total per channel and territory."""
    group_cols = ["channel", "territoryid"]
    daily_sales = checkpoint(
        sold_orders(open_sales_sources(spark, source))
        .groupBy(*group_cols, F.to_date("orderdate").alias("order_day"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    min_date, max_date = daily_sales.agg(F.min("order_day"), F.max("order_day")).first()
    cumulative_window = Window.partitionBy(*group_cols).orderBy("order_day")
    rolling_window = cumulative_window.rowsBetween(-27, 0)
    return fill_missing_days(
        daily_sales, group_cols, "order_day", min_date, max_date
    ).withColumns(
        {
            "average_28d": safe_divide(
                F.sum("revenue").over(rolling_window), F.count("*").over(rolling_window)
            ),
            "running_revenue": F.sum("revenue").over(cumulative_window),
        }
    )


def territory_charges_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate freight, tax and amount due over a cube of channel, territory and year.

    Each order with a sold line is counted once. `rolled_up` is the grouping ID bitmask
    (channel=4, territory=2, year=1), which distinguishes subtotals from null territories.
    """
    sales = open_sales_sources(spark, source)
    orders_with_lines = sales["salesorderdetail"].select("salesorderid").distinct()
    dimensions = ["channel", "territoryid", "year"]
    # Pre-aggregate to the cube's finest grain, since it expands each input row into eight.
    base_totals = (
        channel_orders(sales)
        .join(orders_with_lines, "salesorderid")
        .withColumn("year", F.year("orderdate"))
        .groupBy(*dimensions)
        .agg(F.count("*").alias("orders"), *map(money_total, ORDER_AMOUNTS))
    )
    return (
        base_totals.cube(*dimensions)
        .agg(
            F.grouping_id().alias("rolled_up"),
            F.sum("orders").alias("orders"),
            *map(money_total, ORDER_AMOUNTS),
        )
        .select(F.col("rolled_up").cast("int"), *dimensions, "orders", *ORDER_AMOUNTS)
    )


def freight_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate order freight and tax to sold lines pro rata by revenue, making them additive."""
    sales = open_sales_sources(spark, source)
    with_revenue = sales["salesorderdetail"].withColumn("revenue", line_revenue())
    lines = with_revenue.select(LINE_ID, "salesorderid", "productid", "revenue")
    orders = channel_orders(sales).select(
        "salesorderid", "channel", "freight", "taxamt"
    )
    shares = {"freight_share": "freight", "tax_share": "taxamt"}
    allocated = allocate(lines, orders, "salesorderid", LINE_ID, "revenue", shares)
    return allocated.select(
        LINE_ID, "salesorderid", "productid", "channel", "revenue", *shares
    )


def salesperson_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank salespeople each year by the reseller revenue attributed to them in the fact table."""
    sales = open_sales_sources(spark, source)
    yearly_sales = (
        credited_orders(sales)
        .join(line_totals(sales), "salesorderid")
        .groupBy(F.year("orderdate").alias("year"), "employeekey")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("storeid").alias("stores"),
            F.sum("revenue").alias("revenue"),
        )
    )
    # Each year's partition has at most one credited salesperson per territory.
    year_window = Window.partitionBy("year")
    return yearly_sales.join(EMPLOYEE.first_rows(sales), "employeekey").select(
        "year",
        "employeekey",
        "firstname",
        "lastname",
        "orders",
        "stores",
        "revenue",
        F.rank().over(year_window.orderBy(F.desc("revenue"))).alias("place"),
        safe_divide("revenue", F.sum("revenue").over(year_window)).alias("share"),
    )


def sales_in_currencies(spark: SparkSession, source: Source) -> DataFrame:
    """Convert monthly order totals to every currency at the exchange rate effective at order time.

    Orders placed before a currency's first rate are counted in `unrated_orders`.
    """
    sales = open_sales_sources(spark, source)
    orders = sales["salesorderheader"].withColumn("day", F.to_date("orderdate"))
    date_range = orders.agg(F.min("day"), F.max("day")).first()
    min_date, max_date = (F.lit(day).cast("date") for day in date_range)

    # Explode rate periods into days so the rate lookup is an equi-join instead of a range join.
    start = F.greatest(F.to_date("valid_from"), min_date)
    end = F.least(F.to_date("valid_to"), max_date)
    daily_rates = (
        _build_rate_periods(sales)
        .filter(start <= end)
        .withColumn("day", F.explode(F.sequence(start, end)))
    )
    rate_started = F.isnull("valid_from") | (F.col("valid_from") <= F.col("orderdate"))
    rate_not_expired = F.isnull("valid_to") | (F.col("orderdate") < F.col("valid_to"))

    unrated_orders = F.when(F.isnull("averagerate"), F.col("orders")).otherwise(0)
    converted_amount = F.col("totaldue").cast("double") * F.col("averagerate").cast(
        "double"
    )
    return (
        orders.groupBy("day", "orderdate")
        .agg(F.count("*").alias("orders"), money_total("totaldue"))
        .join(daily_rates, "day")
        .filter(rate_started & rate_not_expired)
        .groupBy(month_key("day").alias("month"), "currencycode")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum(unrated_orders).alias("unrated_orders"),
            F.sum(converted_amount).alias("converted_total"),
        )
    )


def _build_rate_periods(sales: Tables) -> DataFrame:
    """Build rate periods covering all time per currency. The first has a null start and rate."""
    currencies = sales["currency"].select("currencycode").dropna().distinct()
    quotes = (
        sales["currencyrate"]
        .withColumnsRenamed(
            {"tocurrencycode": "currencycode", "currencyratedate": "valid_from"}
        )
        .dropna(subset=["valid_from", "averagerate"])
        .join(currencies, "currencycode", "left_semi")
    )
    rates = keep_last(
        quotes, ["currencycode", "valid_from"], ["currencyrateid", "averagerate"]
    )
    currency_window = Window.partitionBy("currencycode").orderBy(
        F.asc_nulls_first("valid_from")
    )
    return (
        rates.select("currencycode", "averagerate", "valid_from")
        .unionByName(currencies, allowMissingColumns=True)
        .withColumn("valid_to", F.lead("valid_from").over(currency_window))
    )
