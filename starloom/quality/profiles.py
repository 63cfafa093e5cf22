"""Profile the sales sources for nulls, skewed join keys, late-arriving rows and duplicates."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import day_count_percentile, month_key
from starloom.operators.joins import lookup, union_all
from starloom.operators.profiling import column_profile, frequent_values
from starloom.runtime import run_concurrently
from starloom.sales.orders import distinct_lines
from starloom.sources.declared import Source
from starloom.sources.sales import SALES_TABLES, open_sales_sources

MAIN_SOURCES = ("salesorderheader", "salesorderdetail", "customer", "product")

JOIN_KEYS = {
    "salesorderdetail": ("productid", "specialofferid"),
    "salesorderheader": ("customerid",),
}


def source_profile(
    spark: SparkSession, source: Source, tables: Sequence[str] = MAIN_SOURCES
) -> DataFrame:
    """Compute exact null and value counts for every column, labeled by the table's extract name."""
    sales = open_sales_sources(spark, source)
    return union_all(
        column_profile(sales[table.name]).select(
            F.lit(table.extract_name).alias("table_name"), "*"
        )
        for table in SALES_TABLES
        if table.name in tables
    )


def approx_hot_keys(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find the product, offer and customer IDs frequent enough in the order rows to skew a join."""
    sales = open_sales_sources(spark, source)
    tasks = {
        table: partial(frequent_values, sales[table], columns, min_share)
        for table, columns in JOIN_KEYS.items()
    }
    hot_keys = union_all(run_concurrently(spark, tasks).values())
    return hot_keys.withColumnsRenamed(
        {"value": "key_value", "value_rows": "estimated_rows"}
    )


def line_arrival_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the delay in days between order date and line arrival, per order month.

    This shows how long a month may still need reloads, and how many lines an incremental load
    must defer because they arrive before their header's last modification.
    """
    sales = open_sales_sources(spark, source)
    arrivals = distinct_lines(sales).select(
        "salesorderid", F.col("modifieddate").alias("arrived")
    )
    return (
        arrivals.join(sales["salesorderheader"], "salesorderid")
        .withColumn("days", F.datediff("arrived", "orderdate"))
        .groupBy(month_key("orderdate").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("arrived") < F.col("modifieddate")).alias("before_header"),
            F.count_if(month_key("arrived") > month_key("orderdate")).alias(
                "after_month_end"
            ),
            day_count_percentile("days", 99).alias("p99_days"),
            F.max("days").alias("max_days"),
        )
    )


def duplicate_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Find addresses duplicated under multiple IDs, ignoring case and whitespace.

    Each row includes its duplicate group's size and lowest ID, which is the one to keep.
    """

    def normalize_text(column: str) -> Column:
        return F.trim(F.regexp_replace(F.lower(column), r"[\s\p{Z}]+", " ")).alias(
            column
        )

    addresses = open_sales_sources(spark, source)["address"]
    normalized_df = addresses.select(
        "addressid",
        "stateprovinceid",
        normalize_text("city"),
        normalize_text("addressline1"),
    )
    match_columns = ["stateprovinceid", "city", "addressline1"]
    groups = normalized_df.groupBy(*match_columns).agg(
        F.min("addressid").alias("keep_addressid"), F.count("*").alias("copies")
    )
    return lookup(
        normalized_df, groups.filter(F.col("copies") > 1), match_columns, "inner"
    ).drop(*match_columns)
