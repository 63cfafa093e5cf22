"""Fact table with one row per order, so freight, tax and total due are additive."""

from pyspark.sql import DataFrame, SparkSession

from starloom.sales.dimensions import (
    CUSTOMER,
    EMPLOYEE,
    RESELLER,
    TERRITORY,
    build_dimensions,
)
from starloom.sales.facts import DATE_KEYS, FACTS, ORDER_AMOUNTS, union_keyed_orders
from starloom.sales.orders import ORDER_ID, line_totals
from starloom.sources.declared import Source, Tables
from starloom.sources.sales import open_sales_sources

ORDER_FACT = "fact_sales_orders"
ORDER_DIMENSIONS = (CUSTOMER, RESELLER, EMPLOYEE, TERRITORY)


def build_order_fact_rows(
    sales: Tables, dimensions: Tables, *header_columns: str
) -> DataFrame:
    """Build order fact rows using built or stored `dimensions`, plus any `header_columns`."""
    keys = (dimension.key for dimension in ORDER_DIMENSIONS)
    measures = ("lines", "units", "revenue", *ORDER_AMOUNTS)
    return (
        union_keyed_orders(FACTS, sales, dimensions)
        .join(line_totals(sales), ORDER_ID)
        .select(ORDER_ID, "channel", *keys, *measures, *DATE_KEYS, *header_columns)
    )


def fact_sales_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Build the order fact table with line totals and order amounts.

    It covers the same orders and uses the same keys as the two line-level facts.
    """
    sales = open_sales_sources(spark, source)
    return build_order_fact_rows(
        sales, build_dimensions(spark, sales, ORDER_DIMENSIONS)
    )
