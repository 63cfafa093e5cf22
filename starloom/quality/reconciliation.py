"""Reconcile order lines against the fact tables, order headers and promotion terms."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.amounts import REVENUE_TYPE
from starloom.operators.joins import lookup
from starloom.runtime import cached, checkpoint
from starloom.sales.dimensions import PROMOTION
from starloom.sales.orders import (
    CHANNELS,
    INTERNET,
    LINE_ID,
    RESELLER,
    distinct_lines,
    line_revenue,
    line_totals,
)
from starloom.sources.declared import Source, Tables
from starloom.sources.sales import open_sales_sources
from starloom.sources.stores import Target, open_target

EXCLUDED_LINES = "excluded_lines"


def line_accounting(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Classify every source line by its target fact table or exclusion reason.

    Returns line, duplicate and order counts and revenue per outcome. Lines excluded from both fact
    tables are deduplicated and written to the excluded_lines table with their outcome.
    """
    sales = open_sales_sources(spark, source)
    lines = sales["salesorderdetail"]
    classified_lines = (
        lines.groupBy(*lines.columns)
        .agg((F.count("*") - 1).alias("repeats"))
        .join(_classify_orders(sales), "salesorderid", "left")
        .fillna({"outcome": "no_order"})
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("lines", "repeats", "revenue")]
    with cached(classified_lines):
        excluded = classified_lines.filter(~F.col("outcome").isin(*CHANNELS))
        open_target(spark, target).write(
            EXCLUDED_LINES, excluded.select(*lines.columns, "outcome")
        )
        return checkpoint(
            classified_lines.withColumns({"lines": F.lit(1), "revenue": line_revenue()})
            .groupBy("outcome", "salesorderid")
            .agg(*sum_exprs)
            .groupBy("outcome")
            .agg(F.count("*").alias("orders"), *sum_exprs)
            .select("outcome", "lines", "repeats", "orders", "revenue")
        )


def order_total_check(
    spark: SparkSession, source: Source, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return orders with mismatched header and line totals, or with no header or no lines.

    The header's net total is the amount due less tax and freight. `problem` is 'mismatch' for a
    difference above `tolerance`, 'no_lines' or 'no_header'.
    """
    sales = open_sales_sources(spark, source)
    net_total = (F.col("totaldue") - F.col("taxamt") - F.col("freight")).cast(
        REVENUE_TYPE
    )
    headers = sales["salesorderheader"].select(
        "salesorderid", net_total.alias("header_total")
    )
    difference = F.col("header_total") - F.col("revenue")
    problem = (
        F.when(F.isnull("lines"), "no_lines")
        .when(F.isnull("header_total"), "no_header")
        .when(F.abs(difference) > F.lit(tolerance), "mismatch")
    )
    return (
        headers.join(line_totals(sales), "salesorderid", "full")
        .select(
            "salesorderid",
            problem.alias("problem"),
            F.coalesce("lines", F.lit(0)).alias("lines"),
            F.col("revenue").alias("line_total"),
            "header_total",
            difference.alias("difference"),
        )
        .filter(F.isnotnull("problem"))
    )


def promotion_terms_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return lines that violate promotion terms, which the fact tables' lookup doesn't enforce.

    Four flags identify the violations: an ineligible product, or an order date, quantity or
    discount outside the promotion's terms. A null term is never violated.
    """
    sales = open_sales_sources(spark, source)
    orders = sales["salesorderheader"].select(
        "salesorderid", F.to_date("orderdate").alias("day")
    )
    terms = PROMOTION.first_rows(sales).withColumn("covered", F.lit(True))
    lines = lookup(
        distinct_lines(sales).join(orders, "salesorderid"), terms, PROMOTION.natural_key
    )

    def violates(condition: Column) -> Column:
        return condition.eqNullSafe(False)

    flags = {
        "not_covered": F.isnull("covered"),
        "outside_dates": violates(
            F.col("day").between(F.col("startdate"), F.col("enddate"))
        ),
        "outside_quantity": violates(
            F.col("orderqty").between(F.col("minqty"), F.col("maxqty"))
        ),
        "other_discount": violates(F.col("unitpricediscount") == F.col("discountpct")),
    }
    violations = lines.withColumns(flags).filter(F.greatest(*flags))
    return violations.select(LINE_ID, "specialofferid", "productid", *flags)


def _classify_orders(sales: Tables) -> DataFrame:
    """Return each order's channel or exclusion reason. Only offline orders need a customer join."""
    orders = sales["salesorderheader"]
    is_online = F.col("onlineorderflag")
    customer_outcomes = sales["customer"].select(
        "customerid",
        F.when(F.isnull("storeid"), "no_store").otherwise(RESELLER).alias("outcome"),
    )
    offline_orders = (
        orders.filter(~is_online)
        .join(customer_outcomes, "customerid", "left")
        .fillna({"outcome": "unknown_customer"})
    )
    flag_outcome = F.when(is_online, INTERNET).otherwise("no_channel")
    other_orders = orders.filter(is_online.isNull() | is_online).withColumn(
        "outcome", flag_outcome
    )
    return offline_orders.unionByName(other_orders).select("salesorderid", "outcome")
