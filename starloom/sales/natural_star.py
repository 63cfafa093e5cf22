"""Sales star schema on natural keys, for exploring the sources before assigning surrogate keys.

Facts are joined to full dimensions and never deduplicated, so a line appears once for every
matching dimension row. This exposes join fan-out, but also means that the measures must not be
summed. Use `starloom.sales.facts` for reporting.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.calendars import with_calendar_fields
from starloom.operators.grain import repeat_rows
from starloom.operators.joins import (
    join_with_suffixes,
    lookup,
    lookup_unsorted,
    union_all,
)
from starloom.operators.profiling import key_counts
from starloom.operators.skew import (
    repartition_by_row_count,
    is_lopsided,
    measure_key_skew,
)
from starloom.sales.dimensions import (
    CUSTOMER,
    DATE_ROLES,
    EMPLOYEE,
    KEYED_DIMENSIONS,
    PRODUCT,
    PROMOTION,
    RESELLER,
    TERRITORY,
    Dimension,
    employee_rows,
    with_addresses,
)
from starloom.sales.facts import DATE_KEYS, LINE_COLUMNS, MEASURES, date_keys
from starloom.sales.orders import LINE_ID, ORDER_ID, internet_orders, reseller_orders
from starloom.sources.declared import Source, Tables
from starloom.sources.sales import open_sales_sources

_DIMENSION_JOIN_KEYS = {
    **{dim.table: dim.natural_key for dim in KEYED_DIMENSIONS},
    # In this schema, promotions join on product only, regardless of the line's special offer.
    PROMOTION.table: ("productid",),
}


def build_natural_dimensions(
    spark: SparkSession, source: Source
) -> dict[str, DataFrame]:
    """Build the six entity dimensions without surrogate keys, deduplicating all but employee."""
    sales = open_sales_sources(spark, source)
    return {dim.table: _build_natural_dimension(dim, sales) for dim in KEYED_DIMENSIONS}


def dims_natural_key(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the size and potential join fan-out of each natural-key dimension."""
    counts = key_counts(build_natural_dimensions(spark, source), _DIMENSION_JOIN_KEYS)
    return counts.withColumnRenamed("keys", "natural_keys")


def dim_date_by_role(spark: SparkSession, source: Source) -> DataFrame:
    """Build a date dimension for each role (order, due and ship) in one scan of the orders."""
    orders = open_sales_sources(spark, source)["salesorderheader"]
    role_dates = orders.select(
        *(F.col(column).alias(role) for role, column in DATE_ROLES.items())
    )
    return with_calendar_fields(
        role_dates.unpivot([], None, "role", "date").dropna().distinct()
    )


def dim_currency(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per currency and exchange rate. A currency without rates keeps one row."""
    sales = open_sales_sources(spark, source)
    rates = sales["currencyrate"].withColumnRenamed("tocurrencycode", "currencycode")
    return join_with_suffixes(sales["currency"], rates, ["currencycode"])


def customer_geography(spark: SparkSession, source: Source) -> DataFrame:
    """Join every customer to person, address, state and country, preserving duplicates."""
    sales = open_sales_sources(spark, source)
    countries = sales["countryregion"].withColumnRenamed("name", "countryname")
    bridge_keys = ["businessentityid", "addressid"]
    bridge = (
        sales["businessentityaddress"]
        .groupBy(*bridge_keys)
        .agg(F.count("*").alias("copies"))
    )
    customer_addresses = with_addresses(sales["customer"], bridge, sales)
    geography = customer_addresses.join(countries, "countryregioncode", "left")
    num_copies = F.coalesce("copies", F.lit(1))
    return repeat_rows(
        geography, num_copies, "copy", spread_by=["customerid", "addressid"]
    ).select(
        "businessentityid", "city", "countryregioncode", "countryname", "territoryid"
    )


def fact_internet_natural(spark: SparkSession, source: Source) -> DataFrame:
    """Return online lines, once per matching product, promotion, customer and territory row."""
    sales = open_sales_sources(spark, source)
    keys = ("salesorderid", "productid", "customerid", "territoryid")
    lines = _fan_out_lines(internet_orders(sales), [CUSTOMER, TERRITORY], sales)
    return lines.select(*keys, *MEASURES, *DATE_KEYS)


def fact_reseller_natural(spark: SparkSession, source: Source) -> DataFrame:
    """Return reseller lines, once per salesperson in the territory and matching dimension row."""
    sales = open_sales_sources(spark, source)
    employees = _build_natural_dimension(EMPLOYEE, sales).select("employeekey")
    salespeople = (
        sales["salesperson"]
        .join(employees, F.col("businessentityid") == F.col("employeekey"), "left")
        .select("territoryid", "employeekey")
        .toDF("seller_territory", "businessentityid")
    )
    same_territory = F.col("territoryid").eqNullSafe(F.col("seller_territory"))
    orders = reseller_orders(sales).join(salespeople, same_territory, "left")
    keys = ("salesorderid", "productid", "storeid", "businessentityid", "territoryid")
    lines = _fan_out_lines(orders, [RESELLER, TERRITORY], sales)
    return lines.select(*keys, *MEASURES, *DATE_KEYS)


def _build_natural_dimension(dimension: Dimension, sales: Tables) -> DataFrame:
    if dimension is EMPLOYEE:
        return employee_rows(sales, every_stay=True)
    return dimension.rows(sales).distinct()


def _fan_out_lines(
    orders: DataFrame, order_dimensions: Sequence[Dimension], sales: Tables
) -> DataFrame:
    """Replicate the orders' lines to match the fan-out of left joins to their dimensions.

    Intermediate joins only track match counts, so replicated rows are never shuffled. Heavily
    duplicated lines are also pre-aggregated to a count, then expanded across many tasks.
    """
    lines = sales["salesorderdetail"]
    order_skew = measure_key_skew(lines, ORDER_ID)
    if not order_skew.lopsided:
        lines = repartition_by_row_count(lines, ORDER_ID, order_skew.row_count)
    has_line_skew = order_skew.lopsided and is_lopsided(lines, LINE_ID)
    if has_line_skew:
        line_counts = lines.groupBy(*LINE_COLUMNS).agg(F.count("*").alias("arrivals"))
    else:
        line_counts = lines.withColumn("arrivals", F.lit(1))

    orders = orders.drop("modifieddate").withColumns(
        {**date_keys(), "copies": F.lit(1)}
    )
    for dimension in order_dimensions:
        orders = _multiply_by_match_count(orders, sales, dimension)
    joined_df = line_counts.join(orders, ORDER_ID)
    lookup_by_product = partial(lookup_unsorted, sized_like=sales["product"])
    fact_df = _multiply_by_match_count(
        joined_df, sales, PRODUCT, PROMOTION, join=lookup_by_product
    )
    num_copies = F.col("copies") * F.col("arrivals")
    return repeat_rows(
        fact_df, num_copies, "copy", spread_by=[LINE_ID] if has_line_skew else []
    )


def _multiply_by_match_count(
    df: DataFrame,
    sales: Tables,
    *dimensions: Dimension,
    join: Callable[..., DataFrame] = lookup
) -> DataFrame:
    """Multiply `copies` by the number of matching rows in each dimension.

    The dimensions must share a join key. As in a left join, an unmatched row counts once.
    """
    keys = _DIMENSION_JOIN_KEYS[dimensions[0].table]
    keys_df = union_all(
        _build_natural_dimension(dim, sales).select(
            *keys, F.lit(dim.table).alias("table")
        )
        for dim in dimensions
    )
    counts = (
        F.greatest(F.count_if(F.col("table") == dim.table), F.lit(1))
        for dim in dimensions
    )
    joined_df = join(
        df, keys_df.groupBy(*keys).agg(math.prod(counts).alias("matches")), keys
    )
    num_copies = F.col("copies") * F.coalesce("matches", F.lit(1))
    return joined_df.withColumn("copies", num_copies).drop("matches")
