"""Product reports: hierarchy rollups, top sellers, promotions and market basket analysis."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.amounts import REVENUE_TYPE, safe_divide
from starloom.operators.itemsets import find_frequent_pairs
from starloom.operators.joins import lookup_unsorted
from starloom.runtime import checkpoint
from starloom.sales.dimensions import PRODUCT, PROMOTION
from starloom.sales.orders import internet_orders, sold_lines
from starloom.sources.declared import Source
from starloom.sources.sales import open_sales_sources


def product_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up both channels' lines, orders, units and revenue over the product hierarchy.

    `level` distinguishes subtotal rows from products with a null subcategory or category.
    """
    sales = open_sales_sources(spark, source)
    hierarchy = ["productcategoryid", "productsubcategoryid", "productid"]
    levels = {
        "product": hierarchy,
        "subcategory": hierarchy[:2],
        "category": hierarchy[:1],
        "all": [],
    }
    products = PRODUCT.first_rows(sales).select(*hierarchy)
    add_hierarchy = partial(
        lookup_unsorted, table=products, on=["productid"], sized_like=sales["product"]
    )
    order_window = Window.partitionBy("salesorderid").orderBy(*hierarchy)

    def is_first_in_group(group_cols: list[str]) -> Column:
        group_key = F.struct("salesorderid", *group_cols)
        return ~F.lag(group_key).over(order_window).eqNullSafe(group_key)

    # Count each order only on its first product in each group. This makes distinct order counts
    # additive, so the rollup runs over one row per product instead of every line.
    sum_exprs = [F.sum(name).alias(name) for name in ("lines", "units", "revenue")]
    product_totals = (
        sold_lines(sales, add_hierarchy)
        .groupBy("salesorderid", *hierarchy)
        .agg(
            F.count("*").alias("lines"),
            F.sum("orderqty").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumns(
            {
                level: is_first_in_group(group_cols)
                for level, group_cols in levels.items()
            }
        )
        .groupBy(*hierarchy)
        .agg(*sum_exprs, *(F.count_if(level).alias(level) for level in levels))
    )
    level_index = F.bit_count(F.grouping_id())
    return (
        product_totals.rollup(*hierarchy)
        .agg(
            F.lit(list(levels))[level_index].alias("level"),
            F.array(*map(F.sum, levels))[level_index].alias("orders"),
            *sum_exprs,
        )
        .select("level", *hierarchy, "lines", "orders", "units", "revenue")
    )


def top_products(spark: SparkSession, source: Source, places: int = 10) -> DataFrame:
    """Return the top `places` products by revenue per channel, territory and year."""
    sales = open_sales_sources(spark, source)
    group_cols = ["channel", "territoryid", "year"]
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("revenue"), "productid"
    )
    # Spark pushes the rank limit down into each task, so window partitions stay small.
    top_ranked = (
        sold_lines(sales)
        .withColumn("year", F.year("orderdate"))
        .groupBy(*group_cols, "productid")
        .agg(F.sum("orderqty").alias("units"), F.sum("revenue").alias("revenue"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
    )
    with_names = top_ranked.join(sales["product"], "productid", "left")
    return with_names.select(
        *group_cols, "place", "productid", "name", "units", "revenue"
    )


def promotion_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales and discount amounts per channel and promotion.

    Lines whose product isn't eligible for their promotion are grouped under a null specialofferid.
    """
    sales = open_sales_sources(spark, source)
    join_keys = list(PROMOTION.natural_key)
    eligible = (
        PROMOTION.rows(sales)
        .select(*join_keys, F.col("specialofferid").alias("offer"))
        .distinct()
    )
    product_totals = (
        sold_lines(sales)
        .groupBy("channel", *join_keys)
        .agg(
            F.count("*").alias("lines"),
            F.sum("orderqty").alias("units"),
            F.sum(F.col("orderqty") * F.col("unitprice"))
            .cast(REVENUE_TYPE)
            .alias("gross"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return (
        product_totals.join(eligible, join_keys, "left")
        .groupBy("channel", F.col("offer").alias("specialofferid"))
        .agg(
            F.sum("lines").alias("lines"),
            F.count_distinct("productid").alias("products"),
            *(F.sum(name).alias(name) for name in ("units", "gross", "revenue")),
        )
        .withColumn("discount", F.col("gross") - F.col("revenue"))
        .withColumn("discount_rate", safe_divide("discount", "gross"))
    )


def basket_pairs(
    spark: SparkSession, source: Source, min_baskets: int = 3
) -> DataFrame:
    """Find product pairs in at least `min_baskets` online orders, with confidence and lift."""
    sales = open_sales_sources(spark, source)
    basket_items = checkpoint(
        sales["salesorderdetail"]
        .select("salesorderid", "productid")
        .distinct()
        .join(internet_orders(sales).select("salesorderid"), "salesorderid")
        .toDF("basket", "item")
    )
    basket_count = basket_items.select("basket").distinct().count()
    return (
        find_frequent_pairs(basket_items, min_baskets)
        .withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})
        .withColumn("confidence", safe_divide("baskets", "baskets_a"))
        .withColumn("lift", F.col("confidence") * basket_count / F.col("baskets_b"))
    )
