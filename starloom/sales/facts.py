"""Internet and reseller sales fact tables, each with one row per order line.

An unmatched dimension lookup keeps the line with a null key. freight, taxamt and totaldue are
order-level amounts repeated on every line, so they must not be summed across lines.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.operators.grain import deduplicate_rows
from starloom.operators.joins import lookup, lookup_unsorted
from starloom.operators.keys import build_key_map
from starloom.runtime import run_concurrently, temporary_tables
from starloom.sales.dimensions import (
    CUSTOMER,
    DATE_ROLES,
    EMPLOYEE,
    PRODUCT,
    PROMOTION,
    RESELLER,
    TERRITORY,
    Dimension,
    build_dimensions,
)
from starloom.sales.orders import (
    CHANNELS,
    LINE_ID,
    ORDER_ID,
    distinct_lines,
    internet_orders,
    reseller_orders,
)
from starloom.sources.declared import Source, Tables
from starloom.sources.sales import open_sales_sources

ORDER_AMOUNTS = ("freight", "taxamt", "totaldue")
LINE_AMOUNTS = ("orderqty", "unitprice", "unitpricediscount")
MEASURES = (*LINE_AMOUNTS, *ORDER_AMOUNTS)
DATE_KEYS = {f"{column}key": column for column in DATE_ROLES.values()}
# The only order line columns that the fact tables need.
LINE_COLUMNS = (LINE_ID, ORDER_ID, "productid", "specialofferid", *LINE_AMOUNTS)


def date_keys() -> dict[str, Column]:
    """Return expressions that compute the order, due and ship date keys without a lookup."""
    return {key: date_key(column) for key, column in DATE_KEYS.items()}


def _add_item_keys(lines: DataFrame, dimensions: Tables) -> DataFrame:
    """Add the product and promotion keys in a single join, so lines are shuffled only once.

    Each product's promotions are aggregated into a map with at most one entry per special offer.
    """
    promotions = build_key_map(
        dimensions[PROMOTION.table], PROMOTION.key, PROMOTION.natural_key
    ).dropna()
    map_entry = F.when(
        F.isnotnull(PROMOTION.key), F.struct("specialofferid", PROMOTION.key)
    )
    item_keys = (
        dimensions[PRODUCT.table]
        .select("productid", PRODUCT.key)
        .unionByName(promotions, allowMissingColumns=True)
        .groupBy("productid")
        .agg(
            F.min(PRODUCT.key).alias(PRODUCT.key),
            F.map_from_entries(F.collect_list(map_entry)).alias("promotions"),
        )
    )
    joined_df = lookup_unsorted(
        lines, item_keys, ["productid"], dimensions[PRODUCT.table]
    )
    promotion_key = F.try_element_at("promotions", "specialofferid")
    return joined_df.withColumn(PROMOTION.key, promotion_key).drop("promotions")


def _deduplicate_keyed_lines(lines: DataFrame, dimensions: Tables) -> DataFrame:
    """Deduplicate lines, adding product and promotion keys while rows are narrow and unsorted."""
    return deduplicate_rows(
        lines, LINE_ID, ORDER_ID, partial(_add_item_keys, dimensions=dimensions)
    )


@dataclass(frozen=True)
class SalesFact:
    """Defines a line-level fact table by its source orders and their dimensions."""

    table: str
    channel: str
    orders: Callable[[Tables], DataFrame]
    order_dimensions: Sequence[Dimension]

    @property
    def dimensions(self) -> tuple[Dimension, ...]:
        """All dimensions of the fact table, in key column order."""
        return (PRODUCT, *self.order_dimensions, PROMOTION)

    @property
    def columns(self) -> tuple[str, ...]:
        """The fact table's column names, in output order."""
        keys = (dimension.key for dimension in self.dimensions)
        return (ORDER_ID, LINE_ID, *keys, *MEASURES, *DATE_KEYS)

    def keyed_orders(self, sales: Tables, dimensions: Tables) -> DataFrame:
        """Return this fact's orders with their order-level keys, resolved once per order."""
        orders = self.orders(sales).drop("modifieddate").withColumns(date_keys())
        for dimension in self.order_dimensions:
            orders = dimension.add_key(orders, dimensions)
        return orders

    def keyed_lines(
        self, lines: DataFrame, sales: Tables, dimensions: Tables
    ) -> DataFrame:
        """Build fact rows from distinct `lines`, with keys from built or stored `dimensions`."""
        joined_df = lines.join(self.keyed_orders(sales, dimensions), ORDER_ID)
        return _add_item_keys(joined_df, dimensions).select(*self.columns)

    def keyed_batch(
        self, lines: DataFrame, sales: Tables, dimensions: Tables
    ) -> DataFrame:
        """Build fact rows like `keyed_lines`, but deduplicate `lines`, which scans them twice."""
        orders = self.keyed_orders(sales, dimensions)
        return (
            _deduplicate_keyed_lines(lines, dimensions)
            .join(orders, ORDER_ID)
            .select(*self.columns)
        )

    def build(self, spark: SparkSession, source: Source) -> DataFrame:
        """Build the full fact table, with keys from dimensions built from the same sources."""
        sales = open_sales_sources(spark, source)
        build_steps = {
            "lines": partial(distinct_lines, sales),
            "dimensions": partial(build_dimensions, spark, sales, self.dimensions),
        }
        return self.keyed_lines(sales=sales, **run_concurrently(spark, build_steps))


def credited_orders(sales: Tables) -> DataFrame:
    """Return reseller orders with their territory's lowest salesperson ID as `employeekey`.

    The join is null-safe: orders with no territory match salespeople with no territory.
    """
    salesperson_by_territory = (
        sales["salesperson"]
        .groupBy("territoryid")
        .agg(F.min("businessentityid").alias("employeekey"))
    )
    return lookup(
        reseller_orders(sales),
        salesperson_by_territory,
        ["territoryid"],
        null_safe=True,
    )


_ONLINE, _OFFLINE = CHANNELS
INTERNET_SALES = SalesFact(
    "fact_internet_sales", _ONLINE, internet_orders, (CUSTOMER, TERRITORY)
)
RESELLER_SALES = SalesFact(
    "fact_reseller_sales", _OFFLINE, credited_orders, (RESELLER, EMPLOYEE, TERRITORY)
)

FACTS = (INTERNET_SALES, RESELLER_SALES)
FACT_TABLES = tuple(fact.table for fact in FACTS)


def union_keyed_orders(
    facts: Sequence[SalesFact], sales: Tables, dimensions: Tables
) -> DataFrame:
    """Union the keyed orders of `facts`, adding `channel`. Keys missing from a fact are null."""
    order_dfs = (
        fact.keyed_orders(sales, dimensions).withColumn("channel", F.lit(fact.channel))
        for fact in facts
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), order_dfs
    )


@contextmanager
def build_together(
    facts: Sequence[SalesFact], lines: DataFrame, sales: Tables, dimensions: Tables
) -> Iterator[dict[str, DataFrame]]:
    """Yield fact DataFrames by table name. They are readable only until the context exits.

    `lines` are deduplicated and joined once for all facts, then materialized in a temporary
    table partitioned by channel.
    """
    orders = union_keyed_orders(facts, sales, dimensions)
    joined_df = _deduplicate_keyed_lines(lines, dimensions).join(orders, ORDER_ID)
    columns = dict.fromkeys(name for fact in facts for name in fact.columns)
    with temporary_tables(lines.sparkSession) as materialize:
        # Sorting compresses repeated order columns well and lets ID range filters skip pages.
        sorted_df = joined_df.select(*columns, "channel").sortWithinPartitions(
            "channel", ORDER_ID
        )
        staged_df = materialize(sorted_df, "channel")
        yield {
            fact.table: staged_df.filter(F.col("channel") == fact.channel).select(
                *fact.columns
            )
            for fact in facts
        }


def fact_internet_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per online order line. Online orders from stores have a null customer key."""
    return INTERNET_SALES.build(spark, source)


def fact_reseller_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per offline store order line, with store and credited salesperson keys."""
    return RESELLER_SALES.build(spark, source)
