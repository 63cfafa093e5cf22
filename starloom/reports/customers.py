"""Customer reports: sales by city, ABC and RFM segmentation, cohort retention and households."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.amounts import MONEY_TOTAL_TYPE, money_total, safe_divide
from starloom.functions.dates import month_key
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.operators.ordered import with_preceding_sum
from starloom.operators.quantiles import summarize_distribution
from starloom.runtime import checkpoint
from starloom.sales.dimensions import CUSTOMER
from starloom.sales.orders import internet_orders, line_totals, sold_orders
from starloom.sources.declared import Source, Tables
from starloom.sources.sales import open_sales_sources


def sales_by_customer_city(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate internet sales by city, using each customer's first address to avoid join fan-out.

    `away_orders` counts orders booked outside that address's territory.
    """
    sales = open_sales_sources(spark, source)
    location_cols = ["countryregioncode", "stateprovinceid", "city"]
    addresses = CUSTOMER.first_rows(sales).withColumnRenamed("territoryid", "home")
    away_orders = F.when(
        F.col("territoryid") != F.col("home"), F.col("orders")
    ).otherwise(0)
    return (
        internet_orders(sales)
        .join(line_totals(sales), "salesorderid")
        .groupBy("customerid", "territoryid")
        .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
        .join(addresses, "customerid", "left")
        .groupBy(*location_cols)
        .agg(
            F.count_distinct("customerid").alias("customers"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.sum(away_orders).alias("away_orders"),
        )
    )


def customer_abc(
    spark: SparkSession, source: Source, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank each channel's paying customers by revenue and assign ABC classes.

    A customer is in class A if higher-ranked customers account for less than `a_percent` of channel
    revenue, B if less than `b_percent`, and C otherwise. Ties are broken by ascending customerid.
    """
    customers = (
        sold_orders(open_sales_sources(spark, source))
        .groupBy("channel", "customerid")
        .agg(F.sum("revenue").alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    measures = {"customers_above": F.lit(1), "revenue_above": F.col("revenue")}
    ranked = with_preceding_sum(
        customers, ["channel"], [F.desc("revenue"), "customerid"], measures
    )
    totals = ranked.groupBy("channel").agg(F.sum("revenue").alias("total"))

    def is_below_cutoff(percent: int) -> Column:
        return F.col("revenue_above") * 100 < F.col("total") * percent

    abc_class = F.when(is_below_cutoff(a_percent), "A").when(
        is_below_cutoff(b_percent), "B"
    )
    # Safe to broadcast: one row for each of the two channels.
    return ranked.join(F.broadcast(totals), "channel").select(
        *customers.columns,
        (F.col("customers_above") + 1).alias("place"),
        safe_divide(F.col("revenue_above") + F.col("revenue"), "total").alias(
            "cumulative_share"
        ),
        abc_class.otherwise("C").alias("abc_class"),
    )


def customer_activity(sales: Tables) -> DataFrame:
    """Return each internet customer's `recency_days`, `orders` and `spend`, checkpointed for reuse.

    Recency is relative to the latest online order date across all customers.
    """
    activity = checkpoint(
        internet_orders(sales)
        .groupBy("customerid")
        .agg(
            F.max(F.to_date("orderdate")).alias("last_day"),
            F.count("*").alias("orders"),
            F.sum("totaldue").cast(MONEY_TOTAL_TYPE).alias("spend"),
        )
    )
    as_of_date = F.lit(activity.agg(F.max("last_day")).first()[0])
    return activity.select(
        "customerid",
        F.datediff(as_of_date, "last_day").alias("recency_days"),
        "orders",
        "spend",
    )


def customer_rfm(spark: SparkSession, source: Source) -> DataFrame:
    """Score internet customers from 1 to 5 on recency, frequency and spend.

    A score is 1 plus the number of quintile boundaries the value strictly exceeds, so equal values
    get equal scores. Recency is negated so that more recent customers score higher.
    """
    customers = customer_activity(open_sales_sources(spark, source))
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("orders"),
        "spend_score": F.col("spend"),
    }
    unpivoted = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    percentiles = {f"p{percent}": percent for percent in (20, 40, 60, 80)}
    stats = summarize_distribution(unpivoted, ["score"], "merit", percentiles)
    quintiles = dict(stats.select("score", F.array(*percentiles)).collect())

    def compute_score(name: str) -> Column:
        exceeded = (
            (metrics[name] > F.lit(bound)).cast("int")
            for bound in quintiles.get(name, [])
        )
        return sum(exceeded, F.lit(1))

    return customers.withColumns({name: compute_score(name) for name in metrics})


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention of internet customers, in cohorts by first order month."""
    # Partitions of both windows hold at most one row per calendar month.
    customer_window = Window.partitionBy("customerid")
    cohort_window = Window.partitionBy("cohort")
    return (
        internet_orders(open_sales_sources(spark, source))
        .groupBy("customerid", F.trunc("orderdate", "month").alias("month"))
        .agg(money_total("totaldue"))
        .withColumn("first_month", F.min("month").over(customer_window))
        .groupBy(
            month_key("first_month").alias("cohort"),
            F.months_between("month", "first_month").cast("int").alias("months_later"),
        )
        .agg(F.count("*").alias("active_customers"), money_total("totaldue"))
        .withColumn("cohort_size", F.max("active_customers").over(cohort_window))
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
        .select(
            "cohort",
            "months_later",
            "active_customers",
            "cohort_size",
            "retention",
            "totaldue",
        )
    )


def customer_households(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts transitively linked by a shared person, store or address into households.

    `household_id` is the lowest customerid in the household.
    """
    sales = open_sales_sources(spark, source)
    components = connected_components(_build_entity_edges(sales))
    entity_id = F.coalesce("personid", "storeid").alias("node")
    accounts = sales["customer"].select("customerid", entity_id)
    # An isolated node is its own component, so its accounts still share a household.
    label = F.coalesce("component", "node").alias("component")
    linked = checkpoint(
        lookup(accounts.dropna(), components, ["node"]).select("customerid", label)
    )
    households = linked.groupBy("component").agg(
        F.min("customerid").alias("household_id"), F.count("*").alias("household_size")
    )
    singletons = accounts.filter(F.isnull("node")).select(
        "customerid",
        F.col("customerid").alias("household_id"),
        F.lit(1).alias("household_size"),
    )
    return (
        lookup(linked, households, ["component"])
        .drop("component")
        .unionByName(singletons)
    )


def _build_entity_edges(sales: Tables) -> DataFrame:
    """Build edges between customers' person and store entities, with a star graph per address."""
    accounts = sales["customer"].select("personid", "storeid")
    entities = accounts.select(
        F.explode(F.array("*")).alias("businessentityid")
    ).distinct()
    entity_addresses = sales["businessentityaddress"].distinct()
    residents = lookup(entity_addresses, entities, ["businessentityid"], "inner")
    hubs = residents.groupBy("addressid").agg(F.min("businessentityid").alias("hub"))
    return accounts.union(
        lookup(residents, hubs, ["addressid"]).select("businessentityid", "hub")
    )
